"""Tests that every job runs on empty input tables."""

import pytest

from tillwise.cli import entry_points

# Jobs that return one row per check, dataset or configuration even on empty input. All others return no rows.
FIXED_ROW_COUNTS = {
    "rfm_quality_gate": 4,
    "expect_unique": 5,
    "expect_between": 3,
    "expect_references": 2,
    "approx_monthly_kpis": 1,
    "pca_components": 2,
    "kmeans_sweep": 5,
    "segment_value_rollup": 1,
    "tune_churn_model": 12,
    "attribution_summary": 3,
    "export_bi_datasets": 3,
    "dashboard_refresh": 1,
    "daily_refresh": 6,
    "full_refresh": 7,
}


@pytest.mark.parametrize("name", entry_points())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        entry_points()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
