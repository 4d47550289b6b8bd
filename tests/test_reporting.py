"""Tests for BI exports, the dashboard and the full refresh."""

import csv
import io
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_tables,
)
from tillwise.jobs import exports
from tillwise.plans import marts, personas, reporting, scoring
from tillwise.plans.reporting_sql import DAILY_REFRESH_SQL, FULL_REFRESH_SQL
from tillwise.sources.store import Change, MissingTableError, Store
from tillwise.sources.tables import STAR_TABLES


def test_export_overwrites_previous_output_and_round_trips(
    spark, awkward_dir, small_dir, out_dir
):
    for data_dir in (small_dir, awkward_dir):
        reporting.export_bi_datasets(spark, data_dir, out_dir)
    sales_df = marts.sales_summary(spark, awkward_dir).replace("", None)
    assert_rows_equal(
        exports.read_export(Store(spark, out_dir), exports.SALES),
        collect_rows(sales_df),
    )
    csv_files = Path(out_dir, "exports", "sales_summary").rglob("*.csv")
    csv_rows = [
        row
        for file in csv_files
        for row in csv.DictReader(io.StringIO(file.read_text(encoding="utf-8")))
    ]
    assert sorted(int(row["customer_id"]) for row in csv_rows) == sorted(
        row.customer_id for row in sales_df.collect()
    )


def test_customer_export_is_removed_when_segments_are_missing(
    spark, awkward_dir, tmp_path, out_dir, caplog
):
    reporting.export_bi_datasets(spark, awkward_dir, out_dir)
    data_dir = write_tables(
        tmp_path, {name: awkward.TABLES[name] for name in STAR_TABLES}
    )
    totals_df = reporting.export_bi_datasets(spark, data_dir, out_dir)
    assert_rows_equal(
        totals_df.select("dataset"), [("sales_summary",), ("cohort_analysis",)]
    )
    assert "no segment table" in caplog.text
    with pytest.raises(MissingTableError, match="exports/customer_clusters"):
        reporting.dashboard_refresh(spark, data_dir, out_dir, export=False)


def test_daily_refresh_output_is_independent_of_feed_batching(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, awkward.TABLES | {"invoice_feed": []})
    export_dir = tmp_path / "bi"
    for batch_index in range(2):
        write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED[batch_index::2]})
        totals_df = reporting.daily_refresh(spark, data_dir, out_dir, str(export_dir))
        assert_matches_sql(totals_df, data_dir, DAILY_REFRESH_SQL)
    assert {path.name for path in export_dir.glob("exports/*")} == set(
        exports.EXPORT_SCHEMAS
    )


def test_dashboard_tables_from_exports_match_warehouse_queries(
    spark, awkward_dir, out_dir
):
    reporting.dashboard_refresh(spark, awkward_dir, out_dir)
    plan_by_table = {
        "dashboard_segment_means": personas.segment_profiles,
        "dashboard_segment_value": personas.segment_value_rollup,
        "dashboard_retention_matrix": marts.retention_matrix,
        "dashboard_revenue_waterfall": marts.revenue_waterfall,
    }
    for name, plan in plan_by_table.items():
        assert_rows_equal(
            Store(spark, out_dir).read(name), collect_rows(plan(spark, awkward_dir))
        )


# The malformed file contents are synthetic.
@pytest.mark.parametrize("content", [None, b'{"0": "[Cut', b"[1, 2]", b"\xff\xfe"])
def test_missing_or_malformed_persona_file_reads_as_empty(store, content):
    assert exports.read_personas(store).isEmpty()
    export_dir = Path(store.root, "exports", "customer_personas")
    if content:
        export_dir.mkdir(parents=True)
        (export_dir / "customer_personas.json").write_bytes(content)
    assert exports.read_personas(store).isEmpty()


def test_dashboard_falls_back_to_rule_names_without_personas(
    spark, awkward_dir, out_dir
):
    reporting.export_bi_datasets(spark, awkward_dir, out_dir)
    reporting.dashboard_refresh(spark, awkward_dir, out_dir, export=False)
    names_df = (
        Store(spark, out_dir)
        .read("dashboard_segment_means")
        .select("cluster_id", "persona_name")
    )
    assert_rows_equal(
        names_df,
        collect_rows(
            personas.profile_personas(spark, awkward_dir).select(
                "cluster_id", "rule_name"
            )
        ),
    )


def test_full_refresh_resumes_after_each_stage_and_feeds_downstream_jobs(
    spark, small_dir, out_dir, monkeypatch
):
    original_commit = Change.commit

    def commit_and_interrupt(change):
        original_commit(change)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Change, "commit", commit_and_interrupt)
        for _ in range(7):
            with pytest.raises(InterruptedError):
                reporting.full_refresh(spark, small_dir, out_dir)

    stages_df = reporting.full_refresh(spark, small_dir, out_dir)
    assert_matches_sql(stages_df, small_dir, FULL_REFRESH_SQL)
    rows_written = {stage: row_count for stage, _, row_count in stages_df.collect()}
    store = Store(spark, out_dir)
    assert store.version == 7
    assert store.read("fact_sales").count() == rows_written["ingest"]

    assert (
        reporting.dashboard_refresh(spark, out_dir, out_dir).first().total_customers
        == rows_written["segment"]
    )
    assert (
        exports.read_export(Store(spark, out_dir), exports.CLUSTERS)
        .where("pca1 IS NULL")
        .isEmpty()
    )
    assert (
        personas.attach_personas(spark, out_dir).dropna().count()
        == rows_written["segment"]
    )
    assert scoring.score_customers(spark, out_dir).first().scoring_mode == "production"
