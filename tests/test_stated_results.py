"""Verify that every entry point with a reference SQL query returns exactly that query's result."""

import importlib

import pytest

from tests.support import assert_matches_sql
from tillwise.cli import entry_points
from tillwise.plans.ingestion_sql import LOAD_RECORD_SQL

PLANS = entry_points()
REFERENCE_QUERIES = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{plan.__module__}_sql"),
            f"{name.upper()}_SQL",
            None,
        )
    )
} | {
    "ingest_pending_deliveries": LOAD_RECORD_SQL,
    "ingest_deliveries_with_restart": LOAD_RECORD_SQL,
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_sql(
        PLANS[name](spark, medium_dir), medium_dir, REFERENCE_QUERIES[name]
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_sql_on_edge_cases_without_auto_broadcast(
    spark, awkward_dir, many_slices, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), awkward_dir, REFERENCE_QUERIES[name]
    )
