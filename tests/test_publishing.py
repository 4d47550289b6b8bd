"""Tests that the daily refresh writes incrementally and produces the same output as a full export."""

from datetime import date
from pathlib import Path

import pytest

from tests import awkward
from tests.support import assert_rows_equal, at, make_df, collect_rows, write_tables
from tillwise.jobs import exports, publishing, warehouse
from tillwise.operators.rfm import customer_rfm
from tillwise.operators.sales import sales_summary
from tillwise.sources.store import Change
from tillwise.sources.tables import read_segments_for_export

DAY = date(2011, 12, 7)
UNMATCHED_FACTS = [
    ("9001", stock_code, customer_id, 1, at("2011-06-01 10:00"), 2.0)
    for stock_code, customer_id in [
        ("N1", 1),
        ("A1", 50),
        ("N1", 50),
        ("N1", 50),
        ("never listed", 50),
    ]
]


@pytest.fixture
def refresh(spark, store, tmp_path):
    """Publish the warehouse's historical data and return a function that loads and publishes invoice feed lines."""
    data_dir = write_tables(
        tmp_path, awkward.TABLES | {"fact_sales": awkward.FACT_SALES + UNMATCHED_FACTS}
    )
    segments_df = read_segments_for_export(spark, data_dir)
    publishing.publish(
        warehouse.register_existing_tables(store, data_dir), store, segments_df
    )
    return lambda lines: publishing.load_and_publish(
        store, store, make_df(spark, lines, "invoice_feed"), segments_df
    )


def sales_files(store):
    return set(Path(exports.export_folder(store, exports.SALES)).glob("*.csv"))


def assert_exports_are_current(store):
    facts_df, customers_df, products_df = warehouse.read_star_schema(store)
    sales_df = sales_summary(facts_df, customers_df, products_df).replace("", None)
    assert_rows_equal(exports.read_export(store, exports.SALES), collect_rows(sales_df))
    segments_df = make_df(
        store.spark, awkward.TABLES["customer_segments"], "customer_segments"
    )
    rfm_df = customer_rfm(facts_df).join(segments_df, "customer_id")
    assert_rows_equal(
        exports.read_export(store, exports.CLUSTERS).select(rfm_df.columns),
        collect_rows(rfm_df),
    )


def test_exports_each_sale_once_with_late_arriving_dimensions(store, refresh):
    for lines in (awkward.INVOICE_FEED[::2], awkward.INVOICE_FEED):
        files_before = sales_files(store)
        refresh(lines)
        assert files_before < sales_files(store)
        assert_exports_are_current(store)
    files_before = sales_files(store)
    refresh(awkward.INVOICE_FEED)
    assert files_before <= sales_files(store)
    assert_exports_are_current(store)


def test_retry_after_failed_commit_does_not_duplicate_sales(
    spark, store, refresh, monkeypatch
):
    def fail_commit(change):
        raise InterruptedError

    warehouse.load_deliveries(
        store, make_df(spark, awkward.INVOICE_FEED, "invoice_feed")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Change, "commit", fail_commit)
        refresh([])
    refresh([])
    assert_exports_are_current(store)


def test_changed_history_triggers_full_export(store, refresh, tmp_path):
    write_tables(tmp_path, {"fact_sales": awkward.FACT_SALES[:2]})
    refresh([])
    assert_exports_are_current(store)


def test_unseen_returns_lines_below_between_and_above_recorded_ids(spark, store):
    def make_feed_df(*line_ids):
        return make_df(
            spark,
            [(line_id, DAY) for line_id in line_ids],
            "line_id bigint, delivered_on date",
        )

    with store.change() as change:
        warehouse.LOADED_LINES.record(change, make_feed_df(2, 4))
    unseen_df = warehouse.LOADED_LINES.unseen(
        store, make_feed_df(1, 2, 3, 3, 4, 5, None), [DAY.isoformat()]
    )
    assert_rows_equal(unseen_df, collect_rows(make_feed_df(1, 3, 3, 5, None)))
