"""Warehouse loads and incremental mart updates are atomic and idempotent."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_tables,
)
from tillwise.jobs import incremental, warehouse
from tillwise.operators.cohorts import cohort_counts
from tillwise.operators.ingest import FEED_ORDER, clean_lines
from tillwise.operators.rfm import rfm_base, split_by_time
from tillwise.plans import ingestion, marts, scoring, streams
from tillwise.plans.ingestion_sql import LOAD_RECORD_SQL
from tillwise.plans.marts_sql import INCREMENTAL_RFM_UPSERT_SQL
from tillwise.sources.store import Store
from tillwise.sources.tables import STAR_TABLES, read_table


def all_lines(spark, data_dir):
    facts_df = read_table(spark, data_dir, "fact_sales")
    return facts_df.union(
        clean_lines(read_table(spark, data_dir, "invoice_feed")).select(
            facts_df.columns
        )
    )


@pytest.mark.parametrize(
    "plan",
    [
        ingestion.clean_transactions,
        ingestion.ingest_warehouse,
        ingestion.ingest_next_delivery,
        ingestion.ingest_deliveries_with_restart,
        marts.incremental_rfm_upsert,
        marts.incremental_cohort_refresh,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, out_dir, plan):
    first_run_rows = collect_rows(plan(spark, awkward_dir, out_dir))
    assert_rows_equal(plan(spark, awkward_dir, out_dir), first_run_rows)


@pytest.mark.parametrize(
    "plan", [ingestion.load_dim_customers, ingestion.load_dim_products]
)
def test_repeated_merge_inserts_nothing(spark, awkward_dir, out_dir, plan):
    first_run_df = plan(spark, awkward_dir, out_dir)
    assert_rows_equal(
        plan(spark, awkward_dir, out_dir),
        collect_rows(first_run_df.withColumn("is_new", lit(False))),
    )


def test_marts_include_newly_loaded_lines(spark, awkward_dir):
    ingestion.ingest_next_delivery(spark, awkward_dir)
    lines_df = all_lines(spark, awkward_dir)
    assert_rows_equal(
        spark.sql("SELECT * FROM v_customer_rfm_base"), collect_rows(rfm_base(lines_df))
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM v_cohort_base"), collect_rows(cohort_counts(lines_df))
    )
    late_sale_df = spark.sql(
        "SELECT country, description FROM v_sales_summary WHERE invoice_no = '3002'"
    )
    assert_rows_equal(late_sale_df, [(None, None)])


def test_load_failure_after_writing_facts_leaves_tables_unchanged(
    spark, awkward_dir, store, monkeypatch
):
    def failing_members(lines_df, dimension, *_):
        return lines_df.select(
            dimension.key,
            raise_error("disk full").cast("string").alias(dimension.attribute),
        )

    monkeypatch.setattr(warehouse, "unseen_members", failing_members)
    with pytest.raises(PySparkException):
        ingestion.ingest_next_delivery(spark, awkward_dir, store.root)

    reopened_store = Store(spark, store.root)
    assert reopened_store.names() == sorted(STAR_TABLES)
    for name in STAR_TABLES:
        assert_rows_equal(reopened_store.read(name), awkward.TABLES[name])


def test_incremental_loads_match_single_load(spark, awkward_dir, tmp_path):
    single_load_store = warehouse.register_existing_tables(Store(spark), awkward_dir)
    with single_load_store.change() as change:
        warehouse.write_load(
            change,
            clean_lines(read_table(spark, awkward_dir, "invoice_feed")),
            FEED_ORDER,
        )

    assert (
        ingestion.ingest_pending_deliveries(
            spark, awkward_dir, str(tmp_path), max_deliveries=1
        ).count()
        == 1
    )
    ingestion.ingest_deliveries_with_restart(
        spark, awkward_dir, str(tmp_path), deliveries_per_run=2
    )
    incremental_store = Store(spark, str(tmp_path))
    for name in STAR_TABLES:
        assert_rows_equal(
            incremental_store.read(name), collect_rows(single_load_store.read(name))
        )

    ingestion.ingest_pending_deliveries(spark, awkward_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == incremental_store.version


def test_growing_feed_is_applied_exactly_once(spark, tmp_path, out_dir):
    initial_rows = [
        line for line in awkward.INVOICE_FEED if line[-1] < date(2012, 1, 5)
    ]
    data_dir = write_tables(tmp_path, awkward.TABLES | {"invoice_feed": initial_rows})
    for new_rows in (
        [],
        [line for line in awkward.INVOICE_FEED if line not in initial_rows],
    ):
        write_tables(tmp_path, {"invoice_feed": new_rows})
        ingestion.ingest_next_delivery(spark, data_dir, out_dir)
        mart_df = marts.incremental_rfm_upsert(spark, data_dir, out_dir)

    lines_df = all_lines(spark, data_dir)
    assert_rows_equal(read_table(spark, out_dir, "fact_sales"), collect_rows(lines_df))
    assert_rows_equal(mart_df.drop("change_kind"), collect_rows(rfm_base(lines_df)))


def test_late_lines_for_loaded_delivery_update_facts_load_record_and_marts(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, awkward.TABLES)
    late_line = (
        999,
        "9001",
        "NEW",
        "Vase",
        1,
        "2011-12-05 10:00:00",
        100.0,
        777,
        "Veld",
        awkward.INVOICE_FEED[0][-1],
    )
    for new_rows in ([], [late_line]):
        write_tables(tmp_path, {"invoice_feed": new_rows})
        load_record_df = ingestion.ingest_pending_deliveries(spark, data_dir, out_dir)
        mart_df = marts.incremental_rfm_upsert(spark, data_dir, out_dir)
        marts.incremental_cohort_refresh(spark, data_dir, out_dir)

    lines_df = all_lines(spark, data_dir)
    assert_rows_equal(read_table(spark, out_dir, "fact_sales"), collect_rows(lines_df))
    assert_matches_sql(load_record_df, data_dir, LOAD_RECORD_SQL)
    assert_rows_equal(mart_df.drop("change_kind"), collect_rows(rfm_base(lines_df)))
    assert_rows_equal(
        Store(spark, out_dir).read(incremental.COHORT_COUNTS),
        collect_rows(cohort_counts(lines_df)),
    )


def test_removing_loaded_files_from_feed_causes_no_data_loss(spark, awkward_dir, store):
    feed_df = read_table(spark, awkward_dir, "invoice_feed")
    for remainder in (0, 1):
        warehouse.load_deliveries(store, feed_df.where(col("line_id") % 2 == remainder))
    assert warehouse.load_deliveries(store, feed_df.where("line_id % 3 = 0")) == []
    assert_rows_equal(
        store.read(warehouse.FACTS).select("line_id"),
        collect_rows(clean_lines(feed_df).select("line_id")),
    )


def test_alternating_batch_and_streaming_loads_create_no_duplicates(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, awkward.TABLES | {"invoice_feed": []})
    for part, load in enumerate(
        [ingestion.ingest_pending_deliveries, streams.stream_ingest] * 2
    ):
        write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED[part::4]})
        load(spark, data_dir, out_dir)
    assert_rows_equal(
        read_table(spark, out_dir, "fact_sales"),
        collect_rows(all_lines(spark, data_dir)),
    )


def test_point_in_time_features_prune_partitions_after_cutoff(
    spark, small_dir, out_dir
):
    ingestion.ingest_warehouse(spark, small_dir, out_dir)
    expected = collect_rows(scoring.churn_attributions(spark, out_dir, small_dir))
    post_cutoff_files = list(
        Path(out_dir).glob("fact_sales/*/sales_month=2011-1?-01/*.parquet")
    )
    for file in post_cutoff_files:
        file.write_bytes(b"corrupted on purpose for the test")
    assert post_cutoff_files
    assert_rows_equal(scoring.churn_attributions(spark, out_dir, small_dir), expected)


def test_time_split_is_consistent_for_registered_and_loaded_facts(
    spark, awkward_dir, out_dir
):
    ingestion.ingest_pending_deliveries(spark, awkward_dir, out_dir)
    stored_df = Store(spark, out_dir).read(warehouse.FACTS)
    lines_df = all_lines(spark, awkward_dir)
    for actual_df, expected_df in zip(
        split_by_time(stored_df, "2011-12-06"),
        split_by_time(lines_df, "2011-12-06"),
        strict=True,
    ):
        assert_rows_equal(actual_df.select(lines_df.columns), collect_rows(expected_df))


def test_rebuilt_fact_files_have_non_overlapping_time_ranges(
    spark, small_dir, out_dir, many_slices
):
    ingestion.ingest_warehouse(spark, small_dir, out_dir)
    facts_by_file = (
        Store(spark, out_dir).read(warehouse.FACTS).groupBy("_metadata.file_path")
    )
    time_ranges = sorted(
        collect_rows(
            facts_by_file.agg(F.min("invoice_date"), F.max("invoice_date")).dropna()
        )
    )
    assert len(time_ranges) > 1 and all(
        earlier[2] <= later[1] for earlier, later in pairwise(time_ranges)
    )


def test_rfm_upsert_writes_only_affected_customers(spark, awkward_dir, out_dir):
    mart_df = marts.incremental_rfm_upsert(spark, awkward_dir, out_dir)
    assert_matches_sql(mart_df, awkward_dir, INCREMENTAL_RFM_UPSERT_SQL)
    written_df = spark.read.parquet(
        Store(spark, out_dir).folders(incremental.RFM_MART)[-1]
    )
    assert_rows_equal(
        written_df.select("customer_id"),
        collect_rows(mart_df.where("change_kind <> 'untouched'").select("customer_id")),
    )


def test_rfm_upsert_with_empty_feed_leaves_customers_untouched(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"fact_sales": awkward.FACT_SALES, "invoice_feed": []}
    )
    assert_matches_sql(
        marts.incremental_rfm_upsert(spark, data_dir),
        data_dir,
        INCREMENTAL_RFM_UPSERT_SQL,
    )


def test_rebuilt_warehouse_reloads_deliveries(spark, awkward_dir, out_dir):
    def rebuild_and_load():
        ingestion.ingest_warehouse(spark, awkward_dir, out_dir)
        return ingestion.ingest_next_delivery(spark, awkward_dir, out_dir)

    assert_rows_equal(rebuild_and_load(), collect_rows(rebuild_and_load()))


def test_cohort_refresh_deletes_cells_with_no_active_customers(
    spark, awkward_dir, out_dir
):
    changes_df = marts.incremental_cohort_refresh(spark, awkward_dir, out_dir)
    assert_rows_equal(
        changes_df.where("active_after = 0"),
        [(date(2011, 11, 1), date(2011, 11, 1), 1, 0)],
    )
    stored_df = Store(spark, out_dir).read(incremental.COHORT_COUNTS)
    assert_rows_equal(
        stored_df, collect_rows(cohort_counts(all_lines(spark, awkward_dir)))
    )


def test_load_output_is_readable_by_downstream_jobs(spark, awkward_dir, out_dir):
    loaded_df = ingestion.ingest_warehouse(spark, awkward_dir, out_dir)
    assert_rows_equal(marts.sales_summary(spark, out_dir), collect_rows(loaded_df))
