"""Ingest invoice lines into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import warehouse
from tillwise.operators import ingest, sales
from tillwise.sources.store import Store
from tillwise.sources.tables import EXTRACT_TABLES, read_table, read_tables


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the two raw extract tables, clean the invoice lines and overwrite the staging table."""
    with Store(spark, out_dir).change() as txn:
        return txn.replace(warehouse.STAGING, _read_extract_lines(spark, data_dir))


def ingest_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full load from a raw extract, publish the three marts as SQL views and return the sales summary.

    The load is idempotent: missing tables are created and existing ones rebuilt, so reruns do not duplicate facts.
    """
    store = Store(spark, out_dir)
    with store.change() as txn:
        warehouse.write_load(
            txn,
            _read_extract_lines(spark, data_dir),
            ingest.EXTRACT_ORDER,
            rebuild=True,
        )
    warehouse.publish_marts(store)
    return spark.table(warehouse.SALES_VIEW)


def ingest_next_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically append new feed lines to the existing warehouse and return revenue by month and country."""
    store = warehouse.register_existing_tables(Store(spark, out_dir), data_dir)
    warehouse.load_deliveries(store, read_table(spark, data_dir, "invoice_feed"))
    warehouse.publish_marts(store)
    return sales.country_revenue(
        sales.monthly_ledger(*warehouse.read_star_schema(store))
    )


def ingest_pending_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_deliveries: int | None = None,
) -> DataFrame:
    """Load pending daily deliveries into the warehouse and return the load audit table."""
    store = warehouse.register_existing_tables(Store(spark, out_dir), data_dir)
    warehouse.load_deliveries(
        store, read_table(spark, data_dir, "invoice_feed"), max_deliveries
    )
    return store.read(warehouse.LOAD_RECORD)


def ingest_deliveries_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries_per_run: int = 7,
) -> DataFrame:
    """Simulate crash recovery: load one batch of deliveries, leave the next uncommitted, then restart and catch up.

    The returned load audit table and the warehouse state must match those of ``ingest_pending_deliveries``.
    """
    feed = read_table(spark, data_dir, "invoice_feed")
    store = warehouse.register_existing_tables(Store(spark, out_dir), data_dir)
    warehouse.load_deliveries(store, feed, deliveries_per_run)

    uncommitted_txn = store.change()
    warehouse.write_deliveries(
        uncommitted_txn,
        feed,
        warehouse.pending_deliveries(store, feed)[:deliveries_per_run],
    )

    return ingest_pending_deliveries(spark, data_dir, store.root)


def load_dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the feed, taking the country from their first line, and return the dimension."""
    return _merge_feed(spark, data_dir, out_dir, ingest.CUSTOMERS)


def load_dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new products from the feed, taking the description from their first line, and return the dimension."""
    return _merge_feed(spark, data_dir, out_dir, ingest.PRODUCTS)


def _read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_lines(
        ingest.align_extract(*read_tables(spark, data_dir, *EXTRACT_TABLES))
    )


def _merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, dimension: ingest.Dimension
) -> DataFrame:
    store = warehouse.register_existing_tables(
        Store(spark, out_dir), data_dir, [dimension.table]
    )
    return warehouse.merge_dimension(
        store,
        ingest.clean_lines(read_table(spark, data_dir, "invoice_feed")),
        dimension,
    )
