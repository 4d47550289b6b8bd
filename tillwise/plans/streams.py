"""Streaming entry points for the invoice feed and scoring requests.

Each entry point processes the available input and returns its output table. Rerunning with the same ``out_dir``
resumes from the checkpoint. If ``every`` is set, e.g. to '1 minute', the query keeps running at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from tillwise.jobs.warehouse import register_existing_tables
from tillwise.sources.store import Store
from tillwise.sources.tables import (
    STAR_TABLES,
    read_optional_table,
    read_table,
    read_tables,
    stream_table,
)
from tillwise.streaming import lines, requests


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load incoming invoice lines into the warehouse exactly once.

    Returns the appended facts, each flagged if its customer or product was missing from the dimensions before the
    stream started. Lines already batch loaded into the same directory are skipped.
    """
    dimensions = ("dim_customers", "dim_products")
    customers, products = read_tables(spark, data_dir, *dimensions)
    has_facts = read_optional_table(spark, data_dir, "fact_sales") is not None
    store = register_existing_tables(
        Store(spark, out_dir), data_dir, STAR_TABLES if has_facts else dimensions
    )
    facts = lines.load_warehouse(
        stream_table(spark, data_dir, "invoice_feed"), store, every
    )
    return (
        facts.join(
            customers.select("customer_id", lit(False).alias("new_customer")),
            "customer_id",
            "left",
        )
        .join(
            products.select("stock_code", lit(False).alias("new_product")),
            "stock_code",
            "left",
        )
        .select(
            *facts.columns,
            isnull("new_customer").alias("new_customer"),
            (isnull("new_product") & isnotnull("stock_code")).alias("new_product"),
        )
    )


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each buyer's last purchase date, invoice count and spend."""
    return lines.maintain_rfm(
        stream_table(spark, data_dir, "invoice_feed"), Store(spark, out_dir), every
    )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update net revenue per invoice month, correcting past months for late-arriving lines."""
    return lines.maintain_monthly_revenue(
        stream_table(spark, data_dir, "invoice_feed"), Store(spark, out_dir), every
    )


def stream_cohort_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update cohort counts. Late-arriving lines can reassign a customer to an earlier cohort."""
    return lines.maintain_cohort_counts(
        stream_table(spark, data_dir, "invoice_feed"), Store(spark, out_dir), every
    )


def stream_delivery_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag incoming deliveries whose quantity or price distribution has drifted from ``fact_sales``."""
    feed = stream_table(spark, data_dir, "invoice_feed")
    facts = read_table(spark, data_dir, "fact_sales")
    return lines.monitor_delivery_drift(feed, facts, Store(spark, out_dir), every=every)


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily scoring request counts, rejection counts and mean feature values."""
    return requests.monitor_traffic(
        stream_table(spark, data_dir, "score_requests"), Store(spark, out_dir), every
    )
