"""Streaming jobs for raw invoice lines. Each returns its stored table once the available lines are processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.measures import line_amount, total
from tillwise.jobs import incremental, warehouse
from tillwise.operators.copies import deduplicate_by_key
from tillwise.operators.drift import DEFAULT_POLICY, DriftPolicy
from tillwise.operators.drift_series import (
    distribution_curve,
    histogram,
    wasserstein_by_period,
)
from tillwise.operators.ingest import clean_lines, delivery_days, is_delivered_on
from tillwise.operators.rfm import purchases
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.store import Change, Store
from tillwise.sources.tables import FACT_MONTH_COLUMN
from tillwise.streaming.sink import run_foreach_batch, materialize_aggregate

LIVE_RFM_TABLE = "live_rfm"
MONTHLY_REVENUE_TABLE = "monthly_revenue"
BASELINE_CURVE_TABLE = "baseline_curve"
DELIVERY_VALUES_TABLE = "delivery_values"
DELIVERY_DRIFT_TABLE = "delivery_drift"


def load_warehouse(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Append cleaned lines as facts, insert each new customer and product once, and return the loaded facts.

    Streaming and batch loads share the record of loaded lines, so they can alternate on the same warehouse.
    """

    def load_batch(txn: Change, batch_df: DataFrame) -> None:
        warehouse.write_deliveries(txn, batch_df, delivery_days(batch_df))

    run_foreach_batch(feed_df, store, warehouse.FACTS, load_batch, every=every)
    warehouse.publish_marts(store)
    return store.read_additions(warehouse.FACTS).drop(FACT_MONTH_COLUMN)


def maintain_rfm(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update each customer's last purchase date, exact invoice count and total spend.

    Deduplication state holds one row per invoice rather than a set per customer, so state rows stay a fixed size and
    each micro-batch updates only the invoices and customers it contains.
    """
    purchases_df = purchases(clean_lines(feed_df))
    amounts_df = purchases_df.select(
        "customer_id", "invoice_date", line_amount().alias("amount")
    )
    invoices_df = purchases_df.select("customer_id", "invoice_no").dropna()
    rfm_updates_df = (
        amounts_df.unionByName(
            deduplicate_by_key(invoices_df, invoices_df.columns),
            allowMissingColumns=True,
        )
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase_date"),
            count("invoice_no").alias("frequency"),
            F.sum("amount").alias("monetary_value"),
        )
    )

    def upsert_batch(txn: Change, batch_df: DataFrame) -> None:
        txn.upsert(LIVE_RFM_TABLE, batch_df, "customer_id")

    run_foreach_batch(
        rfm_updates_df, store, LIVE_RFM_TABLE, upsert_batch, "update", every
    )
    return store.read(LIVE_RFM_TABLE)


def maintain_monthly_revenue(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update net revenue per invoice month. Late-arriving lines update their original invoice month."""
    monthly_revenue_df = (
        clean_lines(feed_df)
        .dropna(subset=["invoice_date", "stock_code"])
        .withColumn("invoice_month", month_start("invoice_date"))
        .groupBy("invoice_month")
        .agg(
            count("*").alias("line_count"),
            count_if(month_start("delivered_on") > col("invoice_month")).alias(
                "late_lines"
            ),
            total(line_amount()).alias("revenue"),
        )
        .withColumn("invoice_month", month_label("invoice_month"))
    )
    return materialize_aggregate(
        monthly_revenue_df, store, MONTHLY_REVENUE_TABLE, every
    )


def maintain_cohort_counts(
    feed_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update cohort counts, reassigning customers when late data shows an earlier first month."""
    run_foreach_batch(
        clean_lines(feed_df),
        store,
        incremental.COHORT_COUNTS,
        incremental.merge_cohorts,
        every=every,
    )
    return store.read(incremental.COHORT_COUNTS)


def monitor_delivery_drift(
    feed_df: DataFrame,
    facts_df: DataFrame,
    store: Store,
    features: Sequence[str] = ("quantity", "unit_price"),
    policy: DriftPolicy = DEFAULT_POLICY,
    every: str | None = None,
) -> DataFrame:
    """Track drift per delivery and feature against a baseline of ``facts_df`` taken when the stream first started.

    A delivery may span micro-batches, so its value counts are stored and its drift is recomputed as rows arrive.
    """
    if BASELINE_CURVE_TABLE not in store:
        with scratch_scope(store.spark), store.change() as baseline_txn:
            baseline_txn.replace(
                BASELINE_CURVE_TABLE, distribution_curve(histogram(facts_df, features))
            )

    def update_drift(txn: Change, batch_df: DataFrame) -> None:
        counts_df = txn.append(
            DELIVERY_VALUES_TABLE, histogram(batch_df, features, ["delivered_on"])
        )
        is_affected_delivery = is_delivered_on(delivery_days(counts_df))
        if DELIVERY_VALUES_TABLE in store:
            counts_df = counts_df.unionByName(
                store.read(DELIVERY_VALUES_TABLE).where(is_affected_delivery)
            )
            counts_df = counts_df.groupBy("delivered_on", "feature", "value").agg(
                F.sum("rows").alias("rows")
            )
        drift_df = wasserstein_by_period(
            store.read(BASELINE_CURVE_TABLE), counts_df, "delivered_on", policy
        )
        if DELIVERY_DRIFT_TABLE in store:
            drift_df = drift_df.unionByName(
                store.read(DELIVERY_DRIFT_TABLE).where(~is_affected_delivery)
            )
        txn.replace(DELIVERY_DRIFT_TABLE, drift_df)

    run_foreach_batch(
        clean_lines(feed_df).select("delivered_on", *features),
        store,
        DELIVERY_DRIFT_TABLE,
        update_drift,
        every=every,
    )
    return store.read(DELIVERY_DRIFT_TABLE)
