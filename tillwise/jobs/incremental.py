"""Update the RFM and cohort marts incrementally, without rescanning the fact table.

Distinct counts are not additive, so each mart stores what it has already counted: each customer's invoices or active
months. A delivery is compared with this history, and only the affected customers are recomputed. The history is
bucketed by key, so a small delivery reads only the buckets that can contain its keys, and the history is not shuffled
as long as the delivery is small enough to broadcast.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from tillwise.concurrency import run_concurrently
from tillwise.functions.measures import line_amount
from tillwise.jobs.ledger import ProcessedLineTracker
from tillwise.operators.cohorts import COHORT_KEYS, active_months, cohort_count_deltas
from tillwise.operators.history import BUCKET, bucket_by_key, lookup_history
from tillwise.operators.ingest import clean_lines
from tillwise.operators.rfm import purchases
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Change, Store

RFM_MART = "rfm_mart"
RFM_INVOICES = "rfm_invoices"
COHORT_COUNTS = "cohort_counts"
COHORT_CHANGES = "cohort_changes"
ACTIVE_MONTHS = "active_months"

CUSTOMER_KEY = ["customer_id"]
INVOICE_KEY = ["customer_id", "invoice_no"]

type Merge = Callable[[Change, DataFrame], None]


def update_mart_incrementally(
    store: Store, mart: str, merge: Merge, facts_df: DataFrame, feed_df: DataFrame
) -> None:
    """Build ``mart`` from ``facts_df`` if it does not exist, then merge in the unprocessed lines of ``feed_df``."""
    if mart not in store:
        with store.change() as change:
            merge(change, facts_df)

    tracker = ProcessedLineTracker(f"{mart}_lines")
    if pending_days := tracker.pending_days(store, feed_df):
        new_lines_df = tracker.unseen(store, feed_df, pending_days)
        with store.change() as change:
            writes = [
                partial(merge, change, clean_lines(new_lines_df)),
                partial(tracker.record, change, new_lines_df),
            ]
            run_concurrently(store.spark, writes)


def merge_rfm(change: Change, lines: DataFrame) -> None:
    """Upsert the customers with purchases in ``lines`` into the RFM mart.

    Late-arriving lines of an already counted invoice increase monetary value but not frequency.
    """
    store = change.store
    revision = store.mark(RFM_MART, 0) + 1
    invoices_df = (
        purchases(lines)
        .groupBy(*INVOICE_KEY)
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum(line_amount()).alias("amount"),
        )
        .withColumn("is_first", isnotnull("invoice_no"))
    )
    if RFM_INVOICES in store:
        incoming_df = materialize(invoices_df)
        existing_df = lookup_history(
            incoming_df, store.read(RFM_INVOICES).where("is_first"), INVOICE_KEY
        )
        invoices_df = (
            incoming_df.join(
                existing_df.select(*INVOICE_KEY, lit(True).alias("was_counted")),
                INVOICE_KEY,
                "left",
            )
            .withColumn("is_first", col("is_first") & isnull("was_counted"))
            .drop("was_counted")
        )
    invoices_df = change.append(RFM_INVOICES, bucket_by_key(invoices_df, INVOICE_KEY))

    updates_df = invoices_df.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        count_if("is_first").alias("frequency"),
        F.sum("amount").alias("monetary_value"),
        lit(revision).alias("inserted_in"),
        lit(revision).alias("updated_in"),
    )
    if RFM_MART in store:
        updates_df = (
            updates_df.unionByName(
                lookup_history(updates_df, store.read(RFM_MART), CUSTOMER_KEY)
            )
            .groupBy("customer_id")
            .agg(
                F.max("last_purchase_date").alias("last_purchase_date"),
                F.sum("frequency").alias("frequency"),
                F.sum("monetary_value").alias("monetary_value"),
                F.min("inserted_in").alias("inserted_in"),
                F.max("updated_in").alias("updated_in"),
            )
        )
    change.upsert(RFM_MART, bucket_by_key(updates_df, CUSTOMER_KEY), "customer_id")
    change.mark(RFM_MART, revision)


def rfm_with_change_type(store: Store) -> DataFrame:
    """Return the RFM mart with each customer labelled as inserted, updated or untouched by the latest deliveries."""
    revision = store.mark(RFM_MART)
    is_changed = (col("updated_in") == revision) & lit(revision > 1)
    change_kind = (
        when(~is_changed, "untouched")
        .when(col("inserted_in") == revision, "inserted")
        .otherwise("updated")
    )
    return (
        store.read(RFM_MART)
        .withColumn("change_kind", change_kind)
        .drop("inserted_in", "updated_in", BUCKET)
    )


def merge_cohorts(change: Change, lines: DataFrame) -> None:
    """Merge ``lines`` into the cohort counts, and write each cell's before and after counts to ``COHORT_CHANGES``.

    Cells that drop to zero because a customer moved to an earlier cohort are removed.
    """
    store = change.store
    new_months_df = active_months(lines)
    existing_df = new_months_df.limit(0)
    if ACTIVE_MONTHS in store:
        incoming_df = materialize(new_months_df)
        existing_df = materialize(
            lookup_history(incoming_df, store.read(ACTIVE_MONTHS), CUSTOMER_KEY)
        )
        new_months_df = incoming_df.join(existing_df, incoming_df.columns, "left_anti")

    inserted_df = change.append(
        ACTIVE_MONTHS, bucket_by_key(new_months_df, CUSTOMER_KEY)
    ).drop(BUCKET)
    cells_df = cohort_count_deltas(existing_df, inserted_df).withColumn(
        "active_customers", lit(0)
    )
    if COHORT_COUNTS in store:
        cells_df = cells_df.unionByName(
            store.read(COHORT_COUNTS).withColumn("change", lit(0))
        )
    before = F.sum("active_customers")
    changes_df = cells_df.groupBy(*COHORT_KEYS).agg(
        before.alias("active_before"), (before + F.sum("change")).alias("active_after")
    )
    nonzero_df = change.replace(COHORT_CHANGES, changes_df).where(
        col("active_after") > 0
    )
    change.replace(
        COHORT_COUNTS,
        nonzero_df.select(*COHORT_KEYS, col("active_after").alias("active_customers")),
    )
