"""Recency, frequency and monetary value (RFM) features for each customer.

Only purchases are included; returns are excluded. Lines are partially aggregated per invoice before the first shuffle
and per customer before the second, which avoids data skew from customers with a large share of all lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    trunc,
    when,
)

from tillwise.functions.dates import midnight, month_start, full_days_between
from tillwise.functions.measures import is_purchase, line_amount, total
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import FACT_MONTH_COLUMN

FEATURES = ("recency", "frequency", "monetary_value")

# Churn features use data before the start of this day; churn labels use data from then on.
DEFAULT_CUTOFF = "2011-09-01"


def purchases(facts_df: DataFrame) -> DataFrame:
    return facts_df.where(is_purchase())


def dated_purchases(facts_df: DataFrame) -> DataFrame:
    return purchases(facts_df).where(col("invoice_date").isNotNull())


def split_by_time(
    facts_df: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those before the cutoff and those on or after it, dropping undated lines.

    If the facts are partitioned by month, partition pruning limits each side to its own months.
    """
    is_past = col("invoice_date") < midnight(cutoff)
    past_df = facts_df.where(is_past)
    future_df = facts_df.where(~is_past)
    if FACT_MONTH_COLUMN not in facts_df.columns:
        return past_df, future_df
    month = col(FACT_MONTH_COLUMN)
    boundary = trunc(midnight(cutoff), "month")
    return past_df.where(month.isNull() | (month <= boundary)), future_df.where(
        month.isNull() | (month >= boundary)
    )


def rfm_base(facts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the last purchase date, distinct invoice count and total spend per customer in each ``by`` group."""
    return (
        purchases(facts_df)
        .groupBy(*by, "customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase_date"),
            count_distinct("invoice_no").alias("frequency"),
            F.sum(line_amount()).alias("monetary_value"),
        )
    )


def extend_rfm_base(
    base_df: DataFrame, history_df: DataFrame, new_facts_df: DataFrame
) -> DataFrame:
    """Incrementally update the RFM base of ``history_df`` with ``new_facts_df``. Invoices in both are counted once."""
    join_keys = ["customer_id", "invoice_no"]
    incoming_keys_df = materialize(purchases(new_facts_df).select(join_keys).distinct())
    overlap_df = (
        purchases(history_df)
        .select(join_keys)
        .distinct()
        .join(incoming_keys_df, join_keys, "left_semi")
    )
    return (
        base_df.unionByName(rfm_base(new_facts_df))
        .unionByName(
            overlap_df.select("customer_id", lit(-1).alias("frequency")),
            allowMissingColumns=True,
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary_value").alias("monetary_value"),
        )
    )


def customer_rfm(facts_df: DataFrame) -> DataFrame:
    """Compute RFM features, with recency in full days from a customer's last purchase to the latest one overall.

    The RFM base is materialized to avoid rescanning the facts for the latest purchase date.
    """
    return with_recency(materialize(rfm_base(facts_df)))


def with_recency(base_df: DataFrame) -> DataFrame:
    """Add ``recency``, as defined in ``customer_rfm``, to an already materialized RFM base."""
    (latest_purchase,) = base_df.agg(F.max("last_purchase_date").cast("string")).first()
    recency = full_days_between(
        col("last_purchase_date"), lit(latest_purchase).cast("timestamp_ntz")
    )
    return base_df.withColumn("recency", recency).select(
        "customer_id", "last_purchase_date", *FEATURES
    )


def churn_set(facts_df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return RFM as of the cutoff for customers who bought before it, labelled ``is_churned`` if they have not since.

    Features and label are computed in one scan without a join. Data on or after the cutoff never leaks into features.
    """
    invoice_ts = col("invoice_date")
    cutoff_ts = midnight(cutoff)
    return (
        dated_purchases(facts_df)
        .groupBy("customer_id")
        .agg(
            full_days_between(
                F.max(when(invoice_ts < cutoff_ts, invoice_ts)), cutoff_ts
            ).alias("recency"),
            count_distinct(when(invoice_ts < cutoff_ts, col("invoice_no"))).alias(
                "frequency"
            ),
            total(when(invoice_ts < cutoff_ts, line_amount())).alias("monetary_value"),
            (F.max(invoice_ts) < cutoff_ts).cast("int").alias("is_churned"),
        )
        .where(col("recency").isNotNull())
    )


def rfm_as_of(facts_df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Return the ``churn_set`` features without the label, reading only lines before the cutoff."""
    history_df, _ = split_by_time(facts_df, cutoff)
    return churn_set(history_df, cutoff).drop("is_churned")


def churn_rate(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.agg(
        count("*").alias("customers"), avg("is_churned").alias("churn_rate")
    )


def churn_rate_by_cutoff(facts_df: DataFrame) -> DataFrame:
    """Return the churn set size and churn rate at the start of each month with purchases, except the first.

    A customer enters the set after their first purchase month and counts as churned after their last, so cumulative
    counts of first and last months cover all cutoffs in one pass.
    """
    month = col("cutoff_date")
    customer_window = Window.partitionBy("customer_id")
    preceding_window = Window.orderBy(month).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dated_purchases(facts_df)
        .select("customer_id", month_start("invoice_date").alias("cutoff_date"))
        .distinct()
        .withColumns(
            {
                "first": F.min(month).over(customer_window),
                "last": F.max(month).over(customer_window),
            }
        )
        .groupBy(month)
        .agg(
            count_if(month == col("first")).alias("joined"),
            count_if(month == col("last")).alias("left"),
        )
        .select(
            month,
            F.sum("joined").over(preceding_window).alias("customers"),
            F.sum("left").over(preceding_window).alias("churned"),
        )
        .where(col("customers").isNotNull())
        .withColumn("churn_rate", col("churned") / col("customers"))
    )


def monthly_snapshots(facts_df: DataFrame) -> DataFrame:
    """Return point-in-time RFM per customer at the end of each month with purchases, without leaking future data.

    Running totals are computed over each customer's active months and forward-filled to the cutoffs up to their next
    active month, which avoids joining lines to cutoffs. The cutoff array holds at most one entry per calendar month.
    """
    is_first_month = col("month") == F.min("month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    monthly_df = materialize(
        dated_purchases(facts_df)
        .groupBy(
            "customer_id", "invoice_no", month_start("invoice_date").alias("month")
        )
        .agg(
            F.max("invoice_date").alias("latest"), F.sum(line_amount()).alias("amount")
        )
        .withColumn("is_new", isnotnull("invoice_no") & is_first_month)
        .groupBy("customer_id", "month")
        .agg(
            F.max("latest").alias("latest"),
            count_if("is_new").alias("invoices"),
            total("amount").alias("spend"),
        )
    )
    cutoffs = monthly_df.agg(collect_set(add_months("month", 1))).scalar()
    cumulative_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_df = monthly_df.select(
        "customer_id",
        "month",
        lead("month").over(cumulative_window).alias("next_month"),
        "latest",
        F.sum("invoices").over(cumulative_window).alias("frequency"),
        F.sum("spend").over(cumulative_window).alias("monetary_value"),
    )

    def is_effective_at(cutoff: Column) -> Column:
        return (cutoff > col("month")) & (
            col("next_month").isNull() | (cutoff <= col("next_month"))
        )

    return (
        cumulative_df.withColumn("cutoffs", cutoffs)
        .withColumn("cutoff_date", explode(F.filter("cutoffs", is_effective_at)))
        .withColumn(
            "recency",
            full_days_between(col("latest"), col("cutoff_date").cast("timestamp_ntz")),
        )
        .select("cutoff_date", "customer_id", *FEATURES)
    )
