"""Cohort analysis: group customers by their first active month and track their activity in later months.

Every dated invoice line counts as activity, including returns. Lines are first reduced to one row per customer and
month, so window and array sizes are bounded by the number of months rather than by a customer's purchase volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tillwise.functions.dates import month_start, months_apart
from tillwise.functions.measures import total

COHORT_KEYS = ("cohort_month", "activity_month")


def active_months(facts: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``activity_month`` pairs."""
    dated_facts = facts.where(col("invoice_date").isNotNull())
    return dated_facts.select(
        "customer_id", month_start("invoice_date").alias("activity_month")
    ).distinct()


def with_cohort(activity: DataFrame) -> DataFrame:
    """Add ``cohort_month`` and ``period_index`` (months since the cohort month) to each customer-month."""
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return activity.withColumn("cohort_month", cohort).withColumn(
        "period_index", months_apart(*COHORT_KEYS)
    )


def monthly_activity(facts: DataFrame) -> DataFrame:
    return with_cohort(active_months(facts))


def customer_cohorts(facts: DataFrame) -> DataFrame:
    """Return each customer's first active month."""
    dated_facts = facts.where(col("invoice_date").isNotNull())
    return dated_facts.groupBy("customer_id").agg(
        F.min(month_start("invoice_date")).alias("cohort_month")
    )


def cohort_counts(facts: DataFrame) -> DataFrame:
    """Count distinct active customers per cohort and month. Months with no activity are omitted."""
    return (
        monthly_activity(facts)
        .groupBy(*COHORT_KEYS)
        .agg(count("*").alias("active_customers"))
    )


def cohort_count_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the ``change`` in each cohort count from adding ``incoming`` customer-months to ``existing`` ones.

    Only customers in ``incoming`` are recomputed. They are subtracted from their previous cohort's counts and added
    to their current cohort's. The cohorts differ if a late-arriving line predates their first recorded month.
    """
    affected = existing.join(incoming, "customer_id", "left_semi").withColumn(
        "was_known", lit(True)
    )
    month = col("activity_month")
    customer_window = Window.partitionBy("customer_id")
    decrement = struct(
        col("old_cohort").alias("cohort_month"),
        (-col("was_known").cast("int")).alias("change"),
    )
    increment = struct(col("new_cohort").alias("cohort_month"), lit(1).alias("change"))
    return (
        affected.unionByName(incoming.withColumn("was_known", lit(False)))
        .withColumns(
            {
                "old_cohort": F.min(when(col("was_known"), month)).over(
                    customer_window
                ),
                "new_cohort": F.min(month).over(customer_window),
            }
        )
        .select(month, inline(array(decrement, increment)))
        .groupBy(*COHORT_KEYS)
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )


def retention(counts: DataFrame) -> DataFrame:
    """Add the retention rate, the fraction of the cohort active in each month, to the cohort counts."""
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("activity_month")
    )
    return counts.select(
        *COHORT_KEYS,
        months_apart(*COHORT_KEYS).alias("period_index"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def retention_matrix(counts: DataFrame) -> DataFrame:
    """Return one row per cohort with retention by period in equal-length arrays. Inactive periods are null, not 0."""
    return (
        retention(counts)
        .groupBy("cohort_month")
        .agg(
            min_by("active_customers", "period_index").alias("cohort_size"),
            map_from_entries(collect_list(struct("period_index", "retention"))).alias(
                "shares"
            ),
            F.max("period_index").alias("last_period"),
        )
        .withColumn(
            "periods", sequence(lit(0), F.max("last_period").over(Window.partitionBy()))
        )
        .select(
            "cohort_month",
            "cohort_size",
            transform("periods", lambda p: col("shares")[p]).alias("retention"),
        )
    )


def cohort_revenue(ledger: DataFrame) -> DataFrame:
    """Compute net revenue and cumulative revenue per cohort member for each cohort and period with sales.

    ``ledger`` is the result of ``sales.monthly_ledger``.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("period_index")
    return (
        with_cohort(
            ledger.where(col("month").isNotNull()).withColumnRenamed(
                "month", "activity_month"
            )
        )
        .groupBy("cohort_month", "period_index")
        .agg(
            count("*").alias("active_customers"),
            F.sum("sale_lines").alias("sale_lines"),
            total("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn(
            "cumulative_per_customer",
            F.sum("revenue").over(cohort_window) / col("cohort_size"),
        )
        .where(col("sale_lines") > 0)
        .select(
            "cohort_month",
            "period_index",
            "cohort_size",
            "revenue",
            "cumulative_per_customer",
        )
    )


def retention_by_segment(facts: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute retention per segment and period, counting only cohorts old enough to have reached that period."""
    last_month = F.max(add_months("cohort_month", "active_in")).over(
        Window.partitionBy()
    )
    active_period = col("active_in")
    customers = col("customers")
    # The period-0 count is the cohort size, so explode it across all elapsed periods as the denominator.
    periods = when(
        active_period == 0, sequence(lit(0), months_apart("cohort_month", "last_month"))
    )
    return (
        monthly_activity(facts)
        .join(segments.withColumn("is_filed", lit(True)), "customer_id", "left")
        .groupBy(
            "is_filed",
            "cluster_id",
            "cohort_month",
            col("period_index").alias("active_in"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("last_month", last_month)
        .where("is_filed")
        .withColumn("period_index", explode(periods.otherwise(array(active_period))))
        .groupBy("cluster_id", "period_index")
        .agg(
            F.sum(when(active_period == 0, customers)).alias("eligible_customers"),
            F.sum(
                when(active_period == col("period_index"), customers).otherwise(0)
            ).alias("active_customers"),
        )
        .withColumn("retention", col("active_customers") / col("eligible_customers"))
    )
