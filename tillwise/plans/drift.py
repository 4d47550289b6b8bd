"""Drift monitoring for sales, customers, scores and requests. Unless noted, data is split at the cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillwise.functions.dates import midnight, month_start
from tillwise.functions.measures import line_amount, round_money
from tillwise.functions.rules import predicted_class
from tillwise.jobs.monitoring import MONITORED_FEATURES, rfm_by_period, monitor_drift
from tillwise.operators import drift, drift_series
from tillwise.operators.requests import filter_valid_requests, parse_requests
from tillwise.operators.rfm import DEFAULT_CUTOFF, FEATURES, rfm_as_of, rfm_base
from tillwise.operators.sampling import DEFAULT_SEED, sample_split
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import read_partitioned_facts, read_table, read_tables

_MIX = ("stock_code", "country")


def monitor_rfm_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    features: Sequence[str] = MONITORED_FEATURES,
    policy: drift.DriftPolicy = drift.DEFAULT_POLICY,
) -> DataFrame:
    """Compare current and reference RFM features with the appropriate drift test for each, and store the report."""
    with Store(spark, out_dir).change() as txn:
        return monitor_drift(
            txn, read_table(spark, data_dir, "fact_sales"), cutoff, features, policy
        )


def drift_by_country(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the RFM drift report per country, using p-values for small samples and distance metrics for large ones."""
    facts, customers = read_tables(spark, data_dir, "fact_sales", "dim_customers")
    samples = rfm_by_period(facts, cutoff).join(
        customers.dropna(subset="country"), "customer_id"
    )
    return drift.drift_report(samples, MONITORED_FEATURES, by=["country"]).drop(
        "dataset_drifted"
    )


def drift_half_split_baseline(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the RFM drift report on two random halves of the buyers, as a baseline for sampling noise."""
    mart = rfm_base(read_table(spark, data_dir, "fact_sales"))
    features_df = mart.select(
        "customer_id",
        "frequency",
        round_money("monetary_value").alias("monetary_value"),
    )
    samples = sample_split(features_df, "customer_id", seed=seed).withColumn(
        "is_current", col("side") == "current"
    )
    return drift.drift_report(samples, MONITORED_FEATURES).drop("dataset_drifted")


def wasserstein_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure drift in invoice line quantities, prices and amounts using the Wasserstein distance."""
    lines = read_table(spark, data_dir, "fact_sales").withColumn(
        "amount", line_amount()
    )
    return drift.wasserstein_drift(
        _with_is_current(lines, "invoice_date", cutoff),
        ["quantity", "unit_price", "amount"],
    )


def jensen_shannon_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure Jensen-Shannon drift from the reference product and country mix for each month since the cutoff."""
    month = when(col("is_current"), month_start("invoice_date"))
    mix = _read_product_country_mix(spark, data_dir, cutoff, "invoice_month", month)
    return drift_series.jensen_shannon_by_period(mix, _MIX, "invoice_month")


def chi_square_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Run chi-square tests of the current product and country distributions against the reference period."""
    return drift.chi_square_drift(
        _read_product_country_mix(
            spark, data_dir, cutoff, "is_current", col("is_current")
        ),
        _MIX,
    )


def approx_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check prices and line amounts for month-over-month drift using sketch-based approximate KS statistics."""
    lines = read_table(spark, data_dir, "fact_sales").select(
        month_start("invoice_date").alias("invoice_month"),
        "unit_price",
        line_amount().alias("amount"),
    )
    ks_results = drift_series.approx_ks_by_period(
        lines, ["unit_price", "amount"], "invoice_month", money=["amount"]
    )
    return ks_results.withColumnRenamed("previous", "previous_month")


def ks_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test for drift in each model version's score distribution."""
    predictions = _with_is_current(
        read_table(spark, data_dir, "prediction_log"), "scored_at", cutoff
    )
    return drift.ks_drift(predictions, ["y_prob"], by=["model_version"]).drop("feature")


def proportion_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Test for drift in the actual and predicted churn rates of each model version."""
    predictions = _with_is_current(
        read_table(spark, data_dir, "prediction_log"), "scored_at", cutoff
    )
    labels = {"actual": col("y_true"), "predicted": predicted_class(col("y_prob"))}
    return drift.proportion_drift(
        predictions.withColumns(labels), list(labels), by=["model_version"]
    )


def serving_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure training-serving skew between the training features and those in valid scoring requests."""
    facts = read_partitioned_facts(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    # Materialize the unrounded sums: they become shuffle keys, and a task retry could change their low-order bits.
    train_df = materialize(rfm_as_of(facts, cutoff))
    serving_df = filter_valid_requests(parse_requests(requests))
    return drift.wasserstein_drift(
        drift.union_reference_and_current(
            train_df.select(*FEATURES), serving_df.select(*FEATURES)
        ),
        FEATURES,
    )


def _with_is_current(df: DataFrame, time_column: str, cutoff: str) -> DataFrame:
    return df.where(isnotnull(time_column)).withColumn(
        "is_current", col(time_column) >= midnight(cutoff)
    )


def _read_product_country_mix(
    spark: SparkSession, data_dir: str, cutoff: str, side: str, side_of_line: Column
) -> DataFrame:
    """Return weighted product and country rows for dated lines, counting by customer before the dimension join."""
    facts, customers = read_tables(spark, data_dir, "fact_sales", "dim_customers")
    lines = _with_is_current(facts, "invoice_date", cutoff).withColumn(
        side, side_of_line
    )
    countries = (
        lines.groupBy(side, "customer_id")
        .agg(count("*").alias(drift.WEIGHT))
        .join(customers, "customer_id")
    )
    products = lines.select(side, "stock_code", lit(1).alias(drift.WEIGHT))
    return products.unionByName(countries, allowMissingColumns=True)
