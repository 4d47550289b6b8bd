"""Exact tests for distribution drift between reference and current data.

Each test takes ``samples``, a DataFrame with the feature columns and an ``is_current`` flag. An optional ``row_weight``
column holds frequency weights. A group and feature produce a result only if both samples have non-null values.

Rows are first aggregated to a count per distinct value, so heavily skewed values are combined before the shuffle.
Tests on sorted values compute running totals over range partitions, so no feature is processed by a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillwise.functions.measures import safe_divide
from tillwise.functions.tails import (
    chi_square_p_value,
    kolmogorov_p_value,
    two_sided_normal_p_value,
)
from tillwise.operators.ordering import running_totals
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for drift detection and for test selection in drift reports."""

    min_distance: float = 0.1
    significance: float = 0.05
    min_deviation: float = 0.001
    small_sample: int = 1000
    few_values: int = 5
    dataset_share: float = 0.5


DEFAULT_POLICY = DriftPolicy()
WEIGHT = "row_weight"


def feature_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into rows of ``feature``, ``value`` and ``WEIGHT``, dropping null values.

    Values are cast to double if all features are numeric, and to string otherwise.
    """
    value_type = (
        "double" if all(_is_numeric(df, feature) for feature in features) else "string"
    )
    weight = col(WEIGHT) if WEIGHT in df.columns else lit(1).alias(WEIGHT)
    typed = df.select(
        *id_cols, weight, *(col(feature).cast(value_type) for feature in features)
    )
    return typed.unpivot([*id_cols, WEIGHT], list(features), "feature", "value").where(
        isnotnull("value")
    )


def union_reference_and_current(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union the reference and current data, adding an ``is_current`` flag."""
    return reference.withColumn("is_current", lit(False)).unionByName(
        current.withColumn("is_current", lit(True))
    )


def value_counts(
    samples: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each value in the reference and current samples. Rows with a null ``is_current`` are excluded."""
    is_current = col("is_current")
    return (
        feature_values(
            samples.where(is_current.isNotNull()), features, [*by, "is_current"]
        )
        .groupBy(*by, "feature", "value")
        .agg(
            F.sum(when(is_current, 0).otherwise(col(WEIGHT))).alias("in_reference"),
            F.sum(when(is_current, col(WEIGHT)).otherwise(0)).alias("in_current"),
        )
    )


def wasserstein_drift(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the Wasserstein distance (area between the CDFs), scored in reference standard deviations."""
    results = _compute_statistics(samples, features, by).select(
        *_key_and_count_columns(by), "distance", distance_score(policy).alias("score")
    )
    return results.withColumn("drifted", col("score") >= policy.min_distance)


def ks_drift(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test with an asymptotic p-value."""
    statistic = col("largest_gap").alias("statistic")
    results = _compute_statistics(samples, features, by).select(
        *_key_and_count_columns(by), statistic, _ks_p_value().alias("p_value")
    )
    return results.withColumn("drifted", col("p_value") <= policy.significance)


def jensen_shannon_drift(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the Jensen-Shannon distance (natural log) between the reference and current distributions."""
    results = _compute_statistics(samples, features, by).select(
        *_key_and_count_columns(by), col("jensen_shannon").alias("score")
    )
    return results.withColumn("drifted", col("score") >= policy.min_distance)


def chi_square_drift(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run a chi-square goodness-of-fit test against the reference. Any value absent from it counts as drift."""
    results = _compute_statistics(samples, features, by).select(
        *by,
        "feature",
        col("chi_square").alias("statistic"),
        "degrees_of_freedom",
        "unseen_values",
        _chi_square_p_value().alias("p_value"),
    )
    return results.withColumn("drifted", col("p_value") < policy.significance)


def proportion_drift(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run a pooled two-sided z-test on the proportion of ones in binary (0/1) features."""
    proportions = (
        value_counts(samples, features, by)
        .groupBy(*by, "feature")
        .agg(
            *_sample_size_aggregates(),
            safe_divide(
                F.sum(col("value") * col("in_reference")), F.sum("in_reference")
            ).alias("reference_share"),
            safe_divide(
                F.sum(col("value") * col("in_current")), F.sum("in_current")
            ).alias("current_share"),
        )
        .where(_has_both_samples())
    )
    return (
        proportions.select(
            *by,
            "feature",
            "reference_share",
            "current_share",
            _z_score().alias("z_score"),
        )
        .withColumn("p_value", two_sided_normal_p_value(col("z_score")))
        .withColumn("drifted", col("p_value") < policy.significance)
    )


def drift_report(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Select and run a drift test for each feature, and flag dataset-level drift.

    With a large reference sample even tiny differences are significant, so the score is a distance: Wasserstein for
    high-cardinality numeric features, otherwise Jensen-Shannon. With a small one it is a p-value: Kolmogorov-Smirnov
    for high-cardinality numeric features, chi-square for more than two distinct values, otherwise the z-test.
    """
    numeric_cols = [feature for feature in features if _is_numeric(samples, feature)]
    categorical_cols = [feature for feature in features if feature not in numeric_cols]
    statistics = reduce(
        DataFrame.unionByName,
        (
            _compute_statistics(samples, cols, by)
            for cols in (numeric_cols, categorical_cols)
            if cols
        ),
    )

    is_large = col("reference_count") > policy.small_sample
    is_continuous = col("feature").isin(numeric_cols) & (
        col("distinct_values") > policy.few_values
    )

    def build_result(method: str, score: Column) -> Column:
        return struct(lit(method).alias("method"), score.alias("score"))

    selected_result = (
        when(
            is_large & is_continuous,
            build_result("wasserstein", distance_score(policy)),
        )
        .when(is_large, build_result("jensen_shannon", col("jensen_shannon")))
        .when(is_continuous, build_result("ks", _ks_p_value()))
        .when(
            col("distinct_values") > 2,
            build_result("chi_square", _chi_square_p_value()),
        )
        .otherwise(build_result("z", two_sided_normal_p_value(_z_score())))
    )
    drifted = when(is_large, col("score") >= policy.min_distance).otherwise(
        col("score") < policy.significance
    )
    drifted_share = avg(col("drifted").cast("int")).over(Window.partitionBy(*by))
    return (
        statistics.withColumn("chosen", selected_result)
        .select(*_key_and_count_columns(by), "chosen.*")
        .withColumn("drifted", drifted)
        .withColumn("dataset_drifted", drifted_share >= policy.dataset_share)
    )


def distance_score(policy: DriftPolicy) -> Column:
    """Normalise ``distance`` by the reference standard deviation, floored at ``policy.min_deviation``."""
    return col("distance") / greatest("deviation", lit(policy.min_deviation))


def divergence_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term for a value with probabilities ``p`` and ``q``."""
    return (
        sum(
            when(prob > 0, prob * log(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        / 2
    )


def jensen_shannon_distance(divergence: Column) -> Column:
    return sqrt(greatest(lit(0.0), least(lit(math.log(2)), divergence)))


def _compute_statistics(
    samples: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute all drift statistics in one aggregation. Spark prunes those the caller does not select."""
    value = col("value")
    in_reference = col("in_reference")
    in_current = col("in_current")
    n = col("reference_count")
    m = col("current_count")
    p, q = in_reference / n, in_current / m

    counts = value_counts(samples, features, by)
    group_keys = [*by, "feature"]
    if _is_numeric(counts, "value"):
        sums = {
            "reference": in_reference,
            "current": in_current,
            "mass": value * in_reference,
        }
        counts = running_totals(counts, group_keys, ["value"], sums)
        counts = counts.withColumnsRenamed(
            {"reference_total": "reference_count", "current_total": "current_count"}
        )
        centred_value = value - col("mass_total") / n
        cdf_diff = F.abs(col("reference") / n - col("current") / m)
        prev_cdf_diff = F.abs(
            (col("reference") - in_reference) / n - (col("current") - in_current) / m
        )
        # Summation by parts gives the area between the CDFs without the next value, which may be in another partition.
        distance = F.sum(centred_value * (prev_cdf_diff - cdf_diff))
        ks_statistic = F.max(cdf_diff)
        stddev = sqrt(F.sum(p * centred_value * centred_value))
    else:
        counts = materialize(counts).withColumn("tested", struct(*group_keys))
        counts = counts.join(
            materialize(counts.groupBy("tested").agg(*_sample_size_aggregates())),
            "tested",
        )
        distance = ks_statistic = stddev = lit(None).cast("double")

    return (
        counts.where(_has_both_samples())
        .groupBy(*_key_and_count_columns(by))
        .agg(
            distance.alias("distance"),
            ks_statistic.alias("largest_gap"),
            stddev.alias("deviation"),
            count("*").alias("distinct_values"),
            jensen_shannon_distance(F.sum(divergence_term(p, q))).alias(
                "jensen_shannon"
            ),
            F.sum(try_divide(m * (q - p) * (q - p), p)).alias("chi_square"),
            (count_if(in_reference > 0) - 1).alias("degrees_of_freedom"),
            count_if(in_reference == 0).alias("unseen_values"),
            # The z-test can use either of the two values, as long as both samples use the same one.
            max_by(p, xxhash64(value)).alias("reference_share"),
            max_by(q, xxhash64(value)).alias("current_share"),
        )
    )


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def _key_and_count_columns(by: Sequence[str]) -> list[str]:
    return [*by, "feature", "reference_count", "current_count"]


def _sample_size_aggregates() -> list[Column]:
    return [
        F.sum("in_reference").alias("reference_count"),
        F.sum("in_current").alias("current_count"),
    ]


def _has_both_samples() -> Column:
    return (col("reference_count") > 0) & (col("current_count") > 0)


def _inverse_size_sum() -> Column:
    return 1 / col("reference_count") + 1 / col("current_count")


def _ks_p_value() -> Column:
    return kolmogorov_p_value(col("largest_gap") / sqrt(_inverse_size_sum()))


def _chi_square_p_value() -> Column:
    p_value = chi_square_p_value(col("chi_square"), col("degrees_of_freedom"))
    return when(col("unseen_values") > 0, 0.0).otherwise(p_value)


def _z_score() -> Column:
    n = col("reference_count")
    m = col("current_count")
    p = col("reference_share")
    q = col("current_share")
    pooled = (p * n + q * m) / (n + m)
    return safe_divide(q - p, sqrt(pooled * (1 - pooled) * _inverse_size_sum()))
