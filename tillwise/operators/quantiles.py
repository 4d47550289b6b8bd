"""Approximate quantiles within groups of any size, using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from tillwise.operators.drift import feature_values

# A KLL sketch (Karnin, Lang and Liberty 2016) of this size is exact for up to this many values. Beyond that, its
# normalized rank error is below 0.001 with 99% confidence.
SKETCH_SIZE = 4000

# Each task emits a partial sketch per group. These are pre-merged across this many shards before the final merge.
MERGE_SHARDS = 256


def merge_shard() -> Column:
    return (spark_partition_id() % MERGE_SHARDS).alias("merge_shard")


def sketched_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's exact ``value_count`` and approximate ``quantiles``, one observed value per probability."""
    ranks = expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return (
        df.where(isnotnull(value_col))
        .groupBy(*by, merge_shard())
        .agg(
            count("*").alias("values"),
            kll_sketch_agg_double(value_col, SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("values").alias("value_count"),
            kll_sketch_get_quantile_double(
                kll_merge_agg_double("sketch", SKETCH_SIZE), ranks
            ).alias("quantiles"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return a quantile ``estimate`` for each group, feature and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        sketched_quantiles(
            feature_values(df, features, by), "value", [*by, "feature"], probabilities
        )
        .select("*", estimates.alias("percent_point", "estimate"))
        .select(*by, "feature", "percent_point", "value_count", "estimate")
    )
