"""Drift metrics over a series of periods, such as months or deliveries.

To avoid replicating a large reference dataset once per period, these metrics join each period's own values to it.
The cost is therefore proportional to the size of the reference plus the total size of the periods.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from tillwise.functions.measures import round_money
from tillwise.operators.drift import (
    DEFAULT_POLICY,
    WEIGHT,
    DriftPolicy,
    distance_score,
    divergence_term,
    feature_values,
    jensen_shannon_distance,
)
from tillwise.operators.ordering import running_totals
from tillwise.operators.quantiles import sketched_quantiles
from tillwise.sources.scratch import materialize

# Enough quantiles to approximate a CDF within 0.0015, including sketch error, and a difference of CDFs within 0.003.
SKETCH_QUANTILES = 1000

# A stored CDF is split into slices of 2**SLICE_BITS steps.
SLICE_BITS = 8


def histogram(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the weighted row count for each ``feature`` and ``value``."""
    return (
        feature_values(df, features, by)
        .groupBy(*by, "feature", "value")
        .agg(F.sum(WEIGHT).alias("rows"))
    )


def jensen_shannon_by_period(
    df: DataFrame,
    features: Sequence[str],
    period: str,
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each period's Jensen-Shannon distance from the reference (rows with a null ``period``)."""
    counts = materialize(histogram(df, features, [period]))
    reference = counts.where(isnull(period)).select(
        "feature", "value", col("rows").alias("in_reference")
    )
    current = counts.where(isnotnull(period))
    sample_sizes = (
        current.groupBy(period, "feature")
        .agg(F.sum("rows").alias("current_count"))
        .join(
            reference.groupBy("feature").agg(
                F.sum("in_reference").alias("reference_count")
            ),
            "feature",
        )
    )
    n = col("reference_count")
    in_reference = coalesce("in_reference", lit(0))
    present_divergence = F.sum(
        divergence_term(in_reference / n, col("rows") / col("current_count"))
    )
    # Each value absent from the period adds its reference probability times ln(2)/2, so only their total is needed.
    absent_divergence = (n - F.sum(in_reference)) / n * (math.log(2) / 2)
    return (
        current.join(reference, ["feature", "value"], "left")
        .join(materialize(sample_sizes), [period, "feature"])
        .groupBy(period, "feature", "reference_count", "current_count")
        .agg(
            jensen_shannon_distance(present_divergence + absent_divergence).alias(
                "score"
            )
        )
        .withColumn("drifted", col("score") >= policy.min_distance)
    )


def distribution_curve(counts: DataFrame) -> DataFrame:
    """Build an empirical CDF from a numeric ``histogram``, to be stored once and compared with many periods.

    Each value spans the cumulative probabilities ``start`` to ``end``. ``area`` is the integral of the quantile
    function up to ``end``, and ``variance_part`` is the value's contribution to the variance. Each output row holds
    the ``steps`` of one slice of the CDF, along with that slice's minimum ``value`` and ``start``.
    """
    value = col("value")
    row_count = col("rows")
    total_count = col("rank_total")
    sums = {"rank": row_count, "mass": value * row_count, "step_no": lit(1)}
    steps = running_totals(counts, ["feature"], ["value"], sums).select(
        "feature",
        shiftright(col("step_no") - 1, SLICE_BITS).alias("slice"),
        "value",
        *_cumulative_share_bounds(),
        (col("mass") / total_count).alias("area"),
        (
            F.pow(value - col("mass_total") / total_count, 2) * row_count / total_count
        ).alias("variance_part"),
    )
    return steps.groupBy("feature", "slice").agg(
        *(F.min(name).alias(name) for name in ("value", "start")),
        F.sum("variance_part").alias("variance_part"),
        sort_array(collect_list(struct("value", "start", "end", "area"))).alias(
            "steps"
        ),
    )


def wasserstein_by_period(
    cdf: DataFrame, counts: DataFrame, period: str, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact Wasserstein distance from a ``distribution_curve`` to each period's histogram in ``counts``.

    The area between the CDFs is summed in horizontal strips, one per value ``x`` in a period, spanning the cumulative
    probabilities ``start`` to ``end``. Let A(u) be the integral of the reference quantile function up to u, and let c
    be the reference CDF at ``x``, clamped to the strip. The strip's area is then

        x * (2c - start - end) + A(start) + A(end) - 2 A(c).

    An as-of join on value finds c, and a second on cumulative probability finds the three values of A.
    """
    x = col("value")
    start = col("start")
    end = col("end")
    prob = col("share")
    strips = running_totals(
        counts, [period, "feature"], ["value"], {"rank": col("rows")}
    ).select(
        period,
        "feature",
        col("rank_total").alias("current_count"),
        "value",
        *_cumulative_share_bounds(),
    )
    crossing = least(end, greatest(start, col("step.end")))
    terms = [(start, 1), (end, 1), (crossing, -2)]
    points = array(
        *(struct(u.alias("share"), lit(weight).alias("weight")) for u, weight in terms)
    )
    probes = _as_of_join(strips, "value", cdf, "value").select(
        period, "feature", "current_count", x, inline(points)
    )

    quantile_integral = col("step.area") - (col("step.end") - prob) * col("step.value")
    stddevs = cdf.groupBy("feature").agg(
        sqrt(F.sum("variance_part")).alias("deviation")
    )
    return (
        _as_of_join(probes, "share", cdf, "start")
        .groupBy(period, "feature", "current_count")
        .agg(
            greatest(
                lit(0.0), F.sum(col("weight") * (quantile_integral - x * prob))
            ).alias("distance")
        )
        .join(stddevs, "feature")
        .select(
            period,
            "feature",
            "current_count",
            "distance",
            distance_score(policy).alias("score"),
        )
        .withColumn("drifted", col("score") >= policy.min_distance)
    )


def approx_ks_by_period(
    df: DataFrame, features: Sequence[str], period: str, money: Sequence[str] = ()
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic between each period and the ``previous`` non-empty period.

    A single scan builds a fixed-size quantile sketch per feature and period, without sorting or shuffling input rows.
    Features in ``money`` are rounded as currency. Rounding preserves order, so only the quantiles need rounding.
    """
    values = feature_values(df.where(isnotnull(period)), features, [period])
    probabilities = [(i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)]
    quantile = when(
        col("feature").isin(list(money)), round_money("quantile")
    ).otherwise(col("quantile"))
    period_window = Window.partitionBy("feature").orderBy(period)
    group_keys = ["feature", period, "previous", "reference_count", "current_count"]
    rank_diff = F.sum(when(col("position") < SKETCH_QUANTILES, 1).otherwise(-1))
    return (
        sketched_quantiles(values, "value", ["feature", period], probabilities)
        .withColumnRenamed("value_count", "current_count")
        .withColumns(
            {
                "previous": lag(period).over(period_window),
                "reference_count": lag("current_count").over(period_window),
                "both_sketches": concat(
                    lag("quantiles").over(period_window), "quantiles"
                ),
            }
        )
        .select(*group_keys, posexplode("both_sketches").alias("position", "quantile"))
        .withColumn(
            "lead",
            rank_diff.over(Window.partitionBy("feature", period).orderBy(quantile)),
        )
        .groupBy(*group_keys)
        .agg((F.max(F.abs("lead")) / SKETCH_QUANTILES).alias("statistic"))
    )


def _cumulative_share_bounds() -> list[Column]:
    rank = col("rank")
    total_count = col("rank_total")
    return [
        ((rank - col("rows")) / total_count).alias("start"),
        (rank / total_count).alias("end"),
    ]


def _as_of_join(
    probes: DataFrame, probe_key: str, cdf: DataFrame, cdf_key: str
) -> DataFrame:
    """Join each probe row to the last ``step`` of its feature's CDF where ``cdf_key`` is at most ``probe_key``.

    Only the slices' lower bounds are sorted with the probes. Each probe then runs a binary search within its slice.
    """
    lower_bounds = cdf.select(
        "feature", col(cdf_key).alias(probe_key), col("slice").alias("own_slice")
    )
    merged = probes.unionByName(lower_bounds, allowMissingColumns=True).withColumn(
        "is_probe", isnull("own_slice")
    )
    with_slice = running_totals(
        merged, ["feature"], [probe_key, "is_probe"], maxima={"slice": col("own_slice")}
    )

    def advance_search(idx: Column, stride: Column) -> Column:
        can_advance = get("steps", idx + stride)[cdf_key] <= col(probe_key)
        return when(can_advance, idx + stride).otherwise(idx)

    strides = lit([1 << bit for bit in range(SLICE_BITS, -1, -1)])
    return (
        with_slice.where("is_probe")
        .fillna(0, "slice")
        .join(cdf.select("feature", "slice", "steps"), ["feature", "slice"])
        .select(
            *probes.columns,
            get("steps", aggregate(strides, lit(-1), advance_search)).alias("step"),
        )
    )
