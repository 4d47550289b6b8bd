"""Exact ranks and running totals over groups of any size.

A standard window processes each group in a single task. Here the rows are range-partitioned evenly by sort order
instead, so a large group spans many tasks. The window runs within each partition, and offsets from the group's
preceding partitions are joined in from a table with one row per partition and group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from tillwise.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates, up to and including the current row, within each ``by`` group.

    Each entry in ``sums`` adds its running sum as ``<name>`` and the group total as ``<name>_total``.
    Each entry in ``maxima`` adds its running maximum. ``order`` should break any ties that affect the result.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}

    # Range boundaries are sampled. Materialize so both consumers below, and any retry, see the same partitions.
    # Pre-sorting on the order keys is much faster than relying only on the window's compound-key sort.
    part = struct(spark_partition_id().alias("_slice"), *by)
    sorted_df = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part)
    )

    group_window = Window.partitionBy(*(col("_part")[name] for name in by)).orderBy(
        "_part._slice"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sorted_df.groupBy("_part")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            "_part",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_earlier_{name}"
                )
                for name in sums
            ),
            *(
                F.max(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in maxima
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sums),
        )
    )

    local_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sorted_df.withColumns(
            {
                name: aggregate.over(local_window)
                for name, aggregate in aggregates.items()
            }
        )
        .join(offsets_df, "_part")
        .withColumns({name: col(name) + col(f"_earlier_{name}") for name in sums})
        .withColumns({name: greatest(name, f"_earlier_{name}") for name in maxima})
        .drop("_part", *(f"_earlier_{name}" for name in aggregates))
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group and the group size as ``rank_total``."""
    return running_totals(df, by, order, {"rank": lit(1)})
