"""DataFrame helpers for checkpointing and for adding result columns to inputs with arbitrary column names."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillwise.session import preferring
from tillwise.sources.scratch import materialize


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage and clean up its upstream shuffle files.

    The file count is based on the core count and input size. The shuffle partition count is tuned for the full
    corpus, and would produce too many small files for the many small tables derived from it.
    """
    spark = df.sparkSession
    n_files = max(spark.sparkContext.defaultParallelism, _estimate_input_splits(df))
    with preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return materialize(df.coalesce(n_files))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a single-split input across all cores, since text processing costs far more than the shuffle."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if _estimate_input_splits(df) == 1
        else df
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a compact join key from ``doc_id`` and a text hash, which disambiguates null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("row_key")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of the same name."""
    temp_name = _unused_column_name(df, "result")
    extended = df.withColumn(temp_name, struct_col)
    fields = extended.schema[temp_name].dataType.names
    return extended.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``df`` on ``key`` to the first column of ``lookup_df``, which must be unique, and add result columns.

    ``build_result`` receives the matching lookup row as a struct (null if unmatched) and returns a struct of the
    columns to add.
    """
    key_name = _unused_column_name(df, "key")
    match_name = _unused_column_name(df, "match")
    lookup_key, *value_cols = lookup_df.columns
    packed = lookup_df.select(
        col(lookup_key).alias(key_name), struct(*value_cols).alias(match_name)
    )
    joined = df.withColumn(key_name, key).join(packed, key_name, "left")
    return with_struct_fields(joined, build_result(col(match_name))).drop(
        key_name, match_name
    )


def _unused_column_name(df: DataFrame, prefix: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def _estimate_input_splits(df: DataFrame) -> int:
    """Estimate the input split count from the plan's leaf relations. Those of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(total_bytes // split_bytes + 1, 2**31 - 1)
