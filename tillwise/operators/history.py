"""Hash bucketing for key lookups on large tables without a full scan.

Rows are sorted by the hash bucket of their key, so each Parquet row group holds few buckets and can be skipped using
its statistics and dictionary. Partitioning by bucket would also work, but each small append would create many files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

BUCKET = "key_bucket"
BUCKET_COUNT = 1 << 16

# Lookups spanning more buckets than this gain little from data skipping and fall back to a full scan.
MAX_LISTED_BUCKETS = BUCKET_COUNT // 8


def bucket_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a ``BUCKET`` column hashed from ``key_cols``, then range-partition and sort by it for writing."""
    return (
        df.withColumn(BUCKET, _key_bucket(key_cols))
        .repartitionByRange(BUCKET)
        .sortWithinPartitions(BUCKET)
    )


def lookup_history(
    keys_df: DataFrame, history_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history_df`` whose key occurs in ``keys_df``.

    ``history_df`` must come from ``bucket_by_key`` with the same ``key_cols``. ``keys_df`` is evaluated twice.
    """
    buckets = keys_df.select(_key_bucket(key_cols)).distinct().collect()
    if len(buckets) <= MAX_LISTED_BUCKETS:
        in_list = ", ".join(str(bucket) for (bucket,) in buckets)
        history_df = history_df.where(
            f"{BUCKET} IN ({in_list})" if buckets else "false"
        )
    return history_df.drop(BUCKET).join(keys_df, list(key_cols), "left_semi")


def _key_bucket(key_cols: Sequence[str]) -> Column:
    """Compute the hash bucket. Keys are cast to string so the bucket does not depend on numeric type width."""
    return pmod(
        xxhash64(*(col(name).cast("string") for name in key_cols)), BUCKET_COUNT
    ).cast("int")
