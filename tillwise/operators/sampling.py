"""Deterministic random splits of exact size.

Rows are sorted by a seeded hash of their key, which must be unique. Split assignment therefore depends only on the
seed and the keys, not on row order, partitioning or task retries.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, concat, lit, md5, rint, when

from tillwise.operators.ordering import with_rank

DEFAULT_SEED = 42


def sample_split(
    df: DataFrame, key: str, fraction: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side``: 'reference' for a sample of ``fraction`` of the rows, rounded half to even, else 'current'."""
    is_sampled = col("rank") <= rint(col("rank_total") * fraction)
    side = when(is_sampled, "reference").otherwise("current")
    return with_rank(df, [], _random_sort_keys(key, seed)).select(
        *df.columns, side.alias("side")
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``side``: 'test' for ``test_fraction`` of the rows, rounded up, else 'train'.

    Uses systematic sampling: rows are sorted by class and test rows are selected at regular intervals, so each
    class is represented proportionally to within one row.
    """
    ratio = Fraction(test_fraction).limit_denominator(1_000_000)

    def count_test_rows_up_to(rank: Column) -> Column:
        return call_function(
            "div",
            rank * ratio.numerator + (ratio.denominator - 1),
            lit(ratio.denominator),
        )

    is_test = count_test_rows_up_to(col("rank")) > count_test_rows_up_to(
        col("rank") - 1
    )
    side = when(is_test, "test").otherwise("train")
    return with_rank(df, [], [label, *_random_sort_keys(key, seed)]).select(
        *df.columns, side.alias("side")
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin so that each class's fold sizes differ by at most one row."""
    fold = ((col("rank") - 1) % num_folds).cast("int")
    return with_rank(df, [], [label, *_random_sort_keys(key, seed)]).select(
        *df.columns, fold.alias("fold")
    )


def _random_sort_keys(key: str, seed: int) -> list[Column]:
    return [md5(concat(lit(f"{seed}:"), col(key).cast("string"))), col(key)]
