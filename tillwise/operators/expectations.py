"""Data contract validation, with one report row per expectation.

A report has the columns ``check_name``, ``column_name``, ``element_count``, ``unexpected_count``,
``unexpected_percent`` and ``success``. Only ``not_null`` checks nulls; the other expectations ignore them and exclude
them from the percentage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.measures import safe_divide
from tillwise.sources.scratch import materialize


class ContractViolation(ValueError):
    """Raised when a table violates its data contract and should not be used for training."""


@dataclass(frozen=True)
class RowRule:
    """An expectation evaluated independently for each row."""

    name: str
    column: str
    applies: Column
    broken: Column


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. Every occurrence of a duplicated value is unexpected, including the first."""

    column: str


type Expectation = RowRule | Unique


def not_null(column: str) -> RowRule:
    return RowRule(f"{column}_not_null", column, lit(True), col(column).isNull())


def between(
    column: str, low: float | None = None, high: float | None = None
) -> RowRule:
    """Build an inclusive range check. At least one bound is required."""
    value = col(column)
    match low, high:
        case None, None:
            raise ValueError("Give a lower bound, an upper bound or both.")
        case _, None:
            name = f"at_least_{low}"
            is_out_of_range = value < low
        case None, _:
            name = f"at_most_{high}"
            is_out_of_range = value > high
        case _:
            name = f"between_{low}_and_{high}"
            is_out_of_range = ~value.between(low, high)
    return RowRule(f"{column}_{name}", column, value.isNotNull(), is_out_of_range)


def check_expectations(
    df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return a validation report for each ``by`` group. All row rules share a single scan."""
    rules = [
        expectation for expectation in expectations if isinstance(expectation, RowRule)
    ]
    reports = [
        _check_unique(df, check.column, by)
        for check in expectations
        if isinstance(check, Unique)
    ]
    if rules:
        reports.append(_check_rules(df, rules, by))
    return reduce(DataFrame.unionByName, reports)


def check_references(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity, counting orphan rows and distinct ``missing_keys`` for each foreign key.

    Value counts for all keys are computed in a single scan.
    """
    keys = list(dimensions)
    grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys)).alias(
        "_key"
    )
    grouped = df.groupingSets([[key] for key in keys], *keys)
    counts_df = materialize(grouped.agg(grouping_key, count("*").alias("_rows")))

    def check_foreign_key(key: str) -> DataFrame:
        is_orphan = col(key).isNotNull() & col("_found").isNull()
        agg_exprs = _value_count_aggregates(f"{key}_has_dimension_row", key, is_orphan)
        return (
            counts_df.where(col("_key") == key)
            .join(
                dimensions[key].select(key).distinct().withColumn("_found", lit(True)),
                key,
                "left",
            )
            .agg(*agg_exprs, count_if(is_orphan).alias("missing_keys"))
            .select(*_report_columns(), "missing_keys")
        )

    return reduce(DataFrame.unionByName, map(check_foreign_key, keys))


def with_suite_success(report_df: DataFrame) -> DataFrame:
    """Add ``suite_success``, which is true if every check in the report succeeded."""
    return report_df.withColumn(
        "suite_success", bool_and("success").over(Window.partitionBy())
    )


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise ``ContractViolation`` listing the failed checks, if there are any."""
    failures = (
        report_df.where(~col("success"))
        .groupBy("check_name")
        .sum("unexpected_count")
        .collect()
    )
    if failures:
        details = "; ".join(
            f"{name} ({unexpected_count:,} rows)"
            for name, unexpected_count in sorted(failures)
        )
        raise ContractViolation(f"The data contract is broken: {details}")


def first_failed_rule(rules: Sequence[RowRule]) -> Column:
    """Return the name of the first rule a row violates, or null if it passes all rules."""
    return coalesce(*(when(rule.broken, rule.name) for rule in rules))


def _check_rules(
    df: DataFrame, rules: Sequence[RowRule], by: Sequence[str]
) -> DataFrame:
    rule_counts = [
        struct(
            lit(rule.name).alias("check_name"),
            lit(rule.column).alias("column_name"),
            count("*").alias("element_count"),
            count_if(rule.applies).alias("checked_count"),
            count_if(rule.broken).alias("unexpected_count"),
        )
        for rule in rules
    ]
    counts_df = (
        df.groupBy(*by)
        .agg(array(*rule_counts).alias("tallies"))
        .select(*by, inline("tallies"))
    )
    return counts_df.select(*by, *_report_columns())


def _check_unique(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    is_duplicate = col(column).isNotNull() & (col("_rows") > 1)
    return (
        df.groupBy(*by, column)
        .agg(count("*").alias("_rows"))
        .groupBy(*by)
        .agg(*_value_count_aggregates(f"{column}_unique", column, is_duplicate))
        .select(*by, *_report_columns())
    )


def _value_count_aggregates(
    check_name: str, column: str, is_unexpected: Column
) -> list[Column]:
    """Build report aggregates over value counts (one row per value, with its count in ``_rows``)."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_rows"))), lit(0))

    return [
        lit(check_name).alias("check_name"),
        lit(column).alias("column_name"),
        count_rows_where(lit(True)).alias("element_count"),
        count_rows_where(col(column).isNotNull()).alias("checked_count"),
        count_rows_where(is_unexpected).alias("unexpected_count"),
    ]


def _report_columns() -> list[Column | str]:
    return [
        "check_name",
        "column_name",
        "element_count",
        "unexpected_count",
        safe_divide(col("unexpected_count") * 100.0, "checked_count").alias(
            "unexpected_percent"
        ),
        (col("unexpected_count") == 0).alias("success"),
    ]
