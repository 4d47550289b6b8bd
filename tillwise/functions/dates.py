"""Date parsing and arithmetic. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    extract,
    lit,
    month,
    regexp_replace,
    substring_index,
    trunc,
    when,
    year,
)

# The two point-of-sale timestamp formats: M/d/yyyy H:mm, and yyyy-MM-dd HH:mm:ss with optional fractional seconds.
_MONTH_FIRST = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{2})\z"
_YEAR_FIRST = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_invoice_date(text: Column) -> Column:
    """Parse ``text`` as a timestamp truncated to seconds. Return null for unsupported formats and invalid dates."""
    normalized = when(
        text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4:00")
    ).when(text.rlike(_YEAR_FIRST), substring_index(text, ".", 1))
    return normalized.try_cast("timestamp_ntz")


def midnight(iso_date: str) -> Column:
    """Return the timestamp at the start of ``iso_date``. Invalid input raises ``ValueError`` instead of giving null."""
    return lit(date.fromisoformat(iso_date).isoformat()).cast("timestamp_ntz")


def month_start(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def month_label(month_col: str) -> Column:
    return date_format(month_col, "yyyy-MM")


def months_apart(start: Column | str, end: Column | str) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps. For example, 23:00 to the next midnight is 0."""
    return extract(lit("DAY"), end - start).cast("bigint")
