"""Invoice line measures, and null-safe sums and ratios that default to 0 on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY_PLACES = 4


def line_amount() -> Column:
    """Compute quantity times unit price: negative for a return, null if either value is null."""
    return col("quantity") * col("unit_price")


def is_purchase() -> Column:
    """Flag lines with a positive quantity as purchases, regardless of price or invoice number."""
    return col("quantity") > 0


def round_money(amount: Column | str) -> Column:
    """Round an amount so that floating-point error does not make equal sums compare as different."""
    return F.round(amount, MONEY_PLACES)


def total(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
