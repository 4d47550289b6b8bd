"""Transform raw invoice lines into fact and dimension rows for a star schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from tillwise.functions.dates import parse_invoice_date

EXTRACT_COLUMNS = (
    "row_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Sort keys for arrival order. The first line determines a new customer's country or a new product's description.
EXTRACT_ORDER = ("row_no",)
FEED_ORDER = ("delivered_on", "line_id")


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    attribute: str


CUSTOMERS = Dimension("dim_customers", "customer_id", "country")
PRODUCTS = Dimension("dim_products", "stock_code", "description")


def align_extract(ids_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Full outer join an extract's ID and feature columns on ``row_no``; unmatched rows are padded with nulls."""
    return ids_df.join(features_df, "row_no", "full").select(*EXTRACT_COLUMNS)


def clean_lines(raw_df: DataFrame) -> DataFrame:
    """Drop guest lines (null ``customer_id``), cast the customer ID and parse the invoice date.

    Keeps returns, duplicates and undated lines. Supports batch and streaming DataFrames.
    """
    return raw_df.where(col("customer_id").isNotNull()).withColumns(
        {
            "customer_id": col("customer_id").cast("bigint"),
            "invoice_date": parse_invoice_date(col("invoice_date")),
        }
    )


def delivery_days(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the distinct ``delivered_on`` dates as sorted ISO strings, collecting at most one row per day."""
    dates_df = (
        df.select("delivered_on").distinct().select(col("delivered_on").cast("string"))
    )
    return sorted({date for (date,) in dates_df.collect()}.difference(exclude))


def is_delivered_on(dates: Iterable[str]) -> Column:
    """Build a delivery date filter that supports predicate pushdown, so files for other dates are skipped."""
    return col("delivered_on").isin([lit(date).cast("date") for date in dates])


def unseen_members(
    lines_df: DataFrame,
    dimension: Dimension,
    arrival_order: Sequence[str],
    existing_df: DataFrame | None,
) -> DataFrame:
    """Return dimension rows for keys not in ``existing_df``, using each key's first attribute value, even if null."""
    key = dimension.key
    attribute = dimension.attribute
    first_seen_df = (
        lines_df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(min_by(attribute, struct(*arrival_order)).alias(attribute))
    )
    return (
        first_seen_df
        if existing_df is None
        else first_seen_df.join(existing_df, key, "left_anti")
    )
