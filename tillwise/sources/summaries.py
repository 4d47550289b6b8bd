"""Transfer small tables, such as centroids, tree nodes and metrics, between Spark and the driver."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def collect_summary(
    df: DataFrame, order_by: Sequence[str], max_rows: int, row_label: str
) -> list[Row]:
    """Collect all rows in sorted order. Raises ``ValueError`` rather than truncating if ``max_rows`` is exceeded."""
    rows = df.orderBy(*order_by).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"There are more than {max_rows:,} {row_label}, which is too many to hold as a model."
        )
    return rows


def create_summary_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records without starting Python workers."""
    records_json = lit(json.dumps(list(records)))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, f"array<struct<{schema}>>"))
    )
