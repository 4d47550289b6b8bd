"""Schemas and readers for the input tables.

A table resolves to the file or directory ``<data_dir>/<name>.parquet``, ``.csv`` or ``.json``. If none exists, readers
fall back to the table store in ``data_dir``, so one job's output directory can be the next job's input directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.files import read_files
from tillwise.sources.filesystem import SharedPath
from tillwise.sources.store import MissingTableError, Store

SCHEMAS = {
    "fact_sales": (
        "invoice_no string, stock_code string, customer_id bigint, quantity bigint, "
        "invoice_date timestamp_ntz, unit_price double"
    ),
    "dim_customers": "customer_id bigint, country string",
    "dim_products": "stock_code string, description string",
    "invoice_feed": (
        "line_id bigint, invoice_no string, stock_code string, description string, quantity bigint, "
        "invoice_date string, unit_price double, customer_id bigint, country string, delivered_on date"
    ),
    "download_ids": "row_no bigint, invoice_no string, stock_code string",
    "download_features": (
        "row_no bigint, description string, quantity bigint, invoice_date string, "
        "unit_price double, customer_id double, country string"
    ),
    "customer_segments": "customer_id bigint, cluster_id bigint",
    "persona_texts": "cluster_id bigint, persona string",
    "persona_replies": "cluster_id bigint, reply_body string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, request_body string",
    "prediction_log": "prediction_id bigint, model_version string, scored_at timestamp_ntz, y_prob double, y_true int",
    "churn_trees": (
        "tree_id bigint, nodes array<struct<feature_name string, threshold double, "
        "left_pos int, right_pos int, leaf_value double, cover bigint>>"
    ),
}

STAR_TABLES = ("fact_sales", "dim_customers", "dim_products")
EXTRACT_TABLES = ("download_ids", "download_features")

# Partition column of facts written by a load. It is null for undated facts and for facts in external files.
FACT_MONTH_COLUMN = "sales_month"

# Maps an input table name to the stored result table that contains its columns.
_PHYSICAL_TABLE_NAMES = {
    "customer_segments": "customer_clusters",
    "persona_texts": "cluster_profiles",
}

# A backlog is processed in micro-batches of this size.
MICRO_BATCH_BYTES = 4 * 1024**3


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, also: str = ""
) -> DataFrame | None:
    """Read a table, or return None if it does not exist.

    ``also`` is a DDL string of extra columns, which are null if the table lacks them.
    """
    schema = f"{SCHEMAS[name]}, {also}" if also else SCHEMAS[name]
    match _locate_table(spark, data_dir, name):
        case path, "parquet":
            return spark.read.schema(schema).parquet(path.uri)
        case path, text_format:
            df = read_files(spark, path.uri, text_format, SCHEMAS[name])
        case None:
            df = Store(spark, data_dir).read_optional(
                _PHYSICAL_TABLE_NAMES.get(name, name)
            )
    return None if df is None else df.to(StructType.fromDDL(schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_optional_table(spark, data_dir, name)
    if df is None:
        raise MissingTableError(
            f"Table {name} was not found in {data_dir}; deliver or load it first."
        )
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, name) for name in names)


def read_partitioned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, including ``FACT_MONTH_COLUMN`` for partition pruning if it comes from a warehouse."""
    store = Store(spark, data_dir)
    if "fact_sales" in store and not _locate_table(spark, data_dir, "fact_sales"):
        return store.read("fact_sales")
    return read_table(spark, data_dir, "fact_sales")


def read_segments_for_export(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the segment table if it exists, with PCA coordinates when it was produced by clustering."""
    return read_optional_table(
        spark, data_dir, "customer_segments", also="pca1 double, pca2 double"
    )


def read_deliveries(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a supplier's raw invoice lines from CSV, JSON Lines or Parquet files."""
    return read_files(spark, path, file_format, SCHEMAS["invoice_feed"])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files."""
    if not _locate_table(spark, data_dir, name, ["parquet"]):
        raise MissingTableError(
            f"{name}.parquet was not found in {data_dir}; create that folder first."
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a literal path to a single file, but accepts a glob matching a file or a directory.
    # By default it also skips files over a week older than the newest, and copied files keep their modification time.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir.rstrip('/')}/{{{name}}}.parquet"
    )


def get_table_locations(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the absolute paths of a table's Parquet data."""
    location = _locate_table(spark, data_dir, name, ["parquet"])
    folders = [location[0].uri] if location else Store(spark, data_dir).folders(name)
    return [SharedPath(spark, folder).absolute() for folder in folders]


def get_table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the input tables' current files, used to detect already processed input."""
    return "+".join(
        f"{name}@{_locate_table(spark, data_dir, name)[0].version()}" for name in names
    )


def _locate_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    formats: Sequence[str] = ("parquet", "csv", "json"),
) -> tuple[SharedPath, str] | None:
    """Return a table's path and file format, or None if it is not found."""
    candidates = (
        (SharedPath(spark, f"{data_dir.rstrip('/')}/{name}.{fmt}"), fmt)
        for fmt in formats
    )
    return next(((path, fmt) for path, fmt in candidates if path.exists()), None)
