"""Read and write CSV, JSON Lines and Parquet files with options that preserve values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

# RFC 4180 as spreadsheets and BI tools expect it: quotes are doubled and a backslash is an ordinary character.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size that a single task can read.
MAX_CSV_FILE_ROWS = 1_000_000

_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT
    | {
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": MAX_CSV_FILE_ROWS,
    },
    "json": {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": _CSV_DIALECT
    | {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
FILE_FORMATS = tuple(_READ_OPTIONS)


def write_files(rows: DataFrame, path: str, file_format: str) -> None:
    """Write ``rows`` to the directory ``path``, which must not already exist."""
    _validate_file_format(file_format)
    rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read files with an explicit schema, failing on any record or header that does not match it.

    CSV cannot distinguish empty strings from nulls, so empty strings are converted to null in every format.
    """
    _validate_file_format(file_format)
    df = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )
    return df.withColumns(
        {name: nullif(name, lit("")) for name, dtype in df.dtypes if dtype == "string"}
    )


def _validate_file_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}."
        )
