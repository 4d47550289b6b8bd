"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.tables import SCHEMAS

at = datetime.fromisoformat


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, ddl), ddl)


def add_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append one Parquet part file to the input table ``table_name``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        add_file(data_dir, name, arrow_table(rows, SCHEMAS[name]))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, ignoring order and floating-point rounding differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (collect_rows(df), expected_rows)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]} / {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _matches(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by brute force over all positive/negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _matches(found, sought) -> bool:
    if isinstance(found, tuple | list) and isinstance(sought, tuple | list):
        return len(found) == len(sought) and all(map(_matches, found, sought))
    if isinstance(found, float) and isinstance(sought, float):
        return math.isclose(found, sought, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(sought) and found == sought
