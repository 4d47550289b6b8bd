"""Round-trip tests for delivery files and exports. Edge-case strings and malformed files are synthetic test data."""

import csv
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    write_tables,
)
from tillwise.plans import ingestion
from tillwise.plans.ingestion_sql import LOAD_RECORD_SQL
from tillwise.sources.files import FILE_FORMATS, read_files, write_files
from tillwise.sources.tables import STAR_TABLES, read_deliveries


def empty_strings_to_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_deliveries_round_trip(spark, out_dir, file_format):
    write_files(
        make_df(spark, awkward.INVOICE_FEED, "invoice_feed"), out_dir, file_format
    )
    assert_rows_equal(
        read_deliveries(spark, out_dir, file_format),
        empty_strings_to_null(awkward.INVOICE_FEED),
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_special_characters_round_trip(spark, out_dir, file_format):
    rng = random.Random(0)

    def make_text():
        return "".join(
            rng.choices("a,\"\\\n\r\t #'\x00\ufeff\u2028é🎁", k=rng.randrange(5))
        )

    timestamps = [
        None,
        at("2011-03-13 02:30:00.000001"),
        at("0001-01-01"),
        at("9999-12-31 23:59:59.999999"),
    ]
    prices = [None, 0.1 + 0.2, -1e-300, 1.7e308]
    rows = [
        (
            make_text(),
            n - 2**63,
            timestamps[n % 4],
            prices[n % 4],
            make_text(),
            make_text(),
        )
        for n in range(20_000)
    ]
    schema = "a string, id bigint, time timestamp_ntz, price double, b string, c string"
    write_files(make_df(spark, rows, schema), out_dir, file_format)
    assert_rows_equal(
        read_files(spark, out_dir, file_format, schema), empty_strings_to_null(rows)
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_jobs_accept_csv_and_json_input(spark, awkward_dir, tmp_path, file_format):
    data_dir = write_tables(
        tmp_path, {name: awkward.TABLES[name] for name in STAR_TABLES}
    )
    feed_df = make_df(spark, awkward.INVOICE_FEED, "invoice_feed")
    write_files(feed_df, f"{data_dir}/invoice_feed.{file_format}", file_format)
    assert_matches_sql(
        ingestion.ingest_pending_deliveries(spark, data_dir),
        awkward_dir,
        LOAD_RECORD_SQL,
    )


def test_csv_output_is_readable_by_standard_parser(spark, out_dir):
    write_files(
        make_df(
            spark, enumerate(awkward.EDGE_CASE_TEXTS), "id int, text string"
        ).coalesce(1),
        out_dir,
        "csv",
    )
    with next(Path(out_dir).glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == awkward.EDGE_CASE_TEXTS


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,text\r\n1,plain\r\n2,"a,b"\r\n')
    assert_rows_equal(
        read_files(spark, str(tmp_path), "csv", "id int, text string"),
        [(1, "plain"), (2, "a,b")],
    )


@pytest.mark.parametrize(
    "content",
    ["id,text\nseven,x\n", "text,id\n1,2\n"],
    ids=["bad value", "wrong header"],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        read_files(spark, str(tmp_path), "csv", "id int, text string").collect()


def test_rejects_unknown_format(spark, out_dir):
    with pytest.raises(ValueError, match="Unknown file format 'xlsx'"):
        read_deliveries(spark, out_dir, "xlsx")
