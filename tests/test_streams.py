"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_tables,
)
from tillwise.plans import (
    ingestion,
    quality,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tillwise.sources.store import Change, Store
from tillwise.sources.tables import STAR_TABLES, stream_table
from tillwise.streaming import lines
from tillwise.streaming.requests import REQUEST_QUARANTINE_TABLE

STREAMS = {
    streams.stream_ingest: ("invoice_feed", streams_sql.STREAM_INGEST_SQL),
    streams.stream_rfm: ("invoice_feed", streams_sql.STREAM_RFM_SQL),
    streams.stream_monthly_revenue: (
        "invoice_feed",
        streams_sql.STREAM_MONTHLY_REVENUE_SQL,
    ),
    streams.stream_cohort_counts: (
        "invoice_feed",
        streams_sql.STREAM_COHORT_COUNTS_SQL,
    ),
    streams.stream_delivery_drift: (
        "invoice_feed",
        streams_sql.STREAM_DELIVERY_DRIFT_SQL,
    ),
    streams.stream_request_monitor: (
        "score_requests",
        streams_sql.STREAM_REQUEST_MONITOR_SQL,
    ),
    scoring.stream_churn_scoring: (
        "score_requests",
        scoring_sql.STREAM_CHURN_SCORING_SQL,
    ),
}


@pytest.mark.parametrize("plan", STREAMS)
def test_out_of_order_stream_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, out_dir, monkeypatch, plan
):
    source, expected_sql = STREAMS[plan]
    shuffled_rows = random.Random(0).sample(
        awkward.TABLES[source], len(awkward.TABLES[source])
    )
    data_dir = write_tables(tmp_path, awkward.TABLES | {source: shuffled_rows[0::4]})
    plan(spark, data_dir, out_dir)
    original_commit = Change.commit

    def fail_before_commit(change):
        raise RuntimeError("stopped")

    def fail_after_commit(change):
        original_commit(change)
        raise RuntimeError("stopped")

    for part, failing_commit in enumerate(
        (fail_before_commit, fail_after_commit), start=1
    ):
        write_tables(tmp_path, {source: shuffled_rows[part::4]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Change, "commit", failing_commit)
            plan(spark, data_dir, out_dir)

    write_tables(tmp_path, {source: shuffled_rows[3::4]})
    assert_matches_sql(plan(spark, data_dir, out_dir), data_dir, expected_sql)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, store):
    for part in range(3):
        data_dir = write_tables(
            tmp_path, {"invoice_feed": awkward.INVOICE_FEED[part::3]}
        )
    result_df = lines.maintain_rfm(
        stream_table(spark, data_dir, "invoice_feed", batch_bytes=1), store
    )
    assert store.version == 3
    assert_matches_sql(result_df, data_dir, streams_sql.STREAM_RFM_SQL)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED[:5]})
    streams.stream_monthly_revenue(spark, data_dir, out_dir)
    write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED[5:]})
    os.utime(max((tmp_path / "invoice_feed.parquet").iterdir()), (1e9, 1e9))
    result_df = streams.stream_monthly_revenue(spark, data_dir, out_dir)
    assert_matches_sql(result_df, data_dir, streams_sql.STREAM_MONTHLY_REVENUE_SQL)


def test_polling_stream_picks_up_new_files_while_running(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED[:5]})
    write_tables(tmp_path / "incoming", {"invoice_feed": awkward.INVOICE_FEED[5:]})

    def wait_for_commit(version):
        deadline = time.monotonic() + 60
        while Store(spark, out_dir).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        pool.submit(streams.stream_rfm, spark, data_dir, out_dir, every="1 second")
        try:
            wait_for_commit(1)
            next(tmp_path.glob("incoming/*/*.parquet")).rename(
                tmp_path / "invoice_feed.parquet" / "later.parquet"
            )
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(
        Store(spark, out_dir).read(lines.LIVE_RFM_TABLE),
        data_dir,
        streams_sql.STREAM_RFM_SQL,
    )


def test_stream_started_without_input_returns_empty_table(spark, tmp_path, out_dir):
    (tmp_path / "invoice_feed.parquet").mkdir()
    assert streams.stream_rfm(spark, str(tmp_path), out_dir).isEmpty()
    data_dir = write_tables(tmp_path, {"invoice_feed": awkward.INVOICE_FEED})
    assert_matches_sql(
        streams.stream_rfm(spark, data_dir, out_dir),
        data_dir,
        streams_sql.STREAM_RFM_SQL,
    )


def test_streaming_and_batch_loads_build_same_warehouse(spark, awkward_dir, tmp_path):
    stream_dir = str(tmp_path / "streamed")
    batch_dir = str(tmp_path / "batched")
    streams.stream_ingest(spark, awkward_dir, stream_dir)
    ingestion.ingest_pending_deliveries(spark, awkward_dir, batch_dir)
    for name in STAR_TABLES:
        assert_rows_equal(
            Store(spark, stream_dir).read(name),
            collect_rows(Store(spark, batch_dir).read(name)),
        )


def test_scoring_stream_quarantines_each_invalid_request_once(
    spark, awkward_dir, out_dir
):
    scoring.stream_churn_scoring(spark, awkward_dir, out_dir)
    rejected_df = (
        quality.validate_requests(spark, awkward_dir)
        .select("request_id", "reject_reason")
        .dropna()
    )
    requests_by_id = {
        request[0]: request for request in awkward.TABLES["score_requests"]
    }
    expected = [
        (*requests_by_id[request_id], reason)
        for request_id, reason in collect_rows(rejected_df)
    ]
    assert_rows_equal(Store(spark, out_dir).read(REQUEST_QUARANTINE_TABLE), expected)
