"""Streaming jobs for scoring requests. Each returns its stored table once the available requests are processed."""

from pyspark.sql import DataFrame

from tillwise.operators.requests import (
    filter_valid_requests,
    daily_traffic,
    parse_requests,
    rejected,
)
from tillwise.operators.rfm import FEATURES
from tillwise.operators.scoring import score
from tillwise.operators.trees import TreeEnsemble
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Change, Store
from tillwise.streaming.sink import run_foreach_batch, materialize_aggregate

RESPONSES_TABLE = "responses"
REQUEST_QUARANTINE_TABLE = "request_quarantine"
DAILY_TRAFFIC_TABLE = "daily_traffic"


def score_requests(
    requests_df: DataFrame, model: TreeEnsemble, store: Store, every: str | None = None
) -> DataFrame:
    """Append one response per valid request, ignoring duplicates, and quarantine invalid requests."""

    def score_batch(txn: Change, batch_df: DataFrame) -> None:
        parsed_df = materialize(batch_df)
        txn.append(
            RESPONSES_TABLE,
            score(filter_valid_requests(parsed_df), model).drop(*FEATURES),
        )
        txn.append(REQUEST_QUARANTINE_TABLE, rejected(parsed_df))

    run_foreach_batch(
        parse_requests(requests_df), store, RESPONSES_TABLE, score_batch, every=every
    )
    return store.read(RESPONSES_TABLE)


def monitor_traffic(
    requests_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update daily request volume, rejection counts and feature means."""
    return materialize_aggregate(
        daily_traffic(parse_requests(requests_df)), store, DAILY_TRAFFIC_TABLE, every
    )
