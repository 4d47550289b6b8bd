"""Run the full pipeline, from a raw extract to the BI exports.

Each stage reads the stored output of earlier stages and commits its tables together with a completion marker. A
restart therefore skips the completed stages and reruns at most the one that was interrupted.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillwise.jobs import churn, exports, monitoring, quality, segmentation, warehouse
from tillwise.jobs.personas import publish_personas
from tillwise.operators.ingest import EXTRACT_ORDER, clean_lines
from tillwise.operators.personas import rounded_means
from tillwise.operators.rfm import DEFAULT_CUTOFF, churn_set, customer_rfm
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.store import Change, Store
from tillwise.sources.summaries import create_summary_df

log = logging.getLogger(__name__)


def refresh_all(
    store: Store, extract: DataFrame, run_id: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the stages not yet completed for ``run_id`` and return the output row count of every stage."""
    stages: dict[str, Callable[[Change], DataFrame]] = {
        "ingest": partial(_ingest, extract=extract),
        "quality": _run_quality_checks,
        "segment": _segment,
        "personas": _build_personas,
        "churn": partial(_train_churn_model, cutoff=cutoff),
        "drift": partial(_check_drift, cutoff=cutoff),
        "export": _export,
    }
    report = []
    for stage_no, (stage, run_stage) in enumerate(stages.items(), start=1):
        completion_key = f"refresh/{run_id}/{stage}"
        if store.mark(completion_key) is None:
            log.info("Stage %d of %d: %s", stage_no, len(stages), stage)
            with scratch_scope(store.spark), store.change() as change:
                change.mark(completion_key, run_stage(change).count())
        report.append(
            {
                "stage": stage,
                "stage_no": stage_no,
                "rows_out": store.mark(completion_key),
            }
        )
    warehouse.publish_marts(store)
    return create_summary_df(
        store.spark, report, "stage string, stage_no int, rows_out bigint"
    )


def _ingest(change: Change, extract: DataFrame) -> DataFrame:
    return warehouse.write_load(
        change, clean_lines(extract), EXTRACT_ORDER, rebuild=True
    ).lines


def _run_quality_checks(change: Change) -> DataFrame:
    return quality.quarantine_invalid_customers(
        change, customer_rfm(change.store.read(warehouse.FACTS))
    )


def _segment(change: Change) -> DataFrame:
    accepted_df = change.store.read(quality.ACCEPTED_CUSTOMERS)
    return segmentation.segment_customers(change, accepted_df)


def _build_personas(change: Change) -> DataFrame:
    return publish_personas(
        change, rounded_means(change.store.read(segmentation.CUSTOMER_CLUSTERS))
    )


def _train_churn_model(change: Change, cutoff: str) -> DataFrame:
    accepted_df = change.store.read(quality.ACCEPTED_CUSTOMERS)
    labelled_df = churn_set(change.store.read(warehouse.FACTS), cutoff).join(
        accepted_df, "customer_id", "left_semi"
    )
    return churn.train_and_evaluate(change, labelled_df)


def _check_drift(change: Change, cutoff: str) -> DataFrame:
    return monitoring.monitor_drift(change, change.store.read(warehouse.FACTS), cutoff)


def _export(change: Change) -> DataFrame:
    store = change.store
    export_dfs = exports.export_marts(
        store,
        *warehouse.read_star_schema(store),
        store.read(segmentation.CUSTOMER_CLUSTERS),
    )
    return export_dfs[exports.SALES]
