"""Track model training runs: one row per run with its parameters, metrics and model location."""

import logging
from collections.abc import Mapping

from pyspark.sql import Row
from pyspark.sql.functions import col, current_timestamp, desc

from tillwise.sources.filesystem import SharedPath
from tillwise.sources.store import Change, Store
from tillwise.sources.summaries import create_summary_df

log = logging.getLogger(__name__)

MODEL_RUNS = "model_runs"
_SCHEMA = "model string, run_no int, location string, parameters map<string, double>, metrics map<string, double>"


def record_run(
    change: Change,
    model_name: str,
    parameters: Mapping[str, float],
    metrics: Mapping[str, float | None],
) -> None:
    """Log a new run for the model table ``model_name``, which ``change`` must already have written.

    The model's files are pinned, so they are retained when the table is overwritten.
    """
    log.info("Recording %s with %s: %s", model_name, parameters, metrics)
    counter_key = f"{MODEL_RUNS}/{model_name}"
    run_no = change.store.mark(counter_key, 0) + 1
    change.mark(counter_key, run_no)
    location = SharedPath(change.store.spark, change.pin(model_name)).absolute()
    record = {
        "model": model_name,
        "run_no": run_no,
        "location": location,
        "parameters": parameters,
        "metrics": metrics,
    }
    run_df = create_summary_df(change.store.spark, [record], _SCHEMA)
    change.append(MODEL_RUNS, run_df.withColumn("recorded_at", current_timestamp()))


def latest_runs(store: Store, model_name: str, limit: int) -> list[Row]:
    """Return up to ``limit`` recorded runs of a model, newest first."""
    if MODEL_RUNS not in store:
        return []
    return (
        store.read(MODEL_RUNS)
        .where(col("model") == model_name)
        .orderBy(desc("run_no"))
        .take(limit)
    )
