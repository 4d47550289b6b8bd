"""Train, evaluate and persist churn models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.concurrency import run_concurrently
from tillwise.jobs.run_log import latest_runs, record_run
from tillwise.operators import boosting, evaluation
from tillwise.operators.boosting import (
    DEFAULT_BINS,
    LABEL,
    SEARCH_GRID,
    Hyperparams,
    TrainingSet,
)
from tillwise.operators.rfm import FEATURES, churn_rate
from tillwise.operators.sampling import DEFAULT_SEED, stratified_split
from tillwise.operators.scoring import (
    attribution_summary,
    churn_probability,
    explain,
    score,
)
from tillwise.operators.trees import TreeEnsemble
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Change, Store

log = logging.getLogger(__name__)

CHURN_TREES = "churn_trees"
CHURN_TUNING = "churn_tuning"
CHURN_SET_SCORES = "churn_set_scores"
RESCORED_CUSTOMERS = "rescored_customers"


def train(
    change: Change,
    labelled_df: DataFrame,
    param_grid: Sequence[Hyperparams],
    seed: int = DEFAULT_SEED,
    bins: int = DEFAULT_BINS,
) -> TreeEnsemble:
    """Fit the best model in ``param_grid`` on all of ``labelled_df``, save it for scoring jobs, and return it reloaded."""
    model, run_params = _fit_and_save_best_model(
        change, labelled_df, param_grid, seed, bins
    )
    record_run(
        change, CHURN_TREES, run_params, churn_rate(labelled_df).first().asDict()
    )
    return model


def assign_train_test_split(
    labelled_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``side`` column holding a stratified 80/20 train/test split."""
    return materialize(stratified_split(labelled_df, "customer_id", LABEL, seed=seed))


def train_and_evaluate(
    change: Change,
    labelled_df: DataFrame,
    param_grid: Sequence[Hyperparams] = SEARCH_GRID,
    seed: int = DEFAULT_SEED,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Tune and fit a model on 80% of the customers, and evaluate it on the held-out 20%.

    Returns every customer with their ``side`` and score.
    """
    split_df = assign_train_test_split(labelled_df, seed)
    model, run_params = _fit_and_save_best_model(
        change, split_df.where(col("side") == "train"), param_grid, seed, bins
    )
    scored_df = change.replace(
        CHURN_SET_SCORES, score(split_df, model).drop("risk_level", "scoring_mode")
    )
    test_metrics = _evaluate_on_test_set(
        change, scored_df.where(col("side") == "test"), model
    )
    metrics = churn_rate(split_df).first().asDict() | {
        f"test_{name}": value for name, value in test_metrics.items()
    }
    record_run(change, CHURN_TREES, run_params, metrics)
    return scored_df


def register_initial_model(store: Store, trees_df: DataFrame) -> None:
    """Register an externally trained model as the first run, unless the run log already has a churn model."""
    if not latest_runs(store, CHURN_TREES, 1):
        with store.change() as change:
            change.replace(CHURN_TREES, trees_df)
            record_run(change, CHURN_TREES, {}, {})


def rescore(store: Store, customers_df: DataFrame) -> DataFrame:
    """Score ``customers_df`` with the latest and previous models, and overwrite the stored scores.

    Models are looked up in the run log. Scoring falls back to the rule-based probability for any missing model.
    """
    runs = latest_runs(store, CHURN_TREES, 2)
    if len(runs) < 2:
        log.warning(
            "%s records %d churn models, so the rule of thumb stands in.",
            store.root,
            len(runs),
        )
    models = [
        TreeEnsemble.from_table(store.spark.read.parquet(run.location)) for run in runs
    ]
    latest_model, previous_model = [*models, None, None][:2]
    score_columns = {
        "previous_probability": churn_probability(previous_model),
        "run_no": lit(runs[0].run_no if runs else None).cast("int"),
        "churn_probability": churn_probability(latest_model),
    }
    with store.change() as change:
        return change.replace(
            RESCORED_CUSTOMERS,
            customers_df.dropna(subset=FEATURES).withColumns(score_columns),
        )


def _fit_and_save_best_model(
    change: Change,
    labelled_df: DataFrame,
    param_grid: Sequence[Hyperparams],
    seed: int,
    bins: int,
) -> tuple[TreeEnsemble, dict[str, float]]:
    """Fit and save the best model with its parameters, plus cross-validation results if there are several candidates."""
    if len(param_grid) > 1:
        tuning = boosting.cross_validate(labelled_df, param_grid, seed=seed, bins=bins)
        change.replace(CHURN_TUNING, tuning.results)
        best_params, trees_df = tuning.best, tuning.trees
    else:
        change.withdraw(CHURN_TUNING)
        best_params = param_grid[0]
        trees_df = boosting.fit_trees(TrainingSet.of(labelled_df, bins), param_grid[0])
    run_params = asdict(best_params) | {"seed": seed}
    model_df = trees_df.withColumns(
        {name: lit(value) for name, value in (run_params | {"bins": bins}).items()}
    )
    return TreeEnsemble.from_table(change.replace(CHURN_TREES, model_df)), run_params


def _evaluate_on_test_set(
    change: Change, test_df: DataFrame, model: TreeEnsemble
) -> dict[str, float | None]:
    """Write the evaluation tables for the test set and return its classification metrics."""
    predictions_df = test_df.withColumnsRenamed(
        {"churn_probability": "y_prob", LABEL: "y_true"}
    )

    def write_attributions() -> None:
        attributions_df = change.replace(
            "test_attributions",
            explain(test_df.select("customer_id", *FEATURES), model),
        )
        change.replace("test_attribution_summary", attribution_summary(attributions_df))

    metrics, *_ = run_concurrently(
        test_df.sparkSession,
        [
            lambda: evaluation.classification_metrics(predictions_df).first().asDict(),
            lambda: change.replace(
                "test_confusion_matrix", evaluation.confusion_matrix(predictions_df)
            ),
            lambda: change.replace(
                "test_classification_report",
                evaluation.classification_report(predictions_df),
            ),
            lambda: change.replace(
                "test_cumulative_gains",
                evaluation.cumulative_gains(predictions_df, "customer_id"),
            ),
            write_attributions,
        ],
    )
    return metrics
