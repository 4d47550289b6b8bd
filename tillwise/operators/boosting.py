"""Train and tune the gradient-boosted churn classifier.

Boosting scans its input once per level of every tree. Trees only split between feature bins, so customers with the
same bins and label are indistinguishable. A single aggregation groups them into weighted ``cells``, which the trees
are trained on. Every customer contributes, but the cost of a pass does not grow with the number of customers.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, product

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc_nulls_last,
    lit,
    log1p,
    pandas_udf,
    posexplode,
    rint,
    row_number,
    signum,
    struct,
    when,
)

from tillwise.operators.evaluation import roc_auc
from tillwise.operators.passes import Blocks
from tillwise.operators.rfm import FEATURES
from tillwise.operators.sampling import DEFAULT_SEED, stratified_folds
from tillwise.operators.tree_growth import (
    NO_FOLD,
    NO_SPLIT,
    Penalty,
    Trial,
    grow,
    leaf_values,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.summaries import create_summary_df
from tillwise.sources.tables import SCHEMAS

LABEL = "is_churned"

# Default number of bins per feature. Three features and two classes give at most 65,536 cells per fold.
DEFAULT_BINS = 32

# Target number of cells per task in a pass, provided enough cores are available.
CELLS_PER_TASK = 3000

# Bin edges lie on a signed log scale with this many steps per factor of e. About 91,000 steps cover all doubles.
EDGE_STEPS = 64

_BINS = [f"{feature}_bin" for feature in FEATURES]


@dataclass(frozen=True, order=True)
class Hyperparams:
    learning_rate: float
    max_depth: int
    tree_count: int


HYPERPARAMS_SCHEMA = "learning_rate double, max_depth int, tree_count int"
DEFAULT_HYPERPARAMS = Hyperparams(learning_rate=0.1, max_depth=4, tree_count=50)
SHALLOW_HYPERPARAMS = Hyperparams(learning_rate=0.1, max_depth=3, tree_count=50)

# The learning rates, depths and tree counts compared in a grid search.
SEARCH_GRID = tuple(
    Hyperparams(*values) for values in product((0.05, 0.1), (3, 4, 5), (50, 100))
)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled customers aggregated by bin. Each cell has its bins, label, ``customers`` count and ``fold``."""

    cells: DataFrame
    edges: tuple[list[float], ...]

    @classmethod
    def of(cls, labelled: DataFrame, bins: int = DEFAULT_BINS) -> "TrainingSet":
        edges = quantile_edges(labelled, bins)
        splits = [[-np.inf, *inner_edges, np.inf] for inner_edges in edges]
        binned = Bucketizer(
            splitsArray=splits, inputCols=list(FEATURES), outputCols=_BINS
        ).transform(labelled)
        fold = col("fold") if "fold" in labelled.columns else lit(0).alias("fold")
        cells = binned.groupBy(*_BINS, LABEL, fold).agg(F.count("*").alias("customers"))
        return cls(materialize(cells.select(*_BINS, LABEL, "customers", "fold")), edges)

    def grow(
        self, trials: Sequence[Trial], tree_count: int, penalty: Penalty
    ) -> np.ndarray:
        core_count = self.cells.sparkSession.sparkContext.defaultParallelism
        partition_count = max(
            2, min(core_count, math.ceil(self.cells.count() / CELLS_PER_TASK))
        )
        # Adjacent cells share nodes and bins, so each task computes and sends only a small part of the histogram.
        with Blocks(self.cells.repartitionByRange(partition_count, *_BINS)) as blocks:
            return grow(
                blocks, trials, tree_count, max(map(len, self.edges)) + 1, penalty
            )


@dataclass(frozen=True)
class TuningResult:
    """One ``results`` row per setting, the ``best`` hyperparameters, and their ``trees`` fitted on all folds."""

    results: DataFrame
    best: Hyperparams
    trees: DataFrame


def quantile_edges(df: DataFrame, bins: int) -> tuple[list[float], ...]:
    """Return the edges that split each feature into at most ``bins`` bins of roughly equal frequency.

    Edges are computed from an exact histogram on a fine, fixed scale. Unlike quantiles from a sample or a sketch,
    they do not depend on how the rows are partitioned.
    """
    value = col("value")
    histogram = (
        df.select(
            posexplode(array(*FEATURES).cast("array<double>")).alias("feature", "value")
        )
        .groupBy(
            "feature",
            rint(signum(value) * log1p(F.abs(value)) * EDGE_STEPS).alias("step"),
        )
        .count()
        .collect()
    )

    def compute_edges(feature_index: int) -> list[float]:
        step_counts = sorted(
            (step, count)
            for feature, step, count in histogram
            if feature == feature_index
        )
        steps, counts = np.array(step_counts or [(0, 1)]).T
        if len(steps) >= bins:
            quantiles = np.arange(1, bins) * counts.sum() / bins
            steps = np.unique(steps[np.searchsorted(counts.cumsum(), quantiles)])
        return (
            np.sign(steps + 0.5) * np.expm1(np.abs(steps + 0.5) / EDGE_STEPS)
        ).tolist()

    return tuple(map(compute_edges, range(len(FEATURES))))


def fit_trees(
    training_set: TrainingSet, params: Hyperparams, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit boosted trees with logistic loss and return them in the ``churn_trees`` schema; empty input gives none."""
    trees = training_set.grow(
        [Trial(params.learning_rate, params.max_depth)], params.tree_count, penalty
    )
    return _build_tree_table(
        training_set.cells.sparkSession, trees[:, 0], training_set.edges
    )


def cross_validate(
    labelled: DataFrame,
    grid: Sequence[Hyperparams] = SEARCH_GRID,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    bins: int = DEFAULT_BINS,
    penalty: Penalty = Penalty(),
) -> TuningResult:
    """Run a grid search with stratified cross-validation; ``is_best`` flags the highest mean held-out ROC-AUC.

    All folds and settings are trained in the same passes, along with the full-data models, of which the best is kept.
    Settings that differ only in tree count share a fit, as the smaller ensemble is a prefix of the larger one.
    """
    spark = labelled.sparkSession
    training_set = TrainingSet.of(
        materialize(stratified_folds(labelled, "customer_id", LABEL, folds, seed)), bins
    )
    configs = sorted({(params.learning_rate, params.max_depth) for params in grid})
    trials = [
        Trial(*config, fold) for config in configs for fold in (*range(folds), NO_FOLD)
    ]
    trees = training_set.grow(
        trials, max(params.tree_count for params in grid), penalty
    )
    trees = trees.reshape(len(trees), len(configs), folds + 1, trees.shape[-1])
    models = [
        (params.tree_count, configs.index((params.learning_rate, params.max_depth)))
        for params in grid
    ]

    aucs = (
        roc_auc(
            _held_out_scores(training_set.cells, trees[:, :, :folds], models),
            ["setting_no", "fold"],
            "customers",
        )
        .groupBy("setting_no")
        .agg(
            array(
                *(F.max(when(col("fold") == n, col("roc_auc"))) for n in range(folds))
            ).alias("fold_aucs"),
            avg("roc_auc").alias("mean_auc"),
        )
    )
    records = [
        {"setting_no": setting_no, **asdict(params)}
        for setting_no, params in enumerate(grid, start=1)
    ]
    rank_window = Window.orderBy(desc_nulls_last("mean_auc"), "setting_no")
    results = materialize(
        create_summary_df(spark, records, f"setting_no int, {HYPERPARAMS_SCHEMA}")
        .withColumn("train_rows", labelled.agg(F.count("*")).scalar())
        .join(aucs, "setting_no", "left")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
    best_index = results.where("is_best").first().setting_no - 1
    tree_count, config_index = models[best_index]
    return TuningResult(
        results,
        grid[best_index],
        _build_tree_table(
            spark, trees[:tree_count, config_index, folds], training_set.edges
        ),
    )


def _held_out_scores(
    cells: DataFrame, trees: np.ndarray, models: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return each cell's out-of-fold score under each model, given as a (tree count, config index) pair."""

    @pandas_udf("array<double>")
    def predict_log_odds(bins: pd.DataFrame, folds: pd.Series) -> pd.Series:
        log_odds = np.zeros((len(folds), len(models)))
        for fold in folds.unique():
            in_fold = folds.to_numpy() == fold
            binned = np.ascontiguousarray(bins.to_numpy()[in_fold].T)
            for count, totals in enumerate(
                accumulate(leaf_values(tree, binned) for tree in trees[:, :, fold]), 1
            ):
                for model_index, (tree_count, config_index) in enumerate(models):
                    if tree_count == count:
                        log_odds[in_fold, model_index] = totals[config_index]
        return pd.Series(list(log_odds))

    scores_by_setting = posexplode(predict_log_odds(struct(*_BINS), "fold")).alias(
        "setting_no", "y_prob"
    )
    scored = cells.select(
        "fold", "customers", col(LABEL).alias("y_true"), scores_by_setting
    )
    return materialize(scored.withColumn("setting_no", col("setting_no") + 1))


def _build_tree_table(
    spark: SparkSession, trees: np.ndarray, edges: Sequence[list[float]]
) -> DataFrame:
    """Build the ``churn_trees`` table, converting bin splits to thresholds on the raw features."""

    def convert_tree(tree: list[tuple]) -> list[dict]:
        nodes, positions = [], [1]
        for position in positions:
            feature, split_bin, value, cover = tree[position]
            if split_bin == NO_SPLIT:
                nodes.append({"leaf_value": value, "cover": cover})
                continue
            split = {
                "feature_name": FEATURES[feature],
                "threshold": edges[feature][split_bin],
                "cover": cover,
            }
            nodes.append(
                split | {"left_pos": len(positions), "right_pos": len(positions) + 1}
            )
            positions += [2 * position, 2 * position + 1]
        return nodes

    records = (
        {"tree_id": tree_id, "nodes": convert_tree(tree.tolist())}
        for tree_id, tree in enumerate(trees)
    )
    return create_summary_df(spark, records, SCHEMAS["churn_trees"])
