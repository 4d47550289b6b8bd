"""Tests for the size of the task results sent to the driver during tree training."""

import pickle
from dataclasses import replace

import pytest

from tests.test_churn_models import make_synthetic_customers
from tillwise.jobs.churn import train_and_evaluate
from tillwise.operators import boosting
from tillwise.operators.boosting import Hyperparams, TrainingSet
from tillwise.operators.passes import Blocks
from tillwise.operators.rfm import FEATURES

DEEP_TREE_PARAMS = Hyperparams(learning_rate=0.1, max_depth=5, tree_count=2)

# Three doubles for every bin of every feature.
NODE_BYTES = 3 * 8 * boosting.DEFAULT_BINS * len(FEATURES)


@pytest.fixture
def sent(monkeypatch):
    """Record the total serialized size of all block results, in bytes, for each ``Blocks.reduce`` call."""
    result_sizes, original_reduce = [], Blocks.reduce

    def tracked_reduce(blocks, map_fn, *reduce_args):
        result_sizes.append(
            original_reduce(blocks, lambda block: len(pickle.dumps(map_fn(block))))
        )
        return original_reduce(blocks, map_fn, *reduce_args)

    monkeypatch.setattr(Blocks, "reduce", tracked_reduce)
    return result_sizes


def test_total_result_size_is_below_one_dense_histogram_per_node(spark, sent):
    training_set = TrainingSet.of(make_synthetic_customers(spark, 40_000, seed=1))
    assert training_set.cells.count() > 2 * boosting.CELLS_PER_TASK
    boosting.fit_trees(training_set, DEEP_TREE_PARAMS)
    assert (
        0
        < sum(sent)
        < DEEP_TREE_PARAMS.tree_count * (2**DEEP_TREE_PARAMS.max_depth - 1) * NODE_BYTES
    )


def test_training_does_not_send_empty_bins_to_driver(spark, store, sent):
    with store.change() as change:
        train_and_evaluate(
            change, make_synthetic_customers(spark, 500, seed=2), [DEEP_TREE_PARAMS]
        )
    assert 0 < max(sent) < 2 ** (DEEP_TREE_PARAMS.max_depth - 1) * NODE_BYTES / 2


def test_grid_search_over_depths_bounds_result_size_and_matches_single_fit(spark, sent):
    labelled_df = make_synthetic_customers(spark, 500, seed=3)
    folds = 3
    tuning = boosting.cross_validate(
        labelled_df,
        [replace(DEEP_TREE_PARAMS, max_depth=2), DEEP_TREE_PARAMS],
        folds=folds,
    )
    assert (
        0
        < max(sent)
        < (folds + 1) * 2 ** (DEEP_TREE_PARAMS.max_depth - 1) * NODE_BYTES / 2
    )
    assert (
        tuning.trees.collect()
        == boosting.fit_trees(TrainingSet.of(labelled_df), tuning.best).collect()
    )
