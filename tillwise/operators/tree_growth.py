"""Batched training of gradient-boosted trees with second-order steps on logistic loss (Chen and Guestrin 2016).

Each pass over the training cells builds gradient histograms by model, node, feature and bin, and adds one level to
every model's current tree. The number of passes depends on the largest model, not on the number of models.
Below the root, tasks return only right-child histograms: left children are derived exactly by histogram subtraction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from tillwise.operators.passes import Blocks
from tillwise.operators.rfm import FEATURES

NO_FOLD = -1

# Sentinel bin threshold (``last_left``) for an unsplit node; routes all rows to the left child.
NO_SPLIT = np.iinfo(np.int32).max

# Block layout: one row of bin indices per feature, then label, customer count and fold, then a log-odds row per model.
_LABEL, _CUSTOMERS, _FOLD, _LOG_ODDS = range(len(FEATURES), len(FEATURES) + 4)

# Gradients are quantised to multiples of this step, so sums are exact and models do not depend on partitioning.
_QUANTISATION_STEP = 2.0**-20

# Refresh the cached log-odds after this many trees; passes in between evaluate the newer trees on the fly.
_TREES_PER_UPDATE = 3


@dataclass(frozen=True)
class Trial:
    """Hyperparameters of one model, trained on all cells outside the ``held_out`` fold."""

    learning_rate: float
    max_depth: int
    held_out: int = NO_FOLD


@dataclass(frozen=True)
class Penalty:
    """Regularisation: ``l2`` shrinks leaf values, and ``min_child_weight`` is the minimum Hessian sum per child."""

    l2: float = 1.0
    min_child_weight: float = 1.0


def grow(
    cells: Blocks, trials: Sequence[Trial], num_trees: int, bins: int, penalty: Penalty
) -> np.ndarray:
    """Train all models and return their nodes, indexed by tree, trial and position. Empty input yields no trees.

    The root is at position 1 and the children of n are at 2n and 2n + 1. An unsplit node propagates its value to
    its left child, so every row reaches the deepest level. The first tree includes the prior log-odds of churn.
    """
    learning_rates, depths, held_out = np.array(
        [(t.learning_rate, t.max_depth, t.held_out) for t in trials]
    ).T[:, :, None]
    fields = [
        ("feature", np.int8),
        ("last_left", np.int32),
        ("value", np.float64),
        ("cover", np.int64),
    ]
    trees = np.zeros((num_trees, len(trials), 2 << int(depths.max())), fields)
    trees["last_left"] = NO_SPLIT
    class_counts = cells.reduce(partial(_class_counts, held_out))
    if class_counts is None:
        return trees[:0]
    prior = np.log((class_counts[:, 1:] + 0.5) / (class_counts[:, :1] + 0.5))
    cells.update(
        lambda block: np.vstack(
            [block[:_LOG_ODDS], np.repeat(prior, block.shape[1], axis=1)]
        )
    )

    num_applied = 0
    for tree_index, tree in enumerate(trees):
        if tree_index - num_applied == _TREES_PER_UPDATE:
            cells.update(partial(_update_log_odds, trees[num_applied:tree_index]))
            num_applied = tree_index
        parent_hists = {}
        for level in range(int(depths.max())):
            growing = np.flatnonzero(depths > level)
            width = 1 << level
            tree[:, 2 * width : 4 * width : 2] = tree[:, width : 2 * width]
            recent = trees[num_applied : tree_index + 1, growing]
            hists = cells.sparse_sum(
                partial(_histograms, recent, growing, held_out[growing], level, bins)
            )
            if level:
                hists = _with_left_children(
                    np.stack([parent_hists[trial] for trial in growing], axis=1), hists
                )
            parent_hists = dict(zip(growing, hists.swapaxes(0, 1), strict=True))
            tree[growing] = _with_best_splits(
                tree[growing], hists, learning_rates[growing], penalty
            )
    trees["value"][0] += prior
    return trees


def leaf_values(tree: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return one tree's log-odds contribution for each trial and cell."""
    return tree["value"].ravel()[
        _node_indices(tree, binned, tree.shape[1].bit_length() - 2)
    ]


def _node_indices(tree: np.ndarray, binned: np.ndarray, level: int) -> np.ndarray:
    """Return the node reached at ``level`` for each trial and cell, as an index into the flattened tree."""
    num_cells = binned.shape[1]
    trial_offsets = np.arange(len(tree))[:, None] * tree.shape[1]
    cell_indices = np.arange(num_cells)
    feature_offsets = tree["feature"].ravel().astype(np.intp) * num_cells
    last_left = tree["last_left"].ravel()
    nodes = np.repeat(trial_offsets + 1, num_cells, axis=1)
    for _ in range(level):
        nodes = (
            2 * nodes
            - trial_offsets
            + (binned.ravel()[feature_offsets[nodes] + cell_indices] > last_left[nodes])
        )
    return nodes


def _class_counts(held_out: np.ndarray, block: np.ndarray) -> np.ndarray:
    counts = block[_CUSTOMERS] * (block[_FOLD] != held_out)
    return np.stack(
        [(counts * (block[_LABEL] == label)).sum(axis=1) for label in (0, 1)], axis=1
    )


def _update_log_odds(trees: np.ndarray, block: np.ndarray) -> np.ndarray:
    binned = block[:_LABEL].astype(np.int32)
    return np.vstack(
        [
            block[:_LOG_ODDS],
            sum((leaf_values(tree, binned) for tree in trees), block[_LOG_ODDS:]),
        ]
    )


def _histograms(
    recent: np.ndarray,
    growing: np.ndarray,
    held_out: np.ndarray,
    level: int,
    bins: int,
    block: np.ndarray,
) -> np.ndarray:
    """Sum gradients, Hessians and customer counts by trial, node, feature and bin for the last tree in ``recent``.

    Covers the root at level 0, and otherwise only the right children at ``level``.
    """
    *completed_trees, tree = recent
    binned = block[:_LABEL].astype(np.int32)
    width = 1 << level
    log_odds = sum(
        (leaf_values(prev_tree, binned) for prev_tree in completed_trees),
        block[_LOG_ODDS + growing],
    )
    prob = (
        np.rint((1 + np.tanh(log_odds / 2)) / 2 / _QUANTISATION_STEP)
        * _QUANTISATION_STEP
    )
    counts = block[_CUSTOMERS] * (block[_FOLD] != held_out)
    stats = (
        prob - block[_LABEL],
        np.rint(prob * (1 - prob) / _QUANTISATION_STEP) * _QUANTISATION_STEP,
        1,
    )
    nodes = (
        _node_indices(tree, binned, level)
        - width
        - np.arange(len(tree))[:, None] * (tree.shape[1] - width)
    )
    indices = [(nodes * bins + feature_bins).ravel() for feature_bins in binned]
    weights = [(stat * counts).ravel() for stat in stats]
    hists = np.array(
        [
            [np.bincount(idx, weight, len(tree) * width * bins) for idx in indices]
            for weight in weights
        ]
    )
    node_hists = hists.reshape(
        len(stats), len(binned), len(tree), width, bins
    ).transpose(0, 2, 3, 1, 4)
    return node_hists[:, :, 1::2] if level else node_hists


def _with_left_children(parents: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a full level's histograms, deriving each left child by subtracting the right child from its parent."""
    return np.stack([parents - right, right], axis=3).reshape(
        *right.shape[:2], -1, *right.shape[3:]
    )


def _with_best_splits(
    tree: np.ndarray, hists: np.ndarray, learning_rates: np.ndarray, penalty: Penalty
) -> np.ndarray:
    """Apply the highest-gain split to each node at the level covered by ``hists``, if the split reduces the loss."""
    *_, width, _, bins = hists.shape
    left_sums = hists.cumsum(axis=-1).reshape(*hists.shape[:3], -1)
    totals = left_sums[..., -1:]

    def score_node(stats: np.ndarray) -> np.ndarray:
        gradient, hessian, counts = stats
        is_valid = (hessian >= penalty.min_child_weight) & (counts > 0)
        return np.where(
            is_valid,
            gradient**2 / np.maximum(hessian + penalty.l2, _QUANTISATION_STEP),
            -np.inf,
        )

    split_scores = score_node(left_sums) + score_node(totals - left_sums)
    is_split = (
        split_scores.max(axis=-1) > score_node(totals)[..., 0] + _QUANTISATION_STEP
    )
    best = np.where(is_split, split_scores.argmax(axis=-1), bins - 1)
    best_left_sums = np.take_along_axis(left_sums, best[None, ..., None], axis=-1)
    level = slice(width, 2 * width)
    tree["feature"][:, level], tree["last_left"][:, level] = best // bins, np.where(
        is_split, best % bins, NO_SPLIT
    )
    child_sums = np.concatenate(
        [best_left_sums, totals - best_left_sums], axis=-1
    ).reshape(*hists.shape[:2], -1)
    gradient, hessian, counts = np.concatenate([totals[..., 0], child_sums], axis=-1)
    tree["value"][:, width : 4 * width] = (
        -learning_rates
        * gradient
        / np.maximum(hessian + penalty.l2, _QUANTISATION_STEP)
    )
    tree["cover"][:, width : 4 * width] = counts
    return tree
