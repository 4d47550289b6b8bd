"""Inference and Shapley values for a decision tree ensemble, independent of how it was trained.

A model is a table with one row per tree, in the ``churn_trees`` schema. The trees are evaluated with NumPy on Arrow
batches: as a single SQL expression they exceed the JVM's compilation size limit and run several times slower.
"""

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, pandas_udf, posexplode, struct

from tillwise.operators.rfm import FEATURES
from tillwise.sources.summaries import collect_summary

MAX_NODES = 1_000_000
EFFECTS = ("recency_effect", "frequency_effect", "monetary_effect")


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose leaf values sum to the log-odds of churn. Each node is a tuple of its fields in the model table."""

    trees: tuple[tuple[tuple, ...], ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> "TreeEnsemble":
        """Load a model from a table. An empty table yields an empty ensemble that predicts log-odds of 0."""
        nodes = table.select("tree_id", posexplode("nodes").alias("position", "node"))
        rows = collect_summary(nodes, ["tree_id", "position"], MAX_NODES, "tree nodes")
        return cls(
            tuple(
                tuple(tuple(row.node) for row in tree)
                for _, tree in groupby(rows, itemgetter(0))
            )
        )

    def log_odds(self) -> Column:
        """Return the predicted log-odds for each row. Features must not be null."""
        value_fn = self._worth()

        @pandas_udf("double")
        def score(batch: pd.DataFrame) -> pd.Series:
            return pd.Series(value_fn(batch, list(batch)))

        return score(_feature_values())

    def shapley_values(self) -> Column:
        """Return a struct of ``base_value``, the exact Shapley values (``EFFECTS``), and their sum, ``log_odds``.

        Three features have only eight subsets, so the Shapley formula is evaluated directly.
        """
        value_fn = self._worth()
        names = ["base_value", *EFFECTS, "log_odds"]

        @pandas_udf(", ".join(f"{name} double" for name in names))
        def explain(batch: pd.DataFrame) -> pd.DataFrame:
            features = list(batch)
            count = len(features)
            subsets = [
                frozenset(subset)
                for size in range(count + 1)
                for subset in combinations(features, size)
            ]
            values = {subset: value_fn(batch, subset) for subset in subsets}
            effects = [
                sum(
                    (values[subset | {feature}] - values[subset])
                    / (count * math.comb(count - 1, len(subset)))
                    for subset in subsets
                    if feature not in subset
                )
                for feature in features
            ]
            return pd.DataFrame(
                dict(
                    zip(
                        names,
                        [values[subsets[0]], *effects, values[subsets[-1]]],
                        strict=True,
                    )
                )
            )

        return explain(_feature_values())

    def _worth(self) -> Callable[[pd.DataFrame, Collection[str]], np.ndarray]:
        """Build the Shapley value function: each row's expected log-odds given a feature subset (Lundberg et al. 2020).

        A split on a feature outside the subset averages both branches, weighted by cover (training row count).
        """
        trees = self.trees

        def traverse(
            nodes: tuple[tuple, ...], position: int, observed: Mapping[str, np.ndarray]
        ) -> np.ndarray | float:
            feature, threshold, left, right, leaf_value, cover = nodes[position]
            if feature is None:
                return leaf_value
            left_value = traverse(nodes, left, observed)
            right_value = traverse(nodes, right, observed)
            if feature in observed:
                return np.where(observed[feature] < threshold, left_value, right_value)
            return left_value * (nodes[left][-1] / cover) + right_value * (
                nodes[right][-1] / cover
            )

        def compute_expected_log_odds(
            batch: pd.DataFrame, features: Collection[str]
        ) -> np.ndarray:
            observed = {feature: batch[feature].to_numpy() for feature in features}
            return sum(
                (traverse(nodes, 0, observed) for nodes in trees), np.zeros(len(batch))
            )

        return compute_expected_log_odds


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _feature_values() -> Column:
    return struct(*(col(feature).cast("double").alias(feature) for feature in FEATURES))
