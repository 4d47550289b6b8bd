"""K-means clustering of customers on scaled RFM features.

Running ten initializations for each of five cluster counts sequentially would scan the data about a thousand times.
Instead, all runs are initialized and updated together, so each pass is shared by every run that has not converged.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tillwise.operators.centres import (
    Centre,
    assign,
    cluster_centres,
    nearest_cluster_sql,
)
from tillwise.operators.passes import Blocks
from tillwise.operators.sampling import DEFAULT_SEED
from tillwise.operators.scaling import AXES, IS_SCALABLE, Scaling

DEFAULT_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged once no centre shifts by more than this many standard deviations.
TOLERANCE = 0.003

# Candidates evaluated for each initial centre, sampled with probability proportional to squared distance.
SEED_CANDIDATES = 3


def fit_best_centres(
    points_df: DataFrame,
    cluster_counts: Sequence[int],
    n_init: int = DEFAULT_STARTS,
    seed: int = DEFAULT_SEED,
) -> dict[int, list[Centre]]:
    """Return the lowest-inertia centres of ``n_init`` runs for each k, numbered by recency, most recent first."""
    customer_hash = shiftrightunsigned(xxhash64(lit(seed), "customer_id"), 12)
    with Blocks(points_df.select(*AXES, customer_hash)) as blocks:
        seeds = _init_centres(
            blocks, max(cluster_counts), n_init, np.random.default_rng(seed)
        )
        if seeds is None:
            return {k: [] for k in cluster_counts}
        runs = _run_lloyd(
            blocks, [run_seeds[:k] for k in cluster_counts for run_seeds in seeds]
        )
    return {
        k: [
            Centre(cluster_id, tuple(point))
            for cluster_id, point in enumerate(min(runs_for_k)[1])
        ]
        for k, runs_for_k in zip(cluster_counts, batched(runs, n_init), strict=True)
    }


def refine_centres(
    points_df: DataFrame,
    centres: Sequence[Centre],
    max_moves: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Centre]:
    """Run Lloyd's algorithm until convergence or ``max_moves`` iterations. Empty clusters keep their centres.

    Each iteration is one scan that shuffles one row per cluster per task.
    """
    centres = list(centres)
    for _ in range(max_moves):
        means = {
            centre.cluster_id: centre
            for centre in cluster_centres(assign(points_df, centres))
        }
        previous, centres = centres, [
            means.get(centre.cluster_id, centre) for centre in centres
        ]
        if all(
            math.dist(old.point, new.point) <= tolerance
            for old, new in zip(previous, centres, strict=True)
        ):
            break
    return centres


def warm_start(assigned_df: DataFrame, max_assignments: int = 20) -> DataFrame:
    """Refit clusters from their current means to keep cluster IDs stable.

    ``assigned_df`` holds points with their current, nullable ``cluster_id``, which becomes ``previous_cluster_id``.
    """
    initial_centres = cluster_centres(assigned_df.dropna(subset="cluster_id"))
    points_df = assigned_df.withColumnRenamed("cluster_id", "previous_cluster_id")
    # Unchanged assignments give the same means, apart from floating-point error due to summation order.
    return assign(
        points_df,
        refine_centres(
            points_df, initial_centres, max_moves=max_assignments - 1, tolerance=1e-13
        ),
    )


def segmentation_model(scaling: Scaling, centres: Sequence[Centre]) -> PipelineModel:
    """Build an MLlib pipeline that log-transforms and scales raw RFM features, then assigns a ``cluster_id``.

    Its stages are plain SQL, so any Spark application can load it without this library.
    """
    scale_sql = f"SELECT *, {', '.join(scaling.expressions())} FROM __THIS__ WHERE {IS_SCALABLE}"
    assign_sql = f"SELECT *, CAST({nearest_cluster_sql(centres)} AS int) AS cluster_id FROM __THIS__"
    return PipelineModel(
        [SQLTransformer(statement=scale_sql), SQLTransformer(statement=assign_sql)]
    )


def _init_centres(
    blocks: Blocks, max_k: int, n_init: int, rng: np.random.Generator
) -> np.ndarray | None:
    """Choose ``max_k`` centres per initialization with greedy k-means++ (Arthur and Vassilvitskii 2007).

    The first k centres are a valid initialization for any smaller k.
    """
    seeds = np.empty((n_init, 0, len(AXES)))
    for _ in range(max_k):
        n_candidates = SEED_CANDIDATES if seeds.size else 1
        hash_multipliers = rng.integers(
            1 << 64, size=(n_init, n_candidates, 1), dtype=np.uint64
        ) | np.uint64(1)
        samples = blocks.reduce(
            partial(_sample_candidates, seeds, hash_multipliers), _merge_candidates
        )
        if samples is None:
            return None
        candidates = samples[..., 1:]
        best_idx = (
            blocks.reduce(partial(_candidate_inertia, seeds, candidates)).argmin(axis=1)
            if seeds.size
            else 0
        )
        seeds = np.concatenate(
            [seeds, candidates[np.arange(n_init), best_idx, None]], axis=1
        )
    return seeds


def _run_lloyd(
    blocks: Blocks, runs: list[np.ndarray]
) -> list[tuple[float, list[list[float]]]]:
    """Apply Lloyd's algorithm to all runs together and return each run's inertia and sorted centres."""
    inertias = [0.0] * len(runs)
    active_runs = list(range(len(runs)))
    for _ in range(MAX_ITERATIONS):
        current = [runs[run_idx] for run_idx in active_runs]
        run_stats = np.split(
            blocks.reduce(partial(_cluster_stats, current)),
            np.cumsum([*map(len, current)])[:-1],
        )
        for run_idx, centres, stats in zip(
            list(active_runs), current, run_stats, strict=True
        ):
            sizes = stats[:, :1]
            squared_errors = stats[:, 1]
            sums = stats[:, 2:]
            runs[run_idx] = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
            squared_shifts = ((runs[run_idx] - centres) ** 2).sum(axis=1)
            inertias[run_idx] = squared_errors.sum() - sizes[:, 0] @ squared_shifts
            if squared_shifts.max() <= TOLERANCE**2:
                active_runs.remove(run_idx)
        if not active_runs:
            break
    return [
        (inertia, sorted(centres.tolist()))
        for inertia, centres in zip(inertias, runs, strict=True)
    ]


def _squared_distances(centres: np.ndarray, block: np.ndarray) -> np.ndarray:
    return sum(
        (block[axis] - centres[..., axis, None]) ** 2
        for axis in range(centres.shape[-1])
    )


def _sample_candidates(
    seeds: np.ndarray, scramblers: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Draw weighted random samples using exponential keys, returning the minimum key and its point for each draw."""
    weights = (
        _squared_distances(seeds, block).min(axis=1, keepdims=True)
        if seeds.size
        else 1.0
    )
    uniforms = (block[-1].astype(np.uint64) * scramblers + 0.5) / 2.0**64
    keys = -np.log(uniforms) / np.maximum(weights, 1e-300)
    return np.concatenate(
        [keys.min(axis=-1, keepdims=True), block[:-1].T[keys.argmin(axis=-1)]], axis=-1
    )


def _merge_candidates(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(one[..., :1] <= other[..., :1], one, other)


def _candidate_inertia(
    seeds: np.ndarray, candidates: np.ndarray, block: np.ndarray
) -> np.ndarray:
    min_distances = _squared_distances(seeds, block).min(axis=1, keepdims=True)
    return np.minimum(min_distances, _squared_distances(candidates, block)).sum(axis=-1)


def _cluster_stats(runs: Sequence[np.ndarray], block: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and coordinate sums for each cluster of each run."""
    stats = []
    for centres in runs:
        distances = _squared_distances(centres, block)
        labels = distances.argmin(axis=0)
        stat_weights = (None, distances.min(axis=0), *block[:-1])
        stats.append(
            np.column_stack(
                [np.bincount(labels, weights, len(centres)) for weights in stat_weights]
            )
        )
    return np.vstack(stats)
