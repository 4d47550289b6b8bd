"""Cluster cohesion and separation metrics. ``members`` holds scaled points with a ``cluster_id``.

A member's silhouette is ``(b - a) / max(a, b)``, where ``a`` is the mean distance to the rest of its own cluster and
``b`` is the minimum mean distance to another cluster (Rousseeuw 1987). No pairwise customer distances are computed.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pandas_udf,
    stddev_pop,
    struct,
    tanh,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillwise.operators.centres import (
    EPSILON,
    cluster_centres,
    cluster_ids_sql,
    moments,
    squared_distances_sql,
)
from tillwise.operators.scaling import AXES
from tillwise.sources.scratch import materialize

# Each cluster is summarised on a grid with this many cells on either side of its mean per axis, 512 cells in total.
SUMMARY_GRID_STEPS = 4

# Maximum number of cluster summaries sent to tasks per pass (about 5 MB). More clusters require more passes.
CLUSTERS_PER_PASS = 256


def cluster_inertia(members: DataFrame) -> DataFrame:
    """Compute the sum of squared distances to the centre for each cluster, and the total across clusters."""
    inertia = col("size") * col("spread")
    return (
        members.groupBy("cluster_id")
        .agg(*moments())
        .select("cluster_id", col("size").alias("customers"), inertia.alias("inertia"))
        .withColumn("total_inertia", F.sum("inertia").over(Window.partitionBy()))
    )


def squared_silhouettes(members: DataFrame) -> DataFrame:
    """Add each member's exact squared Euclidean ``silhouette`` and its neighbouring cluster, ``nearest_other_id``.

    The mean squared distance to a cluster's members equals the squared distance to its centre plus its ``spread``.
    """
    centres = cluster_centres(members)
    ids = expr(cluster_ids_sql(centres))
    sizes = lit([centre.size for centre in centres]).cast("array<bigint>")
    spreads = lit([centre.spread for centre in centres]).cast("array<double>")
    own_idx = col("_own")
    all_dists = col("_to_all")
    other_dists = col("_to_others")
    nearest_other_id = get(
        ids, array_position(other_dists, array_min(other_dists)).cast("int") - 1
    )
    within = try_divide(all_dists[own_idx] * sizes[own_idx], sizes[own_idx] - 1)
    return (
        members.withColumn(
            "_own",
            array_position(ids, col("cluster_id").cast("bigint")).cast("int") - 1,
        )
        .withColumn(
            "_to_all",
            zip_with(
                expr(squared_distances_sql(centres)), spreads, lambda dist, s: dist + s
            ),
        )
        .withColumn(
            "_to_others",
            transform(all_dists, lambda dist, idx: when(idx != own_idx, dist)),
        )
        .select(
            *members.columns,
            nearest_other_id.alias("nearest_other_id"),
            _silhouette(within, array_min(other_dists), EPSILON**2).alias("silhouette"),
        )
    )


def estimated_silhouettes(
    members: DataFrame,
    clusters_per_pass: int = CLUSTERS_PER_PASS,
    by: str | None = None,
) -> DataFrame:
    """Add an estimate of each member's Euclidean ``silhouette``, in time linear in the number of members.

    Distances are computed against a grid summary of each cluster that covers all its members, so there is no
    sampling. The only error comes from approximating the members of each small cell by their mean and variance.
    To evaluate several clusterings in the same passes, set ``by`` to the numeric column that identifies them.
    """
    null_double = lit(None).cast("double")
    clustering_id = col(by) if by else lit(0)
    distances = members.withColumns(
        {"_clustering": clustering_id, "_within": null_double, "_between": null_double}
    )
    for i, summaries in enumerate(
        batched(_summarise_clusters(distances).toLocalIterator(), clusters_per_pass)
    ):
        distances = (
            (materialize(distances) if i else distances)
            .withColumn("_pass", _mean_distances(summaries))
            .withColumn("_within", coalesce("_within", "_pass.within"))
            .withColumn("_between", least("_between", "_pass.between"))
            .drop("_pass")
        )
    silhouette = _silhouette(col("_within"), col("_between"), EPSILON)
    return distances.select(*members.columns, silhouette.alias("silhouette"))


def silhouette_by_cluster(silhouettes: DataFrame) -> DataFrame:
    """Compute the mean silhouette per cluster and across all members."""
    window = Window.partitionBy()
    overall = F.sum(col("silhouette") * col("customers")).over(window) / F.sum(
        "customers"
    ).over(window)
    return (
        silhouettes.groupBy("cluster_id")
        .agg(count("*").alias("customers"), avg("silhouette").alias("silhouette"))
        .withColumn("overall_silhouette", overall)
    )


def _silhouette(within: Column, between: Column, tolerance: float) -> Column:
    """Return the silhouette, or 0 for a singleton cluster, a single-cluster dataset or identical points."""
    max_dist = greatest(within, between)
    return coalesce(when(max_dist > tolerance, (between - within) / max_dist), lit(0.0))


def _summarise_clusters(members: DataFrame) -> DataFrame:
    """Bin each cluster on a grid scaled to its mean and standard deviation, and compute ``moments`` per cell."""
    cluster_keys = ["_clustering", "cluster_id"]
    cluster_stats = members.groupBy(*cluster_keys).agg(
        array(*map(avg, AXES)).alias("_mean"),
        array(*map(stddev_pop, AXES)).alias("_deviation"),
    )

    def bin_axis(idx: int, axis: str) -> Column:
        z_score = try_divide(col(axis) - col("_mean")[idx], col("_deviation")[idx])
        return least(
            floor(tanh(z_score / 2) * SUMMARY_GRID_STEPS), lit(SUMMARY_GRID_STEPS - 1)
        ).alias(f"_{axis}")

    return (
        members.join(materialize(cluster_stats), cluster_keys)
        .groupBy(*cluster_keys, *(bin_axis(idx, axis) for idx, axis in enumerate(AXES)))
        .agg(struct(*moments()).alias("cell"))
        .groupBy(*cluster_keys)
        .agg(collect_list("cell").alias("cells"))
    )


def _mean_distances(summaries: Sequence[Row]) -> Column:
    """Compute a row's mean distance to its own cluster, if in ``summaries``, and to the nearest other one."""
    clusters = [
        (*ids, *map(np.array, zip(*cells, strict=True))) for *ids, cells in summaries
    ]
    chunk_size = 64

    @pandas_udf("within double, between double")
    def compute_distances(
        clustering_ids: pd.Series, cluster_ids: pd.Series, coordinates: pd.DataFrame
    ) -> pd.DataFrame:
        points = coordinates.to_numpy()
        within, between = np.full((2, len(points)), np.nan)
        for clustering_id, cluster_id, means, sizes, spreads in clusters:
            indices = np.flatnonzero(clustering_ids.to_numpy() == clustering_id)
            # Compute |x - c|^2 = x.x - 2 x.c + c.c as one matrix product, with the origin in the cluster for precision.
            # Add two thirds of each cell's variance, the component orthogonal to x - c.
            x = points[indices] - means[0]
            c = means - means[0]
            dist_sums = np.empty(len(indices))
            point_terms = np.column_stack([(x * x).sum(axis=1), x, np.ones(len(x))])
            cell_terms = np.vstack(
                [np.ones(len(c)), -2 * c.T, (c * c).sum(axis=1) + spreads * (2 / 3)]
            )
            for start in range(0, len(indices), chunk_size):
                chunk = slice(start, start + chunk_size)
                sq_dists = point_terms[chunk] @ cell_terms
                dist_sums[chunk] = (
                    np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ sizes
                )
            is_member = cluster_ids.to_numpy()[indices] == cluster_id
            size = sizes.sum()
            within[indices[is_member]] = (
                dist_sums[is_member] / (size - 1) if size > 1 else np.nan
            )
            between[indices[~is_member]] = np.fmin(
                between[indices[~is_member]], dist_sums[~is_member] / size
            )
        return pd.DataFrame({"within": within, "between": between})

    return compute_distances("_clustering", "cluster_id", struct(*AXES))
