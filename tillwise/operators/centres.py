"""Cluster centres in scaled RFM space and customer-to-centre distances.

Centres are embedded in the query as literals, so cluster assignment is a projection with no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, count, expr, lit, var_pop

from tillwise.operators.scaling import AXES
from tillwise.sources.summaries import collect_summary

MAX_CENTRES = 100_000

# Distances below this tolerance are floating-point error between identical points.
EPSILON = 1e-12

# Unrolling more centres than this makes the generated method too large for the JVM to compile.
MAX_UNROLLED_CENTRES = 16


@dataclass(frozen=True)
class Centre:
    """A cluster's centroid, member count and mean squared distance from members to the centroid."""

    cluster_id: int
    point: tuple[float, ...]
    size: int = 0
    spread: float = 0.0


def moments() -> list[Column]:
    """Return aggregates for a group's centroid (``point``), count (``size``) and total variance (``spread``)."""
    return [
        array(*map(avg, AXES)).alias("point"),
        count("*").alias("size"),
        sum(map(var_pop, AXES)).alias("spread"),
    ]


def cluster_centres(members: DataFrame) -> list[Centre]:
    """Return the centre of each non-empty cluster, ordered by ``cluster_id``."""
    rows = collect_summary(
        members.groupBy("cluster_id").agg(*moments()),
        ["cluster_id"],
        MAX_CENTRES,
        "clusters",
    )
    return [
        Centre(cluster_id, tuple(point), size, spread)
        for cluster_id, point, size, spread in rows
    ]


def cluster_ids_sql(centres: Sequence[Centre]) -> str:
    return f"CAST(array({', '.join(f'{centre.cluster_id}L' for centre in centres)}) AS array<bigint>)"


def squared_distances_sql(centres: Sequence[Centre]) -> str:
    """Build SQL for the array of squared Euclidean distances from a row's point to each centre."""

    def build_distance_sql(coordinates: Sequence[str]) -> str:
        return " + ".join(
            f"pow({axis} - {coordinate}, 2)"
            for axis, coordinate in zip(AXES, coordinates, strict=True)
        )

    points = [[f"{coordinate!r}D" for coordinate in centre.point] for centre in centres]
    if len(points) <= MAX_UNROLLED_CENTRES:
        return f"CAST(array({', '.join(map(build_distance_sql, points))}) AS array<double>)"
    literals = ", ".join(f"array({', '.join(point)})" for point in points)
    return f"transform(array({literals}), centre -> {build_distance_sql([f'centre[{i}]' for i in range(len(AXES))])})"


def nearest_cluster_sql(centres: Sequence[Centre]) -> str:
    """Build SQL for the id of the centre nearest to a row's point. Ties resolve to the first centre listed."""
    distances = squared_distances_sql(centres)
    return f"get({cluster_ids_sql(centres)}, CAST(array_position({distances}, array_min({distances})) AS int) - 1)"


def assign(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Assign each point to its nearest centre, adding ``cluster_id`` and ``squared_distance``."""
    return points.where(lit(bool(centres))).withColumns(
        {
            "cluster_id": expr(nearest_cluster_sql(centres)),
            "squared_distance": array_min(expr(squared_distances_sql(centres))),
        }
    )
