"""Distributed connected components using hooking and pointer jumping (based on Liu and Tarjan 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillwise.llm.rows import checkpoint_to_scratch


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``, the smallest id in its component.

    Component roots (the smallest ids) have no output row. In each iteration, every node picks its smallest neighbor
    as its parent and jumps to its grandparent, and all other edges are rewired between parents. The edge count never
    grows, and the graph converges to stars in a polylogarithmic number of iterations. The edges of a high-degree node
    are only pre-aggregated or joined, never collected.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = checkpoint_to_scratch(
        edge_list.select(*_canonical_edge(*map(col, edge_list.columns)))
        .where(high != low)
        .distinct()
    )
    while True:
        parents = checkpoint_to_scratch(
            edges.groupBy("high").agg(F.min(low).alias("parent"))
        )
        next_low = coalesce("low_parent", low)
        has_moved = (low != parent) | (low != next_low)
        updated_edges = checkpoint_to_scratch(
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .select(
                *_canonical_edge(when(low == parent, high).otherwise(parent), next_low),
                has_moved.alias("has_moved")
            )
            .where(high != low)
            .groupBy("high", "low")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        edges = updated_edges.drop("has_moved")
        if updated_edges.where("has_moved").count() == 0:
            return edges.toDF("doc_id", "component_id")


def _canonical_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
