"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step reconnects a node's neighbours to the minimum id in its neighbourhood. The edge count never grows, and a
graph of n nodes converges to a star forest within O(log^2 n) iterations, in practice far fewer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import salted_join, aggregate_with_salts
from farehouse.operators.combine import explode_variants
from farehouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the lowest id in its component.

    Every iteration is materialized to shared storage, so losing an executor costs at most the current iteration.
    """
    non_loop_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    current_edges = materialize(
        non_loop_edges.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        ).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode_variants(
            [{"node": "node", "other": "root"}, {"node": "root", "other": "node"}]
        )
    )


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_id = F.least(F.min("other"), "node").alias("lowest")
    return salted_join(
        neighbours,
        aggregate_with_salts(neighbours, "node", "other", min_id),
        "node",
        "other",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smaller_neighbours = _with_min_neighbour(edges.withColumnRenamed("root", "other"))
    relinked_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return smaller_neighbours.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
