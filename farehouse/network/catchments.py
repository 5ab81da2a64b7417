"""Catchment areas: groups of zones connected by their largest outgoing flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.network.graph import aggregate_zone_traffic
from farehouse.sources.scratch import materialize


def find_catchments(flows: DataFrame) -> DataFrame:
    """Find each zone's main destination and its catchment, the weakly connected component over those edges.

    Each zone has at most one outgoing edge, so all paths in a catchment end in the same cycle, which is identified by
    its minimum id. Pointer jumping reaches the cycle in a logarithmic number of steps.
    """
    top_destination = F.min(F.struct(-F.col("trips"), "to_id"))["to_id"]
    edges = (
        flows.filter("from_id <> to_id")
        .groupBy("from_id")
        .agg(top_destination)
        .toDF("locationid", "main_destination")
    )
    zones = materialize(
        aggregate_zone_traffic(flows)
        .select("locationid")
        .join(edges, "locationid", "left")
    )

    paths = zones.withColumns(
        {
            "ahead": F.coalesce("main_destination", "locationid"),
            "lowest": F.col("locationid"),
        }
    )
    for _ in range(0, zones.count().bit_length(), 3):
        paths = materialize(_pointer_jump(_pointer_jump(_pointer_jump(paths))))
    cycles = paths.join(
        paths.select("locationid", "lowest").toDF("ahead", "loop"), "ahead"
    )

    sizes = cycles.groupBy("loop").agg(
        F.min("locationid").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return cycles.join(sizes, "loop").select(
        *zones.columns, "catchment_id", "catchment_zones"
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each path with the path from its end zone, tracking the minimum id visited."""
    successors = paths.select("locationid", "ahead", "lowest").toDF(
        "ahead", "further", "lowest_further"
    )
    joined = paths.join(successors, "ahead")
    return joined.withColumns(
        {"ahead": F.col("further"), "lowest": F.least("lowest", "lowest_further")}
    ).select(*paths.columns)
