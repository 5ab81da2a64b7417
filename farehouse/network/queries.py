"""Named queries that run the network jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.network.catchments import find_catchments
from farehouse.network.chains import collapse_chains, link_trips, summarise_chains
from farehouse.network.communities import find_communities
from farehouse.network.graph import aggregate_zone_flows
from farehouse.network.paths import find_fastest_paths, compute_leg_times
from farehouse.network.rank import compute_pagerank
from farehouse.sources.tables import accepted_trips, taxi_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank centrality in the trip flow graph."""
    return compute_pagerank(aggregate_zone_flows(accepted_trips(spark, data_dir)))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel time matrix from shortest paths over observed routes."""
    return find_fastest_paths(compute_leg_times(accepted_trips(spark, data_dir)))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments by following each zone's largest outgoing flow."""
    return find_catchments(aggregate_zone_flows(accepted_trips(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service districts by running community detection on inter-zone trips."""
    return find_communities(
        aggregate_zone_flows(accepted_trips(spark, data_dir)),
        taxi_zones(spark, data_dir),
    )


def trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of back-to-back trip chains by start date and chain length."""
    return summarise_chains(
        collapse_chains(link_trips(accepted_trips(spark, data_dir)))
    )
