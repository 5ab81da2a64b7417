"""Test the network jobs against single-machine reference implementations that use dense matrices."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from farehouse.crosscheck import crosscheck_sql
from farehouse.network import chains as chaining
from farehouse.network import queries
from farehouse.network.catchments import find_catchments
from farehouse.network.chains import collapse_chains, link_trips
from farehouse.network.communities import find_communities
from farehouse.network.paths import find_fastest_paths
from farehouse.network.rank import compute_pagerank
from farehouse.session import create_local_df
from tests import awkward
from tests.compare import run_sql, assert_matches_sql
from tests.rows import accepted, make_trip, values, zones

FLOWS_SCHEMA = "from_id bigint, to_id bigint, trips bigint"
ROUTE_COUNTS_SQL = (
    "SELECT pulocationid, dolocationid, count(*) FROM accepted GROUP BY ALL"
)


def to_adjacency_matrix(
    edges: list[tuple], absent: float = 0
) -> tuple[list[int], np.ndarray]:
    zone_ids = sorted({zone for edge in edges for zone in edge[:2]})
    matrix = np.full((len(zone_ids), len(zone_ids)), float(absent))
    for origin, destination, weight in edges:
        matrix[zone_ids.index(origin), zone_ids.index(destination)] = weight
    return zone_ids, matrix


def assert_stationary(ranks_df, flows: list[tuple]) -> None:
    zone_ids, trip_counts = to_adjacency_matrix(flows)
    out_degrees = trip_counts.sum(axis=1, keepdims=True)
    num_zones = len(zone_ids)
    transition_matrix = np.where(
        out_degrees > 0, trip_counts / np.maximum(out_degrees, 1), 1 / num_zones
    )
    scores = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    expected = np.column_stack(
        [zone_ids, trip_counts.sum(axis=1), trip_counts.sum(axis=0), scores]
    )
    np.testing.assert_allclose(values(ranks_df), expected, rtol=0, atol=1e-9)


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    assert_stationary(
        queries.zone_flow_rank(spark, data_dir), run_sql(data_dir, ROUTE_COUNTS_SQL)
    )


def test_pagerank_handles_dangling_and_source_nodes(spark):
    flows = [(1, 2, 3), (1, 1, 1), (2, 3, 1), (2, 1, 1), (4, 1, 2)]
    assert_stationary(
        compute_pagerank(create_local_df(spark, flows, FLOWS_SCHEMA)), flows
    )


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = run_sql(
        data_dir,
        """SELECT pulocationid, dolocationid, floor(quantile_disc(seconds, 0.5)) FROM accepted
           WHERE pulocationid <> dolocationid GROUP BY ALL HAVING count(*) >= 3""",
    )
    zone_ids, direct_seconds = to_adjacency_matrix(edges, absent=np.inf)
    cost = direct_seconds * 1000 + 1
    for via in range(len(zone_ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (
            zone_ids[a],
            zone_ids[b],
            *divmod(cost[a, b], 1000),
            direct_seconds[a, b] if np.isfinite(direct_seconds[a, b]) else None,
        )
        for a, b in np.argwhere(np.isfinite(cost))
        if a != b
    ]
    assert values(queries.zone_fastest_paths(spark, data_dir)) == expected


def test_fastest_paths_handle_long_paths_and_break_ties_by_fewest_hops(spark):
    edges = [(zone, zone + 1, 10) for zone in range(14)] + [
        (0, 14, 500),
        (0, 2, 20),
        (14, 15, 0),
    ]
    paths_df = find_fastest_paths(
        create_local_df(
            spark, edges, "from_id bigint, to_id bigint, direct_seconds bigint"
        )
    )
    assert values(paths_df.filter("from_id = 0 AND to_id >= 14")) == [
        (0, 14, 140, 13, 500),
        (0, 15, 140, 14, None),
    ]


def test_catchments_span_long_paths_and_cycles(spark):
    path_edges = [(zone, zone + 1, 1) for zone in range(300)]
    cycle_edges = [(1000 + zone, 1000 + (zone + 1) % 200, 1) for zone in range(200)]
    catchments_df = find_catchments(
        create_local_df(
            spark, [*path_edges, *cycle_edges, (5000, 5000, 9)], FLOWS_SCHEMA
        )
    )
    assert Counter(values(catchments_df, "catchment_id", "catchment_zones")) == {
        (0, 301): 301,
        (1000, 200): 200,
        (5000, 1): 1,
    }


def test_community_modularity_beats_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    zone_ids, trip_counts = to_adjacency_matrix(
        [flow for flow in run_sql(data_dir, ROUTE_COUNTS_SQL) if flow[0] != flow[1]]
    )
    undirected_weights = trip_counts + trip_counts.T
    degrees = undirected_weights.sum(axis=1)
    modularity_matrix = (
        undirected_weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels].sum()

    actual_ids, actual_degrees, labels = np.array(
        values(queries.zone_communities(spark, data_dir))
    ).T
    assert (list(actual_ids), list(actual_degrees)) == (zone_ids, list(degrees))
    assert all(label == actual_ids[labels == label].min() for label in labels)
    boroughs = dict(
        run_sql(
            data_dir, "SELECT locationid, ifnull(borough, 'Unknown') FROM taxi_zones"
        )
    )
    assert compute_modularity(labels) >= compute_modularity(
        np.array([boroughs.get(zone, "Unknown") for zone in zone_ids])
    )
    best_move_modularity = max(
        compute_modularity(np.where(actual_ids == zone, label, labels))
        for zone in zone_ids
        for label in {-1, *labels}
    )
    assert best_move_modularity <= compute_modularity(labels) + 1e-4


def test_detects_two_dense_communities_across_boroughs(spark):
    flows = [
        (a, b, 20)
        for group in ([1, 2, 3], [132, 133, 134])
        for a in group
        for b in group
    ] + [(3, 134, 1)]
    communities_df = find_communities(
        create_local_df(spark, flows, FLOWS_SCHEMA), zones(spark)
    )
    assert values(communities_df, "community_id") == [1, 1, 1, 132, 132, 132]


def test_chain_can_span_multiple_days(spark):
    start = datetime(2024, 3, 8)
    shuttle_trips = [
        make_trip(
            start + timedelta(minutes=15 * n),
            pulocationid=n % 2,
            dolocationid=1 - n % 2,
        )
        for n in range(500)
    ]
    chains_df = collapse_chains(
        link_trips(accepted(spark, [*shuttle_trips, *shuttle_trips[:50], make_trip()]))
    )
    assert values(chains_df)[1:] == [
        (start, shuttle_trips[-1]["tpep_dropoff_datetime"], 500)
    ]


def test_chain_within_block_collapses_without_merge_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        chaining,
        "_merge_neighbours",
        lambda *_: pytest.fail("The trips were shuffled to be merged"),
    )
    start = datetime(2024, 3, 8)
    shuttle_trips = [
        make_trip(
            start + timedelta(minutes=15 * n),
            pulocationid=n % 2,
            dolocationid=1 - n % 2,
        )
        for n in range(40)
    ]
    assert values(
        collapse_chains(link_trips(accepted(spark, shuttle_trips))), "chain_length"
    ) == [40]


def test_chains_match_reference_sql_across_blocks_and_oversized_queues(
    spark, monkeypatch, tmp_path, small_dir
):
    monkeypatch.setattr(chaining, "BLOCK_TRIPS", 50)
    monkeypatch.setattr(chaining, "MAX_QUEUE_CABS", 20)
    rng = random.Random(1)
    start = datetime(2024, 1, 15, 22)

    def make_random_trip(within_seconds: int) -> dict:
        origin, destination = rng.choices([1, 2, 3], [8, 1, 1], k=2)
        pickup = start + timedelta(seconds=rng.randrange(within_seconds))
        return make_trip(
            pickup, rng.randint(1, 20), pulocationid=origin, dolocationid=destination
        )

    trips = [make_random_trip(seconds) for seconds in [3600] * 500 + [30_000] * 200]
    data_dir = awkward.write_tables(
        tmp_path, small_dir, awkward.tables() | {"yellow_trips": [*trips, *trips[::9]]}
    )
    assert_matches_sql(
        queries.trip_chains(spark, data_dir).toArrow(),
        crosscheck_sql(queries.trip_chains),
        data_dir,
    )
