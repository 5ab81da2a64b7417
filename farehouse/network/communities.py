"""Community detection for service districts: zone groups with more internal trips than expected for their volume."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.network.graph import aggregate_zone_traffic
from farehouse.operators.combine import sum_totals, explode_variants
from farehouse.operators.enrich import join_zone
from farehouse.sources.scratch import materialize

# Moving all zones at once can cause oscillation, so only this fraction moves in each iteration.
MOVE_FRACTION = 0.75


class CommunityAssignment(NamedTuple):
    """Each zone's ``community``, best ``target`` and ``gain``, plus the overall modularity and best single move."""

    zones: DataFrame
    modularity: float
    best_gain: float
    best_mover: int | None


def find_communities(
    flows: DataFrame, zones: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Assign zones to communities so that no single move improves modularity by more than ``min_gain``.

    The search starts from singleton communities. If the result scores lower than grouping by borough, the search
    restarts from the boroughs, so the result is never worse than that baseline.
    """
    edges = flows.filter("from_id <> to_id")
    degrees = aggregate_zone_traffic(edges).select(
        "locationid", (F.col("trips_out") + F.col("trips_in")).alias("trip_ends")
    )
    optimiser = _ModularityOptimiser(edges, min_gain)
    best = optimiser.climb(
        optimiser.assess(degrees.withColumn("community", F.col("locationid")))
    )
    baseline = optimiser.assess(
        join_zone(degrees, zones, "locationid", "own").withColumnRenamed(
            "own_borough", "community"
        )
    )
    if baseline.modularity > best.modularity:
        best = optimiser.climb(baseline)
    community_ids = best.zones.groupBy("community").agg(
        F.min("locationid").alias("community_id")
    )
    return best.zones.join(community_ids, "community").select(
        "locationid", "trip_ends", "community_id"
    )


class _ModularityOptimiser:
    """Maximises modularity by hill climbing, moving many zones per iteration."""

    def __init__(self, flows: DataFrame, min_gain: float):
        # Treat flows as undirected. A zero-weight self-loop keeps each zone's current community among its candidates.
        zero = F.lit(0).cast("long")
        edges = explode_variants(
            {
                "locationid": zone,
                "neighbour": neighbour,
                "trips": zero if zone == neighbour else "trips",
            }
            for zone in ("from_id", "to_id")
            for neighbour in ("from_id", "to_id")
        )
        self._ties = materialize(
            sum_totals(flows.select(edges), ["locationid", "neighbour"], ["trips"])
        )
        self._all_ends = self._ties.agg(F.sum("trips")).first()[0] or 1
        self._min_gain = min_gain

    def climb(self, assignment: CommunityAssignment) -> CommunityAssignment:
        """Move zones to their best communities until no move gains more than ``min_gain``.

        An iteration that does not improve modularity enough is discarded and retried with half the move fraction. The
        best single move is always included and is guaranteed to succeed on its own, so the loop terminates.
        """
        move_fraction = MOVE_FRACTION
        seeds = count()
        while assignment.best_gain > self._min_gain:
            is_sampled = F.pmod(
                F.xxhash64("locationid", F.lit(next(seeds))), F.lit(1024)
            ) < int(move_fraction * 1024)
            should_move = (is_sampled & (F.col("gain") > 0)) | (
                F.col("locationid") == assignment.best_mover
            )
            new_community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = self.assess(
                assignment.zones.withColumn("community", new_community)
            )
            if candidate.modularity > assignment.modularity + self._min_gain / 2:
                assignment = candidate
                move_fraction = min(2 * move_fraction, MOVE_FRACTION)
            else:
                move_fraction /= 2
        return assignment

    def assess(self, members: DataFrame) -> CommunityAssignment:
        """Score each zone's modularity contribution in its current community and in every neighbouring community."""
        members = members.select("locationid", "trip_ends", "community")
        neighbours = members.select("locationid", "community").toDF(
            "neighbour", "target"
        )
        trips_by_target = sum_totals(
            self._ties.join(neighbours, "neighbour"),
            ["locationid", "target"],
            ["trips"],
        )
        volumes = (
            members.groupBy("community")
            .agg(F.sum("trip_ends"))
            .toDF("target", "volume")
        )

        is_current = F.col("target") == F.col("community")
        weight = F.col("trip_ends") / self._all_ends
        others_weight = F.col("volume") / self._all_ends - F.when(
            is_current, weight
        ).otherwise(0)
        contribution = 2 * (F.col("trips") / self._all_ends - weight * others_weight)
        zones = materialize(
            trips_by_target.join(members, "locationid")
            .join(volumes, "target")
            .groupBy(*members.columns)
            .agg(
                F.max(F.struct(contribution, "target"))["target"].alias("target"),
                F.max(F.when(is_current, contribution)).alias("own_worth"),
                (F.max(contribution) - F.max(F.when(is_current, contribution))).alias(
                    "gain"
                ),
            )
        )
        modularity, best_move = zones.agg(
            F.sum(F.col("own_worth") / 2 - weight * weight),
            F.max(F.struct("gain", "locationid")),
        ).first()
        return CommunityAssignment(
            zones, modularity or 0.0, *(best_move or (0.0, None))
        )
