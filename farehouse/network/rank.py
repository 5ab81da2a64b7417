"""PageRank centrality of zones in the trip flow graph.

Every zone starts with one unit of random walk mass. At each step, a ``damping`` fraction propagates along outgoing
trips and the rest is dropped, as is all mass in dangling zones (no pickups). Teleporting would only restart the walk,
so a zone's accumulated visits are proportional to its score.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.network.graph import aggregate_zone_traffic
from farehouse.operators.combine import union_by_name
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize

# Residual mass after 0, 1, 2, ... further steps. It is materialised and checked for convergence after the last step.
STEP_COLUMNS = tuple(f"wave_{step}" for step in range(9))
MAX_ITERATIONS = 500


def compute_pagerank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the stationary distribution of a random walk over zones, to an L1 error of about ``tolerance``.

    With probability ``damping`` the walk follows a random outgoing trip; otherwise, or if the zone has none,
    it teleports to a random zone.
    """
    zones = materialize(aggregate_zone_traffic(flows))
    probability = (
        damping * F.col("trips") / F.sum("trips").over(Window.partitionBy("from_id"))
    )
    # A zero-probability self-loop carries each zone's existing state through every step.
    transitions = [
        flows.select("from_id", "to_id", probability),
        zones.select("locationid", "locationid", F.lit(0.0)),
    ]
    transitions = materialize(
        union_by_name(df.toDF("locationid", "to_id", "chance") for df in transitions)
    )

    state = zones.select(
        "locationid", F.lit(0.0).alias("visits"), F.lit(1.0).alias(STEP_COLUMNS[0])
    )
    for _ in range(MAX_ITERATIONS):
        for step_col, next_step_col in pairwise(STEP_COLUMNS):
            state = _propagate_step(state, transitions, step_col, next_step_col)
        state, total_visits, residual_norm = _accumulate_visits(materialize(state))
        if residual_norm / (1 - damping) <= tolerance * total_visits:
            return zones.join(state, "locationid").select(
                *zones.columns, (F.col("visits") / total_visits).alias("score")
            )
    raise RuntimeError(f"The scores have not settled after {MAX_ITERATIONS} passes")


def _propagate_step(
    state: DataFrame, transitions: DataFrame, step_col: str, next_step_col: str
) -> DataFrame:
    is_self_loop = F.col("locationid") == F.col("to_id")
    state_cols = (
        F.max(F.when(is_self_loop, F.col(name))) for name in state.columns[1:]
    )
    incoming = lookup_join(state, transitions, ["locationid"], "inner").groupBy("to_id")
    return incoming.agg(*state_cols, F.sum(F.col(step_col) * F.col("chance"))).toDF(
        *state.columns, next_step_col
    )


def _accumulate_visits(state: DataFrame) -> tuple[DataFrame, float, float]:
    """Add the per-step mass to the visits; return the new state, its total visits and the L1 norm of the residual.

    Unit weights always make progress, but converge slowly when boroughs are loosely connected. Least-squares weights
    also approximate future steps (reduced rank extrapolation), and are used whenever they leave a smaller residual.
    """
    deltas = [
        F.col(step_col) - F.col(next_step_col)
        for step_col, next_step_col in pairwise(STEP_COLUMNS)
    ]
    dot_products = (
        zero_if_null(F.sum(delta * other))
        for delta in deltas
        for other in (F.col(STEP_COLUMNS[0]), *deltas)
    )
    normal_equations = np.reshape(state.agg(*dot_products).first(), (len(deltas), -1))
    fitted_weights, *_ = np.linalg.lstsq(
        normal_equations[:, 1:], normal_equations[:, 0], rcond=1e-11
    )

    def apply_weights(weights: Sequence[float]) -> tuple[Column, Column]:
        added_visits = sum_columns(
            weight * F.col(step_col)
            for weight, step_col in zip(weights, STEP_COLUMNS[:-1], strict=True)
        )
        residual_reduction = sum_columns(
            weight * delta for weight, delta in zip(weights, deltas, strict=True)
        )
        return (
            F.col("visits") + added_visits,
            F.col(STEP_COLUMNS[0]) - residual_reduction,
        )

    candidates = [
        apply_weights([1.0] * len(deltas)),
        apply_weights(fitted_weights.tolist()),
    ]
    totals = state.agg(
        *(
            F.array(zero_if_null(F.sum(F.abs(residual))), F.sum(visits))
            for visits, residual in candidates
        )
    ).first()
    (residual_norm, total_visits), best = min(
        zip(totals, candidates, strict=True), key=lambda pair: pair[0][0]
    )
    return (
        state.select("locationid", *best).toDF("locationid", "visits", STEP_COLUMNS[0]),
        total_visits or 1.0,
        residual_norm,
    )
