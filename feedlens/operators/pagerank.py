"""Weighted PageRank, iterated until every rank is within a given relative error.

With M the damped transition matrix, the ranks are proportional to the solution of x = 1 + Mx.
Normalising that solution to sum to one accounts for teleportation and dangling nodes, so no step
needs a global total. Each node stores its current `rank` and its residual, 1 + Mx - x; the maximum
residual bounds the relative error of all ranks.

Propagating residuals along the edges shrinks them only by the damping factor per step. Every few
steps they are therefore combined with the weights that minimise the residual (reduced rank
extrapolation; Sidi, 2008), which saves about two thirds of the steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from feedlens.operators.skew import look_up
from feedlens.session import materialize

_STEPS_PER_CYCLE = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Rank the nodes of `edges` (`source`, `target`, `weight`). Returns `node` and `rank`.

    The ranks are the stationary distribution of a random walk that follows an edge chosen by weight
    with probability `damping`. Otherwise, or at a dangling node, it teleports to a random node.
    """
    transitions = materialize(_build_transitions(materialize(edges), damping))
    nodes = transitions.filter("stays").selectExpr("node", "0d AS rank", "1d AS step_0")
    last_extrapolation_error = float("inf")
    while True:
        for step in range(_STEPS_PER_CYCLE):
            nodes = _propagate(nodes, transitions, step)
        nodes = materialize(nodes)
        stats = _compute_cycle_stats(nodes)
        if stats.worst_left <= tolerance / 2:
            break
        # Extrapolation can stall. Plain iteration cannot, so use it until the error has halved.
        if stats.start_error <= last_extrapolation_error / 2:
            last_extrapolation_error = stats.start_error
            nodes = _update_ranks(nodes, stats.best_weights())
        else:
            nodes = _update_ranks(nodes, [1.0] * _STEPS_PER_CYCLE)
    ranks = _update_ranks(nodes, [1.0] * _STEPS_PER_CYCLE)
    return ranks.select(
        "node", (col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("rank")
    )


@dataclass(frozen=True)
class _CycleStats:
    """Residual norms before (L1) and after (max) a cycle, and the Gram matrix of its steps."""

    start_error: float
    worst_left: float
    products: np.ndarray

    def best_weights(self) -> list[float]:
        """Return the step weights that minimise the residual in the least-squares sense.

        Applying step i with weight w reduces the residual by w times (step i - step i+1).
        """
        identity = np.eye(_STEPS_PER_CYCLE + 1)
        diff_matrix = identity[:-1] - identity[1:]
        normal_matrix = diff_matrix @ self.products @ diff_matrix.T
        correction = np.linalg.lstsq(
            normal_matrix, diff_matrix @ self.products[:, -1], rcond=1e-13
        )[0]
        return (1 + correction).tolist()


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build damped transition probabilities, plus a self-loop per node to preserve its state."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transitions = look_up(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select(
        "node",
        "target",
        (col("weight") / col("outflow") * damping).alias("share"),
        lit(False).alias("stays"),
    )
    return transitions.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _propagate(nodes: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Add the next step's column, computed as M times the current step's column."""
    state_cols = ["rank", *(f"step_{i}" for i in range(step + 1))]
    return (
        look_up(transitions, nodes, ["node"])
        .groupBy(col("target").alias("node"))
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE stays) AS {name}")
                for name in state_cols
            ),
            expr(f"sum(share * step_{step}) AS step_{step + 1}"),
        )
    )


def _compute_cycle_stats(nodes: DataFrame) -> _CycleStats:
    upper_idx = np.triu_indices(_STEPS_PER_CYCLE + 1)
    totals = nodes.selectExpr(
        "sum(abs(step_0))",
        f"max(abs(step_{_STEPS_PER_CYCLE}))",
        *(f"sum(step_{i} * step_{j})" for i, j in zip(*upper_idx)),
    ).first()
    start_error, max_residual, *dot_products = (total or 0.0 for total in totals)
    gram_matrix = np.zeros((_STEPS_PER_CYCLE + 1,) * 2)
    gram_matrix[upper_idx] = gram_matrix.T[upper_idx] = dot_products
    return _CycleStats(start_error, max_residual, gram_matrix)


def _update_ranks(nodes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add the weighted steps to the ranks and store the new residual in `step_0`."""
    rank_terms = (f"{weight:.17e} * step_{i}" for i, weight in enumerate(weights))
    residual_terms = (
        f"{weight:.17e} * (step_{i} - step_{i + 1})" for i, weight in enumerate(weights)
    )
    return nodes.selectExpr(
        "node",
        f"rank + {' + '.join(rank_terms)} AS rank",
        f"step_0 - ({' + '.join(residual_terms)}) AS step_0",
    )
