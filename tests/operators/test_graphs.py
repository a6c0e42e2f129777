"""Tests for connected components and PageRank against directly computed solutions."""

import random
from itertools import pairwise

import numpy as np
import pytest

from feedlens.operators.components import connected_components
from feedlens.operators.pagerank import pagerank


def test_connected_components_on_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle * 2),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(group)) for group in (chain, star, cycle) for n in group
    )


def test_pagerank_matches_linear_solution_with_dangling_nodes_and_cycles(spark):
    rng, size = random.Random(1), 40
    random_edges = {
        (rng.randrange(20), target) for target in range(size) for _ in range(2)
    }
    cycle_edges = {(20, 21), (21, 20), *pairwise([*range(22, 35), 22])}
    edges = [
        (source, target, rng.randint(1, 9))
        for source, target in sorted(random_edges | cycle_edges)
    ]

    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[target, source] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(size) - damped_transitions, np.full(size, 0.15 / size)
    )

    ranks_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight long")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(enumerate(expected)), rel=1e-9
    )
