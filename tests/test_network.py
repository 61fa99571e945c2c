"""Tests for zone PageRank and shortest paths, using a linear solver and Floyd-Warshall as references."""

import itertools
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from farehouse.cleaning.spread import get_route_durations
from farehouse.models import queries
from farehouse.operators.graph import find_shortest_paths, compute_pagerank
from farehouse.schemas import BIGINT, INT, columns
from farehouse.sources.datasets import read_trips
from tests.comparing import rows
from tests.made_up import make_df

EDGE_SCHEMA = columns(src=INT, dst=INT, weight=BIGINT)


def create_edges_df(spark, edges):
    return make_df(
        spark,
        [dict(zip(EDGE_SCHEMA.names, (*edge, w))) for edge, w in edges.items()],
        EDGE_SCHEMA,
    )


def compute_reference_scores(edges):
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (origin, destination), weight in edges.items():
        weights[nodes.index(origin), nodes.index(destination)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def floyd_warshall(edges):
    """Return all-pairs shortest paths as (origin, destination, cost, hops) tuples.

    Costs are scaled by 1,000 and each edge adds 1, so the remainder is the hop count.
    """
    nodes = sorted({node for edge in edges for node in edge})
    distances = np.full((len(nodes), len(nodes)), math.inf)
    for (origin, destination), weight in edges.items():
        distances[nodes.index(origin), nodes.index(destination)] = weight * 1000 + 1
    for via in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return [
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in itertools.permutations(range(len(nodes)), 2)
        if distances[i, j] < math.inf
    ]


def test_zone_pagerank_matches_stationary_distribution(spark, data_dir):
    routes = rows(
        read_trips(spark, data_dir).select("pulocationid", "dolocationid").dropna()
    )
    pickups, dropoffs = (
        Counter(route[endpoint] for route in routes) for endpoint in (0, 1)
    )
    assert rows(queries.zone_flow_rank(spark, data_dir)) == [
        (zone, pickups[zone], dropoffs[zone], pytest.approx(score, abs=1e-9))
        for zone, score in compute_reference_scores(Counter(routes)).items()
    ]


def test_pagerank_converges_with_cycles_and_dangling_nodes(spark):
    edges = {(1, 2): 5, (2, 1): 1, (3, 1): 1, (3, 4): 3, (5, 5): 1}
    scores_df = compute_pagerank(create_edges_df(spark, edges), tolerance=1e-4)
    assert dict(rows(scores_df)) == pytest.approx(
        compute_reference_scores(edges), abs=1e-4
    )


def test_fastest_paths_use_median_durations_as_edge_weights(spark, data_dir):
    durations_by_route = defaultdict(list)
    for *route, seconds in get_route_durations(read_trips(spark, data_dir)).collect():
        durations_by_route[tuple(route)].append(seconds)
    edges = {
        route: statistics.median_low(seconds)
        for route, seconds in durations_by_route.items()
    }
    expected = [(*path, edges.get(path[:2])) for path in floyd_warshall(edges)]
    assert rows(queries.fastest_zone_paths(spark, data_dir)) == expected


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    edges = {(n, n + 1): 1 for n in range(5)} | {
        (0, 2): 2,
        (0, 5): 9,
        (2, 1): 0,
        (3, 3): 0,
    }
    edges |= {(-7, 8): 0, (8, -7): 0, (9, 0): 2**40}
    paths_df = find_shortest_paths(create_edges_df(spark, edges))
    assert rows(paths_df) == floyd_warshall(edges)
