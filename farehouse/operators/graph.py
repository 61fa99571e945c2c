"""PageRank and shortest paths on a directed graph, given as a ``src, dst, weight`` edge list.

The edges are scanned several times, so pass a DataFrame that is materialized or cheap to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.operators.aggregate import summarize
from farehouse.operators.frames import broadcast_if_small
from farehouse.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 8


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank: each ``node`` with its stationary probability as ``score``.

    With probability ``damping`` the random walk follows an edge, chosen by weight. Otherwise, and
    at dangling nodes, it teleports to a random node. Power iteration runs until the L1 change in
    scores is below ``tolerance``, checkpointing to shared storage every few iterations.
    """
    transitions = materialize(_build_transitions(edges))
    nodes = transitions.where("has_exit IS NOT NULL")
    scores = nodes.selectExpr("src", "has_exit", "1D AS score", "1D AS change")
    while True:
        num_nodes, total_mass, non_dangling_mass, delta = scores.selectExpr(
            "count(*)", "sum(score)", "sum(if(has_exit, score, 0D))", "sum(change)"
        ).first()
        normalized_scores = scores.selectExpr(
            "src", f"score / {total_mass or 1.0!r}D AS score"
        )
        if not num_nodes or delta < tolerance:
            return normalized_scores.toDF("node", "score")

        # Any constant teleport term gives the same scores up to a scale factor. Using the
        # current one keeps their sum near 1, which speeds up convergence.
        teleport = (1 - damping * non_dangling_mass / total_mass) / num_nodes
        # Solve self-loops in closed form; they would otherwise be the slowest part to converge.
        update_expr = f"({teleport!r}D + {damping!r}D * sum(score * chance)) / (1 - {damping!r}D * max(stay))"
        scores = normalized_scores
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = summarize(
                transitions.join(
                    scores.select("src", "score").hint("shuffle_hash"), "src"
                ),
                ["dst AS src"],
                score=update_expr,
                has_exit="max(has_exit)",
            )
        joined_df = scores.join(normalized_scores.toDF("src", "before"), "src")
        scores = materialize(joined_df.selectExpr("*", "abs(score - before) AS change"))


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and fewest ``legs`` at that cost, for each reachable node pair.

    Pairs with ``src == dst`` are excluded, and weights must be non-negative integers. This runs
    Bellman-Ford from all nodes at once: each iteration extends the paths improved by the previous
    one. Cost and hop count are packed into one integer, so Spark can take the minimum with a hash
    aggregate before the shuffle.
    """
    radix = edges.select("src").distinct().count() + 2
    direct_paths = edges.where("src != dst").selectExpr(
        "src", "dst", f"weight * {radix}L + 1 AS path"
    )
    next_edges = broadcast_if_small(direct_paths.toDF("dst", "next", "step"))
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best_paths, num_hops = direct_paths, 1
    while not (frontier := best_paths.where(f"path % {radix} = {num_hops}")).isEmpty():
        # The join fans out, so use more partitions than the input size alone would need.
        extended_paths = (
            frontier.repartition(num_partitions, "src")
            .join(next_edges, "dst")
            .where("src != next")
        )
        candidates = best_paths.union(
            extended_paths.selectExpr("src", "next", "path + step")
        )
        best_paths = materialize(
            summarize(candidates, ["src", "dst"], path="min(path)")
        )
        num_hops += 1
    return best_paths.selectExpr(
        "src", "dst", f"path DIV {radix} AS cost", f"int(path % {radix}) AS legs"
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Return the transition probability (``chance``) of each non-loop edge, plus one row per node.

    A node's row holds its self-loop probability (``stay``) and whether it has outgoing edges
    (``has_exit``). It also keeps nodes with no incoming edges in the aggregation.
    """
    probability_expr = "weight / sum(weight) OVER (PARTITION BY src) AS chance"
    transitions = edges.selectExpr("src", "dst", probability_expr)
    endpoints_expr = "stack(2, src, true, if(src = dst, chance, 0D), dst, false, 0D) AS (node, leaves, loop)"
    nodes = summarize(
        transitions.selectExpr(endpoints_expr),
        ["node"],
        has_exit="max(leaves)",
        stay="max(loop)",
    )
    self_edges = nodes.selectExpr(
        "node AS src", "node AS dst", "0D AS chance", "has_exit", "stay"
    )
    return transitions.where("src != dst").unionByName(
        self_edges, allowMissingColumns=True
    )
