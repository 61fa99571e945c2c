"""Graph analysis with zones as nodes and the trips between them as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.cleaning.spread import get_route_durations
from farehouse.cleaning.trips import ROUTE_COLUMNS
from farehouse.operators.aggregate import summarize
from farehouse.operators.graph import find_shortest_paths, compute_pagerank
from farehouse.operators.quantiles import MEDIAN, compute_quantiles_by, value_counts
from farehouse.reports.estimates import count_routes
from farehouse.sources.scratch import materialize


def rank_zones(raw_trips: DataFrame) -> DataFrame:
    """Return each zone's pickups, drop-offs and trip-weighted PageRank score.

    The score models the long-run share of cabs in a zone if each trip starts where the last ended.
    """
    edges = materialize(count_routes(raw_trips).toDF("src", "dst", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (zone_id, out, back)"
    )
    traffic = summarize(
        endpoints, ["zone_id"], pickups="sum(out)", dropoffs="sum(back)"
    )
    return traffic.join(compute_pagerank(edges).toDF("zone_id", "score"), "zone_id")


def find_fastest_paths(raw_trips: DataFrame) -> DataFrame:
    """Find the shortest paths between zones, weighting each route by its median duration."""
    trips = get_route_durations(raw_trips).where("pickup_zone_id != dropoff_zone_id")
    medians = compute_quantiles_by(
        value_counts(trips, "seconds", ROUTE_COLUMNS),
        "seconds",
        {"p50": MEDIAN},
        ROUTE_COLUMNS,
    )
    edges = materialize(
        medians.select(*ROUTE_COLUMNS, "p50").toDF("src", "dst", "weight")
    )
    paths = find_shortest_paths(edges).join(edges, ["src", "dst"], "left")
    return paths.toDF("from_zone", "to_zone", "best_seconds", "legs", "direct_seconds")
