"""Business reports by payment method, borough, route and month.

Aggregate reports group the fact table by its integer keys before joining dimensions, which keeps
the joins small. Unknown codes are retained as one group with a null label, so totals reconcile with
the fact table. Revenue excludes NaN and infinite amounts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farehouse.functions.months import MONTH_INDEX, PERIOD
from farehouse.functions.numbers import finite_sum
from farehouse.operators.aggregate import summarize
from farehouse.plans.star import (
    DROPOFF_ROLE,
    TRIP_TYPE_ROLE,
    PAYMENT_ROLE,
    PICKUP_ROLE,
    Star,
)
from farehouse.schemas import FILE_MONTH

# Additive measures that can be rolled up. Spark prunes any that a report does not use.
_MEASURES = {
    "trips": "count(*)",
    "fare_revenue": finite_sum("fare_amount"),
    "total_revenue": finite_sum("total_amount"),
    "km": "sum(trip_distance)",
    "minutes": "sum(trip_duration)",
}
_ROLLUP_MEASURES = {name: f"sum({name})" for name in _MEASURES}


def trips_by_payment(star: Star) -> DataFrame:
    """Rank payment methods by trip count. Ties share a ``place``."""
    rank_expr = "rank() OVER (ORDER BY trips DESC) AS place"
    return _aggregate_by_payment(star).selectExpr("payment_type", "trips", rank_expr)


def fare_by_payment(star: Star) -> DataFrame:
    """Rank payment methods by fare revenue. Revenues equal to the cent share a ``place``."""
    rank_expr = "rank() OVER (ORDER BY round(fare_revenue, 2) DESC) AS place"
    return _aggregate_by_payment(star).selectExpr(
        "payment_type", "fare_revenue", rank_expr
    )


def revenue_by_borough(star: Star) -> DataFrame:
    """Rank boroughs by total revenue, separately for pickups and dropoffs."""
    unpivot_expr = "stack(2, 'pickup', pickup_borough, 'dropoff', dropoff_borough) AS (zone_role, borough)"
    boroughs_df = _roll_up(
        _routes_with_boroughs(star).selectExpr(unpivot_expr, "*"),
        ["zone_role", "borough"],
    )
    rank_expr = "rank() OVER (PARTITION BY zone_role ORDER BY round(total_revenue, 2) DESC) AS place"
    return boroughs_df.selectExpr("zone_role", "borough", "total_revenue", rank_expr)


def avg_distance_by_month(star: Star) -> DataFrame:
    """Compute the average trip distance for each source file month."""
    monthly_df = _aggregate_fact(star, FILE_MONTH)
    return monthly_df.selectExpr(*FILE_MONTH, "trips", "km / trips AS avg_distance_km")


def borough_flow_matrix(star: Star) -> DataFrame:
    """Compute trips, revenue, average minutes and share of the origin's trips per borough pair."""
    group_by = ["pickup_borough", "dropoff_borough"]
    return _roll_up(_routes_with_boroughs(star), group_by).selectExpr(
        *group_by,
        "trips",
        "total_revenue",
        "minutes / trips AS avg_duration",
        "trips / sum(trips) OVER (PARTITION BY pickup_borough) AS origin_share",
    )


def payment_share_by_month(star: Star) -> DataFrame:
    """Compute each payment method's monthly and previous-month share of trips, including zeros."""
    # Collect each month's counts into a map, then look up every method used in any month.
    # Wrap labels in a struct because they can be null and map keys cannot.
    monthly_df = summarize(
        _aggregate_by_payment(star, FILE_MONTH),
        FILE_MONTH,
        counts="map_from_entries(collect_list(struct(struct(payment_type), trips)))",
        all_trips="sum(trips)",
    )
    monthly_df = monthly_df.selectExpr(
        "*",
        f"{_previous_month_value('counts')} AS earlier_counts",
        f"{_previous_month_value('all_trips')} AS earlier_trips",
        "array_distinct(flatten(collect_list(map_keys(counts)) OVER ())) AS methods",
    )
    return monthly_df.selectExpr("*", "explode(methods) AS method").selectExpr(
        *FILE_MONTH,
        "method.payment_type",
        "zeroifnull(counts[method]) AS trips",
        "zeroifnull(counts[method]) / all_trips AS share",
        "zeroifnull(earlier_counts[method]) / earlier_trips AS previous_share",
    )


def borough_revenue_trend(star: Star) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date total by pickup borough."""
    zones_df = star.label(
        _aggregate_fact(star, [PICKUP_ROLE.key, *FILE_MONTH]),
        PICKUP_ROLE,
        borough="borough",
    )
    previous_revenue_expr = _previous_month_value(
        "total_revenue", "PARTITION BY borough"
    )
    return _roll_up(zones_df, ["borough", *FILE_MONTH]).selectExpr(
        "borough",
        *FILE_MONTH,
        "total_revenue",
        f"try_divide(total_revenue, {previous_revenue_expr}) AS growth_factor",
        "sum(total_revenue) OVER (PARTITION BY borough, year ORDER BY month) AS year_to_date",
    )


def top_routes_by_month(star: Star, places: int = 10) -> DataFrame:
    """Return each month's busiest routes between known zones, breaking ties by lowest zone ID."""
    routes_df = _aggregate_fact(star, [*FILE_MONTH, PICKUP_ROLE.key, DROPOFF_ROLE.key])
    routes_df = star.label(
        routes_df, PICKUP_ROLE, pickup_zone_id="zone_id", pickup_zone="zone1"
    )
    routes_df = star.label(
        routes_df, DROPOFF_ROLE, dropoff_zone_id="zone_id", dropoff_zone="zone1"
    )
    order_by = "trips DESC, pickup_zone_id, dropoff_zone_id"
    ranked_df = routes_df.where(
        "pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL"
    ).selectExpr(
        *FILE_MONTH,
        f"row_number() OVER (PARTITION BY year, month ORDER BY {order_by}) AS place",
        "pickup_zone_id",
        "dropoff_zone_id",
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "total_revenue",
    )
    return ranked_df.where(f"place <= {places:d}")


def dashboard_cube(star: Star) -> DataFrame:
    """Aggregate dashboard measures by month, pickup borough, payment and trip type, with subtotals.

    ``rolled_up`` is the ``grouping_id()`` bitmask: these four dimensions contribute 8, 4, 2 and 1,
    respectively, when rolled up.
    """
    aggregated_df = _aggregate_fact(
        star,
        [f"{PERIOD} AS period", PICKUP_ROLE.key, PAYMENT_ROLE.key, TRIP_TYPE_ROLE.key],
    )
    aggregated_df = star.label(aggregated_df, PICKUP_ROLE, borough="borough")
    aggregated_df = star.label(aggregated_df, PAYMENT_ROLE, payment_type="payment_type")
    aggregated_df = star.label(aggregated_df, TRIP_TYPE_ROLE, trip_type="trip_type")
    cube_sql = """
        SELECT int(grouping_id()) AS rolled_up, period, borough, payment_type, trip_type,
               sum(trips) AS trips,
               sum(fare_revenue) AS fare_revenue,
               sum(total_revenue) AS total_revenue,
               sum(km) / sum(trips) AS avg_distance_km
        FROM {cells}
        GROUP BY CUBE (period, borough, payment_type, trip_type)
    """
    return aggregated_df.sparkSession.sql(cube_sql, cells=aggregated_df)


def trip_details(star: Star) -> DataFrame:
    """Denormalize trips by replacing keys with labels, for tools that need a single flat table."""
    star = star.with_broadcasts()
    zone_attributes = {
        "borough": "borough",
        "zone": "zone1",
        "service_zone": "service_zone",
    }
    attributes_by_role = {
        PICKUP_ROLE: {
            f"pickup_{name}": column for name, column in zone_attributes.items()
        },
        DROPOFF_ROLE: {
            f"dropoff_{name}": column for name, column in zone_attributes.items()
        },
        PAYMENT_ROLE: {"payment_type": "payment_type"},
        TRIP_TYPE_ROLE: {"trip_type": "trip_type"},
    }
    fact_columns = ["pickup_datetime", "trip_distance", "fare_amount", "total_amount"]
    trips_df = star.fact.select(
        "trip_id",
        *FILE_MONTH,
        *fact_columns,
        *[role.key for role in attributes_by_role],
    )
    for role, attributes in attributes_by_role.items():
        trips_df = star.label(trips_df, role, **attributes).drop(role.key)
    return trips_df


REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        trips_by_payment,
        fare_by_payment,
        revenue_by_borough,
        avg_distance_by_month,
        borough_flow_matrix,
        payment_share_by_month,
        borough_revenue_trend,
        top_routes_by_month,
        dashboard_cube,
        trip_details,
    )
}


def _aggregate_fact(star: Star, group_by: Sequence[str]) -> DataFrame:
    return summarize(star.fact, group_by, **_MEASURES)


def _roll_up(aggregated_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return summarize(aggregated_df, group_by, **_ROLLUP_MEASURES)


def _aggregate_by_payment(star: Star, extra_group_by: Sequence[str] = ()) -> DataFrame:
    aggregated_df = _aggregate_fact(star, [*extra_group_by, PAYMENT_ROLE.key])
    labelled_df = star.label(aggregated_df, PAYMENT_ROLE, payment_type="payment_type")
    return _roll_up(labelled_df, [*extra_group_by, "payment_type"])


def _routes_with_boroughs(star: Star) -> DataFrame:
    routes_df = star.label(
        _aggregate_fact(star, [PICKUP_ROLE.key, DROPOFF_ROLE.key]),
        PICKUP_ROLE,
        pickup_borough="borough",
    )
    return star.label(routes_df, DROPOFF_ROLE, dropoff_borough="borough")


def _previous_month_value(value_expr: str, partition_clause: str = "") -> str:
    """Build a window expression for the previous calendar month's value, or null if absent."""
    window_frame = "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return f"first({value_expr}) OVER ({partition_clause} ORDER BY {MONTH_INDEX} {window_frame})"
