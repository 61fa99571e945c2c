"""Weekly and daily demand patterns by pickup zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from farehouse.operators.aggregate import summarize
from farehouse.operators.clustering import cluster_histograms
from farehouse.operators.frames import create_empty_df
from farehouse.operators.months import list_months
from farehouse.schemas import BIGINT, DOUBLE, INT, columns
from farehouse.sources.scratch import materialize

# Pseudo-count that smooths each zone's weekday distribution towards the citywide distribution.
_PRIOR_PICKUPS = 50

_FORECAST_SQL = """
    WITH history AS (
        SELECT pulocationid, weekday(pickup_date) AS weekday, sum(pickups) AS pickups
        FROM {daily}
        WHERE pickup_date >= :first_day AND pickup_date < :test_start
        GROUP BY ALL
    ), city AS (
        SELECT weekday, sum(pickups) / (SELECT sum(pickups) FROM history) AS share
        FROM history
        GROUP BY weekday
    ), zone_days AS (
        SELECT pulocationid, sum(pickups) AS total,
               explode(sequence(:test_start, last_day(:test_start))) AS pickup_date
        FROM history
        GROUP BY pulocationid
    ), expected AS (
        SELECT z.pulocationid, z.pickup_date,
               z.total * (zeroifnull(h.pickups) + :prior * zeroifnull(c.share)) / (z.total + :prior)
                   AS on_such_weekdays,
               (datediff(:test_start, :first_day) + 6 - datediff(z.pickup_date, :first_day) % 7)
                   DIV 7 AS such_weekdays
        FROM zone_days z
        LEFT JOIN history h
            ON h.pulocationid = z.pulocationid AND h.weekday = weekday(z.pickup_date)
        LEFT JOIN city c ON c.weekday = weekday(z.pickup_date)
    )
    SELECT pulocationid, pickup_date, zeroifnull(pickups) AS pickups,
           on_such_weekdays / such_weekdays AS forecast
    FROM expected LEFT JOIN {daily} USING (pulocationid, pickup_date)
"""


def forecast_latest_month(raw_trips: DataFrame) -> DataFrame:
    """Return actual and forecast daily pickups per zone for the latest file month.

    The forecast is the zone's mean for that weekday over all earlier months, including days with
    no trips. Zones with fewer pickups are smoothed more towards the citywide weekday distribution.
    """
    month_starts = [
        date(y, m, 1)
        for y, m in list_months(raw_trips)
        if 1 <= m <= 12 and 1000 <= y <= 9999
    ]
    if not month_starts:
        schema = columns(
            pulocationid=INT, pickup_date=DateType(), pickups=BIGINT, forecast=DOUBLE
        )
        return create_empty_df(raw_trips.sparkSession, schema)
    date_expr = "date(lpep_pickup_datetime) AS pickup_date"
    daily_df = materialize(
        summarize(
            _select_pickups(raw_trips), ["pulocationid", date_expr], pickups="count(*)"
        )
    )
    sql_args = {
        "first_day": month_starts[0],
        "test_start": month_starts[-1],
        "prior": _PRIOR_PICKUPS,
    }
    return raw_trips.sparkSession.sql(_FORECAST_SQL, args=sql_args, daily=daily_df)


def cluster_zones(raw_trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster zones by their distribution of pickups over the hours of the day.

    Clusters are numbered from 1, ordered by their lowest zone ID.
    """
    hour_expr = "hour(lpep_pickup_datetime) AS hour"
    hourly_df = summarize(
        _select_pickups(raw_trips), ["pulocationid", hour_expr], n="count(*)"
    )
    counts_expr = f"array({', '.join(f'sum(if(hour = {h}, n, 0))' for h in range(24))})"
    zones = cluster_histograms(
        summarize(hourly_df, ["pulocationid"], counts=counts_expr), "pulocationid", k
    )
    min_zones = summarize(zones, ["cluster"], zone="min(pulocationid)").collect()
    cluster_order = ", ".join(
        str(row.cluster) for row in sorted(min_zones, key=lambda row: row.zone)
    )
    cluster_no_expr = f"int(array_position(CAST(array({cluster_order}) AS ARRAY<INT>), cluster)) AS cluster_no"
    return zones.selectExpr(
        "pulocationid", "total AS pickups", cluster_no_expr, "distance"
    )


def _select_pickups(raw_trips: DataFrame) -> DataFrame:
    return raw_trips.select("pulocationid", "lpep_pickup_datetime").dropna()
