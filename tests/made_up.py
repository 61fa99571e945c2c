"""Input that is made up for the tests: single trips, and whole data folders of awkward rows."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.schemas import FILE_MONTH, RAW_TRIP
from farehouse.sources.datasets import TABLES

START = datetime(2024, 1, 15, 8, 0, 0)

# Source files store their year and month only in the file name, not as columns.
TRIP_FILE_SCHEMA = StructType(
    [field for field in RAW_TRIP if field.name not in FILE_MONTH]
)


def make_trip(
    pickup: datetime = START, seconds: float = 750, **overrides: object
) -> dict:
    """Build a valid 2.5-mile raw trip from zone 1 to zone 2, with optional column overrides."""
    return {
        "vendorid": 1,
        "lpep_pickup_datetime": pickup,
        "lpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "fare_amount": 14.2,
        "tip_amount": 4.1,
        "total_amount": 18.3,
        "payment_type": 1,
        "trip_type": 1,
        "year": 2024,
        "month": 1,
        **overrides,
    }


def make_nth_trip(n: int, **overrides: object) -> dict:
    """Build the default trip ``n`` hours later. None is an outlier relative to the others."""
    return make_trip(START + timedelta(hours=n), **overrides)


def make_random_trips(
    count: int, months: Iterable[tuple[int, int]], seed: int = 0
) -> list[dict]:
    """Generate ``count`` realistic trips per month across eight zones."""
    rng, trips = random.Random(seed), []
    for year, month in months:
        for _ in range(count):
            pickup = datetime(year, month, 1) + timedelta(
                seconds=rng.randrange(28 * 86400)
            )
            origin = rng.randint(1, 8)
            destination = rng.randint(1, 8)
            miles = round(
                (1 + abs(origin - destination) / 2) * rng.uniform(0.9, 1.1), 2
            )
            seconds = round(miles * (300 if pickup.hour in range(7, 19) else 200))
            seconds += rng.randint(0, 60)
            fare = round(3 + 2 * miles + seconds / 120 + rng.uniform(-0.2, 0.2), 2)
            tip = rng.choice([0.0, 2.0, 3.0])
            trips.append(
                make_trip(
                    pickup,
                    seconds,
                    pulocationid=origin,
                    dolocationid=destination,
                    trip_distance=miles,
                    fare_amount=fare,
                    tip_amount=tip,
                    total_amount=round(fare + tip, 2),
                    payment_type=1 if tip else 2,
                    trip_type=rng.choice([1, 1, 2, 3]),
                    year=year,
                    month=month,
                )
            )
    return trips


def make_edge_case_trips() -> list[dict]:
    """Build normal and edge-case trips, skewed so one duplicated trip is a third of the rows."""
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 3)]
    trips = make_random_trips(60, months)
    non_finite = [math.nan, math.inf, -math.inf]
    edge_values = {
        "trip_distance": [0.0, -0.0, -1.0, 1e-4, 0.001, 1.25e7, 1e300, *non_finite],
        "fare_amount": [0.0, -0.0, -14.2, 1.005, 2.675, 5e-324, 2e12, *non_finite],
        "total_amount": [0.0, -18.3, 15.205, 1e7, *non_finite],
        "tip_amount": [-0.0, 0.005, math.nan],
        "passenger_count": [0, -1, 2**31 - 1, 2**31, 2**62, 2**62 + 1],
        "payment_type": [0, 3, 4, 5, 44, -(2**31), 2**40],
        "trip_type": [9, -(2**31) - 1],
        "pulocationid": [0, -5, 9, 2**31 - 1],
        "dolocationid": [1, 999],
    }
    for column in RAW_TRIP.names:
        if column not in FILE_MONTH:
            values = [None, *edge_values.get(column, [])]
            trips += [
                make_nth_trip(len(trips) % 300 + i, **{column: v})
                for i, v in enumerate(values)
            ]
    trips += [
        make_trip(seconds=0),
        make_trip(seconds=-60),
        make_trip(seconds=1, trip_distance=1.0),
        make_trip(START + timedelta(seconds=0.1), 0.8),
        make_trip(START + timedelta(seconds=0.9), 700.25),
        make_trip(datetime(2024, 1, 15, 23, 55)),
        make_trip(datetime(2024, 1, 16, 0, 7, 30)),
        make_trip(datetime(2024, 1, 16, 0, 1)),
        make_trip(datetime(1969, 12, 31, 23, 59, 59, 500000)),
        make_trip(datetime(2041, 6, 1)),
        # Trips around the spring and autumn DST transitions.
        make_trip(datetime(2024, 3, 10, 1, 55), 4200, month=3),
        make_trip(datetime(2024, 3, 10, 2, 30), month=3),
        make_trip(datetime(2024, 3, 10, 3, 40), -4200, month=3),
        make_trip(datetime(2023, 11, 5, 1, 55), -3000, year=2023, month=11),
        make_trip(datetime(2023, 11, 5, 1, 10), year=2023, month=11),
        # A reversal, duplicates under another vendor or month, an invalid month,
        # and a month with no valid rows.
        make_trip(total_amount=-18.3, fare_amount=-14.2, payment_type=4),
        make_trip(vendorid=2),
        make_trip(month=3),
        make_nth_trip(400, year=2022, month=13),
        {"year": 2023, "month": 7},
    ]
    return trips + trips[:5] + [make_trip()] * (len(trips) // 2)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, with deliberately dirty codes and labels."""
    trips = make_edge_case_trips()
    march_trips = [row for row in trips if (row["year"], row["month"]) == (2024, 3)]
    moved_trips = [
        {**row, "year": 2024, "month": 3} for row in (trips[0], make_nth_trip(400))
    ]
    new_trips = [
        make_nth_trip(500, month=3),
        make_nth_trip(501, month=3, fare_amount=-0.0),
        make_nth_trip(502, month=4),
    ]
    corrected_trips = [
        {**march_trips[0], "total_amount": 9.5},
        {**march_trips[1], "total_amount": math.nan},
    ]

    zones = [
        [
            ("1", " North ", "Quay/Locks/Mill", "Inner"),
            (" 02\t", "north", " A / B ", None),
            ("2", "Ignored", "Second line", "Inner"),
            ("+3", "", "/", '"Quoted", \\'),
            ("4", None, None, "Outer\t"),
            ("5", "Café", "", "Outer"),
            ("6.0", "South", "Not a code", "Outer"),
            ("99999999999", "South", "Too large", "Outer"),
            (None, "South", "No code", "Outer"),
        ],
        [
            ("1", "Renamed", "Quay", None),
            ("6", "Café", "x//y", "Outer"),
            ("", "", "", ""),
        ],
        [
            ("1", " North", "Quay", "Inner"),
            ("7", "South", "New/", "Outer"),
            ("-5", "Sea", "z", ""),
        ],
    ]
    payment_types = [
        [("1", " Card "), ("2", "Cash"), ("3", None), ("x", "Token")],
        [("1", None), ("4", "Card"), ("4", "Other"), ("x", "Token")],
        [("0", ""), ("2", "Coins ")],
    ]
    trip_types = [
        [("1", "Hail")],
        [("2", "Booked "), ("1", "Kerb")],
        [("2", None), ("٣", "Three")],
    ]
    load_control = {"2023-07": True, "2023-11": True, "2023-12": False, "2024-01": True}
    load_control |= {
        "2024-03": False,
        "2024-3": True,
        "2024-05": True,
        "2022-13": True,
        "20*-..": True,
    }
    return {
        "trip_records": trips,
        "trip_reissues": march_trips[3:]
        + march_trips[-4:]
        + moved_trips
        + corrected_trips
        + new_trips
        + new_trips,
        "trip_changes": [
            *version(1, "insert", trips[:150]),
            *version(2, "update_preimage", trips[:4]),
            *version(
                2, "update_postimage", [{**row, "month": 10} for row in trips[:4]]
            ),
            *version(4, "insert", [make_trip(seconds=0)]),
            *version(4, "delete", trips[4:9] + [make_nth_trip(600, payment_type=7)]),
            *version(7, "insert", trips[120:]),
            *version(7, "Insert ", trips[:3]),
            *version(
                9,
                "insert",
                trips[100:130] + make_random_trips(30, [(2024, 4)], seed=1) * 2,
            ),
            *version(9, "delete", trips[20:22]),
        ],
        "zone_lookup": make_lookup_rows("zone_lookup", zones),
        "payment_lookup": make_lookup_rows("payment_lookup", payment_types),
        "trip_type_lookup": make_lookup_rows("trip_type_lookup", trip_types),
        "load_control": [
            dict(zip(("year", "month", "enabled"), (*month.split("-"), enabled)))
            for month, enabled in load_control.items()
        ],
    }


def version(commit_version: int, change_type: str, rows: list[dict]) -> list[dict]:
    """Build change feed rows for one commit.

    Commit timestamps decrease as versions increase, so only the version gives the correct order.
    """
    timestamps = {
        "created_on": START,
        "commit_timestamp": START - timedelta(days=commit_version),
    }
    metadata = {
        "change_type": change_type,
        "commit_version": commit_version,
        **timestamps,
    }
    return [
        {**row, "file_name": f"/landing/{row.get('month')}", **metadata} for row in rows
    ]


def make_lookup_rows(
    table_name: str, lines_by_edition: list[list[tuple]]
) -> list[dict]:
    """Build lookup table rows, with editions and lines numbered from 1."""
    return [
        dict(zip(TABLES[table_name].names, (*line, edition, line_no)))
        for edition, lines in enumerate(lines_by_edition, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_TRIP
) -> DataFrame:
    """Create a DataFrame from the rows with the given schema."""
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_parquet(
    path: str | Path, rows: list[dict], schema: StructType = RAW_TRIP
) -> None:
    """Write the rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, schema), path)


def write_text(path: str | Path, text: str) -> None:
    """Write a UTF-8 text file, preserving line endings."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())


def write_data_dir(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        if name == "trip_reissues":
            schema = StructType(list(schema)).add("access_fee", "double")
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
