"""Tests for landing zone ingestion. The CSV data is synthetic and deliberately dirty."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from farehouse.schemas import DOUBLE, RAW_TRIP, columns
from farehouse.sources.control import (
    get_control_table,
    enable_partitions,
    get_pending_partitions,
)
from farehouse.sources.landing import (
    LandingZone,
    MonthCopyError,
    Source,
    land_lookup,
    land_months,
    scan_months,
)
from farehouse.sources.retyping import LossyCastError, cast_to_declared_types
from tests.comparing import rows
from tests.made_up import (
    TRIP_FILE_SCHEMA,
    make_nth_trip,
    make_trip,
    write_parquet,
    write_text,
)


@pytest.fixture
def source(tmp_path):
    return Source(str(tmp_path / "the source"), lookup_files="lookups/{lookup}")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "the landing"))


@pytest.fixture
def control(spark, tmp_path):
    return get_control_table(spark, str(tmp_path / "control"))


def list_landing_files(landing):
    return sorted(Path(landing.root).rglob("part-*"))


def test_enabled_months_are_copied_in_full_and_missing_months_stay_pending(
    source, landing, control
):
    january, february = ("2024", "01"), ("2024", "02")
    missing_months = [("2024", "*"), ("2024", "03"), ("2024", "1")]
    extended_schema = columns(TRIP_FILE_SCHEMA, access_fee=DOUBLE)
    write_parquet(
        source.month(*january), [make_trip(access_fee=0.5)] * 2 + [{}], extended_schema
    )
    write_parquet(source.month(*february), [make_trip()], TRIP_FILE_SCHEMA)
    enable_partitions(control, [january, *missing_months])

    result = land_months(source, landing, control)

    assert (result.landed, result.missing) == ([january], missing_months)
    assert get_pending_partitions(control.read()) == missing_months
    (landed_file,) = list_landing_files(landing)
    assert landed_file.parent == Path(
        landing.month(*january)
    ) and landed_file.name.endswith(".snappy.parquet")
    assert (
        pq.ParquetFile(landed_file).read().equals(pq.read_table(source.month(*january)))
    )

    assert land_months(source, landing, control).landed == []
    assert list_landing_files(landing) == [landed_file]


def test_corrupt_file_does_not_block_other_months(source, landing, control):
    write_text(source.month("2024", "01"), "not Parquet")
    write_parquet(source.month("2024", "02"), [make_trip()], TRIP_FILE_SCHEMA)
    enable_partitions(control, [("2024", "01"), ("2024", "02")])
    with pytest.raises(MonthCopyError, match="trips_2024-01"):
        land_months(source, landing, control)
    assert get_pending_partitions(control.read()) == [("2024", "01")]


def test_scan_reads_only_requested_partitions_and_declared_columns(landing):
    extended_schema = columns(TRIP_FILE_SCHEMA, access_fee=DOUBLE)
    write_parquet(
        f"{landing.month('2023', '03')}/a.parquet",
        [make_trip(), make_nth_trip(1)],
        extended_schema,
    )
    write_text(f"{landing.month('2023', '04')}/b.parquet", "not Parquet")
    scanned_df = scan_months(landing, [("2023", "03"), ("2023", "05")])
    assert scanned_df.schema == RAW_TRIP
    assert rows(scanned_df, "year", "month") == [(2023, 3)] * 2
    assert scan_months(landing, [("2023", "3")]).isEmpty()


def test_land_lookup_quotes_all_fields_and_overwrites_previous_copy(source, landing):
    source_path = f"{source.lookup('zone')}/north side.csv"
    for source_csv, expected_csv in [
        ("Id,Name\n1, a \n2\n", '"Id","Name"\n"1"," a "\n"2",""\n'),
        ("Name,Id,More\nb,3,c\n", '"Name","Id","More"\n"b","3","c"\n'),
        ("Name,Id\n", '"Name","Id"\n'),
    ]:
        write_text(source_path, source_csv)
        land_lookup(source, landing, "zone")
        assert [path.read_text() for path in list_landing_files(landing)] == [
            expected_csv
        ]


def test_only_changed_skips_unchanged_lookup_files(source, landing):
    for name in ("a", "b"):
        write_text(f"{source.lookup('zone')}/{name}.csv", "id\n1\n")
    land_lookup(source, landing, "zone", only_changed=True)
    unchanged_file, stale_file = list_landing_files(landing)
    write_text(f"{source.lookup('zone')}/b.csv", "id\n1\n2\n")
    land_lookup(source, landing, "zone", only_changed=True)
    assert unchanged_file.exists() and not stale_file.exists()


LABELS = st.lists(st.text(" \t ,\"\\/#'aéé霧", min_size=1), min_size=20, max_size=60)


def test_lossless_cast_applies_declared_column_names_and_types(spark):
    source_df = spark.range(1).selectExpr(
        "2D AS PASSENGER_COUNT",
        "' 2.0' AS Trip_Type",
        "2L AS vendorid",
        "2 AS extra",
        "int(NULL) AS lpep_dropoff_datetime",
        "timestamp_seconds(0) AS lpep_pickup_datetime",
        "'x' AS Further",
    )
    cast_df = cast_to_declared_types(source_df, RAW_TRIP)
    assert rows(cast_df) == [(2, 2, 2, 2.0, None, datetime(1970, 1, 1), "x")]
    assert all(
        RAW_TRIP[f.name].dataType == f.dataType for f in cast_df.drop("Further").schema
    )


@pytest.mark.parametrize(
    "column",
    [
        "2.5D AS passenger_count",
        "double('NaN') AS trip_type",
        "'2.5' AS payment_type",
        "'' AS fare_amount",
        "2147483648 AS vendorid",
        "9007199254740993 AS extra",
        "5 AS lpep_pickup_datetime",
    ],
)
def test_rejects_lossy_cast(spark, column):
    with pytest.raises(LossyCastError, match=column.split()[-1]):
        cast_to_declared_types(spark.range(1).selectExpr(column), RAW_TRIP)
