"""Tests for the CLI, using synthetic source files."""

import pytest

from farehouse.cli import main
from farehouse.queries import QUERIES
from tests.comparing import rows
from tests.made_up import TRIP_FILE_SCHEMA, make_nth_trip, write_parquet, write_text


def test_enable_load_verify_report_and_audit(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "in/cabs-202401.parquet",
        [make_nth_trip(0), make_nth_trip(1)],
        TRIP_FILE_SCHEMA,
    )
    write_text(
        tmp_path / "in/lookups/zone.csv", "locationid,borough,zone,service_zone\n"
    )
    write_text(
        tmp_path / "in/lookups/payment.csv", "payment_type_code,payment_type\n1,Card\n"
    )
    write_text(tmp_path / "in/lookups/trip_type.csv", "trip_type,description\n")
    lake_args = [f"--lake={tmp_path}/lake", "--name=cli"]
    control_arg = f"--control={tmp_path}/control"
    source_args = [f"--source={tmp_path}/in", "--trip-file=cabs-{year}{month}.parquet"]

    assert main(["enable", control_arg, "2024-01", "2024-02"]) == 0
    assert (
        main(["load", *source_args, *lake_args, control_arg, "--rank-error=0.01"]) == 0
    )
    assert "Months loaded: 1. Still without a file: 1." in capsys.readouterr().out
    for maintenance_command in (
        ["repair-keys"],
        ["restate", "2024-01"],
        ["compact"],
        ["refresh-dashboard"],
    ):
        assert main([*maintenance_command, *lake_args]) == 0
    assert main(["verify", *lake_args]) == 0
    assert spark.table("cli_dashboard.extract").count() == 2
    assert (
        main(["history", "silver", *lake_args, "--as-of=1", f"--out={tmp_path}/first"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/first").count() == 2
    assert (
        main(["report", "trips_by_payment", *lake_args, f"--out={tmp_path}/report"])
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == [("Card", 2, 1)]
    for month, expected_funnel in [("2024-01", [(2024, 1, *[2] * 6)]), ("2024-02", [])]:
        output_path = f"{tmp_path}/{month}"
        assert (
            main(
                [
                    "audit",
                    "load_funnel",
                    *lake_args,
                    f"--month={month}",
                    f"--out={output_path}",
                ]
            )
            == 0
        )
        assert rows(spark.read.parquet(output_path)) == expected_funnel


def test_named_queries_can_be_listed_and_run(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "latest_batch", f"--data={sample_dir}"]) == 0
    assert "is_latest" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_exits_with_error_on_missing_directory(tmp_path):
    with pytest.raises(SystemExit, match="no folder .*/typo"):
        main(["verify", f"--lake={tmp_path}/typo"])
    with pytest.raises(SystemExit, match="no folder .*/typo"):
        main(
            [
                "load",
                f"--source={tmp_path}",
                f"--lake={tmp_path}",
                f"--control={tmp_path}/typo",
            ]
        )


def test_rejects_invalid_month_format(capsys):
    with pytest.raises(SystemExit):
        main(["enable", "--control=unused", "2024-9"])
    assert "not a month" in capsys.readouterr().err
