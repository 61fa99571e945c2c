"""Command-line interface: ``python -m farehouse COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farehouse.audits import deliveries, money, repeats
from farehouse.audits.integrity import verify_lake
from farehouse.cleaning.rules import invalid_trips
from farehouse.functions.months import Month, in_months
from farehouse.operators.compaction import compact
from farehouse.plans import dashboard, gold
from farehouse.plans.lake import Lake
from farehouse.plans.load import LoadOptions, incremental_load, transform
from farehouse.plans.restate import get_latest_load, restate_months
from farehouse.plans.versions import History
from farehouse.queries import QUERIES
from farehouse.reports import business, operations
from farehouse.session import get_session
from farehouse.sources import files
from farehouse.sources.control import MonthName, get_control_table, enable_partitions
from farehouse.sources.landing import Source
from farehouse.sources.scratch import materialized

_MAX_DISPLAY_ROWS = 50

_BRONZE_AUDITS = {
    audit.__name__: audit
    for audit in (
        invalid_trips,
        deliveries.load_funnel,
        deliveries.column_profiles,
        deliveries.late_arrivals,
        deliveries.volume_gaps,
        deliveries.distance_drift,
        repeats.duplicate_trips,
        money.total_gaps,
        money.fare_reversals,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    return args.run(args) or 0


def _enable(args: argparse.Namespace) -> None:
    """Enable months for loading in the control table."""
    enable_partitions(get_control_table(get_session(), args.control), args.months)


def _load(args: argparse.Namespace) -> None:
    """Load the enabled months from the source into the star schema."""
    lake = Lake(get_session(), args.lake, args.name)
    source = Source(_require_folder(args.source), args.trip_file, args.lookup_files)
    control_table = get_control_table(lake.spark, args.control)
    control_table.recover()
    _require_folder(control_table.path)
    result = incremental_load(source, lake, control_table, _load_options(args))
    print(
        f"Months loaded: {len(result.landed)}. Still without a file: {len(result.missing)}."
    )


def _transform(args: argparse.Namespace) -> None:
    """Transform files already in the landing folder into the star schema."""
    transform(_open_lake(args), _load_options(args))


def _repair_keys(args: argparse.Namespace) -> None:
    """Backfill null foreign keys in the fact table from late-arriving dimension rows."""
    lake = _open_lake(args)
    with materialized(gold.trips_with_missing_keys(lake)) as missing_keys_df:
        gold.fill_missing_keys(lake, missing_keys_df)


def _restate(args: argparse.Namespace) -> None:
    """Replace the given months in silver and gold with their latest loaded delivery."""
    lake = _open_lake(args)
    restate_months(lake, get_latest_load(lake, _months_to_ints(args.months)))


def _refresh_dashboard(args: argparse.Namespace) -> None:
    """Refresh the cube, extract and quarantine tables without running a load."""
    dashboard.refresh(_open_lake(args))


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the fact table."""
    print(f"Months compacted: {len(compact(_open_lake(args).fact))}.")


def _history(args: argparse.Namespace) -> None:
    """Show what each load added to a layer's trip table, or the table as of a given version."""
    history = History.of(_open_lake(args))
    if args.as_of is None:
        _write_or_show(history.monthly_growth(args.layer), args.out)
    else:
        _write_or_show(history.as_of(args.layer, args.as_of), args.out)


def _verify(args: argparse.Namespace) -> int:
    """Check the star schema's key integrity and reconcile it with silver. Exit 1 on failure."""
    checks = verify_lake(_open_lake(args)).collect()
    for table, column, rule, violations, _ in sorted(checks):
        print(f"{violations:>10}  {table}.{column} {rule}")
    return int(not all(check.passed for check in checks))


def _report(args: argparse.Namespace) -> None:
    """Run a report on a lake."""
    lake = _open_lake(args)
    month_filter = _build_month_filter(args)
    if args.report in business.REPORTS:
        _write_or_show(
            business.REPORTS[args.report](lake.star().where(month_filter)), args.out
        )
    else:
        _write_or_show(
            operations.REPORTS[args.report](lake.trips(month_filter)), args.out
        )


def _audit(args: argparse.Namespace) -> None:
    """Run an audit on a lake's bronze trips."""
    bronze_df = (
        _open_lake(args).table("bronze", "trip").read().where(_build_month_filter(args))
    )
    _write_or_show(_BRONZE_AUDITS[args.audit](bronze_df), args.out)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(QUERIES[args.query](get_session(), args.data), args.out)


def _list(_args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(get_session(), _require_folder(args.lake), args.name)


def _require_folder(folder: str) -> str:
    """Return ``folder``, or exit if it does not exist.

    A missing table reads as empty, so a mistyped path would otherwise succeed silently.
    """
    if not files.exists(get_session(), folder):
        raise SystemExit(f"There is no folder {folder}.")
    return folder


def _build_month_filter(args: argparse.Namespace) -> str:
    return in_months(_months_to_ints(args.month)) if args.month else "true"


def _months_to_ints(months: Sequence[MonthName]) -> list[Month]:
    return [(int(year), int(month)) for year, month in months]


def _load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(args.rank_error, dashboard=not args.no_dashboard)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.orderBy(df.columns).show(_MAX_DISPLAY_ROWS, truncate=40)


def _month(text: str) -> MonthName:
    match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
    if not match:
        raise argparse.ArgumentTypeError(f"{text!r} is not a month like 2024-03")
    return match[1], match[2]


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    lake_opts, control_opts, load_opts, month_opts, output_opts = parent_parsers
    lake_opts.add_argument("--lake", required=True, help="the lake's root folder")
    lake_opts.add_argument(
        "--name", default=Lake.name, help="prefix of its namespaces in the catalog"
    )
    control_opts.add_argument(
        "--control", required=True, help="the control table's folder"
    )
    load_opts.add_argument(
        "--rank-error", type=float, default=0.0, help="of quartiles; 0 is exact"
    )
    load_opts.add_argument(
        "--no-dashboard", action="store_true", help="leave its tables for later"
    )
    month_opts.add_argument(
        "--month", type=_month, action="append", help="only this one; repeatable"
    )
    output_opts.add_argument(
        "--out", help="a new folder for the whole result, instead of a preview"
    )

    parser = argparse.ArgumentParser(prog="farehouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("enable", _enable, control_opts).add_argument(
        "months", nargs="+", type=_month
    )
    load_parser = add_command("load", _load, lake_opts, control_opts, load_opts)
    load_parser.add_argument(
        "--source", required=True, help="the folder where files are published"
    )
    load_parser.add_argument(
        "--trip-file", default=Source.trip_file, help="default: %(default)s"
    )
    load_parser.add_argument(
        "--lookup-files", default=Source.lookup_files, help="default: %(default)s"
    )
    add_command("transform", _transform, lake_opts, load_opts)
    add_command("repair-keys", _repair_keys, lake_opts)
    add_command("restate", _restate, lake_opts).add_argument(
        "months", nargs="+", type=_month
    )
    add_command("refresh-dashboard", _refresh_dashboard, lake_opts)
    add_command("compact", _compact, lake_opts)
    history_parser = add_command("history", _history, lake_opts, output_opts)
    history_parser.add_argument("layer", choices=["bronze", "silver"])
    history_parser.add_argument("--as-of", type=int, metavar="VERSION")
    add_command("verify", _verify, lake_opts)
    report_parser = add_command("report", _report, lake_opts, month_opts, output_opts)
    report_parser.add_argument(
        "report", choices=[*business.REPORTS, *operations.REPORTS]
    )
    add_command("audit", _audit, lake_opts, month_opts, output_opts).add_argument(
        "audit", choices=_BRONZE_AUDITS
    )
    query_parser = add_command("query", _query, output_opts)
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder with the input tables"
    )
    add_command("list", _list)
    return parser
