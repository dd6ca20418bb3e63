"""Load a food-delivery warehouse, keep it current, and query it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.catalog import QUERIES, STREAM_JOBS
from tiffin.functions.times import Period
from tiffin.models.scoring import MODEL_INPUTS, predict
from tiffin.operators.quality import DataQualityError, OnError
from tiffin.plans import staging
from tiffin.plans.detail import run_detail
from tiffin.plans.exports import COLLECTIONS, ingest_export
from tiffin.plans.full_run import run_warehouse
from tiffin.plans.marts import refresh_changed, refresh_marts
from tiffin.plans.payouts import Grain
from tiffin.plans.polling import (
    CORRECTION_PERIOD,
    poll_bonus_database,
    poll_courier_service,
)
from tiffin.plans.repairs import get_latest_findings, repair_staging
from tiffin.plans.upkeep import ROWS_PER_RANGE, repartition_tables
from tiffin.session import build_session
from tiffin.sources.courier_service import CourierService, ServiceError, http_transport
from tiffin.sources.raw import Sources
from tiffin.storage.layout import PartitionBy, Partitioning
from tiffin.storage.scratch import Scratch
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.counts import read_batch_counts

# A command returns what it has to report, which is printed as JSON.
Command = Callable[[SparkSession, argparse.Namespace], object]

_FOLDER_HELP = {
    "sources": "folder that holds each raw table as NAME.parquet",
    "warehouse": "folder of the warehouse; it is created if need be",
    "folder": "a warehouse or a source folder",
    "export": "file or folder with one JSON document per line",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Under ``spark-submit`` the session takes its master and settings from there."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    try:
        report = args.command(build_session(), args)
    except (DataQualityError, ServiceError) as error:
        parser.exit(1, f"{error}\n")
    if report is not None:
        print(
            json.dumps(
                report,
                indent=1,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )


def run(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run every layer, from the sources to both payout marts."""
    sources = Sources.from_folder(spark, args.sources)
    return run_warehouse(
        _create_warehouse(spark, args), sources, args.on_error, args.changed
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> object:
    """Copy what is new in the sources into the staging layer."""
    warehouse = _create_warehouse(spark, args)
    sources = Sources.from_folder(spark, args.sources)
    loads = staging.SYSTEMS[args.system] if args.system else staging.LOADS
    options = staging.StagingOptions(
        args.on_error, args.batch_size, args.rescan, args.run_date
    )
    return staging.run_staging(warehouse, sources, loads, options)


def poll(spark: SparkSession, args: argparse.Namespace) -> object:
    """Stage straight from the bonus database or the courier service."""
    warehouse = _create_warehouse(spark, args)
    settings = json.loads(args.settings.read_text())[args.system]
    if args.system == "bonus":
        return poll_bonus_database(
            warehouse, settings["connection"], settings["tables"], args.on_error
        )
    service = _create_courier_service(settings)
    return poll_courier_service(
        warehouse, service, args.until, timedelta(days=args.look_back), args.on_error
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the rows that reached the sources behind a cursor, stage them, and show or save the findings."""
    warehouse = _create_warehouse(spark, args)
    repair_staging(
        warehouse,
        Sources.from_folder(spark, args.sources),
        report_only=args.report_only,
    )
    _write_or_show(get_latest_findings(warehouse), args)


def ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Stage what is new in a JSON Lines export of restaurants, orders or users."""
    with Scratch(spark) as scratch:
        report, _ = ingest_export(
            _create_warehouse(spark, args),
            args.export,
            COLLECTIONS[args.collection],
            scratch,
        )
    return report


def detail(spark: SparkSession, args: argparse.Namespace) -> object:
    """Bring the dimensions and the sales facts up to date with the staging layer."""
    return run_detail(
        _create_warehouse(spark, args), on_error=args.on_error, verify=args.verify
    )


def marts(spark: SparkSession, args: argparse.Namespace) -> object:
    """Recompute the payout marts from the detail layer, for all history, one period or just what changed."""
    refresh = refresh_changed if args.changed else refresh_marts
    periods = [args.period] if args.period else []
    return refresh(
        _create_warehouse(spark, args),
        *periods,
        grain=args.grain,
        on_error=args.on_error,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a source folder, and from the courier service if given."""
    job = STREAM_JOBS[args.job](_create_warehouse(spark, args))
    live = {}
    if args.service:
        service = _create_courier_service(
            json.loads(args.service.read_text())["courier"]
        )
        live[staging.DELIVERIES.source] = service.delivery_stream(
            spark, timedelta(days=args.look_back)
        )
    job.watch(args.sources, args.files_per_batch, args.every, **live).awaitTermination()


def batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save the rows that each micro-batch of each stream read, rejected and wrote, the newest first."""
    _write_or_show(
        read_batch_counts(_create_warehouse(spark, args)).orderBy(
            F.desc("batch_id"), "stream", "job"
        ),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save a table, an audit, a report or the output of a model."""
    _write_or_show(
        QUERIES[args.name](
            spark, args.folder, **_parse_query_parameters(args.name, args.parameters)
        ),
        args,
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a model that is published in the warehouse, without fitting it again."""
    _write_or_show(
        predict(
            _create_warehouse(spark, args),
            args.model,
            args.orders or args.warehouse,
            args.since,
        ),
        args,
    )


def status(spark: SparkSession, args: argparse.Namespace) -> object:
    """Report the cursor and the row counts of each load's last run, and the totals of each stream."""
    warehouse = _create_warehouse(spark, args)
    return {job: warehouse.progress(job).latest()[1] for job in warehouse.jobs()}


def repartition(spark: SparkSession, args: argparse.Namespace) -> object:
    """Give the tables that have grown more key ranges, so that an increment keeps rewriting little."""
    dates = PartitionBy[args.dates.upper()] if args.dates else None
    return repartition_tables(
        _create_warehouse(spark, args), rows_per_range=args.rows_per_range, dates=dates
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> object:
    """List the data folders that no table uses any more. Nothing is deleted."""
    return _create_warehouse(spark, args).superseded_folders()


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.format(args.format).option("header", "true").save(args.output)
    else:
        rows.show(truncate=40)


def _create_courier_service(settings: dict) -> CourierService:
    return CourierService(http_transport(settings["url"], settings.get("headers", {})))


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        Partitioning(PartitionBy[args.partition_by.upper()], args.key_ranges),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    parser.add_argument(
        "--partition-by",
        choices=("month", "day"),
        default="day",
        help="for tables yet to be made",
    )
    parser.add_argument(
        "--key-ranges",
        type=int,
        default=Partitioning.key_ranges,
        help="for those without a date",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command,
        *folders: str,
        checks_rows: bool = False,
        gives_rows: bool = False,
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, help=_FOLDER_HELP[folder])
        if checks_rows:
            sub.add_argument(
                "--on-error",
                type=OnError,
                choices=list(OnError),
                default=OnError.QUARANTINE,
            )
        if gives_rows:
            sub.add_argument(
                "--output",
                help="a new folder for all rows; without it the first few are shown",
            )
            sub.add_argument(
                "--format", choices=("parquet", "csv", "json"), default="parquet"
            )
        return sub

    sub = add(run, "sources", "warehouse", checks_rows=True)
    sub.add_argument(
        "--changed",
        action="store_true",
        help="refresh the marts only where their orders changed",
    )

    sub = add(stage, "sources", "warehouse", checks_rows=True)
    sub.add_argument(
        "--system", choices=staging.SYSTEMS, help="load only this source system"
    )
    sub.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="load only the deliveries made on this day",
    )
    sub.add_argument(
        "--batch-size",
        type=int,
        help="leave all but about this many rows to later runs",
    )
    sub.add_argument(
        "--rescan",
        action="store_true",
        help="also pick up rows that arrived behind a cursor",
    )

    sub = add(poll, "warehouse", checks_rows=True)
    sub.add_argument("system", choices=("bonus", "courier"))
    sub.add_argument(
        "settings", type=Path, help="JSON file that says how to reach each system"
    )
    sub.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="fetch deliveries made before this time, not now",
    )
    sub.add_argument(
        "--look-back",
        type=int,
        default=CORRECTION_PERIOD.days,
        help="days to read again for corrections",
    )

    sub = add(repair, "sources", "warehouse", gives_rows=True)
    sub.add_argument(
        "--report-only",
        action="store_true",
        help="store the findings, but leave staging as it is",
    )

    sub = add(ingest, "export", "warehouse")
    sub.add_argument("collection", choices=COLLECTIONS)

    sub = add(detail, "warehouse", checks_rows=True)
    sub.add_argument(
        "--skip-key-checks",
        dest="verify",
        action="store_false",
        help="do not verify keys afterwards",
    )

    sub = add(marts, "warehouse", checks_rows=True)
    period = sub.add_mutually_exclusive_group()
    period.add_argument("--month", dest="period", type=_month, metavar="YYYY-MM")
    period.add_argument(
        "--day",
        dest="period",
        type=_day,
        metavar="YYYY-MM-DD",
        help="leaves the ledger alone",
    )
    period.add_argument(
        "--changed",
        action="store_true",
        help="only the days and months whose orders changed",
    )
    sub.add_argument(
        "--grain",
        type=Grain,
        choices=list(Grain),
        default=Grain.ORDER,
        help=Grain.__doc__,
    )

    sub = add(stream, "sources", "warehouse")
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument("--files-per-batch", type=int, default=1000)
    sub.add_argument(
        "--every",
        type=_minutes,
        metavar="MINUTES",
        help="keep running instead of stopping",
    )
    sub.add_argument(
        "--service",
        type=Path,
        metavar="SETTINGS",
        help="take deliveries from the courier service",
    )
    sub.add_argument(
        "--look-back",
        type=int,
        default=CORRECTION_PERIOD.days,
        help="days to read again for corrections",
    )

    sub = add(query, "folder", gives_rows=True)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(map(_described, QUERIES))
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    sub.add_argument(
        "parameters",
        nargs="*",
        metavar="parameter=value",
        help="such as cap=50 or period=2025-02",
    )

    sub = add(score, "warehouse", gives_rows=True)
    sub.add_argument("model", choices=MODEL_INPUTS)
    sub.add_argument(
        "--orders",
        help="a warehouse or source folder to score instead of this warehouse",
    )
    sub.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="only orders placed from then",
    )

    sub = add(repartition, "warehouse")
    sub.add_argument(
        "--rows-per-range",
        type=int,
        default=ROWS_PER_RANGE,
        help="the most that ranges may average",
    )
    sub.add_argument(
        "--dates",
        choices=("month", "day"),
        help="also cut the rows that have a date like this",
    )

    add(status, "warehouse")
    add(batches, "warehouse", gives_rows=True)
    add(superseded, "warehouse")
    return parser


def _get_query_defaults(name: str) -> dict[str, object]:
    """The parameters of a query after its session and folder, with their default values."""
    _, _, *others = inspect.signature(QUERIES[name]).parameters.values()
    return {parameter.name: parameter.default for parameter in others}


def _described(name: str) -> str:
    usage = " ".join(
        [name, *(f"[{parameter}=]" for parameter in _get_query_defaults(name))]
    )
    return f"{usage}\n    {QUERIES[name].__doc__.splitlines()[0]}"


def _parse_query_parameters(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """Each ``parameter=value`` read as the type of that parameter's default."""
    readers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Period: _month,
    }
    values = _get_query_defaults(name)
    for assignment in assignments:
        parameter, _, text = assignment.partition("=")
        if parameter not in values:
            raise SystemExit(f"{name} has no parameter {parameter}")
        kind = type(values[parameter])
        values[parameter] = readers.get(kind, kind)(text)
    return values


def _month(text: str) -> Period:
    first = datetime.strptime(text, "%Y-%m")
    return Period.month(first.year, first.month)


def _day(text: str) -> Period:
    return Period.day(date.fromisoformat(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))
