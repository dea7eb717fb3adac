"""Run the stages, stores, streaming jobs and ready-made queries from the command line."""

import argparse
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackside import queries
from trackside.errors import SettingsError, TracksideError
from trackside.jobs.export import ExportStyle, export
from trackside.jobs.extract import extract
from trackside.jobs.run import STAGES, PipelineRun
from trackside.jobs.sync import sync
from trackside.jobs.transform import transform
from trackside.jobs.weather import weather
from trackside.plans.punctuality.history import CurrentRecordStore
from trackside.plans.stations.starter_lists import write_seed_lists
from trackside.plans.weather.incremental import FeedMonthStore
from trackside.plans.weather.monthly import combine_batch_files
from trackside.session import build_session
from trackside.sinks.destinations import (
    MAX_CONNECTIONS,
    Destination,
    JdbcDatabase,
    ParquetFolder,
    SqliteDatabase,
)
from trackside.sinks.json_batches import HttpReceiver, JsonBatchDestination
from trackside.sources.tables import read_table
from trackside.streaming.runner import run_until_caught_up, start
from trackside.streaming.watching import JOBS, build_streaming_job

log = logging.getLogger("trackside")

_MAX_REPORT_ROWS = 1_000


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        destination = _build_destination(args.to, args.at) if "to" in args else None
        _execute(spark or build_session(), args, destination)
    except TracksideError as error:
        log.error("%s", error)
        return 1
    return 0


def _execute(
    spark: SparkSession, args: argparse.Namespace, destination: Destination | None
) -> None:
    match args.command:
        case "extract":
            folders = args.deliveries, args.raw
            report_df = extract(spark, *folders, args.strict, numbered=args.numbered)
            report_df.show(_MAX_REPORT_ROWS, truncate=False)
        case "transform":
            folders = args.raw, args.processed, args.lists
            report_df = transform(spark, *folders, args.published_headers)
            report_df.show(_MAX_REPORT_ROWS, truncate=False)
        case "weather":
            folders = args.processed, args.archive, args.batches
            weather(spark, *folders, args.strict, args.published_headers)
        case "export":
            export(spark, args.processed, destination, _build_export_style(args))
        case "sync":
            sync(spark, args.processed, destination, _build_export_style(args))
        case "run":
            run = PipelineRun(
                spark, args.inputs, args.folder, destination, _build_export_style(args)
            )
            run.proceed(args.until)
        case "merge":
            records_df = read_table(spark, args.delivery, "regularite_liaisons")
            changed_months = CurrentRecordStore(spark, args.store).merge(
                args.number, records_df
            )
            log.info(
                "Months changed: %s", ", ".join(map(str, changed_months)) or "none"
            )
        case "refresh":
            readings_df = read_table(spark, args.delivery, "weather_daily")
            FeedMonthStore(spark, args.store).apply(args.number, readings_df)
        case "recombine":
            combine_batch_files(
                spark, args.batches, f"{args.processed}/weather_monthly.csv"
            )
        case "stream":
            job = build_streaming_job(spark, args.job, args.tables, args.folder)
            if args.every:
                start(job, processingTime=args.every)
                spark.streams.awaitAnyTermination()
            else:
                run_until_caught_up(job)
        case "starter-lists":
            written = write_seed_lists(spark, args.folder)
            log.info("Wrote: %s", ", ".join(written) or "nothing")
        case "query":
            result_df = getattr(queries, args.name)(spark, args.tables)
            if args.save:
                result_df.write.parquet(args.save)
            else:
                result_df.show()


def _build_export_style(args: argparse.Namespace) -> ExportStyle:
    return ExportStyle(args.as_delivered, args.published_headers)


def _build_destination(sink_type: str, address: str | None) -> Destination:
    """Build the destination. Credentials come from the environment to keep them out of ``ps``."""
    address = address or os.environ.get("TRACKSIDE_DESTINATION")
    if not address:
        raise SettingsError(
            "Give the destination's address with --at or TRACKSIDE_DESTINATION."
        )
    if sink_type in ("sqlite", "parquet"):
        return (
            SqliteDatabase(address) if sink_type == "sqlite" else ParquetFolder(address)
        )
    try:
        credentials = dict(json.loads(os.environ["TRACKSIDE_CREDENTIALS"]))
    except (KeyError, TypeError, ValueError):
        raise SettingsError(
            "Set TRACKSIDE_CREDENTIALS to a JSON object; {} for none."
        ) from None
    if sink_type == "jdbc":
        return JdbcDatabase(address, credentials)
    return JsonBatchDestination(HttpReceiver(address, credentials), MAX_CONNECTIONS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for folder in folders:
            subparser.add_argument(folder, help="a folder")
        return subparser

    extract_cmd = add_command(
        "extract", "land delivered CSV files as raw tables", "deliveries", "raw"
    )
    extract_cmd.add_argument(
        "--numbered", action="store_true", help="keep each record's origin"
    )
    transform_cmd = add_command(
        "transform", "match labels to stations and places", "raw", "processed"
    )
    transform_cmd.add_argument(
        "--lists", help="folder of the two label lists, if not the raw one"
    )
    weather_cmd = add_command(
        "weather", "compute monthly weather per station", "processed", "archive"
    )
    weather_cmd.add_argument(
        "--batches", help="folder in which finished months are kept"
    )
    for cmd in (extract_cmd, weather_cmd):
        cmd.add_argument("--strict", action="store_true", help="fail on faulty input")
    export_cmd = add_command(
        "export", "append the final tables to a destination", "processed"
    )
    sync_cmd = add_command(
        "sync", "send a destination only what has changed", "processed"
    )
    run_cmd = add_command("run", "run or resume all four stages", "inputs", "folder")
    run_cmd.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    for cmd in (export_cmd, sync_cmd, run_cmd):
        cmd.add_argument(
            "--to", required=True, choices=["jdbc", "rest", "sqlite", "parquet"]
        )
        cmd.add_argument("--at", help="the destination's URL or path")
        cmd.add_argument(
            "--as-delivered", action="store_true", help="leave figures as text"
        )
    for cmd in (transform_cmd, weather_cmd, export_cmd, sync_cmd, run_cmd):
        cmd.add_argument(
            "--published-headers", action="store_true", help="as in the files"
        )
    merge_cmd = add_command(
        "merge", "merge records into the current ones", "delivery", "store"
    )
    refresh_cmd = add_command(
        "refresh", "update monthly weather with readings", "delivery", "store"
    )
    for cmd in (merge_cmd, refresh_cmd):
        cmd.add_argument("number", type=int, help="the delivery's number")
    add_command(
        "recombine",
        "rebuild monthly weather from CSV batch files",
        "batches",
        "processed",
    )
    stream_cmd = add_command(
        "stream", "run or resume a streaming job", "tables", "folder"
    )
    stream_cmd.add_argument("--job", required=True, choices=JOBS)
    stream_cmd.add_argument(
        "--every", help='keep running, with a pause such as "1 minute"'
    )
    add_command("starter-lists", "write first alias and foreign-label lists", "folder")
    query_cmd = add_command("query", "run a ready-made query")
    query_cmd.add_argument(
        "name", choices=queries.__all__, metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("tables", help="a folder of Parquet tables")
    query_cmd.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )
    return parser
