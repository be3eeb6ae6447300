"""Load, maintain and query a warehouse of service events.

Results are printed as JSON lines, or written as Parquet with --save-to. The input path, the output
folder and the log level can also be set as PULSELAKE_INPUT_PATH, PULSELAKE_OUTPUT_DIR and
PULSELAKE_LOG_LEVEL.
"""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators import lookups
from pulselake.operators.lineage import Lineage
from pulselake.plans import (
    history,
    incremental,
    metric_tables,
    migration,
    refresh,
    replay,
    retraction,
    settlement,
    statements,
    upsert,
)
from pulselake.plans.named_reports import REPORTS, run_report
from pulselake.queries.catalog import get_saved_queries
from pulselake.queries.events import VERSIONED_TABLES
from pulselake.schemas import EVENTS, LINES, SERVICES
from pulselake.session import build_session
from pulselake.sources.datasets import read_dataset
from pulselake.sources.lines import stream_lines
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming import alerts, ingestion, producers, windows

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Streaming jobs, grouped by whether they validate raw lines, only monitor them, or read typed events.
VALIDATING_STREAMS = {
    "ingest": ingestion.stream_ingest,
    "lines-to-metrics": windows.stream_lines_to_metrics,
    "quality-monitor": producers.stream_quality_monitor,
}
LINE_STREAMS = VALIDATING_STREAMS | {
    "silent-producers": producers.stream_silent_producers
}
EVENT_STREAMS = {
    "upsert-events": ingestion.stream_upsert_events,
    "deduplicate": windows.stream_deduplicate,
    "minute-metrics": windows.stream_minute_metrics,
    "error-alerts": alerts.stream_error_alerts,
    "unfinished-requests": alerts.stream_unfinished_requests,
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("pulselake").setLevel(
        os.environ.get("PULSELAKE_LOG_LEVEL", "INFO").upper()
    )
    try:
        result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_df is None:
        return
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        for (line,) in result_df.select(
            F.to_json(F.struct("*"), _JSON_OPTIONS)
        ).toLocalIterator():
            print(line)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four core tables from JSONL files."""
    refresh.full_refresh(
        spark,
        args.input_path,
        args.output_dir,
        services=args.services,
        numbered=args.number_lines,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest JSONL files that earlier runs have not loaded."""
    options = {
        "merge": args.merge,
        "services": args.services,
        "numbered": args.number_lines,
    }
    incremental.ingest_new_files(spark, args.input_path, args.output_dir, **options)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined lines and recover those that now pass."""
    replay.replay_quarantine(
        Warehouse(spark, args.output_dir), args.services, Lineage()
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Idempotently append a batch of valid events to the history table."""
    batch_df = Table(spark, args.load_path, EVENTS).read()
    history.append_events(Warehouse(spark, args.output_dir), batch_df, args.load_id)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Idempotently upsert a batch of valid events, update metrics and list the changed buckets."""
    warehouse = Warehouse(spark, args.output_dir)
    batch_df = Table(spark, args.load_path, EVENTS).read()
    upsert.correct_metrics(warehouse, batch_df, args.load_id, Lineage())
    return warehouse.metric_corrections.read().filter(F.col("load_id") == args.load_id)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the history table."""
    history.compact_history(Warehouse(spark, args.output_dir), args.dates or None)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the metrics for one event date."""
    warehouse = Warehouse(spark, args.output_dir)
    if args.from_table == warehouse.event_history.name:
        events = retraction.read_active_history(warehouse)
    else:
        events = warehouse.events_valid.read()
    metric_tables.backfill_metrics(warehouse, events, args.date, Lineage())


def _retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retract the rows a loader wrote in a time range and list the affected events."""
    warehouse = Warehouse(spark, args.output_dir)
    request = retraction.Retraction(args.loader, args.start, args.end)
    retraction.retract_load(warehouse, request, Lineage())
    return warehouse.retracted_events.read().filter(F.col("retraction") == request.name)


def _merge_late_events(spark: SparkSession, args: Namespace) -> None:
    """Merge late events from the minute-metrics stream into its metrics."""
    warehouse = Warehouse(spark, args.output_dir)
    settlement.settle_stream_metrics(warehouse, Lineage(), drained=args.drained)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate older event tables to a new version and point events_latest at it."""
    tables = {name: read_dataset(spark, args.data_dir, name) for name in args.tables}
    migration.migrate_versions(Warehouse(spark, args.output_dir), tables, args.version)


def _list_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the events that match all given filters."""
    events = Warehouse(spark, args.output_dir).events.read()
    return lookups.list_events(events, event_type=args.event_type, **_get_filters(args))


def _get_event(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch one event by its id."""
    return lookups.get_event(
        Warehouse(spark, args.output_dir).events.read(), args.event_id
    )


def _list_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored minute metrics that match all given filters."""
    return lookups.list_metrics(
        Warehouse(spark, args.output_dir).metrics.read(), **_get_filters(args)
    )


def _aggregate_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the count, mean latency and error rate of the matching events."""
    events = Warehouse(spark, args.output_dir).events.read()
    return lookups.aggregate_metrics(events, **_get_filters(args))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over events_valid, events_invalid, events, metrics and events_latest."""
    return statements.query_tables(
        Warehouse(spark, args.output_dir), args.query, args.parameters
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    if args.job in EVENT_STREAMS or args.parquet:
        schema = EVENTS if args.job in EVENT_STREAMS else LINES
        source = Table(spark, args.input_path, schema).read_stream(args.max_files)
    else:
        source = stream_lines(spark, args.input_path, args.max_files)
    options = {"services": args.services} if args.job in VALIDATING_STREAMS else {}
    build_job = (LINE_STREAMS | EVENT_STREAMS)[args.job]
    job = build_job(source, args.output_dir, args.checkpoint_dir, **options)
    if args.drain:
        job.drain()
    elif args.every is None:
        job.run()
    else:
        job.start(timedelta(seconds=args.every))
        spark.streams.awaitAnyTermination()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the warehouse."""
    return run_report(Warehouse(spark, args.output_dir), args.name)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a saved query on the tables in a data folder."""
    return get_saved_queries()[args.name](spark, args.data_dir)


def _get_filters(args: Namespace) -> dict[str, Any]:
    return {
        name: getattr(args, name)
        for name in ("service", "start_ts", "end_ts", "services")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pulselake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    source = _path_option(
        "--input-path", "PULSELAKE_INPUT_PATH", "the file or folder to read"
    )
    output = _path_option(
        "--output-dir", "PULSELAKE_OUTPUT_DIR", "the folder of the warehouse"
    )
    validation, result, filters, load, lineage = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lineage.add_argument(
        "--number-lines",
        action="store_true",
        help="store each line's index in its file as line_id",
    )
    validation.add_argument(
        "--admit",
        dest="services",
        action="append",
        default=list(SERVICES),
        metavar="SERVICE",
        help="accept this service too; may be repeated",
    )
    result.add_argument("--save-to", help="write the result to this new Parquet folder")
    filters.add_argument("--service")
    for flag in ("--start-ts", "--end-ts"):
        filters.add_argument(
            flag, type=datetime.fromisoformat, help="inclusive; UTC by default"
        )
    load.add_argument("load_path", help="Parquet files with the events schema")
    load.add_argument("--load-id", required=True, help="a load is applied once per id")

    add_command("refresh", _refresh, source, output, validation, lineage)
    add_command("ingest", _ingest, source, output, validation, lineage).add_argument(
        "--merge", action="store_true", help="keep events and metrics up to date too"
    )
    add_command("replay", _replay, output, validation)
    add_command("append", _append, load, output)
    add_command("merge", _merge, load, output, result)
    add_command("compact", _compact, output).add_argument(
        "dates", nargs="*", type=date.fromisoformat
    )
    backfill = add_command("backfill", _backfill, output)
    backfill.add_argument("date", type=date.fromisoformat)
    backfill.add_argument(
        "--from-table",
        choices=["events_valid", "event_history"],
        default="events_valid",
    )
    retract = add_command("retract", _retract, output, result)
    retract.add_argument("loader", help="its processed_by")
    retract.add_argument(
        "start", type=datetime.fromisoformat, help="the first processed_at"
    )
    retract.add_argument("end", type=datetime.fromisoformat, help="exclusive")
    add_command("settle", _merge_late_events, output).add_argument(
        "--drained",
        action="store_true",
        help="the stream has ended: check and settle all rows",
    )
    migrate = add_command("migrate", _migrate, output)
    migrate.add_argument("version", type=int)
    migrate.add_argument("tables", nargs="+", choices=VERSIONED_TABLES)
    migrate.add_argument("--data-dir", required=True)

    lookup_parents = (output, filters, validation, result)
    add_command("list-events", _list_events, *lookup_parents).add_argument(
        "--event-type"
    )
    add_command("get-event", _get_event, output, result).add_argument("event_id")
    add_command("list-metrics", _list_metrics, *lookup_parents)
    add_command("aggregate-metrics", _aggregate_metrics, *lookup_parents)
    sql = add_command("sql", _sql, output, result)
    sql.add_argument("query")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        default=(),
        help="a JSON array for ?, or object for :name",
    )
    report = add_command("report", _report, output, result)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    query = add_command("query", _query, result)
    query.add_argument(
        "name", choices=sorted(get_saved_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data-dir", required=True)
    _add_stream_options(add_command("stream", _stream, source, output, validation))
    return parser


def _path_option(flag: str, env_var: str, help_text: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    default = os.environ.get(env_var)
    parser.add_argument(
        flag, default=default, required=not default, help=f"{help_text} (${env_var})"
    )
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=[*LINE_STREAMS, *EVENT_STREAMS])
    parser.add_argument("--checkpoint-dir", required=True)
    parser.add_argument(
        "--parquet", action="store_true", help="lines come as Parquet, not JSONL"
    )
    parser.add_argument("--max-files", type=int, help="the most files in one batch")
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    trigger.add_argument(
        "--drain", action="store_true", help="the feed has ended: close all windows"
    )
