"""Command-line interface with one subcommand per job. Job reports are printed as JSON."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from rollbook.functions.sql import time_literal
from rollbook.functions.text import parse_utc
from rollbook.jobs.audit import audited, serialize_json
from rollbook.jobs.curate import BuildReport, build_curated, build_enrollment_fact
from rollbook.jobs.cycle import CycleReport, run_cycle
from rollbook.jobs.deletions import apply_deletions
from rollbook.jobs.drift import (
    DEFAULT_WATCH_LIST,
    DriftReport,
    detect_database_drift,
    detect_table_drift,
)
from rollbook.jobs.identity import build_identity_map
from rollbook.jobs.load import LoadReport, load_raw
from rollbook.jobs.quality import DEFAULT_JOB_NAME, run_checks
from rollbook.jobs.replay import ReplayReport, replay_repairs
from rollbook.reports.operations import register_views
from rollbook.runtime import build_session, utc_now
from rollbook.schemas import FEEDS, RAW_COLUMNS, Table
from rollbook.sources import jdbc
from rollbook.sources.jsonl import Delivery
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.exports import raw_load_stream

Job = Callable[[Warehouse, argparse.Namespace], Any]


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    report = options.job(
        Warehouse(build_session(f"rollbook {options.command}"), options.warehouse),
        options,
    )
    if report is not None:
        print(serialize_json(report))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "warehouse", help="the folder that holds the warehouse's tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser

    load_parser = add_command(
        "load",
        _with_audit(_run_load, LoadReport.read_and_written),
        "upsert a JSONL export into a raw table",
    )
    load_parser.add_argument("export", help="a JSONL file, or a folder of its parts")
    load_parser.add_argument("table", help="the raw table, such as raw.users")
    load_parser.add_argument(
        "--id-field", default="id", help="the top-level member that identifies a line"
    )
    load_parser.add_argument(
        "--updated-field",
        default="updated_at",
        help="the dotted path of a line's change time",
    )
    load_parser.add_argument(
        "--watermark",
        metavar="SOURCE",
        help="load incrementally under this mark, such as load:users",
    )
    load_parser.add_argument(
        "--delivered-at", type=parse_utc, help="when the export arrived; by default now"
    )

    add_command(
        "identity",
        _with_audit(lambda warehouse, _: build_identity_map(warehouse)),
        "resolve users by email",
    )

    curate_parser = add_command(
        "curate",
        _with_audit(_run_curate, BuildReport.read_and_written),
        "build the star schema",
    )
    curate_parser.add_argument(
        "--since",
        help="read raw rows ingested from this ISO-8601 time on, not from the stored mark",
    )

    add_command(
        "enrollments", _with_audit(_run_enrollments), "rebuild the enrollment fact"
    )

    snapshot_parser = add_command(
        "snapshot",
        _with_audit(_run_snapshot),
        "snapshot table schemas and log their drift",
    )
    snapshot_parser.add_argument(
        "tables",
        nargs="*",
        default=DEFAULT_WATCH_LIST,
        help="by default the main tables",
    )
    snapshot_parser.add_argument(
        "--url", help="watch tables of the database at this JDBC address instead"
    )

    check_parser = add_command("check", _run_check, "run the quality checks")
    check_parser.add_argument(
        "--job-name",
        default=DEFAULT_JOB_NAME,
        help="the name under which the run is audited",
    )

    cycle_parser = add_command(
        "cycle",
        _with_audit(_run_cycle),
        "load an inbox and run all other jobs in order",
    )
    cycle_parser.add_argument(
        "inbox",
        help="a folder with exports at feed=<feed>/delivered=<YYYY-MM-DDThhmmss>",
    )

    follow_parser = add_command(
        "follow", _run_follow, "keep loading a feed's exports as they arrive"
    )
    follow_parser.add_argument("inbox")
    follow_parser.add_argument("feed", choices=FEEDS)

    for ingest_parser in (load_parser, cycle_parser, follow_parser):
        ingest_parser.add_argument(
            "--restamp",
            action="store_true",
            help="let incremental builds see updated rows",
        )

    publish_parser = add_command(
        "publish",
        _with_audit(_run_publish),
        "create or replace a table's copy in a relational database",
    )
    publish_parser.add_argument("table")
    publish_parser.add_argument("url", help="the database's JDBC address")
    publish_parser.add_argument(
        "--as", dest="name", help="the table's name in the database; by default its own"
    )
    publish_parser.add_argument(
        "--batch-size", type=int, default=jdbc.BATCH_SIZE, help="rows per insert"
    )
    publish_parser.add_argument(
        "--key",
        nargs="+",
        help="merge on these columns instead, so that readers see no gap",
    )
    publish_parser.add_argument(
        "--since",
        type=parse_utc,
        help="with --key, send only the rows updated from this time on",
    )

    import_parser = add_command(
        "import",
        _with_audit(_run_import),
        "replace a table's rows by those of a relational table",
    )
    import_parser.add_argument(
        "table",
        help="an existing table keeps its columns, and a new one gets those of a raw table",
    )
    import_parser.add_argument("url", help="the database's JDBC address")
    import_parser.add_argument(
        "--from",
        dest="name",
        help="the table's name in the database; by default the same",
    )
    import_parser.add_argument(
        "--split-by",
        default=jdbc.SHARD_COLUMN,
        help="the integer column that divides the reading",
    )
    import_parser.add_argument(
        "--bounds",
        nargs=2,
        type=int,
        default=(0, jdbc.SHARDS),
        help="that column's rough range",
    )

    replay_parser = add_command(
        "replay",
        _with_audit(_run_replay),
        "load quarantined export lines that have been repaired",
    )
    replay_parser.add_argument(
        "repairs",
        help="a Parquet table of repair_id, line_id, repaired_at and line_text",
    )
    replay_parser.add_argument(
        "lines", help="the Parquet table of the export lines that were loaded"
    )

    delete_parser = add_command(
        "delete",
        _with_audit(_run_delete),
        "apply the source's deletion notices to all layers",
    )
    delete_parser.add_argument(
        "notices", help="a Parquet table of feed, id and deleted_at"
    )

    add_command("status", _run_status, "show the monitoring views")
    return parser


def _with_audit(
    job: Job, count_records: Callable[[Any], tuple[int, int]] | None = None
) -> Job:
    """Wrap a job in an audited run. Steps still commit individually, so a failed run keeps its progress."""

    def run_audited(warehouse: Warehouse, options: argparse.Namespace) -> Any:
        with audited(warehouse, options.command) as run:
            options.job_run_id = run.job_run_id
            run.metrics["report"] = report = job(warehouse, options)
            if count_records:
                run.records_read, run.records_written = count_records(report)
        return report

    return run_audited


def _run_load(warehouse: Warehouse, options: argparse.Namespace) -> LoadReport:
    return load_raw(
        warehouse,
        [Delivery(options.delivered_at or utc_now(), options.export)],
        options.table,
        id_field=options.id_field,
        updated_field=options.updated_field,
        incremental=options.watermark is not None,
        source_name=options.watermark,
        restamp=options.restamp,
    )


def _run_curate(warehouse: Warehouse, options: argparse.Namespace) -> BuildReport:
    return build_curated(warehouse, options.since)


def _run_enrollments(warehouse: Warehouse, _: argparse.Namespace) -> dict[str, int]:
    batch = build_enrollment_fact(warehouse)
    return {"enrollments_parsed": batch.parsed, "rejected": batch.rejected}


def _run_snapshot(warehouse: Warehouse, options: argparse.Namespace) -> DriftReport:
    if options.url:
        return detect_database_drift(
            warehouse, jdbc.Database(options.url), options.tables, options.job_run_id
        )
    return detect_table_drift(warehouse, options.tables, job_run_id=options.job_run_id)


def _run_check(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, Any]:
    return run_checks(warehouse, options.job_name).metrics


def _run_cycle(warehouse: Warehouse, options: argparse.Namespace) -> CycleReport:
    return run_cycle(warehouse, options.inbox, restamp=options.restamp)


def _run_follow(warehouse: Warehouse, options: argparse.Namespace) -> None:
    raw_load_stream(warehouse, options.inbox, options.feed, options.restamp).follow()


def _run_publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    df = warehouse.read(options.table)
    database = jdbc.Database(options.url)
    if options.key:
        changed_df = (
            df.filter(f"updated_at >= {time_literal(options.since)}")
            if options.since
            else df
        )
        jdbc.merge_table(
            changed_df,
            database,
            options.name or options.table,
            options.key,
            batch_size=options.batch_size,
        )
    else:
        jdbc.publish_table(
            df, database, options.name or options.table, options.batch_size
        )


def _run_import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    schema = (
        warehouse.schema(options.table)
        if warehouse.exists(options.table)
        else RAW_COLUMNS
    )
    database = jdbc.Database(options.url)
    split_by = (options.split_by, *options.bounds)
    df = jdbc.import_table(
        warehouse.spark,
        database,
        options.name or options.table,
        schema,
        split_by=split_by,
    )
    warehouse.overwrite(Table(options.table, schema), df)


def _run_replay(warehouse: Warehouse, options: argparse.Namespace) -> ReplayReport:
    reader = warehouse.spark.read
    return replay_repairs(
        warehouse, reader.parquet(options.repairs), reader.parquet(options.lines)
    )


def _run_delete(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, int]:
    return apply_deletions(warehouse, warehouse.spark.read.parquet(options.notices))


def _run_status(warehouse: Warehouse, _: argparse.Namespace) -> None:
    for view in register_views(warehouse):
        print(view)
        for row in warehouse.spark.table(view).toLocalIterator():
            print(serialize_json(row.asDict()))
