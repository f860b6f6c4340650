"""Plans for loading exports, applying batches to existing tables and previewing loads."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import ENROLLMENT, IS_VALID_RECORD, SUBMISSION, parse_raw_rows
from rollbook.functions.emails import all_emails
from rollbook.functions.payload import with_json_fields
from rollbook.functions.sql import exprs, time_literal
from rollbook.functions.text import to_integer_id
from rollbook.jobs import watermarks
from rollbook.jobs.load import load_inbox, load_raw, quarantine_export_lines
from rollbook.jobs.replay import replay_repairs
from rollbook.operators.identity import user_addresses
from rollbook.operators.joins import lookup
from rollbook.operators.lines import (
    IS_GOOD,
    classify_lines,
    last_line_per_id,
    non_blank_lines,
    with_watermarks,
)
from rollbook.operators.merge import with_merge_actions
from rollbook.plans.common import records, reporting_database, run_timestamp
from rollbook.plans.curation import SUBMISSION_COLUMNS
from rollbook.reports import loads, values
from rollbook.runtime import checkpoint, run_in_parallel, stage_with_metrics, union_all
from rollbook.schemas import (
    EXPORT_QUARANTINE,
    FEEDS,
    RAW,
    REPLAYED_LINE,
    WATERMARK,
    Table,
    columns,
    raw_table,
    row_quarantine,
)
from rollbook.sources import jdbc
from rollbook.sources.extracts import REPAIRS, Extracts
from rollbook.sources.jsonl import list_deliveries, read_inbox, with_line_numbers
from rollbook.sources.warehouse import Warehouse

_ENROLLMENTS = Table(
    "cur.enrollment",
    columns(
        enrollment_id="bigint!",
        user_id="bigint",
        course_id="bigint",
        status="string",
        raw_updated_at="time",
        ingested_at="time",
    ),
    ("enrollment_id",),
)

_USER_ADDRESSES = Table(
    "cur.user_address",
    columns(user_id="bigint!", address="string!", origin="string!"),
    ("user_id",),
)


def load_raw_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pending exports, ignoring watermarks, and return the four raw tables."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(*RAW.values())
    load_inbox(warehouse, extracts.inbox(), incremental=False)
    return _read_raw_layer(warehouse)


def load_raw_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports file by file, each starting from its feed's watermark, and return the four raw tables."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(*RAW.values(), WATERMARK)
    load_inbox(warehouse, extracts.inbox(), incremental=True)
    return _read_raw_layer(warehouse)


def load_raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report written, skipped and failed line counts and old and new watermarks per file in an incremental load."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(WATERMARK)
    report = checkpoint(loads.file_reports(_lines_with_watermarks(extracts, "verdict")))
    max_watermarks = (
        report.filter("new_watermark IS NOT NULL")
        .groupBy("feed")
        .agg(*exprs("max(new_watermark)"))
        .collect()
    )
    watermarks.write_watermarks(
        warehouse,
        {watermarks.load_source(feed): watermark for feed, watermark in max_watermarks},
        run_timestamp(1),
    )
    return report.select(
        "feed",
        "delivered_at",
        "success",
        "skipped",
        "failed",
        "last_watermark",
        "new_watermark",
    )


def load_raw_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user exports into a new raw table keyed by SIS user ID, using a nested field as the update time."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    table = raw_table("raw.sis_users")
    deliveries = list_deliveries(spark, extracts.inbox("users"), "users")
    load_raw(
        warehouse,
        deliveries,
        table.name,
        id_field="sis_user_id",
        updated_field="audit.synced_at",
    )
    return warehouse.read(table)


def watermark_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four feeds, preserving existing watermarks, and return the watermark table."""
    warehouse = Extracts(spark, data_dir).sandbox(WATERMARK)
    watermarks.register_sources(
        warehouse, map(watermarks.load_source, FEEDS), run_timestamp(1)
    )
    return warehouse.read(WATERMARK)


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, non-blank lines of every JSONL export with their original line numbers."""
    lines = checkpoint(read_inbox(spark, Extracts(spark, data_dir).inbox()))
    numbered_lines = with_line_numbers(
        non_blank_lines(lines), lines, ["feed", "delivered_at"]
    )
    return numbered_lines.select("feed", "delivered_at", "line_no", "line_text")


def raw_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid export line to a raw row with its ID, payload and update timestamp."""
    lines = classify_lines(Extracts(spark, data_dir).export_lines())
    return lines.filter(IS_GOOD).select(
        "line_id", "feed", "id", "raw_payload", "updated_at"
    )


def json_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows by payload kind, including how many have a suspect ID."""
    tables = _read_raw_tables(Extracts(spark, data_dir))
    return loads.stacked(
        {feed: loads.payload_validity(raw_df) for feed, raw_df in tables.items()}
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines that cannot be loaded and return them with their rejection reasons."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    quarantine_export_lines(warehouse, classify_lines(extracts.export_lines()))
    return warehouse.read(EXPORT_QUARANTINE)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows with an invalid ID or payload, across all feeds."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()

    def quarantine_invalid_rows(feed: str) -> DataFrame:
        table = row_quarantine(RAW[feed].name)
        warehouse.overwrite(
            table, parse_raw_rows(extracts.raw(feed)).filter(f"NOT {IS_VALID_RECORD}")
        )
        return warehouse.read(table).selectExpr(
            f"'{feed}' AS feed", "id", "ingested_at", "bad_id", "payload_kind"
        )

    return union_all(
        run_in_parallel(
            spark, *(partial(quarantine_invalid_rows, feed) for feed in FEEDS)
        )
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into a typed enrollment table (SCD Type 1) and return each row with its merge `action`."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    changes = ENROLLMENT.records(
        _last_good_lines(extracts, ENROLLMENT.feed), *ENROLLMENT.fields
    )
    _, source = run_in_parallel(
        spark,
        lambda: warehouse.overwrite(
            _ENROLLMENTS, records(extracts, ENROLLMENT, *ENROLLMENT.fields)
        ),
        lambda: checkpoint(
            changes.selectExpr("*", f"{time_literal(run_timestamp(1))} AS ingested_at")
        ),
    )
    before = warehouse.read(_ENROLLMENTS)
    warehouse.merge(_ENROLLMENTS, source, preserve=["ingested_at"])
    return with_merge_actions(
        warehouse.read(_ENROLLMENTS), before, source, _ENROLLMENTS.key
    )


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all email addresses of each exported user and return the full address table."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    exported_users = with_json_fields(
        _last_good_lines(extracts, "users").selectExpr(
            f"{to_integer_id('id')} AS user_id", "raw_payload"
        ),
        "raw_payload",
        lambda payload: {"addresses": all_emails(payload)},
    )

    def explode_addresses(users: DataFrame, origin: str) -> DataFrame:
        return users.filter("user_id IS NOT NULL").selectExpr(
            "user_id", "explode(addresses) AS address", f"'{origin}' AS origin"
        )

    _, batch = run_in_parallel(
        spark,
        lambda: warehouse.overwrite(
            _USER_ADDRESSES,
            explode_addresses(user_addresses(extracts.raw("users")), "stored"),
        ),
        lambda: checkpoint(explode_addresses(exported_users, "batch")),
    )
    warehouse.replace(_USER_ADDRESSES, batch)
    return warehouse.read(_USER_ADDRESSES)


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw courses to a relational database over JDBC and read them back."""
    database = reporting_database(spark)
    table = RAW["courses"]
    jdbc.publish_table(
        Extracts(spark, data_dir).read(table), database, "published_courses"
    )
    return jdbc.import_table(spark, database, "published_courses", table.schema)


def jdbc_keyed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored submissions into a JDBC fact table, then the exports a month later, and read it back."""
    extracts = Extracts(spark, data_dir)
    database = reporting_database(spark)
    table_name = "published_submissions"
    second_run_time = run_timestamp(1)
    for raw_df, now in (
        (extracts.raw(SUBMISSION.feed), second_run_time - timedelta(days=30)),
        (_last_good_lines(extracts, SUBMISSION.feed), second_run_time),
    ):
        timestamp_exprs = (
            f"{time_literal(now)} AS {column}"
            for column in ("updated_at", "ingested_at")
        )
        staged_df, _ = stage_with_metrics(
            SUBMISSION.records(raw_df).selectExpr(
                SUBMISSION.id_column, *SUBMISSION_COLUMNS, *timestamp_exprs
            )
        )
        jdbc.merge_table(
            staged_df,
            database,
            table_name,
            [SUBMISSION.id_column],
            preserve=["ingested_at"],
        )
    return jdbc.import_table(spark, database, table_name, staged_df.schema)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, replay the repairs six days later, and return the raw rows and still-quarantined lines."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(*RAW.values())
    lines = extracts.export_lines()
    run_in_parallel(
        spark,
        lambda: load_inbox(warehouse, extracts.inbox(), incremental=False),
        lambda: quarantine_export_lines(warehouse, classify_lines(lines)),
    )
    replay_repairs(warehouse, extracts.read(REPAIRS), lines, run_timestamp(7))
    raw_df = _read_raw_layer(warehouse)
    replayed = (
        warehouse.read(REPLAYED_LINE)
        .filter("outcome = 'loaded'")
        .select("feed", "id", "line_id")
    )
    quarantined = warehouse.read(EXPORT_QUARANTINE).selectExpr(
        "'quarantine' AS target", "feed", "line_id", "reason"
    )
    raw_with_lineage = lookup(
        raw_df, replayed, ["feed", "id"], same_keys=raw_df
    ).selectExpr("'raw' AS target", "*")
    return raw_with_lineage.unionByName(quarantined, allowMissingColumns=True)


def export_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in scores, states, flags and terms between each export file and the stored rows."""
    extracts = Extracts(spark, data_dir)
    lines = classify_lines(
        extracts.export_lines(*(entity.feed for entity, _ in values.MONITORED_FIELDS))
    )
    return values.value_drift(_read_raw_tables(extracts), lines)


def watermark_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving lines that an incremental load would skip, flagging IDs that were never ingested."""
    extracts = Extracts(spark, data_dir)
    return loads.skipped_lines(
        _lines_with_watermarks(extracts, "line_id", "id"), _read_raw_tables(extracts)
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs whose rows would differ between incremental and full loads, to help decide on a backfill."""
    extracts = Extracts(spark, data_dir)
    lines = _lines_with_watermarks(extracts, "line_id", "id", "verdict", "raw_payload")
    return loads.watermark_losses(lines, _read_raw_tables(extracts))


def watermark_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines timestamped after delivery and count the later lines their file's inflated watermark would skip."""
    extracts = Extracts(spark, data_dir)
    lines = classify_lines(extracts.export_lines()).drop("line_text", "raw_payload")
    return loads.clock_skew(
        checkpoint(lines), watermarks.get_watermarks_by_feed(extracts.read(WATERMARK))
    )


def export_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of stored submissions that loading the exports would set, clear or change."""
    extracts = Extracts(spark, data_dir)
    lines = classify_lines(extracts.export_lines(SUBMISSION.feed))
    return loads.field_changes(SUBMISSION, extracts.raw(SUBMISSION.feed), lines)


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known version of each submission's score and state, with its validity interval."""
    extracts = Extracts(spark, data_dir)
    lines = classify_lines(extracts.export_lines(SUBMISSION.feed))
    return loads.version_history(
        SUBMISSION, extracts.raw(SUBMISSION.feed), lines, ["score", "workflow_state"]
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's top-level fields and JSON types, flagging those added to or missing from the exports."""
    extracts = Extracts(spark, data_dir)
    return loads.payload_drift(
        _read_raw_tables(extracts), classify_lines(extracts.export_lines())
    )


def field_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, successful casts and failed casts for each non-string submission field."""
    non_string_fields = [name for name in SUBMISSION.fields if name != "workflow_state"]
    return loads.conversion_audit(
        SUBMISSION, Extracts(spark, data_dir).raw(SUBMISSION.feed), non_string_fields
    )


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of submissions for each nightly load."""
    return loads.daily_ingest_lag(
        records(Extracts(spark, data_dir), SUBMISSION, "submitted_at")
    )


def _read_raw_layer(warehouse: Warehouse) -> DataFrame:
    return loads.stacked({feed: warehouse.read(table) for feed, table in RAW.items()})


def _read_raw_tables(extracts: Extracts) -> dict[str, DataFrame]:
    return {feed: extracts.raw(feed) for feed in FEEDS}


def _last_good_lines(extracts: Extracts, feed: str) -> DataFrame:
    return last_line_per_id(classify_lines(extracts.export_lines(feed)).filter(IS_GOOD))


def _lines_with_watermarks(extracts: Extracts, *extra_columns: str) -> DataFrame:
    lines = classify_lines(extracts.export_lines()).select(
        "feed", "delivered_at", "updated_at", *extra_columns
    )
    return with_watermarks(
        checkpoint(lines), watermarks.get_watermarks_by_feed(extracts.read(WATERMARK))
    )
