"""Streaming jobs that replay the extracts in two batches, restarting the query in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.curation import HAS_KEYS, build_curated_sandbox
from rollbook.plans.identity import read_identity_tables
from rollbook.runtime import create_scratch_folder
from rollbook.schemas import (
    CHECK_RESULT,
    FACT_SUBMISSION,
    JOB_RUN,
    RAW,
    SCHEMA_SNAPSHOT,
    WATERMARK,
)
from rollbook.sources.extracts import Extracts
from rollbook.sources.jsonl import write_inbox
from rollbook.streaming import exports, monitoring, submissions
from rollbook.streaming.identity import identity_stream
from rollbook.streaming.replay import split_by_time, replay


def stream_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first JSONL export, restart to load the rest, and return the raw submissions."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(RAW["submissions"], WATERMARK)
    inbox = create_scratch_folder(spark)
    for lines in split_by_time(
        extracts.export_lines("submissions"), "delivered_at", cut="min({})"
    ):
        write_inbox(lines, inbox)
        exports.raw_load_stream(warehouse, inbox, "submissions").catch_up()
    warehouse.apply_queued(RAW["submissions"])
    return warehouse.read(RAW["submissions"])


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed submission exports into the fact table and return each fact with its latest source line ID."""
    extracts = Extracts(spark, data_dir)
    warehouse = build_curated_sandbox(extracts)
    lines = extracts.export_lines("submissions")
    replay(
        lines,
        "delivered_at",
        lambda stream: submissions.fact_stream(warehouse, stream).catch_up(),
    )
    facts = warehouse.read(FACT_SUBMISSION).join(
        warehouse.read(submissions.FACT_LINES), "submission_id", "left"
    )
    return facts.selectExpr(
        "submission_id",
        "user_id",
        "course_id",
        "score",
        "on_time_flag",
        "raw_updated_at",
        *HAS_KEYS,
        "line_id",
    )


def stream_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user exports and map each user with an email to the primary user for that email."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(RAW["users"])
    replay(
        extracts.export_lines("users"),
        "delivered_at",
        lambda stream: identity_stream(warehouse, stream).catch_up(),
    )
    return read_identity_tables(warehouse).selectExpr(
        "user_id",
        "email_normalized",
        "coalesce(primary_user_id, user_id) AS primary_user_id",
        "target = 'map' AS is_primary",
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of valid, blank and rejected lines for each export file."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    replay(
        extracts.export_lines(),
        "delivered_at",
        lambda stream: exports.feed_quality_stream(warehouse, stream).catch_up(),
    )
    return warehouse.read(exports.FEED_QUALITY)


def stream_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only log of distinct record versions in the exports."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    return replay(
        extracts.export_lines(),
        "delivered_at",
        lambda stream: exports.log_versions(warehouse, stream),
    )


def stream_submission_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily submission counts and scores per course, updated as submissions change."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    lines = extracts.export_lines("submissions")
    replay(
        lines,
        "delivered_at",
        lambda stream: submissions.daily_submissions_stream(
            warehouse, stream
        ).catch_up(),
    )
    return warehouse.read(submissions.DAILY_SUBMISSIONS)


def stream_dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream data quality check results and return the alerts they open and clear."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(JOB_RUN)
    results = extracts.read(CHECK_RESULT).drop("details_json", "sample_keys")
    replay(
        results,
        "created_at",
        lambda stream: monitoring.alert_stream(warehouse, stream).catch_up(),
    )
    return warehouse.read(monitoring.ALERTS)


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream schema snapshots and return running schema drift counts per table."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    snapshots = extracts.read(SCHEMA_SNAPSHOT)
    replay(
        snapshots,
        "snapshot_time",
        lambda stream: monitoring.drift_stream(warehouse, stream).catch_up(),
    )
    return warehouse.read(monitoring.DRIFT_STATES).drop("snapshot_time", "schema_json")
