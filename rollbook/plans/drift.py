"""Plans for schema snapshots and drift detection across all site catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.drift import watch_catalog
from rollbook.operators import drift
from rollbook.plans.common import run_timestamp
from rollbook.reports.operations import latest_changes
from rollbook.runtime import checkpoint
from rollbook.schemas import SCHEMA_CHANGE_LOG, SCHEMA_SNAPSHOT
from rollbook.sources.extracts import CATALOG, Extracts


def schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON schema snapshot of each catalog table and read it back as one row per column."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    warehouse.append(
        SCHEMA_SNAPSHOT, drift.take_snapshots(extracts.read(CATALOG), run_timestamp(1))
    )
    return (
        drift.with_snapshot_columns(warehouse.read(SCHEMA_SNAPSHOT))
        .selectExpr(
            "table_name",
            "CAST(size(columns) AS bigint) AS column_count",
            "inline(columns)",
        )
        .selectExpr(
            "table_name",
            "name AS column_name",
            "int(ordinal) AS ordinal",
            "data_type",
            *(
                f"int({field}) AS {field}"
                for field in ("char_max_length", "numeric_precision", "numeric_scale")
            ),
            "is_nullable",
            "`default` AS column_default",
            "`collation` AS collation_name",
            "column_count",
        )
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest snapshot and whether it is a usable baseline for drift detection."""
    latest = drift.latest_snapshots(Extracts(spark, data_dir).read(SCHEMA_SNAPSHOT))
    return drift.with_snapshot_columns(latest).selectExpr(
        "table_name",
        "snapshot_time",
        "snapshots",
        "columns IS NOT NULL AS usable",
        "CAST(array_size(columns) AS bigint) AS column_count",
        "array_join(columns.name, ',') AS column_names",
    )


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current catalog with each table's latest snapshot and return the logged change events."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(SCHEMA_SNAPSHOT)
    watch_catalog(warehouse, extracts.read(CATALOG), now=run_timestamp(1))
    type_exprs = (
        f"get_json_object(change_detail_json, '$.{side}.data_type') AS {side}_type"
        for side in ("before", "after")
    )
    return warehouse.read(SCHEMA_CHANGE_LOG).selectExpr(
        "table_name", "change_type", "column_name", "changed_attributes", *type_exprs
    )


def breaking_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current schema changes that can break loads or reports."""
    extracts = Extracts(spark, data_dir)
    current = drift.take_snapshots(extracts.read(CATALOG), run_timestamp(1))
    return drift.breaking_changes(
        drift.changes_since(extracts.read(SCHEMA_SNAPSHOT), current, run_timestamp(1))
    )


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full change log by comparing each stored snapshot with the previous one."""
    events = drift.change_history(Extracts(spark, data_dir).read(SCHEMA_SNAPSHOT))
    return events.select(
        "table_name", "detected_at", "change_type", "column_name", "changed_attributes"
    )


def v_schema_changes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently detected set of schema changes for each table."""
    events = latest_changes(checkpoint(schema_drift_history(spark, data_dir)))
    return events.select(
        "table_name", "change_type", "column_name", "detected_at", "changed_attributes"
    )
