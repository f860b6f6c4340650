"""Propagate source deletions through the raw, identity and curated layers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.functions.text import to_integer_id
from rollbook.jobs import curate
from rollbook.jobs.audit import reporting
from rollbook.jobs.identity import build_identity_map
from rollbook.operators.joins import prefilter_by_keys
from rollbook.operators.merge import anti_join
from rollbook.runtime import run_in_parallel, stage_with_metrics, utc_now
from rollbook.schemas import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT_ENROLLMENT,
    FACT_SUBMISSION,
    FEEDS,
    IDENTITY_EXCEPTIONS,
    IDENTITY_MAP,
    RAW,
    row_quarantine,
)
from rollbook.sources.warehouse import Warehouse

_DERIVED_TABLES = (
    IDENTITY_MAP,
    IDENTITY_EXCEPTIONS,
    DIM_STUDENT,
    DIM_COURSE,
    FACT_SUBMISSION,
    FACT_ENROLLMENT,
)


@reporting
def apply_deletions(
    warehouse: Warehouse, notices: DataFrame, now: datetime | None = None
) -> dict[str, int]:
    """Apply deletion notices (`feed`, `id`, `deleted_at`) atomically and return the deleted row count per table.

    A notice deletes all raw rows with its id, unless any was updated after `deleted_at`. Deletes do not cascade:
    facts for a deleted user or course are retained with a null dimension key. When a primary account is deleted,
    the new primary is added to the student dimension. Remaining rows keep their keys and original insert
    timestamps, and surrogate keys are never reused.
    """
    now, spark = now or utc_now(), warehouse.spark
    with warehouse.transaction() as txn:
        original_dfs = {
            table: txn.read(table)
            for table in (*RAW.values(), *_DERIVED_TABLES)
            if txn.exists(table)
        }
        raw_id_dfs = run_in_parallel(
            spark, *(partial(_delete_raw_rows, txn, notices, feed) for feed in FEEDS)
        )
        deleted_ids = {
            feed: df.selectExpr(to_integer_id("id"))
            for feed, df in zip(FEEDS, raw_id_dfs, strict=True)
        }
        run_in_parallel(
            spark,
            lambda: _resolve_students(txn, now),
            lambda: curate.delete_dimension_rows(
                txn, DIM_COURSE, deleted_ids["courses"].toDF("course_id")
            ),
        )
        if txn.exists(FACT_SUBMISSION):
            curate.rekey_submissions(
                txn, deleted_ids["submissions"].toDF("submission_id"), now
            )
        if txn.exists(FACT_ENROLLMENT):
            curate.build_enrollment_fact(txn, now)
        deleted_dfs = [
            anti_join(df, txn.read(table), table.key)
            for table, df in original_dfs.items()
        ]
        deleted_counts = run_in_parallel(spark, *(df.count for df in deleted_dfs))
    return {
        table.name: count
        for table, count in zip(original_dfs, deleted_counts, strict=True)
    }


def _delete_raw_rows(warehouse: Warehouse, notices: DataFrame, feed: str) -> DataFrame:
    """Apply a feed's deletion notices to its raw and quarantine tables, and return the deleted ids."""
    feed_notices_df = notices.filter(f"feed = '{feed}'")
    latest_deletes_df = feed_notices_df.groupBy("id").agg(
        *exprs("max(deleted_at) AS deleted_at")
    )
    existing_df = prefilter_by_keys(
        warehouse.read(RAW[feed]), feed_notices_df.select("id")
    )
    latest_updates_df = existing_df.groupBy("id").agg(
        *exprs("max(updated_at) AS changed_at")
    )
    ids_df, metrics = stage_with_metrics(
        latest_updates_df.join(latest_deletes_df, "id")
        .filter("(changed_at > deleted_at) IS NOT TRUE")
        .select("id")
    )
    for table in RAW[feed], row_quarantine(RAW[feed].name):
        if metrics["rows"] and warehouse.exists(table):
            warehouse.delete(table, ids_df)
    return ids_df


def _resolve_students(warehouse: Warehouse, now: datetime) -> None:
    if not warehouse.exists(IDENTITY_MAP):
        return
    warehouse.drop(IDENTITY_MAP)
    warehouse.drop(IDENTITY_EXCEPTIONS)
    build_identity_map(warehouse, now)
    if warehouse.exists(DIM_STUDENT):
        stale_ids_df = anti_join(
            warehouse.read(DIM_STUDENT).select("user_id"),
            warehouse.read(IDENTITY_MAP),
            ["user_id"],
        )
        curate.delete_dimension_rows(
            warehouse, DIM_STUDENT, stage_with_metrics(stale_ids_df)[0]
        )
        curate.merge_students(warehouse, now)
