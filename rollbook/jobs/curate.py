"""Build the star schema from the raw layer.

Every step is an idempotent merge and the boundary watermark is written last, so an interrupted
build can be completed by rerunning it. A build never deletes rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.entities import (
    COURSE,
    ENROLLMENT,
    IS_VALID_RECORD,
    SUBMISSION,
    Entity,
    filter_valid_records,
)
from rollbook.functions.sql import time_literal
from rollbook.functions.text import parse_utc
from rollbook.jobs import watermarks
from rollbook.jobs.audit import reporting
from rollbook.operators.dimensions import with_dimension_keys, with_new_surrogate_keys
from rollbook.operators.groups import with_group_totals
from rollbook.operators.merge import anti_join
from rollbook.operators.ordered import with_sequence
from rollbook.runtime import run_in_parallel, stage_with_metrics, utc_now
from rollbook.schemas import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT_ENROLLMENT,
    FACT_SUBMISSION,
    IDENTITY_MAP,
    RAW,
    Table,
    row_quarantine,
)
from rollbook.sources.warehouse import Warehouse

BOUNDARY_WATERMARK = "build:boundary"

_SURROGATE_KEYS = {DIM_STUDENT: "person_key", DIM_COURSE: "course_key"}

_UNRESOLVED_KEY_CONDITIONS = {
    "no_student_key": "user_id IS NOT NULL AND person_key IS NULL",
    "no_course_key": "course_id IS NOT NULL AND course_key IS NULL",
}


@dataclass(frozen=True)
class BuildReport:
    """Summary of the rows read by a build.

    `no_student_key` and `no_course_key` count submissions whose non-null id has no match in the dimension.
    """

    since_ingested_at: datetime | None
    courses_parsed: int
    submissions_parsed: int
    rejected: int
    no_student_key: int
    no_course_key: int
    processed_through: datetime | None

    def read_and_written(self) -> tuple[int, int]:
        parsed_count = self.courses_parsed + self.submissions_parsed
        return parsed_count + self.rejected, parsed_count


class RawBatch:
    """One entity's raw rows, parsed once. If `since` is set, only rows ingested at or after it are included."""

    def __init__(
        self, warehouse: Warehouse, entity: Entity, since: datetime | None = None
    ) -> None:
        self._warehouse = warehouse
        self._quarantine = row_quarantine(RAW[entity.feed].name)
        raw_df = warehouse.read(RAW[entity.feed])
        if since is not None:
            raw_df = raw_df.filter(f"ingested_at >= {time_literal(since)}")
        self._rows, metrics = stage_with_metrics(
            entity.inspect(raw_df).selectExpr(
                "* EXCEPT (raw_payload)",
                f"if({IS_VALID_RECORD}, NULL, raw_payload) AS raw_payload",
            ),
            f"count_if({IS_VALID_RECORD}) AS parsed",
            f"count_if(NOT {IS_VALID_RECORD}) AS rejected",
            "max(ingested_at) AS newest",
        )
        self.records = filter_valid_records(self._rows).drop("ingested_at")
        self.parsed: int = metrics["parsed"]
        self.rejected: int = metrics["rejected"]
        self.newest: datetime | None = metrics["newest"]

    def set_aside_rejects(self) -> None:
        if self.rejected:
            rejected_df = self._rows.filter(f"NOT {IS_VALID_RECORD}").select(
                *self._quarantine.schema.names
            )
            self._warehouse.replace(self._quarantine, rejected_df)


@reporting
def build_curated(
    warehouse: Warehouse,
    since_ingested_at: str | None = None,
    now: datetime | None = None,
    refresh_identities: Callable[[], object] | None = None,
) -> BuildReport:
    """Upsert the student and course dimensions, then the submission fact table, then write the watermarks.

    The full identity map is merged on every run. Courses and submissions are read incrementally from
    the boundary watermark, inclusive, because more rows may have arrived with that same timestamp.
    Dimension keys are resolved only for the facts being read. To backfill keys for late-arriving
    students or courses, pass an earlier ISO-8601 timestamp as `since_ingested_at`.

    Only the student dimension depends on the identity map, so the optional `refresh_identities`
    callback updates the map in parallel with course and submission parsing.
    """
    now = now or utc_now()
    if since_ingested_at is None:
        (since,) = watermarks.read_watermarks(warehouse, BOUNDARY_WATERMARK)
    else:
        since = parse_utc(since_ingested_at)

    def refresh_students() -> None:
        if refresh_identities:
            refresh_identities()
        merge_students(warehouse, now)

    _, courses, submissions = run_in_parallel(
        warehouse.spark,
        refresh_students,
        lambda: merge_courses(warehouse, now, since),
        lambda: RawBatch(warehouse, SUBMISSION, since),
    )
    unresolved_counts, _ = run_in_parallel(
        warehouse.spark,
        lambda: _merge_submission_batch(warehouse, submissions, now),
        submissions.set_aside_rejects,
    )

    max_ingested_at = max(
        (batch.newest for batch in (courses, submissions) if batch.newest), default=None
    )
    if max_ingested_at is not None:
        new_watermarks = dict.fromkeys(
            (
                BOUNDARY_WATERMARK,
                _build_watermark_name(DIM_COURSE),
                _build_watermark_name(FACT_SUBMISSION),
            ),
            max_ingested_at,
        )
        watermarks.write_watermarks(
            warehouse, {**new_watermarks, _build_watermark_name(DIM_STUDENT): now}, now
        )
    rejected_count = courses.rejected + submissions.rejected
    return BuildReport(
        since,
        courses.parsed,
        submissions.parsed,
        rejected_count,
        **unresolved_counts,
        processed_through=max_ingested_at,
    )


def merge_students(warehouse: Warehouse, now: datetime) -> None:
    """Merge the identity map, if it exists, into the student dimension."""
    if warehouse.exists(IDENTITY_MAP):
        _merge_dimension(
            warehouse, DIM_STUDENT, warehouse.read(IDENTITY_MAP).drop("updated_at"), now
        )


def merge_courses(
    warehouse: Warehouse, now: datetime, since: datetime | None = None
) -> RawBatch:
    """Merge raw courses into the course dimension and return the source batch."""
    batch = RawBatch(warehouse, COURSE, since)

    def merge_batch() -> None:
        if _needs_write(warehouse, DIM_COURSE, batch):
            _merge_dimension(warehouse, DIM_COURSE, batch.records, now)

    run_in_parallel(warehouse.spark, merge_batch, batch.set_aside_rejects)
    return batch


def merge_submissions(
    warehouse: Warehouse, submissions_df: DataFrame, now: datetime
) -> dict[str, int]:
    """Merge parsed submissions into the fact table with their dimension keys, and return unresolved id counts."""
    facts_df = _with_audit_timestamps(
        _lookup_dimension_keys(warehouse, submissions_df), now
    )
    return warehouse.merge(
        FACT_SUBMISSION,
        facts_df,
        preserve=["ingested_at"],
        same_keys=submissions_df,
        count=_UNRESOLVED_KEY_CONDITIONS,
    )


def delete_dimension_rows(
    warehouse: Warehouse, dimension: Table, ids_df: DataFrame
) -> None:
    """Delete rows from a dimension, if it exists, saving its maximum surrogate key so keys are never reused."""
    with warehouse.transaction() as txn:
        if txn.exists(dimension):
            (max_key,) = (
                txn.read(dimension)
                .selectExpr(f"max({_SURROGATE_KEYS[dimension]})")
                .first()
            )
            txn.advance(
                _last_key_progress_name(dimension),
                max(max_key or 0, txn.progress(_last_key_progress_name(dimension))),
            )
            txn.delete(dimension, ids_df)


def rekey_submissions(
    warehouse: Warehouse, deleted_ids_df: DataFrame, now: datetime
) -> None:
    """Delete the submission facts in `deleted_ids_df` and update remaining facts with stale dimension keys."""
    facts_df = warehouse.read(FACT_SUBMISSION)
    remaining_df = anti_join(facts_df, deleted_ids_df, FACT_SUBMISSION.key).selectExpr(
        "* EXCEPT (person_key, course_key, updated_at)",
        "struct(person_key, course_key) AS former",
        f"{time_literal(now)} AS updated_at",
    )
    changed_df, _ = stage_with_metrics(
        _lookup_dimension_keys(warehouse, remaining_df, facts_df).filter(
            "former != struct(person_key, course_key)"
        )
    )
    warehouse.replace(
        FACT_SUBMISSION,
        changed_df,
        matching=deleted_ids_df.union(changed_df.select(*FACT_SUBMISSION.key)),
    )


def build_enrollment_fact(
    warehouse: Warehouse, now: datetime | None = None
) -> RawBatch:
    """Rebuild the enrollment fact table against the existing dimensions and return the source batch.

    A user can have multiple enrollment ids for one course; the most recently updated is flagged `is_current`.
    """
    batch = RawBatch(warehouse, ENROLLMENT)
    enrollments_df = batch.records.selectExpr("*", "struct(user_id, course_id) AS pair")
    latest_agg = {"newest": ("max", "struct(raw_updated_at, enrollment_id)")}
    with_latest_df = with_group_totals(
        enrollments_df, ["pair"], "enrollment_id", latest_agg
    )
    facts_df = _lookup_dimension_keys(
        warehouse, with_latest_df, same_keys=batch.records
    ).selectExpr(
        "* EXCEPT (status)",
        "status_normalized AS status",
        "user_id IS NOT NULL AND course_id IS NOT NULL AND newest.enrollment_id = enrollment_id AS is_current",
        f"{time_literal(now or utc_now())} AS updated_at",
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.overwrite(FACT_ENROLLMENT, facts_df),
        batch.set_aside_rejects,
    )
    return batch


def _merge_submission_batch(
    warehouse: Warehouse, batch: RawBatch, now: datetime
) -> dict[str, int]:
    if not _needs_write(warehouse, FACT_SUBMISSION, batch):
        return dict.fromkeys(_UNRESOLVED_KEY_CONDITIONS, 0)
    return merge_submissions(warehouse, batch.records, now)


def _needs_write(warehouse: Warehouse, table: Table, batch: RawBatch) -> bool:
    return batch.parsed > 0 or not warehouse.exists(table)


def _merge_dimension(
    warehouse: Warehouse, table: Table, source_df: DataFrame, now: datetime
) -> None:
    surrogate_key = _SURROGATE_KEYS[table]
    # Read the last surrogate key and write the new ones in one transaction to avoid assigning duplicates.
    with warehouse.transaction() as txn:
        last_key = txn.progress(_last_key_progress_name(table))
        if txn.exists(table):
            keyed_df = with_new_surrogate_keys(
                source_df, txn.read(table), *table.key, surrogate_key, last_key
            )
        else:
            keyed_df = with_sequence(
                source_df, surrogate_key, table.key, after=last_key
            )
        txn.merge(
            table,
            _with_audit_timestamps(keyed_df, now),
            preserve=[surrogate_key, "ingested_at"],
            same_keys=source_df,
        )


def _lookup_dimension_keys(
    warehouse: Warehouse, facts_df: DataFrame, same_keys: DataFrame | None = None
) -> DataFrame:
    return with_dimension_keys(
        facts_df, warehouse.read(DIM_STUDENT), warehouse.read(DIM_COURSE), same_keys
    )


def _with_audit_timestamps(df: DataFrame, now: datetime) -> DataFrame:
    return df.selectExpr(
        "*", f"{time_literal(now)} AS updated_at", f"{time_literal(now)} AS ingested_at"
    )


def _build_watermark_name(table: Table) -> str:
    return f"build:{table.name}"


def _last_key_progress_name(table: Table) -> str:
    return f"last_key:{table.name}"
