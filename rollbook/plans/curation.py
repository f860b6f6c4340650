"""Plans for building the curated star schema."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import COURSE, SUBMISSION
from rollbook.functions.text import to_integer_id
from rollbook.jobs.curate import (
    build_curated,
    build_enrollment_fact,
    merge_courses,
    merge_students,
)
from rollbook.jobs.deletions import apply_deletions
from rollbook.jobs.identity import build_identity_map
from rollbook.operators.dimensions import late_arriving_members, unresolved_ids
from rollbook.operators.joins import lookup
from rollbook.plans.common import (
    run_before_and_after_load,
    records,
    run_timestamp,
    run_number,
    read_students,
)
from rollbook.reports.integrity import outdated_facts
from rollbook.runtime import run_in_parallel, union_all
from rollbook.schemas import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT_ENROLLMENT,
    FACT_SUBMISSION,
    IDENTITY_EXCEPTIONS,
    IDENTITY_MAP,
    RAW,
    Table,
)
from rollbook.sources.extracts import DELETIONS, Extracts
from rollbook.sources.warehouse import Warehouse

STAR_INPUTS = (RAW["users"], RAW["courses"], RAW["submissions"])

SUBMISSION_COLUMNS = (
    "user_id",
    "course_id",
    "assignment_id",
    "submitted_at",
    "graded_at",
    "due_at",
    "score",
    "attempt",
    "late_flag",
    "missing_flag",
    "on_time_flag",
    "workflow_state",
    "raw_updated_at",
)

HAS_KEYS = (
    "person_key IS NOT NULL AS has_person",
    "course_key IS NOT NULL AS has_course",
)


def submission_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw submissions to typed columns, with strictly parsed flags and a derived on-time flag."""
    return records(Extracts(spark, data_dir), SUBMISSION).select(
        "submission_id", *SUBMISSION_COLUMNS
    )


def course_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw courses to typed columns. The term name is null unless the term is a JSON object."""
    return records(Extracts(spark, data_dir), COURSE).select(
        "course_id", *COURSE.fields, "raw_updated_at"
    )


def curated_build_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission facts of an initial build, with the email and course ID joined from the dimensions."""
    warehouse = build_curated_sandbox(Extracts(spark, data_dir))
    emails = warehouse.read(DIM_STUDENT).selectExpr(
        "person_key", "email_normalized AS student_email"
    )
    course_ids = warehouse.read(DIM_COURSE).selectExpr(
        "course_key", "course_id AS dim_course_id"
    )
    facts = warehouse.read(FACT_SUBMISSION)
    facts_with_email = lookup(facts, emails, ["person_key"], same_keys=facts)
    return lookup(facts_with_email, course_ids, ["course_key"], same_keys=facts).select(
        "submission_id",
        "person_key",
        "course_key",
        *SUBMISSION_COLUMNS,
        "student_email",
        "dim_course_id",
    )


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student dimension by merging the identity map before and after loading the user exports."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(RAW["users"])
    run_before_and_after_load(
        extracts, warehouse, "users", partial(_refresh_students, warehouse)
    )
    return _with_first_run(warehouse.read(DIM_STUDENT), "user_id")


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course dimension by merging the raw courses before and after loading the course exports."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(RAW["courses"])
    run_before_and_after_load(
        extracts, warehouse, "courses", partial(merge_courses, warehouse)
    )
    return _with_first_run(warehouse.read(DIM_COURSE), "course_id")


def fact_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enrollment fact table with foreign keys to the student and course dimensions."""
    warehouse = Extracts(spark, data_dir).sandbox(
        RAW["users"], RAW["courses"], RAW["enrollments"]
    )
    now = run_timestamp(1)
    run_in_parallel(
        spark,
        lambda: _refresh_students(warehouse, now),
        lambda: merge_courses(warehouse, now),
    )
    build_enrollment_fact(warehouse, now)
    return warehouse.read(FACT_ENROLLMENT).selectExpr(
        "enrollment_id",
        "user_id",
        "course_id",
        "person_key",
        "course_key",
        *HAS_KEYS,
        "status",
        "raw_updated_at",
        "is_current",
    )


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and course IDs referenced by submissions that would be missing from the dimensions."""
    extracts = Extracts(spark, data_dir)
    submissions = records(extracts, SUBMISSION, "user_id", "course_id")
    return unresolved_ids(
        submissions, read_students(extracts), records(extracts, COURSE, "course_id")
    )


def late_dimension_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving students and courses, with the reprocessing boundary for their earlier submissions."""
    extracts = Extracts(spark, data_dir)
    accounts = extracts.raw("users").selectExpr(
        f"{to_integer_id('id')} AS user_id", "ingested_at"
    )
    users = lookup(
        accounts,
        read_students(extracts).select("user_id"),
        ["user_id"],
        "left_semi",
        same_keys=accounts,
    )
    submissions = records(extracts, SUBMISSION, "user_id", "course_id")
    return late_arriving_members(
        submissions, users, records(extracts, COURSE, "course_id")
    )


def warehouse_refresh_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission facts after an incremental build picks up source updates loaded with `restamp=True`."""
    warehouse = _build_before_and_after_load(Extracts(spark, data_dir), restamp=True)
    return warehouse.read(FACT_SUBMISSION).selectExpr(
        "submission_id",
        "score",
        "graded_at",
        "workflow_state",
        "on_time_flag",
        "raw_updated_at",
        f"{run_number('ingested_at')} AS first_build",
        f"{run_number('updated_at')} AS last_build",
    )


def stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that an incremental build leaves stale when exports are loaded with `restamp=False`."""
    warehouse = _build_before_and_after_load(Extracts(spark, data_dir), restamp=False)
    return outdated_facts(
        warehouse.read(FACT_SUBMISSION), warehouse.read(RAW["submissions"])
    )


def source_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply source deletions and report the action for each ID in the raw, identity, dimension and fact tables."""
    extracts = Extracts(spark, data_dir)
    warehouse = build_curated_sandbox(extracts)
    warehouse.adopt(RAW["enrollments"], extracts.path(RAW["enrollments"]))
    tables = {
        **{f"raw_{feed}": table for feed, table in RAW.items()},
        "identity_map": IDENTITY_MAP,
        "identity_exceptions": IDENTITY_EXCEPTIONS,
        "dim_student": DIM_STUDENT,
        "dim_course": DIM_COURSE,
        "fact_submission": FACT_SUBMISSION,
    }

    def snapshot_keys(label: str, table: Table, alias: str) -> DataFrame:
        struct_fields = ", ".join(
            f"CAST({column if column in table.schema.names else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in (
                ("person_key", "bigint"),
                ("course_key", "int"),
                ("primary_user_id", "bigint"),
            )
        )
        id_exprs = f"'{label}' AS table_name", f"string({table.key[0]}) AS id"
        return warehouse.read(table).selectExpr(
            *id_exprs, f"struct({struct_fields}) AS {alias}"
        )

    before = union_all(
        snapshot_keys(label, table, "old") for label, table in tables.items()
    )
    apply_deletions(warehouse, extracts.read(DELETIONS), run_timestamp(2))
    after = union_all(
        snapshot_keys(label, table, "new") for label, table in tables.items()
    )
    action_expr = """CASE WHEN new IS NULL THEN 'deleted' WHEN old IS NULL THEN 'inserted'
        WHEN old = new THEN 'kept' ELSE 'updated' END"""
    key_exprs = (
        f"coalesce(new, old).{key} AS {key}" for key in ("person_key", "course_key")
    )
    joined = before.distinct().join(after.distinct(), ["table_name", "id"], "full")
    return joined.selectExpr(
        "table_name", "id", f"{action_expr} AS action", *key_exprs
    ).selectExpr("*", *HAS_KEYS)


def build_curated_sandbox(extracts: Extracts) -> Warehouse:
    """Create a sandbox with the raw extracts, the identity map and an initial build of the star schema."""
    warehouse = extracts.sandbox(*STAR_INPUTS)
    build_curated(
        warehouse,
        now=run_timestamp(1),
        refresh_identities=partial(build_identity_map, warehouse, run_timestamp(1)),
    )
    return warehouse


def _refresh_students(warehouse: Warehouse, now: datetime) -> None:
    build_identity_map(warehouse, now)
    merge_students(warehouse, now)


def _build_before_and_after_load(extracts: Extracts, restamp: bool) -> Warehouse:
    warehouse = extracts.sandbox(RAW["submissions"])
    run_before_and_after_load(
        extracts,
        warehouse,
        "submissions",
        lambda now: build_curated(warehouse, now=now),
        restamp,
    )
    return warehouse


def _with_first_run(dimension: DataFrame, natural_key: str) -> DataFrame:
    attributes = f"* EXCEPT ({natural_key}, updated_at, ingested_at)"
    return dimension.selectExpr(
        natural_key, attributes, f"{run_number('ingested_at')} AS first_run"
    )
