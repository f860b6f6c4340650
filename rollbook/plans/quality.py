"""Plans for data quality runs, individual checks and submission integrity reports."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import COURSE, ENROLLMENT, SUBMISSION, get_distinct_user_ids
from rollbook.functions.sql import exprs
from rollbook.jobs.curate import build_curated
from rollbook.jobs.cycle import run_cycle
from rollbook.jobs.identity import build_identity_map
from rollbook.jobs.quality import (
    MISSING_RATE_THRESHOLD,
    RawSource,
    count_source_rows,
    run_checks,
)
from rollbook.operators import checks
from rollbook.operators.identity import user_emails
from rollbook.plans.common import records, run_timestamp, run_number, read_students
from rollbook.plans.curation import STAR_INPUTS, build_curated_sandbox
from rollbook.plans.identity import build_identity_sandbox
from rollbook.reports import integrity
from rollbook.runtime import checkpoint, run_in_parallel, union_all
from rollbook.schemas import (
    CHECK_RESULT,
    IDENTITY_MAP,
    JOB_RUN,
    RAW,
    WATERMARK,
    raw_table,
)
from rollbook.sources.extracts import Extracts
from rollbook.sources.warehouse import MissingTableError

JOINED_SAMPLE = "array_join(sample_keys, ',') AS sample_keys"

_STORED_RESULT_COLUMNS = (
    "check_name",
    "severity",
    "metric_value",
    "numerator",
    "denominator",
    "array_join(from_json(sample_keys, 'array<string>'), ',') AS sample_keys",
)

_REQUIRED_FIELDS = (
    ("users", "email"),
    ("users", "sis_user_id"),
    ("courses", "term.name"),
    ("enrollments", "status"),
    ("submissions", "user_id"),
)

_SOURCE_IS_REQUIRED = {
    "users": True,
    "submissions": True,
    "courses": False,
    "enrollments": False,
    "sections": False,
}


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks on a newly built warehouse and return the stored results."""
    warehouse = build_curated_sandbox(Extracts(spark, data_dir))
    run_checks(warehouse, now=run_timestamp(1))
    return warehouse.read(CHECK_RESULT).selectExpr(*_STORED_RESULT_COLUMNS)


def dq_suite_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results before the first curated build, when three checks are skipped for missing tables."""
    warehouse = Extracts(spark, data_dir).sandbox(RAW["users"], RAW["submissions"])
    build_identity_map(warehouse, run_timestamp(1))
    run_checks(warehouse, now=run_timestamp(1))
    skipped_expr = "get_json_object(details_json, '$.skipped') IS NOT NULL AS skipped"
    return warehouse.read(CHECK_RESULT).selectExpr(
        *_STORED_RESULT_COLUMNS, skipped_expr
    )


def dq_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a quality run after each warehouse layer is built. The first fails because the identity map is missing."""
    warehouse = Extracts(spark, data_dir).sandbox(*STAR_INPUTS)
    with suppress(MissingTableError):
        run_checks(warehouse, now=run_timestamp(1))
    build_identity_map(warehouse, run_timestamp(2))
    run_checks(warehouse, now=run_timestamp(2))
    build_curated(warehouse, now=run_timestamp(3))
    run_checks(warehouse, now=run_timestamp(3))

    result_counts = (
        warehouse.read(CHECK_RESULT)
        .groupBy("job_run_id")
        .agg(*exprs("count(*) AS stored_results"))
    )
    failure_metrics = ("checks_fail_warn", "checks_fail_error")
    return (
        warehouse.read(JOB_RUN)
        .join(result_counts, "job_run_id", "left")
        .selectExpr(
            "job_run_id",
            "job_name",
            "status",
            "error_message IS NOT NULL AS has_error",
            "records_read",
            "records_written",
            *(
                f"CAST(get_json_object(metrics_json, '$.{name}') AS bigint) AS {name}"
                for name in failure_metrics
            ),
            "coalesce(stored_results, 0) AS stored_results",
        )
    )


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results of two full pipeline cycles, before and after loading the pending exports."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox(*RAW.values(), WATERMARK)
    _, inbox = run_in_parallel(
        spark, lambda: run_cycle(warehouse, now=run_timestamp(1)), extracts.inbox
    )
    run_cycle(warehouse, inbox, now=run_timestamp(2))
    return warehouse.read(CHECK_RESULT).selectExpr(
        f"{run_number('created_at')} AS cycle", *_STORED_RESULT_COLUMNS
    )


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's table and row count. A landing table, if present, takes precedence over the raw table."""
    extracts = Extracts(spark, data_dir)
    warehouse = extracts.sandbox()
    for feed, table in RAW.items():
        warehouse.adopt(raw_table(f"raw_{feed}"), extracts.path(table))
    sources = [
        RawSource(name, (f"landing_{name}", f"raw_{name}"), required)
        for name, required in _SOURCE_IS_REQUIRED.items()
    ]
    return count_source_rows(warehouse, sources)


def dq_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by user ID and by the business keys of enrollments and submissions."""
    extracts = Extracts(spark, data_dir)
    enrollment_key = ("user_id", "course_id")
    attempt_key = integrity.ATTEMPT_KEY
    check_inputs = {
        "users.id": (extracts.raw("users"), ["id"]),
        "enrollments.user_course": (
            records(extracts, ENROLLMENT, *enrollment_key),
            enrollment_key,
        ),
        "submissions.user_assignment_attempt": (
            records(extracts, SUBMISSION, *attempt_key),
            attempt_key,
        ),
    }
    return union_all(
        checks.key_uniqueness(df, key).selectExpr(
            f"'{name}' AS check_name",
            "total_rows",
            "distinct_keys",
            "duplicate_rows",
            "null_key_rows",
            "severity",
        )
        for name, (df, key) in check_inputs.items()
    )


def dq_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each required payload field is missing, blank or unreadable due to malformed JSON."""
    extracts = Extracts(spark, data_dir)
    return union_all(
        checks.missing_rate(
            extracts.raw(feed), path, MISSING_RATE_THRESHOLD
        ).selectExpr(f"'{feed}' AS feed", f"'{path}' AS path", "*")
        for feed, path in _REQUIRED_FIELDS
    )


def dq_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate email rate across all users and in the identity map after a refresh."""
    extracts = Extracts(spark, data_dir)
    scopes = {
        "users": user_emails(extracts.raw("users")),
        "identity_map": build_identity_sandbox(extracts).read(IDENTITY_MAP),
    }
    return union_all(
        checks.duplicate_rate(df, "email_normalized", sampled=True).selectExpr(
            f"'{scope}' AS scope",
            "rows_with_value AS rows_with_email",
            "duplicated_rows",
            "duplicated_values AS duplicated_email_values",
            "duplicate_rate",
            "severity",
            JOINED_SAMPLE,
        )
        for scope, df in scopes.items()
    )


def dq_reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of user and course IDs in raw enrollments and submissions."""
    extracts = Extracts(spark, data_dir)
    reference_keys = {
        "user_id": get_distinct_user_ids(extracts.raw("users")),
        "course_id": records(extracts, COURSE, "course_id"),
    }
    foreign_keys_by_feed = {
        entity.feed: checkpoint(
            records(extracts, entity, *reference_keys).select(*reference_keys)
        )
        for entity in (ENROLLMENT, SUBMISSION)
    }
    return union_all(
        checks.key_coverage(df, reference_df, field).selectExpr(
            f"'{feed}' AS feed",
            f"'{field}' AS field",
            "total_rows",
            "null_key_rows AS null_rows",
            "bad_fk_rows AS dangling_rows",
            "covered_rows",
            "coverage_rate",
            "severity",
        )
        for feed, df in foreign_keys_by_feed.items()
        for field, reference_df in reference_keys.items()
    )


def dq_samples_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's share of submissions from known students, with unmatched samples for the course owner."""
    extracts = Extracts(spark, data_dir)
    submissions = checkpoint(
        records(extracts, SUBMISSION, "user_id", "course_id").filter(
            "course_id IS NOT NULL"
        )
    )
    coverage = checks.key_coverage(
        submissions,
        read_students(extracts),
        "user_id",
        "submission_id",
        by=["course_id"],
    )
    return coverage.selectExpr(
        "course_id",
        "total_rows",
        "total_rows - covered_rows AS uncovered_rows",
        "coverage_rate",
        "severity",
        JOINED_SAMPLE,
    )


def orphan_submission_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that do not match a known student, with the cause of each."""
    extracts = Extracts(spark, data_dir)
    return integrity.orphan_causes(
        records(extracts, SUBMISSION, "user_id"), user_emails(extracts.raw("users"))
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts ingested more than once under different IDs, which an upsert by ID cannot deduplicate."""
    return integrity.duplicate_attempts(
        records(
            Extracts(spark, data_dir),
            SUBMISSION,
            *integrity.ATTEMPT_KEY,
            "submitted_at",
        )
    )


def submissions_without_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with submissions in courses they are not enrolled in."""
    extracts = Extracts(spark, data_dir)
    return integrity.unenrolled_submitters(
        records(extracts, SUBMISSION, "user_id", "course_id", "submitted_at"),
        records(extracts, ENROLLMENT, "user_id", "course_id"),
    )
