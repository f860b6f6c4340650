"""Data integrity reports that list inconsistent submissions and their causes for triage.

`submissions` contains typed rows from the fact table or from `entities.SUBMISSION`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.entities import SUBMISSION
from rollbook.functions.sql import exprs
from rollbook.operators.groups import with_group_totals
from rollbook.operators.identity import with_primary_user_id
from rollbook.operators.joins import lookup
from rollbook.operators.merge import anti_join
from rollbook.runtime import checkpoint

ATTEMPT_KEY = ("user_id", "assignment_id", "attempt")


def orphan_causes(submissions: DataFrame, emails: DataFrame) -> DataFrame:
    """Return submissions with no person key, and the cause. `emails` comes from `operators.identity.user_emails`."""
    accounts = with_primary_user_id(emails).unionByName(
        emails.filter("email_normalized IS NULL"), allowMissingColumns=True
    )
    cause_expr = """CASE WHEN user_id IS NULL THEN 'no_user_id' WHEN known IS NULL THEN 'unknown_user'
        WHEN primary_user_id IS NULL THEN 'no_email' ELSE 'duplicate_account' END"""
    known_users = accounts.selectExpr("user_id", "primary_user_id", "true AS known")
    return (
        lookup(submissions.select("submission_id", "user_id"), known_users, ["user_id"])
        .filter("primary_user_id IS NULL OR primary_user_id != user_id")
        .selectExpr(
            "submission_id", "user_id", f"{cause_expr} AS cause", "primary_user_id"
        )
    )


def outdated_facts(facts: DataFrame, raw_submissions: DataFrame) -> DataFrame:
    """Return facts that differ from their raw rows, with `changed_columns`. Reconciling IDs alone misses these.

    A source can change a record without updating its timestamp, so every typed attribute is compared.
    """
    compared_columns = (*SUBMISSION.fields, "raw_updated_at")
    struct_expr = f"struct({', '.join(compared_columns)})"
    raw_records = SUBMISSION.records(raw_submissions, *SUBMISSION.fields).selectExpr(
        "submission_id", f"{struct_expr} AS raw", "ingested_at AS backfill_from"
    )
    changed_columns_sql = ", ".join(
        f"if(fact.{name} <=> raw.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        facts.selectExpr("submission_id", f"{struct_expr} AS fact")
        .join(raw_records, "submission_id")
        .filter("fact != raw")
        .selectExpr(
            "submission_id",
            "fact.raw_updated_at AS fact_version",
            "raw.raw_updated_at AS raw_version",
            "backfill_from",
            f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
        )
    )


def duplicate_attempts(submissions: DataFrame) -> DataFrame:
    """Find attempts duplicated under another submission ID, treating the earliest submission as the original."""
    attempts = checkpoint(
        submissions.select("submission_id", *ATTEMPT_KEY, "submitted_at")
    )
    aggregates = {
        "original": (
            "min",
            "struct(submitted_at IS NULL AS undated, submitted_at, submission_id)",
        ),
        "group_size": ("sum", "1"),
    }
    return (
        with_group_totals(attempts, ATTEMPT_KEY, "submission_id", aggregates)
        .filter("group_size > 1 AND submission_id != original.submission_id")
        .selectExpr(
            "submission_id",
            *ATTEMPT_KEY,
            "original.submission_id AS original_id",
            "group_size",
        )
    )


def unenrolled_submitters(submissions: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Find users who submitted to a course in which they have no enrollment of any status."""
    submission_stats = (
        submissions.filter("user_id IS NOT NULL AND course_id IS NOT NULL")
        .groupBy("user_id", "course_id")
        .agg(
            *exprs(
                "count(*) AS submissions",
                "min(submitted_at) AS first_submitted_at",
                "max(submitted_at) AS last_submitted_at",
            )
        )
    )
    return anti_join(
        submission_stats,
        enrollments.select("user_id", "course_id").distinct(),
        ["user_id", "course_id"],
    )
