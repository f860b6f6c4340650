"""Reports on courses, assignments and students."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import COURSE, ENROLLMENT, SUBMISSION
from rollbook.plans.common import records, read_students
from rollbook.reports import teaching
from rollbook.runtime import run_in_parallel
from rollbook.sources.extracts import Extracts

_OUTCOME_COLUMNS = ("user_id", "course_id", "score", "on_time_flag")


def course_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize enrollment, participation, scores and on-time rate for every course."""
    extracts = Extracts(spark, data_dir)
    inputs = run_in_parallel(
        spark,
        lambda: records(extracts, COURSE, "course_code"),
        lambda: records(extracts, ENROLLMENT, "user_id", "course_id"),
        lambda: records(extracts, SUBMISSION, *_OUTCOME_COLUMNS),
        lambda: read_students(extracts),
    )
    return teaching.course_performance(*inputs)


def student_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's mean score and rank per course, using the latest scored attempt per assignment."""
    extracts = Extracts(spark, data_dir)
    submissions = records(
        extracts,
        SUBMISSION,
        *_OUTCOME_COLUMNS,
        "assignment_id",
        "attempt",
        "submitted_at",
    )
    return teaching.gradebook(submissions, read_students(extracts))


def term_account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up submissions by term and account, with term subtotals and a grand total."""
    extracts = Extracts(spark, data_dir)
    courses = records(extracts, COURSE, "term_name", "account_id")
    return teaching.term_account_rollup(
        records(extracts, SUBMISSION, *_OUTCOME_COLUMNS), courses
    )


def assignment_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score distribution of every assignment."""
    return teaching.score_distribution(
        records(Extracts(spark, data_dir), SUBMISSION, "assignment_id", "score")
    )


def grading_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grading turnaround time and the ungraded backlog per course."""
    submissions = records(
        Extracts(spark, data_dir), SUBMISSION, "course_id", "submitted_at", "graded_at"
    )
    return teaching.grading_turnaround(submissions)


def missing_assignments(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Find assignments overdue at `as_of` that actively enrolled users have not submitted."""
    extracts = Extracts(spark, data_dir)
    return teaching.missing_assignments(
        records(extracts, ENROLLMENT, "user_id", "course_id", "status"),
        records(
            extracts,
            SUBMISSION,
            "user_id",
            "course_id",
            "assignment_id",
            "submitted_at",
            "due_at",
            "missing_flag",
        ),
        as_of,
    )


def weekly_course_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions and active, new and returning users per course and week."""
    return teaching.weekly_activity(
        records(
            Extracts(spark, data_dir),
            SUBMISSION,
            "course_id",
            "user_id",
            "submitted_at",
        )
    )
