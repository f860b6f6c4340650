"""Reports on courses, assignments and students.

Inputs are typed rows from the curated tables or from `entities`; `students` needs only `user_id`.
Data can be heavily skewed toward one course, so each report pre-aggregates to one row per course and
user, or uses the skew-aware operators that split large groups.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, time_literal
from rollbook.functions.text import normalize_text, hours_between
from rollbook.operators.groups import latest_per_key
from rollbook.operators.joins import fan_out, lookup
from rollbook.operators.ordered import distribution, with_rank
from rollbook.runtime import checkpoint

_AVG_SCORE = "try_divide(sum(score_total), sum(scored)) AS avg_score"
_ON_TIME_RATE = "try_divide(sum(on_time), sum(timed)) AS on_time_rate"


def _submission_stats_by_course_and_user(submissions: DataFrame) -> DataFrame:
    return submissions.groupBy("course_id", "user_id").agg(
        *exprs(
            "count(*) AS submissions",
            "count(score) AS scored",
            "sum(score) AS score_total",
            "count(on_time_flag) AS timed",
            "count_if(on_time_flag) AS on_time",
        )
    )


def course_performance(
    courses: DataFrame,
    enrollments: DataFrame,
    submissions: DataFrame,
    students: DataFrame,
) -> DataFrame:
    """Summarize enrollment, participation, scores and on-time rate per course, including those with no activity."""
    enrollment_counts = enrollments.groupBy("course_id").agg(
        *exprs("count(DISTINCT user_id) AS enrolled_users")
    )
    user_stats = lookup(
        _submission_stats_by_course_and_user(submissions),
        students.selectExpr("user_id", "true AS known"),
        ["user_id"],
    )
    course_stats = user_stats.groupBy("course_id").agg(
        *exprs(
            "sum(submissions) AS submissions",
            "count(known) AS students",
            "sum(scored) AS scored",
            _AVG_SCORE,
            _ON_TIME_RATE,
        )
    )
    count_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("enrolled_users", "submissions", "students", "scored")
    ]
    return (
        courses.join(enrollment_counts, "course_id", "left")
        .join(course_stats, "course_id", "left")
        .selectExpr(
            "course_id", "course_code", *count_exprs, "avg_score", "on_time_rate"
        )
    )


def gradebook(submissions: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each student's mean score and rank per course, using the latest scored attempt per assignment."""
    scored_submissions = submissions.filter(
        "user_id IS NOT NULL AND course_id IS NOT NULL AND assignment_id IS NOT NULL AND score IS NOT NULL"
    )
    latest_attempts = latest_per_key(
        scored_submissions,
        ["course_id", "user_id", "assignment_id"],
        ["attempt", "submitted_at", "submission_id"],
        keep=["score", "on_time_flag"],
    )
    user_stats = latest_attempts.groupBy("course_id", "user_id").agg(
        *exprs(
            "count(*) AS assignments",
            "avg(score) AS avg_score",
            "count_if(NOT on_time_flag) AS not_on_time",
        )
    )
    # Round to six decimals so that floating-point summation order does not give equal means different ranks.
    student_stats = lookup(
        user_stats, students.select("user_id"), ["user_id"], "left_semi"
    ).select(*user_stats.columns)
    return with_rank(
        student_stats,
        "course_rank",
        ["course_id"],
        "-round(avg_score, 6)",
        tie_break="user_id",
    )


def term_account_rollup(submissions: DataFrame, courses: DataFrame) -> DataFrame:
    """Roll up submissions by term and account; `level` distinguishes subtotals and the grand total from null keys."""
    course_attributes = courses.select("course_id", "term_name", "account_id")
    user_stats = lookup(
        _submission_stats_by_course_and_user(submissions),
        course_attributes,
        ["course_id"],
    )
    # A rollup of empty input has no grand total row, so add a placeholder with zero submissions.
    placeholder = submissions.sparkSession.sql("SELECT 0L AS submissions")
    return (
        user_stats.unionByName(placeholder, allowMissingColumns=True)
        .rollup("term_name", "account_id")
        .agg(
            *exprs(
                "CASE grouping_id() WHEN 0 THEN 'account' WHEN 1 THEN 'term' ELSE 'all' END AS level",
                "sum(submissions) AS submissions",
                "count(DISTINCT course_id) AS courses",
                "count(DISTINCT user_id) AS users",
                _AVG_SCORE,
                _ON_TIME_RATE,
            )
        )
        .filter("submissions > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def score_distribution(submissions: DataFrame) -> DataFrame:
    """Compute the exact quartiles, min, max and mean of each assignment's scores over all attempts."""
    quantiles = {
        "min_score": 0.0,
        "p25": 0.25,
        "median": 0.5,
        "p75": 0.75,
        "max_score": 1.0,
    }
    score_stats = distribution(
        submissions.filter("assignment_id IS NOT NULL"),
        ["assignment_id"],
        "score",
        quantiles,
    )
    return score_stats.selectExpr(
        "assignment_id", "size AS scores", *quantiles, "mean AS avg_score"
    )


def grading_turnaround(submissions: DataFrame) -> DataFrame:
    """Compute grading turnaround time and backlog per course. Grades dated before submission are counted separately."""
    durations = checkpoint(
        submissions.filter(
            "course_id IS NOT NULL AND submitted_at IS NOT NULL"
        ).selectExpr(
            "course_id",
            "submitted_at",
            f"{hours_between('submitted_at', 'graded_at')} AS hours",
        )
    )
    status_summary = durations.groupBy("course_id").agg(
        *exprs(
            "count_if(hours >= 0) AS graded",
            "count_if(hours < 0) AS backdated",
            "count_if(hours IS NULL) AS waiting",
            "min(submitted_at) FILTER (WHERE hours IS NULL) AS oldest_waiting_at",
        )
    )
    duration_stats = distribution(
        durations.filter("hours >= 0"),
        ["course_id"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
    )
    return status_summary.join(duration_stats, "course_id", "left").select(
        "course_id",
        "graded",
        "backdated",
        "waiting",
        "median_hours",
        "p90_hours",
        "oldest_waiting_at",
    )


def missing_assignments(
    enrollments: DataFrame, submissions: DataFrame, as_of: datetime
) -> DataFrame:
    """Find assignments due before `as_of` that actively enrolled users have not submitted.

    There is no assignments feed, so assignments and due dates are derived from all users' submissions.
    """
    key_columns = ["user_id", "course_id", "assignment_id"]
    submission_status = checkpoint(
        submissions.filter("course_id IS NOT NULL AND assignment_id IS NOT NULL")
        .groupBy(*key_columns)
        .agg(
            *exprs(
                "max(due_at) AS due_at",
                "count(submitted_at) > 0 AS handed_in",
                "bool_or(missing_flag) AS flagged",
            )
        )
    )
    assignments = submission_status.groupBy("course_id", "assignment_id").agg(
        *exprs("max(due_at) AS due_at")
    )
    active_enrollments = enrollments.filter(
        f"user_id IS NOT NULL AND {normalize_text('status')} = 'active'"
    ).select("user_id", "course_id")
    expected_submissions = fan_out(
        checkpoint(active_enrollments.distinct()),
        assignments.filter(f"due_at < {time_literal(as_of)}"),
        ["course_id"],
    )
    return (
        expected_submissions.join(submission_status.drop("due_at"), key_columns, "left")
        .filter("handed_in IS NOT TRUE")
        .selectExpr(*key_columns, "due_at", "flagged IS TRUE AS flagged_missing")
    )


def weekly_activity(submissions: DataFrame) -> DataFrame:
    """Count submissions and active, new and returning users per course and week (starting Monday, UTC).

    Both windows have one row per week in each partition, so partition size is bounded by the number of weeks.
    """
    date_expr = "CAST(submitted_at AS date)"
    return (
        submissions.filter(
            "course_id IS NOT NULL AND user_id IS NOT NULL AND submitted_at IS NOT NULL"
        )
        .groupBy(
            "course_id",
            "user_id",
            *exprs(f"date_sub({date_expr}, weekday({date_expr})) AS week_start"),
        )
        .agg(*exprs("count(*) AS submissions"))
        .selectExpr(
            "*",
            "lag(week_start) OVER (PARTITION BY course_id, user_id ORDER BY week_start) AS last_active",
        )
        .groupBy("course_id", "week_start")
        .agg(
            *exprs(
                "sum(submissions) AS submissions",
                "count(*) AS active_users",
                "count_if(last_active IS NULL) AS new_users",
                "count_if(datediff(week_start, last_active) = 7) AS returning_users",
            )
        )
        .selectExpr(
            "*",
            "sum(new_users) OVER (PARTITION BY course_id ORDER BY week_start) AS users_to_date",
        )
    )
