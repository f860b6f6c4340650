"""Surrogate key generation for dimensions and key lookups for facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.operators.joins import lookup
from rollbook.operators.merge import anti_join
from rollbook.operators.ordered import with_sequence

_MEMBER_KEY = ("dimension", "natural_id")


def with_new_surrogate_keys(
    batch: DataFrame,
    dimension: DataFrame,
    natural_id: str,
    surrogate_key: str,
    high_water_mark: int = 0,
) -> DataFrame:
    """Assign sequential surrogate keys, in id order, to batch ids missing from the dimension; other rows get null.

    Keys up to `high_water_mark` are never reused, even if their rows have been deleted.
    """
    (max_key,) = dimension.selectExpr(
        f"greatest(max({surrogate_key}), {high_water_mark})"
    ).first()
    new_ids = anti_join(batch.select(natural_id), dimension, [natural_id])
    return batch.join(
        with_sequence(new_ids, surrogate_key, [natural_id], after=max_key),
        natural_id,
        "left",
    )


def with_dimension_keys(
    facts: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Add `person_key` and `course_key`. Facts with a null or unmatched id are kept, with a null key.

    Dimensions grow, so each is broadcast only while it is small. Otherwise, `facts` (or the cheaper
    `same_keys`) is read again to find skewed ids that need salting, such as a course that everyone takes.
    """
    same_keys = facts if same_keys is None else same_keys
    with_person_key = lookup(
        facts,
        students.select("user_id", "person_key"),
        ["user_id"],
        same_keys=same_keys,
    )
    return lookup(
        with_person_key,
        courses.select("course_id", "course_key"),
        ["course_id"],
        same_keys=same_keys,
    )


def unresolved_ids(
    submissions: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return user and course ids referenced by submissions but missing from the dimensions, with their fact counts."""
    grouped_refs = _referenced_ids(submissions).groupBy(*_MEMBER_KEY)
    fact_counts = grouped_refs.agg(
        *exprs("count(*) AS facts", "min(submission_id) AS first_submission_id")
    )
    return anti_join(fact_counts, _dimension_members(students, courses), _MEMBER_KEY)


def late_arriving_members(
    submissions: DataFrame, users: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the users and courses that were first ingested after some of their submissions.

    Builds that ran in between left those `early_facts` without a dimension key. Only a backfill
    starting at `backfill_from` reprocesses them.
    """
    arrivals = (
        _dimension_members(users, courses, "ingested_at")
        .groupBy(*_MEMBER_KEY)
        .agg(*exprs("min(ingested_at) AS arrived_at"))
    )
    fact_counts = (
        _referenced_ids(submissions)
        .groupBy(*_MEMBER_KEY, "ingested_at")
        .agg(*exprs("count(*) AS facts"))
    )
    return (
        lookup(fact_counts, arrivals, _MEMBER_KEY, "inner")
        .filter("ingested_at < arrived_at")
        .groupBy(*_MEMBER_KEY, "arrived_at")
        .agg(*exprs("sum(facts) AS early_facts", "min(ingested_at) AS backfill_from"))
    )


def _referenced_ids(submissions: DataFrame) -> DataFrame:
    unpivoted_df = submissions.selectExpr(
        "*",
        "stack(2, 'student', user_id, 'course', course_id) AS (dimension, natural_id)",
    )
    return unpivoted_df.filter("natural_id IS NOT NULL")


def _dimension_members(
    students: DataFrame, courses: DataFrame, *columns: str
) -> DataFrame:
    return students.selectExpr(
        "'student' AS dimension", "user_id AS natural_id", *columns
    ).union(courses.selectExpr("'course'", "course_id", *columns))
