"""Plans for fitting models on the extracts. Predictive models are scored on held-out rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities import ENROLLMENT, SUBMISSION
from rollbook.models import durations, effects, matching, risk, segments
from rollbook.plans.common import records
from rollbook.schemas import JOB_RUN
from rollbook.sources.extracts import Extracts


def score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted user and assignment scores that are comparable across courses."""
    return effects.score_effects(
        records(
            Extracts(spark, data_dir), SUBMISSION, "user_id", "assignment_id", "score"
        )
    )


def late_submission_model(
    spark: SparkSession, data_dir: str, due_from: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Return the predicted late probability and actual outcome for each submission due on or after `due_from`."""
    submissions = records(
        Extracts(spark, data_dir),
        SUBMISSION,
        "user_id",
        "course_id",
        "submitted_at",
        "due_at",
    )
    return risk.predict_late_probabilities(submissions, due_from)


def enrollment_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dropout risk for active enrollments and a 20% holdout of ended enrollments."""
    extracts = Extracts(spark, data_dir)
    submission_fields = (
        "user_id",
        "course_id",
        "assignment_id",
        "submitted_at",
        "score",
        "missing_flag",
        "on_time_flag",
    )
    return risk.predict_dropout_probabilities(
        records(extracts, ENROLLMENT, *ENROLLMENT.fields),
        records(extracts, SUBMISSION, *submission_fields),
        held_out="enrollment_id % 5 = 0",
    )


def run_duration_model(
    spark: SparkSession, data_dir: str, started_from: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Predict the duration of each run started on or after `started_from` and flag slow runs."""
    return durations.predict_durations(
        Extracts(spark, data_dir).read(JOB_RUN), started_from
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by activity, scores and on-time rate."""
    return segments.student_segments(
        records(
            Extracts(spark, data_dir), SUBMISSION, "user_id", "score", "on_time_flag"
        )
    )


def identity_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that may belong to the same person, with the model's match confidence."""
    return matching.match_accounts(Extracts(spark, data_dir).raw("users"))
