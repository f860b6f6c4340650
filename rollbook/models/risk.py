"""Early-warning models for advisers that predict late submissions and dropped enrollments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs, time_literal
from rollbook.functions.text import normalize_text, hours_between
from rollbook.models.logistic import fit_probability
from rollbook.operators.joins import lookup
from rollbook.runtime import checkpoint, checkpoint_with_metrics

# Pseudo-counts, in submissions, used to smooth each late rate toward the global rate.
_PRIOR_WEIGHTS = {"user_id": 5, "course_id": 20}


def predict_late_probabilities(submissions: DataFrame, due_from: datetime) -> DataFrame:
    """Train on submissions due before `due_from` and predict the probability that each remaining one is late.

    The features are the user and course late rates. Training rows use leave-one-out rates to
    prevent target leakage.
    """
    labeled_df, metrics = checkpoint_with_metrics(
        submissions.filter(
            "user_id IS NOT NULL AND submitted_at IS NOT NULL AND due_at IS NOT NULL"
        ).selectExpr(
            "submission_id",
            *_PRIOR_WEIGHTS,
            "submitted_at > due_at AS is_late",
            f"due_at < {time_literal(due_from)} AS past",
        ),
        "count_if(past) AS total",
        "count_if(past AND is_late) AS late",
    )
    prior = (metrics["late"] + 1) / (metrics["total"] + 2)
    features_df, features = labeled_df, []
    for key, weight in _PRIOR_WEIGHTS.items():
        history_df = (
            labeled_df.filter("past")
            .groupBy(key)
            .agg(*exprs(f"count(*) AS {key}_total", f"count_if(is_late) AS {key}_late"))
        )
        features_df = lookup(features_df, history_df, [key], same_keys=labeled_df)
        late = f"coalesce({key}_late - int(past AND is_late), 0)"
        total = f"coalesce({key}_total - int(past), 0)"
        features.append(
            f"ln(({late} + {weight * prior!r}D) / ({total} - {late} + {weight * (1 - prior)!r}D))"
        )
    probability = fit_probability(features_df.filter("past"), "is_late", features)
    return features_df.filter("NOT past").selectExpr(
        "submission_id", "user_id", "is_late", f"{probability} AS late_probability"
    )


_DROPOUT_FEATURES = (
    "int(handed_in IS NULL)",
    "log1p(coalesce(handed_in, 0))",
    # Fraction of the course's assignments submitted, and fraction of the course elapsed at the last submission.
    "coalesce(try_divide(handed_in, assignments), 0)",
    f"""coalesce(try_divide({hours_between("course_start", "last_submitted_at")},
        {hours_between("course_start", "course_end")}), 0)""",
    "coalesce(missing_rate, 0)",
    "coalesce(user_late_rate, 0)",
    "int(user_score IS NULL)",
    "coalesce(user_score, 0)",
)


def predict_dropout_probabilities(
    enrollments: DataFrame, submissions: DataFrame, held_out: str = "false"
) -> DataFrame:
    """Train on ended enrollments and predict the probability that active ones end inactive rather than completed.

    Ended enrollments matching the `held_out` condition are excluded from training and scored, so their
    `dropped` label can be used to evaluate the model. Features are derived from submissions only.
    """
    submission_stats = checkpoint(
        submissions.filter("user_id IS NOT NULL AND course_id IS NOT NULL")
        .groupBy("course_id", "user_id", "assignment_id")
        .agg(
            *exprs(
                "max(submitted_at) AS submitted_at",
                "avg(int(missing_flag)) AS missing",
                "avg(int(NOT on_time_flag)) AS late",
                "avg(least(greatest(score, 0), 100)) FILTER (WHERE score IS NOT NULL) AS score",
            )
        )
    )
    course_user_stats = submission_stats.groupBy("course_id", "user_id").agg(
        *exprs(
            "count(submitted_at) AS handed_in",
            "max(submitted_at) AS last_submitted_at",
            "avg(missing) AS missing_rate",
        )
    )
    course_stats = submission_stats.groupBy("course_id").agg(
        *exprs(
            "count(DISTINCT assignment_id) AS assignments",
            "min(submitted_at) AS course_start",
            "max(submitted_at) AS course_end",
        )
    )
    user_stats = submission_stats.groupBy("user_id").agg(
        *exprs("avg(late) AS user_late_rate", "avg(score) AS user_score")
    )

    labeled_df = checkpoint(
        enrollments.selectExpr(
            "enrollment_id",
            "user_id",
            "course_id",
            f"{normalize_text('status')} AS status",
        )
        .filter(
            "user_id IS NOT NULL AND course_id IS NOT NULL AND status IN ('active', 'completed', 'inactive')"
        )
        .selectExpr("*", "if(status = 'active', NULL, status = 'inactive') AS dropped")
    )
    features_df = labeled_df
    for join_key, stats_df in (
        (["course_id", "user_id"], course_user_stats),
        (["course_id"], course_stats),
        (["user_id"], user_stats),
    ):
        features_df = lookup(features_df, stats_df, join_key, same_keys=labeled_df)
    features_df = checkpoint(features_df)
    train_condition = f"dropped IS NOT NULL AND NOT ({held_out})"
    probability = fit_probability(
        features_df.filter(train_condition), "dropped", _DROPOUT_FEATURES
    )
    return features_df.filter(f"NOT ({train_condition})").selectExpr(
        "enrollment_id", "dropped", f"{probability} AS dropout_probability"
    )
