"""Tests for triage reports against hand-calculated expected values. All test data is synthetic."""

from __future__ import annotations

from rollbook.entities import SUBMISSION
from rollbook.operators.lines import classify_lines
from rollbook.plans.curation import late_dimension_facts
from rollbook.reports import integrity
from rollbook.schemas import EXPORT_LINE_COLUMNS
from tests.builders import as_text, day, make_df, iso, make_raw_df, collect_sorted_rows


def make_classified_lines(spark, *rows):
    """Build classified submission lines from (delivery day, ID, update day or None, score) tuples."""
    line_rows = (
        (
            line_id,
            "submissions",
            day(delivery_day),
            as_text(
                {
                    "id": key,
                    "updated_at": update_day and iso(update_day),
                    "score": score,
                }
            ),
        )
        for line_id, (delivery_day, key, update_day, score) in enumerate(rows)
    )
    return classify_lines(make_df(spark, line_rows, EXPORT_LINE_COLUMNS))


def test_fact_is_stale_when_values_change_with_same_updated_at(spark):
    facts_df = SUBMISSION.records(
        make_raw_df(spark, [(1, {"score": -1}), (2, {"score": 5}), (3, {"late": True})])
    )
    raw_df = make_raw_df(
        spark,
        [(1, {"score": 91.5}), (2, {"score": " 5.0", "new": 1}), (3, {"attempt": 2})],
    )
    stale_df = integrity.outdated_facts(facts_df, raw_df)
    assert collect_sorted_rows(stale_df, "submission_id", "changed_columns") == [
        (1, "score"),
        (3, "attempt,late_flag"),
    ]


def test_late_dimension_facts_excludes_non_students_whose_keys_cannot_be_backfilled(
    spark, tmp_path
):
    rows_by_feed = {
        "users": [(1, "a@x.test", day(5)), (2, "a@x.test", day(5)), (3, {}, day(5))],
        "courses": [],
        "submissions": [
            (user_id, {"user_id": user_id}, day(2)) for user_id in (1, 2, 3)
        ],
    }
    for feed, rows in rows_by_feed.items():
        make_raw_df(spark, rows).write.parquet(str(tmp_path / f"raw_{feed}.parquet"))
    assert collect_sorted_rows(late_dimension_facts(spark, str(tmp_path))) == [
        ("student", 1, day(5), 1, day(2))
    ]
