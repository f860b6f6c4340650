"""Tests for replaying repaired lines and applying deletions. All test data is synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from operator import itemgetter

import pyarrow.parquet as pq

from rollbook.functions.text import WHITE_SPACE
from rollbook.jobs.curate import build_curated
from rollbook.jobs.deletions import apply_deletions
from rollbook.jobs.identity import build_identity_map
from rollbook.jobs.load import quarantine_export_lines
from rollbook.jobs.replay import ReplayReport, replay_repairs
from rollbook.operators.lines import classify_lines
from rollbook.plans.loading import quarantine_replay
from rollbook.schemas import (
    DELETION_COLUMNS,
    DIM_COURSE,
    DIM_STUDENT,
    EXPORT_LINE_COLUMNS,
    EXPORT_QUARANTINE,
    FACT_SUBMISSION,
    FEEDS,
    RAW,
    REPAIR_COLUMNS,
    WATERMARK,
)
from tests.builders import (
    day,
    make_df,
    append_raw_rows,
    collect_sorted_rows,
    stopping_before_write_to,
)


def test_replay_recovers_from_interruption_without_overwriting_newer_records(
    spark, warehouse
):
    line_texts = ["{", "{", '{"id": 2}', "{", "{", "{", "{"]
    lines_df = make_df(
        spark,
        ((line_id, "users", day(1), text) for line_id, text in enumerate(line_texts)),
        EXPORT_LINE_COLUMNS,
    )
    quarantine_export_lines(warehouse, classify_lines(lines_df))
    append_raw_rows(warehouse, "users", (2, {"id": 2}, day(1)))

    def replay(*repairs):
        repair_rows = (
            (repair_id, line_id, day(repair_day), text)
            for repair_id, (line_id, repair_day, text) in enumerate(repairs)
        )
        return replay_repairs(
            warehouse, make_df(spark, repair_rows, REPAIR_COLUMNS), lines_df, day(9)
        )

    repairs = [
        (1, 2, '{"id": 2, "v": 1}'),
        (2, 2, "{}"),
        (3, 3, ' {"id": 7}'),
        (3, 2, "{"),
        (4, 2, " "),
        (5, 2, "[]"),
    ]
    with stopping_before_write_to(EXPORT_QUARANTINE.name):
        replay(*repairs)
    assert replay(*repairs) == ReplayReport(
        loaded=1, superseded=1, discarded=1, still_quarantined=3
    )
    assert replay(*repairs) == ReplayReport(0, 0, 0, 3)
    assert replay((0, 5, '{"id": 7, "v": 0}')) == ReplayReport(0, 1, 0, 2)
    assert collect_sorted_rows(warehouse.read(RAW["users"])) == [
        ("2", '{"id": 2}', None, day(1)),
        ("7", '{"id": 7}', None, day(9)),
    ]
    assert collect_sorted_rows(
        warehouse.read(EXPORT_QUARANTINE), "line_id", "reason"
    ) == [(5, "not_object"), (6, "invalid_json")]
    assert not warehouse.exists(WATERMARK)


def test_quarantine_replay_matches_python_reference(spark, data_root):
    def classify_line(text):
        try:
            payload = json.loads(text.strip(WHITE_SPACE), parse_constant=int)
        except ValueError:
            return "invalid_json" if text.strip(WHITE_SPACE) else None, None
        if not isinstance(payload, dict):
            return "not_object", None
        return (
            (None, str(payload["id"]))
            if type(payload.get("id")) in (int, str)
            else ("missing_id", None)
        )

    def read_sorted_rows(table_name, *sort_columns):
        return sorted(
            pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet").to_pylist(),
            key=itemgetter(*sort_columns),
        )

    repairs = {
        row["line_id"]: row["line_text"]
        for row in read_sorted_rows("line_repairs", "repaired_at", "repair_id")
    }
    expected = {}
    for line in read_sorted_rows("export_lines", "delivered_at", "line_id"):
        feed, line_id, text = line["feed"], line["line_id"], line["line_text"]
        is_repaired = classify_line(text)[0] and line_id in repairs
        reason, key = classify_line(repairs[line_id] if is_repaired else text)
        if feed in FEEDS and reason:
            expected[line_id] = ("quarantine", feed, None, None, line_id, reason)
        elif feed in FEEDS and key is not None:
            expected[feed, key] = is_repaired and (
                "raw",
                feed,
                key,
                repairs[line_id].strip(WHITE_SPACE),
                line_id,
                None,
            )

    actual_rows = (
        quarantine_replay(spark, str(data_root / "sf0.01"))
        .filter("line_id IS NOT NULL")
        .collect()
    )
    assert {(*row[:4], row.line_id, row.reason) for row in actual_rows} == set(
        filter(None, expected.values())
    )
    assert datetime(2025, 12, 8) in {row.ingested_at for row in actual_rows}


def test_deletions_promote_new_primary_user_and_never_reuse_surrogate_keys(
    spark, warehouse
):
    append_raw_rows(
        warehouse,
        "users",
        (1, "a@x.test"),
        (2, "a@x.test"),
        (3, "b@x.test"),
        (4, "c@x.test"),
    )
    append_raw_rows(warehouse, "courses", (1, {}), (2, {}))
    append_raw_rows(
        warehouse,
        "submissions",
        *(
            (user_id, {"user_id": user_id, "course_id": 1 + (user_id == 1)})
            for user_id in (1, 2, 3, 4)
        ),
    )
    build_identity_map(warehouse, day(1))
    build_curated(warehouse, now=day(1))
    deletion_keys = [
        ("users", "1"),
        ("users", "4"),
        ("users", " 3"),
        ("Users", "3"),
        ("courses", "2"),
        ("submissions", "4"),
    ]
    deletions_df = make_df(
        spark,
        ((1, feed, key, day(2)) for feed, key in [*deletion_keys, ("users", None)]),
        DELETION_COLUMNS,
    )

    with stopping_before_write_to(FACT_SUBMISSION.name):
        apply_deletions(warehouse, deletions_df, day(2))
    deleted_counts = apply_deletions(warehouse, deletions_df, day(3))
    assert [
        deleted_counts[table.name]
        for table in (RAW["users"], DIM_STUDENT, DIM_COURSE, FACT_SUBMISSION)
    ] == [2, 2, 1, 1]
    assert Counter(apply_deletions(warehouse, deletions_df, day(4))).total() == 0
    assert collect_sorted_rows(
        warehouse.read(DIM_STUDENT), "user_id", "person_key", "ingested_at"
    ) == [
        (2, 4, day(3)),
        (3, 2, day(1)),
    ]
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_SUBMISSION),
        "submission_id",
        "person_key",
        "course_key",
        "ingested_at",
    )
    assert fact_rows == [(1, None, None, day(1)), (2, 4, 1, day(1)), (3, 2, 1, day(1))]

    append_raw_rows(warehouse, "courses", (3, {}))
    build_curated(warehouse, now=day(5))
    assert collect_sorted_rows(
        warehouse.read(DIM_COURSE), "course_id", "course_key"
    ) == [(1, 1), (3, 3)]
