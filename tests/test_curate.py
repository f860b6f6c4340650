"""Tests for building the curated star schema."""

from __future__ import annotations

import pytest

from rollbook.jobs.curate import BOUNDARY_WATERMARK, BuildReport, build_curated
from rollbook.jobs.identity import build_identity_map
from rollbook.schemas import (
    DIM_COURSE,
    DIM_STUDENT,
    FACT_SUBMISSION,
    IDENTITY_MAP,
    RAW,
    WATERMARK,
    row_quarantine,
)
from tests.builders import (
    day,
    iso,
    append_raw_rows,
    make_raw_df,
    collect_sorted_rows,
    stopping_before_write_to,
)


def make_submission_payload(user_id, course_id):
    return {"user_id": user_id, "course_id": course_id}


def collect_fact_keys(warehouse):
    return collect_sorted_rows(
        warehouse.read(FACT_SUBMISSION), "submission_id", "person_key", "course_key"
    )


def test_incremental_builds_preserve_surrogate_keys_and_backfill_resolves_late_arriving_dimensions(
    spark, warehouse
):
    append_raw_rows(warehouse, "users", (5, "five@x.test"))
    append_raw_rows(warehouse, "courses", (50, {"name": "Old"}, day(1)))
    append_raw_rows(
        warehouse,
        "submissions",
        (1, make_submission_payload(2, 20), day(1)),
        (2, make_submission_payload(5, 50), day(2)),
        (3, make_submission_payload(None, None), day(2)),
    )
    append_raw_rows(
        warehouse,
        "submissions",
        (4, "{", day(3)),
        ("x", make_submission_payload(5, 50), day(1)),
    )
    build_identity_map(warehouse)
    assert build_curated(warehouse, now=day(10)) == BuildReport(
        None, 1, 3, 2, 1, 1, processed_through=day(3)
    )
    assert collect_sorted_rows(
        warehouse.read(WATERMARK), "source_name", "last_updated_at"
    ) == [
        (BOUNDARY_WATERMARK, day(3)),
        ("build:cur.dim_course", day(3)),
        ("build:cur.dim_student", day(10)),
        ("build:cur.fact_submission", day(3)),
    ]

    append_raw_rows(warehouse, "users", (2, "two@x.test"))
    warehouse.overwrite(
        RAW["courses"],
        make_raw_df(spark, [(50, {}, day(3)), (20, {"name": "Late"}, day(4))]),
    )
    append_raw_rows(
        warehouse,
        "submissions",
        (5, make_submission_payload(2, 20), day(3)),
        (6, make_submission_payload(2, 20), None),
    )
    build_identity_map(warehouse)
    for table in (FACT_SUBMISSION, WATERMARK):
        with stopping_before_write_to(table.name):
            build_curated(warehouse, now=day(11))
    assert build_curated(warehouse, now=day(11)) == BuildReport(
        day(3), 2, 1, 1, 0, 0, processed_through=day(4)
    )
    assert collect_sorted_rows(
        warehouse.read(DIM_STUDENT), "person_key", "user_id", "match_confidence"
    ) == [
        (1, 5, 100.0),
        (2, 2, 100.0),
    ]
    assert collect_sorted_rows(
        warehouse.read(DIM_COURSE),
        "course_key",
        "course_id",
        "name",
        "ingested_at",
        "updated_at",
    ) == [
        (1, 50, None, day(10), day(11)),
        (2, 20, "Late", day(11), day(11)),
    ]
    assert collect_fact_keys(warehouse) == [
        (1, None, None),
        (2, 1, 1),
        (3, None, None),
        (5, 2, 2),
    ]

    build_curated(warehouse, iso(1), day(12))
    assert collect_fact_keys(warehouse) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, None, None),
        (5, 2, 2),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read(row_quarantine("raw.submissions")),
        "id",
        "bad_id",
        "payload_kind",
    )
    assert quarantined == [("4", False, "invalid"), ("x", True, "object")]


def test_build_waits_for_identity_refresh_and_aborts_if_it_fails(warehouse):
    append_raw_rows(warehouse, "users", (5, "five@x.test"))
    append_raw_rows(
        warehouse, "submissions", (1, make_submission_payload(5, None), day(1))
    )
    with stopping_before_write_to(IDENTITY_MAP.name):
        build_curated(
            warehouse, refresh_identities=lambda: build_identity_map(warehouse)
        )
    assert not warehouse.exists(FACT_SUBMISSION) and not warehouse.exists(WATERMARK)
    build_curated(warehouse, refresh_identities=lambda: build_identity_map(warehouse))
    assert collect_fact_keys(warehouse) == [(1, 1, None)]


def test_invalid_boundary_timestamp_raises_before_any_write(warehouse):
    with pytest.raises(ValueError, match="yesterday"):
        build_curated(warehouse, "yesterday")
    assert warehouse.tables() == []


def test_build_with_no_input_writes_no_watermark(warehouse):
    assert build_curated(warehouse) == BuildReport(None, 0, 0, 0, 0, 0, None)
    assert warehouse.exists(FACT_SUBMISSION)
    assert not warehouse.exists(WATERMARK)
