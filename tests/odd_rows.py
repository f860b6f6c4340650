"""Helpers for writing edge-case and empty extracts. All added rows and their data quality issues are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import as_text

EARLY = datetime(2025, 2, 1, 2)
LANDED = datetime(2025, 11, 1, 2)
FIRST = datetime(2025, 11, 11, 2)
SECOND = datetime(2025, 11, 21, 2)

# Falls in the DST gap of the test session's time zone and has fractional seconds.
EDGE_CASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250000)

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

SUBMISSION_PAYLOAD = {
    "user_id": SMALLEST,
    "course_id": LARGEST,
    "assignment_id": -1,
    "attempt": 1,
    "due_at": "2025-03-09",
}

# Each row is a tuple in column order; omitted trailing columns are null.
EDGE_CASE_ROWS = {
    "raw_users": [
        (str(SMALLEST), {"contact": [{"email": " Odd@X.test"}]}, None, EARLY),
        (str(LARGEST), "odd@x.test"),
        (str(LARGEST + 1), "overflow@x.test"),
        ("0", {"email": "od@x.test"}, None, EARLY),
        ("0", {"email": "ödd@x.test"}, None, LANDED),
        ("0", None, None, None),
        ("", ""),
        ("", ""),
        ('0,"quoted"', "null"),
    ],
    "raw_courses": [
        (
            str(LARGEST),
            {
                "name": True,
                "term": {"name": ""},
                "account_id": "-3",
                "start_at": "1500-03-01",
            },
            EDGE_CASE_TIMESTAMP,
            LANDED,
        ),
        ("-1", {"term": {"name": {"name": "x"}}}),
        ("+1", {}, None, EARLY),
    ],
    "raw_enrollments": [
        ("-1", {**SUBMISSION_PAYLOAD, "status": " ACTIVE"}),
        ("-2", {**SUBMISSION_PAYLOAD, "status": "active"}),
        (
            "-3",
            {"user_id": 0, "course_id": LARGEST, "status": "Active"},
            EDGE_CASE_TIMESTAMP,
        ),
        ("-4", {"course_id": LARGEST, "status": 1}),
    ],
    "raw_submissions": [
        (
            "-1",
            {
                **SUBMISSION_PAYLOAD,
                "submitted_at": "2025-03-09T02:30:00",
                "graded_at": "2025-03-09 04:00",
                "score": -0.5,
            },
            None,
            EARLY,
        ),
        (
            "-2",
            {**SUBMISSION_PAYLOAD, "score": "1e2", "missing": True},
            EDGE_CASE_TIMESTAMP,
            EDGE_CASE_TIMESTAMP,
        ),
        (
            "-3",
            {
                **SUBMISSION_PAYLOAD,
                "attempt": 2**31,
                "submitted_at": "1500-03-01T00:00+01:00",
            },
            None,
            None,
        ),
        ("-0", SUBMISSION_PAYLOAD, None, LANDED),
        ("-4", "{}\n", None, LANDED),
    ],
    "export_lines": [
        (-1, "quizzes", FIRST, {"id": 1}),
        (-2, "Users", FIRST, "{"),
        (-3, "courses", EDGE_CASE_TIMESTAMP, "\u3000"),
        (
            -4,
            "submissions",
            EDGE_CASE_TIMESTAMP,
            {"id": -1, "updated_at": "2025-11-01T03:00+02:00"},
        ),
        (
            -5,
            "submissions",
            FIRST,
            {
                "id": "-2",
                **SUBMISSION_PAYLOAD,
                "submitted_at": "2025-03-10T00:30+01:00",
            },
        ),
        (
            -6,
            "submissions",
            SECOND,
            {"id": -2, **SUBMISSION_PAYLOAD, "updated_at": "2020-01-01"},
        ),
        (-7, "submissions", SECOND, {"id": 1.5}),
        (-8, "submissions", SECOND, {"id": LARGEST + 1}),
        (
            -9,
            "users",
            FIRST,
            {"id": "", "sis_user_id": 7, "audit": {"synced_at": "2025-03-09 02:30"}},
        ),
        (-10, "users", SECOND, {"id": SMALLEST, "email": None}),
        (-11, "users", SECOND, {"id": 0, "email": "odd@x.test"}),
    ],
    "source_watermarks": [
        ("LOAD:enrollments", SECOND, LANDED),
        ("enrollments", SECOND, LANDED),
    ],
    "job_runs": [
        (SMALLEST, "nodot", EDGE_CASE_TIMESTAMP, LANDED, "failed"),
        (-2, "nodot", EDGE_CASE_TIMESTAMP, LANDED, "success"),
        (-1, "nodot", EDGE_CASE_TIMESTAMP, None, "success"),
        (-3, "", EDGE_CASE_TIMESTAMP, EARLY, "SUCCESS"),
    ],
    "check_results": [
        (
            -1,
            -2,
            "prüfung",
            "warn",
            float("nan"),
            1,
            None,
            None,
            EDGE_CASE_TIMESTAMP,
            '["k", "k", 1, null, ["k"]]',
        ),
        (-2, -2, "prüfung", "WARN", 1.0, 2, 0, None, EDGE_CASE_TIMESTAMP, '["1"] x'),
        (
            -3,
            -1,
            "prüfung",
            "error",
            float("-inf"),
            -1,
            3,
            None,
            EDGE_CASE_TIMESTAMP,
            ' ["k", "1"]',
        ),
        (
            -4,
            -99,
            "no such run",
            "error",
            1.0,
            1,
            1,
            None,
            EDGE_CASE_TIMESTAMP,
            '{"k": "k"}',
        ),
    ],
    "line_repairs": [],
    "deleted_ids": [],
    "catalog_columns": [
        ("odd.site", "t", "a,b", 1),
        ("odd.site", "t", "A,b", 1),
        ("odd.site", "t", "🙂", 0),
        ("odd.site", "t", "７", 2),
    ],
    "schema_snapshots": [
        (EARLY, "nodot", {"columns": [{"name": "🙂"}, {"name": "７"}]}),
        (
            EDGE_CASE_TIMESTAMP,
            "nodot",
            {
                "columns": [
                    {"name": "🙂", "default": "null"},
                    {"name": "７"},
                    {"name": " "},
                ]
            },
        ),
        (EARLY, "odd.site.t", {}),
        (EARLY, "never.usable", "[]"),
    ],
}


def write_edge_case_extracts(source_dir: Path, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, map(as_text, row), strict=False))
            for row in rows
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )


def write_empty_extracts(source_dir: Path, target_dir: Path) -> None:
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
