"""End-to-end CLI tests on a small school dataset, from initial exports to data quality results.

The data is synthetic. One user has no email, one submission is delivered twice and another references an unknown user.
"""

from __future__ import annotations

import json

import pytest

from rollbook import cli
from rollbook.schemas import (
    CHECK_RESULT,
    DIM_COURSE,
    FACT_ENROLLMENT,
    FACT_SUBMISSION,
    JOB_RUN,
    SCHEMA_CHANGE_LOG,
)
from tests.builders import (
    day,
    write_delivery,
    iso,
    collect_sorted_rows,
    stopping_before_write_to,
)

EXPORTS = {
    "users": [
        {
            "id": user_id,
            "updated_at": iso(day_offset),
            **({} if user_id == 4 else {"email": f"user{user_id}@school.test"}),
        }
        for user_id, day_offset in [(1, -2), (2, -1), (3, 0), (4, 0), (5, -3)]
    ],
    "courses": [
        {"id": course_id, "term": "Spring", "updated_at": iso(day_offset)}
        for course_id, day_offset in [(11, -10), (12, -5), (13, -30)]
    ],
    "enrollments": [
        {
            "id": enrollment_id,
            "user_id": user_id,
            "course_id": course_id,
            "status": "active",
            "updated_at": iso(-enrollment_id),
        }
        for enrollment_id, (user_id, course_id) in enumerate(
            [(1, 11), (2, 11), (3, 12), (4, 12), (5, 13), (1, 11)], 1
        )
    ],
    "submissions": [
        {
            "id": submission_id,
            "user_id": user_id,
            "course_id": course_id,
            "score": score,
            "updated_at": iso(day_offset),
        }
        for day_offset, (submission_id, user_id, course_id, score) in enumerate(
            [
                (21, 1, 11, 61),
                (22, 2, 11, 62),
                (23, 3, 12, 63),
                (21, 1, 11, 70),
                (24, 99, 13, 64),
                (25, 5, 13, 65),
            ],
            -7,
        )
    ],
}


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_rerun_completes_interrupted_cycle(warehouse, run, tmp_path):
    for feed, records in EXPORTS.items():
        write_delivery(tmp_path, feed, day(1), *records)
    with stopping_before_write_to(FACT_SUBMISSION.name):
        run("cycle", tmp_path)
    report = json.loads(run("cycle", tmp_path))

    assert report["identity"] == {"primaries": 4, "exceptions": 0, "rejected": 0}
    assert (report["build"]["no_student_key"], report["build"]["no_course_key"]) == (
        1,
        0,
    )
    # Of the 11 monitored tables, only the check results table does not exist yet.
    assert report["drift"] == {"snapped": 10, "changes": 10, "missing": 1, "failed": []}
    assert collect_sorted_rows(
        warehouse.read(DIM_COURSE), "course_key", "term_name"
    ) == [(1, None), (2, None), (3, None)]
    expected_facts = [
        (21, 1, 1, 70.0),
        (22, 2, 1, 62.0),
        (23, 3, 2, 63.0),
        (24, None, 3, 64.0),
        (25, 4, 3, 65.0),
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(FACT_SUBMISSION),
            "submission_id",
            "person_key",
            "course_key",
            "score",
        )
        == expected_facts
    )
    results_df = warehouse.read(CHECK_RESULT)
    assert collect_sorted_rows(
        results_df,
        "dq_result_id",
        "severity",
        "metric_value",
        "numerator",
        "denominator",
        "sample_keys",
    ) == [
        (1, "info", 0.0, 0, 5, "[]"),
        (2, "warn", 0.2, 1, 5, '["4"]'),
        (3, "info", 0.0, 0, 4, "[]"),
        (4, "warn", 0.8, 1, 5, '["24"]'),
        (5, "info", 1.0, 0, 5, "[]"),
        (6, "info", 0.0, 0, 5, "[]"),
    ]
    warn_failures_expr = "get_json_object(metrics_json, '$.checks_fail_warn')"
    assert collect_sorted_rows(
        warehouse.read(JOB_RUN),
        "job_name",
        "status",
        "records_read",
        "records_written",
        warn_failures_expr,
    ) == [
        ("cycle", "failed", None, None, None),
        ("cycle", "success", None, None, None),
        ("dq.run_checks", "success", 29, 6, "2"),
    ]
    assert json.loads(results_df.filter("dq_result_id = 4").first().details_json) == {
        "table": "cur.fact_submission",
        "dimension": "cur.dim_student",
        "total_rows": 5,
        "null_person_key_rows": 1,
        "bad_fk_rows": 0,
        "covered_rows": 4,
        "coverage_rate": 0.8,
    }

    for feed, records in EXPORTS.items():
        write_delivery(tmp_path, feed, day(2), *records)
    loads = json.loads(run("cycle", tmp_path))["loads"]
    assert [
        (load["success"], load["skipped"], load["last_watermark"])
        for (load,) in loads.values()
    ] == [
        (0, len(records), str(day(day_offset)))
        for records, day_offset in zip(EXPORTS.values(), (0, -5, -1, -2), strict=True)
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(FACT_SUBMISSION),
            "submission_id",
            "person_key",
            "course_key",
            "score",
        )
        == expected_facts
    )


def test_individual_jobs_are_audited_and_appear_in_status_views(
    warehouse, run, tmp_path
):
    export_path = write_delivery(
        tmp_path, "enrollments", day(1), *EXPORTS["enrollments"]
    ).path
    assert (
        json.loads(
            run(
                "load",
                export_path,
                "raw.enrollments",
                "--watermark",
                "load:enrollments",
            )
        )["success"]
        == 6
    )
    run("enrollments")
    run("snapshot", FACT_ENROLLMENT.name)
    with pytest.raises(ValueError):
        run("curate", "--since", "soon")

    assert collect_sorted_rows(
        warehouse.read(FACT_ENROLLMENT).filter("NOT is_current"), "enrollment_id"
    ) == [(6,)]
    assert collect_sorted_rows(warehouse.read(SCHEMA_CHANGE_LOG), "job_run_id") == [
        (3,)
    ]
    assert collect_sorted_rows(
        warehouse.read(JOB_RUN), "job_run_id", "job_name", "status"
    ) == [
        (1, "load", "success"),
        (2, "enrollments", "success"),
        (3, "snapshot", "success"),
        (4, "curate", "failed"),
    ]
    status_output = run("status")
    assert "ValueError" in status_output and "table_added" in status_output
