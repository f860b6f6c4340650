"""Tests for streaming jobs with late data, duplicates and restarts. All test data is synthetic."""

from __future__ import annotations

import pytest

from rollbook.jobs.watermarks import read_watermarks
from rollbook.plans.identity import read_identity_tables
from rollbook.schemas import (
    CHECK_RESULT,
    EXPORT_LINE_COLUMNS,
    EXPORT_QUARANTINE,
    FACT_SUBMISSION,
    JOB_RUN,
    RAW,
    SCHEMA_CHANGE_LOG,
    SCHEMA_SNAPSHOT,
    WATERMARK,
    columns,
)
from rollbook.streaming import exports, monitoring, submissions
from rollbook.streaming.identity import identity_stream
from rollbook.streaming.journal import read_parquet_stream
from tests.builders import (
    as_text,
    day,
    write_delivery,
    make_df,
    iso,
    append_raw_rows,
    collect_sorted_rows,
    stopping_before_write_to,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends source rows and opens a new stream over all rows so far, simulating a restart."""

    def append_and_read_stream(schema, *rows):
        make_df(spark, rows, schema).write.mode("append").parquet(
            str(tmp_path / "arrivals")
        )
        return read_parquet_stream(spark, str(tmp_path / "arrivals"), schema)

    return append_and_read_stream


@pytest.fixture
def lines(arrive):
    """Wrap `arrive` to accept one feed's export lines as (delivery day, line ID, payload) tuples."""
    return lambda feed, *rows: arrive(
        EXPORT_LINE_COLUMNS,
        *(
            (line_id, feed, day(delivery_day), as_text(payload))
            for delivery_day, line_id, payload in rows
        ),
    )


def test_raw_load_stream_advances_watermark_per_file_and_resumes(warehouse, tmp_path):
    def run_stream():
        return exports.raw_load_stream(warehouse, str(tmp_path), "users").catch_up()

    assert not run_stream()
    write_delivery(
        tmp_path, "users", day(1), {"id": 1}, {"id": 1, "updated_at": iso(1)}
    )
    assert run_stream()
    write_delivery(
        tmp_path,
        "users",
        day(3),
        {"id": 3, "updated_at": iso(2)},
        {"id": 4, "updated_at": iso(6)},
    )
    write_delivery(tmp_path, "users", day(2), {"id": 2, "updated_at": iso(5)})
    with stopping_before_write_to(WATERMARK.name):
        run_stream()
    assert run_stream() and not run_stream()
    assert collect_sorted_rows(warehouse.read(RAW["users"]), "id", "updated_at") == [
        ("1", day(1)),
        ("2", day(5)),
        ("4", day(6)),
    ]
    assert read_watermarks(warehouse, "load:users") == [day(6)]

    write_delivery(
        tmp_path, "users", day(0), {"id": 8, "updated_at": iso(6)}, {"id": 9}
    )
    (
        tmp_path / "feed=users" / f"delivered={day(1):%Y-%m-%dT%H%M%S}" / "more.jsonl"
    ).write_text('{"id": 7}')
    assert run_stream()
    assert collect_sorted_rows(
        warehouse.read(RAW["users"]).filter("id NOT IN ('2', '4')"), "id", "updated_at"
    ) == [
        ("1", day(1)),
        ("7", None),
        ("9", None),
    ]


def test_small_batch_does_not_shuffle_large_state(spark, warehouse, lines, configure):
    def get_shuffle_write_bytes():
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    timestamp_literal = "TIMESTAMP_NTZ '2025-01-01'"
    state_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS submission_id",
        "id AS line_id",
        f"{timestamp_literal} AS delivered_at",
        f"{timestamp_literal} AS ingested_at",
    )
    for table in submissions.FACT_LINES, FACT_SUBMISSION:
        warehouse.replace(table, state_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})

    bytes_before = get_shuffle_write_bytes()
    source = lines(
        "submissions", *((1, key, {"id": key, "score": 1}) for key in range(10))
    )
    submissions.fact_stream(warehouse, source).catch_up()
    assert get_shuffle_write_bytes() - bytes_before < 50_000
    assert (
        warehouse.read(FACT_SUBMISSION).count()
        == warehouse.read(submissions.FACT_LINES).count()
        == 200_010
    )


def test_feed_quality_stream_counts_lines_exactly_once_after_interruption(
    warehouse, lines
):
    exports.feed_quality_stream(
        warehouse, lines("users", (1, 1, {"id": 1}), (2, 2, " "))
    ).catch_up()
    with stopping_before_write_to(exports.FEED_QUALITY.name):
        exports.feed_quality_stream(
            warehouse, lines("users", (1, 3, "{"), (1, 4, "[]"))
        ).catch_up()
    stream = exports.feed_quality_stream(
        warehouse, lines("users", (1, 5, {"id": 1, "updated_at": iso(0)}), (1, 6, {}))
    )
    stream.follow(idle_seconds=0, until=iter([False, False, True]).__next__)
    assert collect_sorted_rows(warehouse.read(exports.FEED_QUALITY)) == [
        ("users", day(1), 5, 0, 1, 1, 1, 2, 1, day(0), 0.6),
        ("users", day(2), 1, 1, 0, 0, 0, 0, 0, None, None),
    ]


def test_log_versions_deduplicates_by_normalized_id_and_timestamp(warehouse, lines):
    exports.log_versions(
        warehouse,
        lines("users", (9, 1, {"id": 1, "updated_at": iso(0)}), (9, 2, {"id": 2})),
    )
    equivalent_payload = {"id": "1", "updated_at": "2025-03-01T02:00+02:00"}
    versions_df = exports.log_versions(
        warehouse,
        lines(
            "users",
            (1, 3, equivalent_payload),
            (1, 4, {"id": 1, "updated_at": iso(-400)}),
        ),
    )
    assert collect_sorted_rows(versions_df, "id", "updated_at") == [
        ("1", day(-400)),
        ("1", day(0)),
    ]


def test_fact_stream_keeps_latest_record_regardless_of_arrival_order(warehouse, lines):
    first_source = lines(
        "submissions",
        (2, 1, {"id": 1, "score": 5}),
        (1, 2, {"id": 2, "score": 5}),
        (1, 3, {"id": "x"}),
    )
    submissions.fact_stream(warehouse, first_source).catch_up()
    second_source = lines(
        "submissions",
        (1, 9, {"id": 1, "score": 0}),
        (1, 4, {"id": "2"}),
        (1, 5, "{"),
        (1, 6, ""),
    )
    submissions.fact_stream(warehouse, second_source).catch_up()
    assert collect_sorted_rows(
        warehouse.read(FACT_SUBMISSION), "submission_id", "score"
    ) == [(1, 5.0), (2, None)]
    assert collect_sorted_rows(
        warehouse.read(EXPORT_QUARANTINE), "line_id", "reason"
    ) == [(3, "bad_id"), (5, "invalid_json")]


def test_updated_submission_is_retracted_from_previous_daily_aggregate(
    warehouse, lines
):
    def make_submission(key, submitted_day, score, course=7):
        return {
            "id": key,
            "course_id": course,
            "submitted_at": iso(submitted_day),
            "due_at": iso(1),
            "score": score,
        }

    first_source = lines(
        "submissions",
        (1, 1, make_submission(1, 0, 1e300)),
        (1, 2, make_submission(2, 0, 50)),
        (1, 3, make_submission(3, 5, 60)),
    )
    submissions.daily_submissions_stream(warehouse, first_source).catch_up()
    second_source = lines(
        "submissions",
        (2, 4, make_submission(1, 2, None)),
        (2, 5, make_submission(3, 5, 60, course=None)),
        (0, 6, make_submission(2, 9, 0)),
    )
    submissions.daily_submissions_stream(warehouse, second_source).catch_up()
    assert collect_sorted_rows(warehouse.read(submissions.DAILY_SUBMISSIONS)) == [
        (7, day(0).date(), 1, 1, 50.0, 0),
        (7, day(2).date(), 1, 0, None, 1),
    ]


def test_primary_users_are_promoted_and_demoted_without_stale_rows(warehouse, lines):
    append_raw_rows(
        warehouse,
        "users",
        (1, "a@x.test"),
        (2, "a@x.test"),
        (3, "a@x.test"),
        (4, "b@x.test"),
        (5, "c@x.test"),
    )
    identity_stream(
        warehouse, lines("users", (2, 1, {"id": 1, "email": "b@x.test"}))
    ).catch_up()
    identity_stream(
        warehouse,
        lines("users", (1, 2, {"id": 1, "email": "a@x.test"}), (1, 3, {"id": 5})),
    ).catch_up()
    assert collect_sorted_rows(
        read_identity_tables(warehouse),
        "user_id",
        "target",
        "email_normalized",
        "primary_user_id",
    ) == [
        (1, "map", "b@x.test", None),
        (2, "map", "a@x.test", None),
        (3, "exception", "a@x.test", 2),
        (4, "exception", "b@x.test", 1),
    ]


def test_alerts_open_and_clear_across_restarts(spark, warehouse, arrive):
    job_runs = [(1, "job", day(0), None, "success"), (2, "job", day(0), None, "failed")]
    warehouse.append(JOB_RUN, make_df(spark, job_runs, JOB_RUN.schema))
    schema = columns(
        dq_result_id="bigint",
        job_run_id="bigint",
        check_name="string",
        severity="string",
        numerator="bigint",
        created_at="time",
    )
    batches = [
        [(2, 1, "warn", 3), (1, 1, "info", 0)],
        [(3, 1, "warn", None), (4, 2, "info", 0), (5, 1, "error", 1)],
        [(6, 1, "info", 4), (7, 1, "warn", 0), (8, 1, "error", 1)],
    ]
    for batch in batches:
        results = arrive(
            schema,
            *(
                (result_id, run_id, "check", severity, numerator, day(0))
                for result_id, run_id, severity, numerator in batch
            ),
        )
        monitoring.alert_stream(warehouse, results).catch_up()
    assert collect_sorted_rows(
        warehouse.read(monitoring.ALERTS), "dq_result_id", "alert"
    ) == [
        (2, "opened"),
        (6, "cleared"),
        (8, "opened"),
    ]


def test_alert_stream_includes_runs_completed_after_stream_start(
    spark, warehouse, arrive
):
    stream = monitoring.alert_stream(warehouse, arrive(CHECK_RESULT.schema))
    assert not stream.catch_up()
    warehouse.append(
        JOB_RUN, make_df(spark, [(1, "job", day(0), None, "success")], JOB_RUN.schema)
    )
    arrive(CHECK_RESULT.schema, (7, 1, "check", "error", 1.0, 1, 1, None, day(0)))
    assert stream.catch_up()
    assert collect_sorted_rows(
        warehouse.read(monitoring.ALERTS), "dq_result_id", "alert"
    ) == [(7, "opened")]


def test_schema_drift_is_tracked_across_restarts_and_invalid_snapshots(
    warehouse, arrive
):
    initial_schema, evolved_schema = (
        {"columns": [{"name": name} for name in column_names]}
        for column_names in ("a", "ab")
    )
    for batch in (
        [(1, initial_schema)],
        [(3, ""), (2, evolved_schema)],
        [(4, evolved_schema)],
    ):
        snapshots = arrive(
            SCHEMA_SNAPSHOT.schema,
            *(
                (day(snapshot_day), "s.t", as_text(schema))
                for snapshot_day, schema in batch
            ),
        )
        monitoring.drift_stream(warehouse, snapshots).catch_up()
    states_df = warehouse.read(monitoring.DRIFT_STATES).drop(
        "snapshot_time", "schema_json"
    )
    assert collect_sorted_rows(states_df) == [("s.t", 4, 2, 1, 0, 0, day(4))]
    assert collect_sorted_rows(
        warehouse.read(SCHEMA_CHANGE_LOG), "change_id", "change_type"
    ) == [
        (1, "table_added"),
        (2, "column_added"),
        (3, "table_added"),
    ]
