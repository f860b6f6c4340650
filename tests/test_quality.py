"""Tests for data quality checks, the quality job and job run auditing."""

from __future__ import annotations

import json

import pytest

from rollbook.jobs.audit import MAX_ERROR_LENGTH, audited
from rollbook.jobs.identity import build_identity_map
from rollbook.jobs.quality import run_checks, standard_checks
from rollbook.operators import checks
from rollbook.schemas import CHECK_RESULT, JOB_RUN
from rollbook.sources.warehouse import MissingTableError, Warehouse
from tests.builders import (
    day,
    make_df,
    append_raw_rows,
    make_raw_df,
    collect_sorted_rows,
)


def test_key_uniqueness_counts_extra_rows_and_duplicate_rate_counts_all_occurrences(
    spark,
):
    df = make_df(spark, zip(["b", "b", "b", "a", "a", "c", None, " "]), value="string")
    assert checks.key_uniqueness(df, ["value"], sampled=True).first().asDict() == {
        "total_rows": 8,
        "distinct_keys": 4,
        "null_key_rows": 1,
        "duplicate_rows": 4,
        "sample_keys": ["b", "a"],
        "severity": "error",
    }
    result_df = checks.duplicate_rate(df, "value")
    assert collect_sorted_rows(
        result_df, "rows_with_value", "duplicated_rows", "duplicated_values", "severity"
    ) == [(6, 5, 2, "warn")]


@pytest.mark.parametrize(
    ("present", "rate", "severity"), [(19, 0.05, "info"), (9, 0.1, "warn")]
)
def test_missing_rate_warns_only_above_threshold(spark, present, rate, severity):
    raw_df = make_raw_df(spark, enumerate([{}] + [{"email": "malformed"}] * present))
    assert collect_sorted_rows(
        checks.missing_rate(raw_df, "email", 0.05), "missing_rate", "severity"
    ) == [(rate, severity)]


def test_missing_rate_counts_missing_values_and_invalid_json(spark):
    missing = [
        None,
        "{",
        "5",
        "[]",
        {"email": None},
        {"email": "  "},
        {"email": []},
        {"email": {}},
        {"z": "a@x.test"},
    ]
    present = [{"email": "\t"}, {"email": 0}, {"email": False}, {"email": "[x"}]
    result_df = checks.missing_rate(
        make_raw_df(spark, [*enumerate(missing + present), (0, None)]),
        "email",
        0.05,
        sampled=True,
    )
    assert collect_sorted_rows(
        result_df, "missing_rows", "invalid_json_rows", "sample_keys"
    ) == [(10, 2, list("0012345678"))]


def test_missing_rate_does_not_warn_on_empty_table(spark):
    result_df = checks.missing_rate(make_raw_df(spark, []), "email", 0.05, sampled=True)
    assert collect_sorted_rows(
        result_df, "total_rows", "missing_rate", "severity", "sample_keys"
    ) == [(0, None, "info", [])]


@pytest.mark.usefixtures("many_partitions")
def test_key_coverage_separates_null_from_orphaned_keys_and_sorts_samples_numerically(
    spark,
):
    facts_df = make_df(
        spark,
        [(fact_id, [1, None, 9, 1][fact_id % 4]) for fact_id in range(400)],
        fact="bigint",
        key="int",
    )
    result_df = checks.key_coverage(
        facts_df,
        make_df(spark, [(1,), (1,), (None,)], key="int"),
        "key",
        sample_by="fact",
    )
    count_columns = ("null_key_rows", "bad_fk_rows", "covered_rows")
    assert collect_sorted_rows(
        result_df, *count_columns, "coverage_rate", "severity", "sample_keys"
    ) == [
        (
            100,
            100,
            200,
            0.5,
            "warn",
            ["1", "2", "5", "6", "9", "10", "13", "14", "17", "18"],
        )
    ]


@pytest.mark.parametrize(
    ("raw_ids", "expected"),
    [
        (["1", "9", "01"], (0, 2, 2, "warn", ["01", "9"])),
        (["1"], (2, 0, 2, "warn", ["3", "20"])),
        (["1", "3", "20"], (0, 0, 0, "info", [])),
    ],
)
def test_reconciliation_samples_extras_only_if_nothing_is_missing(
    spark, raw_ids, expected
):
    raw_df = make_raw_df(spark, [(key, {}) for key in raw_ids])
    facts_df = make_df(spark, [(1,), (3,), (20,)], fact="bigint")
    result_df = checks.reconcile(raw_df, facts_df, "fact", {}, sampled=True)
    assert collect_sorted_rows(
        result_df,
        "diff_fact_minus_raw",
        "missing_in_fact",
        "extras_in_fact",
        "severity",
        "sample_keys",
    ) == [expected]


def test_run_checks_requires_identity_map_and_skips_missing_optional_tables(warehouse):
    append_raw_rows(
        warehouse, "users", (1, {"email": "a@x.test"}), (1, {"email": "a@x.test"})
    )
    append_raw_rows(warehouse, "submissions")
    with pytest.raises(MissingTableError, match="person_identity_map"):
        run_checks(warehouse)
    assert not warehouse.exists(CHECK_RESULT)

    build_identity_map(warehouse)
    run_checks(warehouse, "nightly")
    failed_run, successful_run = warehouse.read(JOB_RUN).orderBy("job_run_id").collect()
    assert (
        failed_run.job_run_id,
        failed_run.job_name,
        failed_run.status,
        failed_run.records_read,
    ) == (
        1,
        "dq.run_checks",
        "failed",
        None,
    )
    assert json.loads(failed_run.metrics_json)["tables"] == {
        "raw_users": "raw.users",
        "raw_submissions": "raw.submissions",
    }
    assert (
        successful_run.job_run_id,
        successful_run.status,
        successful_run.records_read,
        successful_run.records_written,
    ) == (2, "success", 5, 6)
    metrics = json.loads(successful_run.metrics_json)
    assert [
        metrics[name]
        for name in (
            "checks_fail_error",
            "checks_fail_warn",
            "checks_skipped",
            "raw_users_read",
        )
    ] == [1, 0, 3, 2]
    skipped_df = warehouse.read(CHECK_RESULT).filter(
        "get_json_object(details_json, '$.reason') LIKE '%fact_submission%'"
    )
    assert (
        collect_sorted_rows(skipped_df, "severity", "numerator", "sample_keys")
        == [("warn", None, "[]")] * 3
    )


def test_failed_run_records_error_and_metrics_and_rolls_back_writes(warehouse):
    with pytest.raises(RuntimeError), audited(warehouse, "job", day(1)) as run:
        assert collect_sorted_rows(warehouse.read(JOB_RUN), "status", "end_time") == [
            ("running", None)
        ]
        append_raw_rows(run.warehouse, "users", (1, {}))
        run.metrics["étape"] = 1
        raise RuntimeError("x" * 9000)
    (audit_row,) = warehouse.read(JOB_RUN).collect()
    assert warehouse.tables() == [JOB_RUN.name]
    assert (
        audit_row.error_message.startswith("RuntimeError: x")
        and len(audit_row.error_message) == MAX_ERROR_LENGTH
    )
    assert audit_row.end_time > audit_row.start_time and audit_row.duration_ms > 0
    assert '"étape": 1' in audit_row.metrics_json


def test_concurrent_runs_are_both_recorded(spark, warehouse):
    with audited(warehouse, "slow"), audited(Warehouse(spark, warehouse.root), "quick"):
        pass
    assert collect_sorted_rows(warehouse.read(JOB_RUN), "job_run_id", "status") == [
        (1, "success"),
        (2, "success"),
    ]


def test_concurrent_quality_runs_both_store_results(spark, warehouse):
    def build_suite_after_concurrent_run(tables):
        run_checks(Warehouse(spark, warehouse.root), "quick")
        return standard_checks(tables)

    append_raw_rows(warehouse, "users", (1, {"email": "a@x.test"}))
    append_raw_rows(warehouse, "submissions")
    build_identity_map(warehouse)
    run_checks(warehouse, "slow", suite=build_suite_after_concurrent_run)
    result_rows = collect_sorted_rows(
        warehouse.read(CHECK_RESULT), "dq_result_id", "job_run_id"
    )
    assert result_rows == [
        (result_id, 2 if result_id <= 6 else 1) for result_id in range(1, 13)
    ]


def test_commit_conflict_retries_only_closing_steps(spark, warehouse):
    attempts = []

    def append_with_conflict(txn):
        attempts.append(txn.exists("raw.courses"))
        if len(attempts) == 1:
            append_raw_rows(Warehouse(spark, warehouse.root), "courses", (1, {}))
        append_raw_rows(txn, "courses", (2, {}))

    with audited(warehouse, "job") as run:
        append_raw_rows(run.warehouse, "users", (1, {}))
        run.closing_steps.append(append_with_conflict)
    assert attempts == [False, True]
    assert (
        warehouse.read("raw.users").count(),
        warehouse.read("raw.courses").count(),
    ) == (1, 2)
