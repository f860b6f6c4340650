"""Tests comparing each named query with its DuckDB reference SQL on extracts with added edge-case rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.plans.__main__ import main, named_queries
from rollbook.plans.crosscheck import crosscheck_sql
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import write_empty_extracts

STATEMENTS = crosscheck_sql()

QUERIES = named_queries()


@pytest.fixture(scope="module")
def results(request, spark, odd_extracts):
    """Yield a future for each selected query. Queries run concurrently because each mostly waits on small jobs."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, odd_extracts).toArrow(), QUERIES[name]
        )
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, odd_extracts, name):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], odd_extracts))


@pytest.mark.parametrize(
    "name",
    [
        "dq_suite",
        "export_value_drift",
        "field_conversion_audit",
        "jsonl_scan",
        "source_deletions",
        "stream_feed_quality",
        "term_account_rollup",
    ],
)
def test_query_handles_empty_tables(spark, data_root, tmp_path, name):
    write_empty_extracts(data_root / "sf0.001", tmp_path)
    assert_same_rows(
        QUERIES[name](spark, str(tmp_path)), run_sql(STATEMENTS[name], tmp_path)
    )


def test_line_numbers_are_stable_when_split_size_changes_mid_query(
    spark, odd_extracts, configure
):
    numbered_df = QUERIES["jsonl_scan"](spark, odd_extracts)
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    assert_same_rows(numbered_df, run_sql(STATEMENTS["jsonl_scan"], odd_extracts))


def test_version_log_contains_one_exported_line_per_version(spark, odd_extracts):
    lines = run_sql(STATEMENTS["raw_envelope"], odd_extracts).to_pylist()
    timestamped_lines = {
        (line["feed"], line["id"], line["updated_at"], line["raw_payload"])
        for line in lines
        if line["updated_at"]
    }
    version_log = QUERIES["stream_version_log"](spark, odd_extracts).collect()
    assert set(version_log) <= timestamped_lines
    assert sorted(row[:3] for row in version_log) == sorted(
        {line[:3] for line in timestamped_lines}
    )


def test_cli_lists_and_runs_queries(spark, odd_extracts, monkeypatch, capsys, tmp_path):
    main([])
    assert "v_job_run_latest: The latest run of every job" in capsys.readouterr().out
    monkeypatch.setattr("rollbook.plans.__main__.build_session", lambda name: spark)
    main(["v_job_run_latest", odd_extracts, "--output", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(STATEMENTS["v_job_run_latest"], odd_extracts),
    )
