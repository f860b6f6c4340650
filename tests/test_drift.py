"""Tests for schema snapshots and the schema change log. The corrupt snapshots are synthetic."""

from __future__ import annotations

import json

from rollbook.jobs.drift import (
    DriftReport,
    make_spark_schema_lookup,
    detect_table_drift,
)
from rollbook.operators import drift
from rollbook.schemas import SCHEMA_CHANGE_LOG, SCHEMA_SNAPSHOT, Table, columns
from tests.builders import as_text, day, make_df, collect_sorted_rows


def build_change_history(spark, *snapshots):
    rows = [
        (day(day_offset), "s.t", as_text(snapshot))
        for day_offset, snapshot in enumerate(snapshots)
    ]
    return drift.change_history(make_df(spark, rows, SCHEMA_SNAPSHOT.schema))


def test_invalid_snapshots_reset_baseline_and_equivalent_snapshots_log_no_changes(
    spark,
):
    baseline = {"columns": [{"name": "a", "ordinal": 1}]}
    equivalent = {
        "columns": [
            {"name": "a", "ordinal": 9},
            5,
            None,
            {"name": ""},
            {},
            {"ordinal": "1", "name": "a", "default": None},
        ]
    }
    events_df = build_change_history(
        spark,
        baseline,
        equivalent,
        '{"columns": [',
        "[]",
        baseline,
        {"columns": "none"},
    )
    assert collect_sorted_rows(
        events_df, "detected_at", "change_type", "column_name"
    ) == [
        (day(0), "table_added", ""),
        (day(4), "table_added", ""),
        (day(5), "column_removed", "a"),
    ]


def test_breaking_changes_report_first_matching_reason(spark):
    changes = {
        "retyped": (
            {"data_type": "int", "numeric_precision": 9},
            {"numeric_precision": 5},
        ),
        "limited": ({"char_max_length": -1}, {"char_max_length": 4000}),
        "unlimited": ({"char_max_length": 40}, {"char_max_length": -1}),
        "unknown": ({"char_max_length": -1}, {}),
        "required": ({"is_nullable": True}, {"is_nullable": False}),
        "added": (None, {"is_nullable": False}),
        "defaulted": (None, {"is_nullable": False, "default": "0"}),
    }
    snapshots = [
        {
            "columns": [
                {"name": name, **versions[i]}
                for name, versions in changes.items()
                if versions[i] is not None
            ]
        }
        for i in (0, 1)
    ]
    assert collect_sorted_rows(
        drift.breaking_changes(build_change_history(spark, *snapshots)),
        "column_name",
        "reason",
    ) == [
        ("added", "required_added"),
        ("limited", "narrowed"),
        ("required", "now_required"),
        ("retyped", "type_changed"),
    ]


def test_logs_altered_and_dropped_tables_and_isolates_invalid_name_failure(
    spark, warehouse
):
    def write_empty_table(table_name, *column_names):
        table = Table(table_name, columns(**dict.fromkeys(column_names, "int")))
        warehouse.overwrite(table, make_df(spark, [], table.schema))

    monitored_tables = ["s.kept", "s.gone", "s.never", "no_schema"]
    write_empty_table("s.kept", "a", "b", "c")
    write_empty_table("s.gone", "a")
    assert detect_table_drift(warehouse, monitored_tables, now=day(1)) == DriftReport(
        2, 2, 1, failed=("no_schema",)
    )
    write_empty_table("s.kept", "a", "c", "é")
    warehouse.drop("s.gone")
    assert detect_table_drift(
        warehouse, monitored_tables, job_run_id=7, now=day(2)
    ) == DriftReport(1, 4, 2, failed=("no_schema",))
    assert detect_table_drift(warehouse, ["s.gone"], now=day(3)) == DriftReport(0, 1, 1)

    change_log_df = warehouse.read(SCHEMA_CHANGE_LOG).filter("change_id > 2")
    assert collect_sorted_rows(
        change_log_df,
        "change_id",
        "change_type",
        "column_name",
        "changed_attributes",
        "job_run_id",
    ) == [
        (3, "table_missing", "", None, 7),
        (4, "column_added", "é", None, 7),
        (5, "column_removed", "b", None, 7),
        (6, "column_changed", "c", "ordinal", 7),
        (7, "table_missing", "", None, None),
    ]
    (detail_json,) = (
        change_log_df.filter("change_id = 4").select("change_detail_json").first()
    )
    detail = json.loads(detail_json)
    assert detail_json == json.dumps(
        detail, sort_keys=True, ensure_ascii=False, separators=(",", ":")
    )
    assert (
        detail["before"],
        detail["after"]["ordinal"],
        detail["after"]["default"],
    ) == (None, 3, None)


def test_spark_catalog_snapshots_include_full_column_metadata(spark, warehouse):
    columns_ddl = "code varchar(20), fee decimal(7, 2) DEFAULT 1.5, name string COLLATE UTF8_LCASE"
    spark.sql(f"CREATE TABLE watched ({columns_ddl}) USING parquet")
    detect_table_drift(
        warehouse, ["default.watched"], schema_of=make_spark_schema_lookup(spark)
    )
    columns_df = drift.with_snapshot_columns(
        warehouse.read(SCHEMA_SNAPSHOT)
    ).selectExpr("inline(columns)")
    size_columns = ("char_max_length", "numeric_precision", "numeric_scale")
    assert collect_sorted_rows(
        columns_df, "ordinal", "data_type", *size_columns, "`default`", "`collation`"
    ) == [
        (1, "varchar", 20, None, None, None, "UTF8_BINARY"),
        (2, "decimal", None, 7, 2, "1.5", None),
        (3, "string", -1, None, None, None, "UTF8_LCASE"),
    ]
