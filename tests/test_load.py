"""Tests for loading JSONL exports. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from rollbook.jobs import watermarks
from rollbook.jobs.load import LoadReport, load_new_deliveries, load_raw
from rollbook.runtime import checkpoint
from rollbook.schemas import EXPORT_LINE_COLUMNS, RAW, WATERMARK, line_quarantine
from rollbook.sources import jsonl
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

USERS = RAW["users"].name
NOTE_EXPR = "get_json_object(raw_payload, '$.note')"


def make_record(key, updated_day=None, note=None):
    return {
        "id": key,
        "updated_at": None if updated_day is None else iso(updated_day),
        "note": note,
    }


def load_incrementally(warehouse, delivery):
    return load_raw(
        warehouse, [delivery], USERS, incremental=True, source_name="load:users"
    )


def test_invalid_lines_are_quarantined_once_with_location_and_reason(
    warehouse, tmp_path
):
    lines = [
        "",
        "{bad",
        "[1]",
        '{"id": null}',
        ' {"id": 1} x',
        " \t",
        '\xa0{"id": 0}\t',
        '{"id": ""}',
        '{"a": {"id": 1}}',
    ]
    delivery = write_delivery(tmp_path, "users", day(1), *lines)
    for _ in range(2):
        assert load_raw(warehouse, [delivery], USERS) == LoadReport(success=2, failed=5)
    assert collect_sorted_rows(warehouse.read(USERS)) == [
        ("", '{"id": ""}', None, day(1)),
        ("0", '{"id": 0}', None, day(1)),
    ]
    reasons = {
        2: "invalid_json",
        3: "not_object",
        4: "missing_id",
        5: "invalid_json",
        9: "missing_id",
    }
    expected = [
        (day(1), delivery.path, line_no, reason, lines[line_no - 1])
        for line_no, reason in reasons.items()
    ]
    assert collect_sorted_rows(warehouse.read(line_quarantine(USERS))) == expected
    assert not warehouse.exists(WATERMARK)


def test_upsert_keeps_last_line_even_if_older_and_preserves_ingested_at(
    warehouse, tmp_path
):
    append_raw_rows(
        warehouse,
        "users",
        (1, "broken", day(-2)),
        (1, None, None),
        (3, "broken", day(-1)),
    )
    first = write_delivery(
        tmp_path,
        "users",
        day(1),
        make_record(1, 5, "newer"),
        make_record("1", 4, "older"),
        make_record(2, 5, "dated"),
    )
    second = write_delivery(tmp_path, "users", day(2), make_record(2, None, "undated"))
    assert load_raw(warehouse, [second, first], USERS) == LoadReport(success=4)
    assert collect_sorted_rows(
        warehouse.read(USERS), "id", NOTE_EXPR, "updated_at", "ingested_at"
    ) == [
        ("1", "older", day(4), None),
        ("1", "older", day(4), day(-2)),
        ("2", "undated", None, day(1)),
        ("3", None, None, day(-1)),
    ]


def test_loads_gzip_file_with_crlf_and_invalid_utf8(warehouse, tmp_path):
    (tmp_path / "export.jsonl.gz").write_bytes(
        gzip.compress(b'{"id": 1}\r\n{"id": 2, "note": "\xe9"}')
    )
    load_raw(
        warehouse, [jsonl.Delivery(day(1), str(tmp_path / "export.jsonl.gz"))], USERS
    )
    assert collect_sorted_rows(
        warehouse.read(USERS), "id", "is_valid_utf8(raw_payload)"
    ) == [("1", True), ("2", True)]


def test_supports_custom_id_field_and_nested_timestamp_field(warehouse, tmp_path):
    delivery = write_delivery(
        tmp_path,
        "users",
        day(1),
        {"no": "S1", "audit": {"at": iso(0)}},
        {"no": 2, "audit": "x"},
        {"id": 3},
    )
    assert load_raw(
        warehouse, [delivery], "raw.other", id_field="no", updated_field="audit.at"
    ) == LoadReport(2, failed=1)
    assert collect_sorted_rows(warehouse.read("raw.other"), "id", "updated_at") == [
        ("2", None),
        ("S1", day(0)),
    ]


def test_watermark_skips_equal_or_older_records_and_advances_on_overwritten_lines(
    warehouse, tmp_path
):
    watermarks.write_watermarks(warehouse, {"load:users": day(3), "load:other": day(9)})
    just_after_watermark = {
        "id": 2,
        "updated_at": day(3).replace(microsecond=1).isoformat(),
    }
    delivery = write_delivery(
        tmp_path,
        "users",
        day(10),
        make_record(1, 3),
        just_after_watermark,
        make_record(3),
        make_record(4, 8),
        make_record(4, 5),
        make_record(4, 2),
        "{",
    )
    assert load_incrementally(warehouse, delivery) == LoadReport(
        4, 2, 1, last_watermark=day(3), new_watermark=day(8)
    )
    assert collect_sorted_rows(
        warehouse.read(USERS).filter("id != '2'"), "id", "updated_at"
    ) == [("3", None), ("4", day(5))]

    assert load_incrementally(
        warehouse, write_delivery(tmp_path, "users", day(11), make_record(5, 8))
    ) == LoadReport(0, 1, 0, day(8))
    assert watermarks.read_watermarks(
        warehouse, "load:users", "load:other", "load:absent"
    ) == [day(8), day(9), None]


def test_incremental_load_requires_source_name(warehouse, tmp_path):
    with pytest.raises(ValueError, match="source name"):
        load_raw(
            warehouse,
            [write_delivery(tmp_path, "users", day(1), make_record(1))],
            USERS,
            incremental=True,
        )


def test_load_recovers_from_failure_before_watermark_write_and_is_idempotent(
    warehouse, tmp_path
):
    deliveries = [
        write_delivery(
            tmp_path,
            "users",
            day(1),
            make_record(1, None, "undated"),
            make_record(1, 1, "dated"),
        ),
        write_delivery(
            tmp_path,
            "users",
            day(2),
            make_record(2, 0, "too late"),
            make_record(3, 2, "in time"),
        ),
    ]
    with stopping_before_write_to(WATERMARK.name):
        load_new_deliveries(warehouse, "users", deliveries)
    assert list(load_new_deliveries(warehouse, "users", deliveries)) == deliveries
    assert load_new_deliveries(warehouse, "users", deliveries) == {}
    assert collect_sorted_rows(
        warehouse.read(USERS), "id", NOTE_EXPR, "ingested_at"
    ) == [
        ("1", "dated", day(1)),
        ("3", "in time", day(2)),
    ]


def test_each_delivery_is_committed_before_its_watermark(warehouse, tmp_path):
    append_raw_rows(warehouse, "users", (1, make_record(1, note="old"), day(0)))
    deliveries = [
        write_delivery(
            tmp_path,
            "users",
            day(n),
            make_record(1, n, f"v{n}"),
            make_record(2, n, f"v{n}"),
        )
        for n in (1, 2)
    ]
    with stopping_before_write_to(WATERMARK.name):
        load_new_deliveries(warehouse, "users", deliveries)
    assert collect_sorted_rows(
        warehouse.read(USERS), "id", NOTE_EXPR, "ingested_at"
    ) == [("1", "v1", day(0)), ("2", "v1", day(1))]
    load_new_deliveries(warehouse, "users", deliveries)
    assert collect_sorted_rows(
        warehouse.read(USERS), "id", NOTE_EXPR, "ingested_at"
    ) == [("1", "v2", day(0)), ("2", "v2", day(1))]


def test_late_arriving_deliveries_and_part_files_are_filtered_per_line(
    warehouse, tmp_path
):
    first = write_delivery(
        tmp_path,
        "users",
        day(12),
        make_record(1, None, "undated"),
        make_record(1, 5, "dated"),
        "{first",
    )
    load_new_deliveries(warehouse, "users", [first])
    late = write_delivery(
        tmp_path,
        "users",
        day(11),
        make_record(2, 6),
        make_record(3),
        make_record(4, 5),
        "{late",
    )
    Path(first.path, "a [late] part.jsonl").write_text(
        f"{as_text(make_record(5, 7))}\n\n{{part\n"
    )

    reports = load_new_deliveries(warehouse, "users", [first, late])
    assert reports == {
        late: LoadReport(2, 1, 1, day(5), day(6)),
        first: LoadReport(1, 0, 1, day(6), day(7)),
    }
    assert load_new_deliveries(warehouse, "users", [first, late]) == {}
    assert collect_sorted_rows(warehouse.read(USERS), "id", NOTE_EXPR) == [
        ("1", "dated"),
        ("2", None),
        ("3", None),
        ("5", None),
    ]
    quarantined = collect_sorted_rows(
        warehouse.read(line_quarantine(USERS)), "line_text", "line_no"
    )
    assert quarantined == [("{first", 3), ("{late", 4), ("{part", 3)]


def test_quarantines_invalid_lines_from_all_deliveries_with_same_timestamp(
    warehouse, tmp_path
):
    first, second, third = (
        write_delivery(tmp_path / name, "users", day(1), f"{{{name}") for name in "abc"
    )
    load_raw(warehouse, [first], USERS)
    load_raw(warehouse, [second, third], USERS)
    assert collect_sorted_rows(
        warehouse.read(line_quarantine(USERS)), "line_text", "line_no"
    ) == [("{a", 1), ("{b", 1), ("{c", 1)]


@pytest.mark.usefixtures("many_partitions")
def test_byte_order_mark_in_line_is_preserved_at_start_of_part_file(spark, tmp_path):
    archived_rows = [
        (line_id, "users", day(line_id % 3), f"\ufeff{line_id}")
        for line_id in range(40)
    ]
    jsonl.write_inbox(make_df(spark, archived_rows, EXPORT_LINE_COLUMNS), str(tmp_path))
    assert collect_sorted_rows(
        jsonl.read_inbox(spark, str(tmp_path)), "line_text"
    ) == sorted(row[3:] for row in archived_rows)


def test_restamp_updates_ingested_at_only_for_changed_payloads(warehouse, tmp_path):
    append_raw_rows(
        warehouse,
        "users",
        (1, make_record(1), day(0)),
        (2, make_record(2), day(0)),
        (3, None, day(0)),
    )
    lines = (
        f"  {as_text(make_record(1))} ",
        make_record(2, note="changed"),
        make_record(3),
        make_record(4),
    )
    for delivery_day in (1, 2):
        load_raw(
            warehouse,
            [write_delivery(tmp_path, "users", day(delivery_day), *lines)],
            USERS,
            restamp=True,
        )
        assert [
            ingested_at
            for _, ingested_at in collect_sorted_rows(
                warehouse.read(USERS), "id", "ingested_at"
            )
        ] == [day(0), *[day(1)] * 3]


def test_register_sources_preserves_existing_watermarks(warehouse):
    watermarks.register_sources(warehouse, ["a"], day(1))
    watermarks.write_watermarks(warehouse, {"b": day(0)}, day(2))
    watermarks.register_sources(warehouse, ["a", "b", "c", "c"], day(3))
    assert collect_sorted_rows(warehouse.read(WATERMARK)) == [
        ("a", None, day(1)),
        ("b", day(0), day(2)),
        ("c", None, day(3)),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_line_numbers_are_continuous_across_part_files_and_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    delivery_times = (day(1), day(2).replace(microsecond=500))
    texts = [
        "" if line_no % 9 == 0 else f"línea {line_no}" for line_no in range(1, 1001)
    ]
    expected = [
        ("users", delivered_at, line_no, text)
        for delivered_at in delivery_times
        for line_no, text in enumerate(texts, 1)
    ]
    archived_rows = [
        (line_no * 7, feed, delivered_at, text)
        for feed, delivered_at, line_no, text in expected
    ]
    random.Random(1).shuffle(archived_rows)
    inbox = str(tmp_path / "inbox")
    jsonl.write_inbox(make_df(spark, archived_rows, EXPORT_LINE_COLUMNS), inbox)

    lines_df = jsonl.read_inbox(spark, inbox)
    assert (
        lines_df.select("position.split").distinct().count()
        > len(lines_df.inputFiles())
        > len(delivery_times)
    )
    lines_df = checkpoint(lines_df)
    numbered_df = jsonl.with_line_numbers(lines_df, lines_df, ["feed", "delivered_at"])
    assert (
        collect_sorted_rows(numbered_df, "feed", "delivered_at", "line_no", "line_text")
        == expected
    )
    assert (
        tuple(
            delivery.delivered_at
            for delivery in jsonl.list_deliveries(spark, inbox, "users")
        )
        == delivery_times
    )
    assert jsonl.list_deliveries(spark, inbox, "courses") == []
