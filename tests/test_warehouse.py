"""Tests for warehouse table merges, transactions and schema evolution."""

from __future__ import annotations

import pytest

from rollbook.operators.merge import DuplicateKeyError
from rollbook.schemas import Table, columns
from rollbook.sources.warehouse import BUCKETS_SETTING, MissingTableError, Warehouse
from tests.builders import make_df, collect_sorted_rows

ITEMS = Table("test.items", columns(id="int!", note="string", born="int"), ("id",))
OTHER = Table("test.other", ITEMS.schema, ITEMS.key)


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, rows, id="int", note="string", born="int")


def test_merge_overwrites_with_nulls_and_keeps_preserved_columns(
    spark, tmp_path, items
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with spaces"))
    warehouse.append(
        ITEMS, items((1, "old", 1), (2, "old", None), (2, "copy", 5), (3, "kept", 1))
    )
    expected = [
        (1, None, 1),
        (2, "new", None),
        (2, "new", 5),
        (3, "kept", 1),
        (4, "new", 9),
    ]
    for source_df in (
        items((1, None, 9), (2, "new", 9), (4, "new", 9)),
        items((4, "new", 10)),
        items(),
    ):
        warehouse.merge(ITEMS, source_df, preserve=["born"])
        assert collect_sorted_rows(warehouse.read(ITEMS)) == expected


def test_merge_rejects_duplicate_source_keys_and_leaves_table_unchanged(
    warehouse, items
):
    warehouse.append(ITEMS, items((1, "old")))
    with pytest.raises(DuplicateKeyError, match="2"):
        warehouse.merge(ITEMS, items((1, "new"), (2, "a"), (2, "b")))
    assert collect_sorted_rows(warehouse.read(ITEMS), "note") == [("old",)]


def test_merge_counts_only_upserted_rows(warehouse, items):
    count_conditions = {"blank": "note IS NULL"}
    assert warehouse.merge(ITEMS, items(), count=count_conditions) == {"blank": 0}
    assert warehouse.merge(
        ITEMS, items(*((key, None) for key in range(20))), count=count_conditions
    ) == {"blank": 20}
    assert warehouse.merge(
        ITEMS, items((1, None), (2, "filled"), (99, None)), count=count_conditions
    ) == {"blank": 2}


def test_rewrite_accepts_explicit_bucket_ids(warehouse, items):
    warehouse.merge(ITEMS, items(*((key, "old") for key in range(20))))
    folders_before = get_data_folders(warehouse)
    new_df = items((99, "new"))
    warehouse.rewrite(
        ITEMS, list(new_df.selectExpr(warehouse.bucket_of(ITEMS)).first()), new_df.union
    )
    assert len(folders_before - get_data_folders(warehouse)) == 1
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [
        (key,) for key in (*range(20), 99)
    ]


def get_data_folders(warehouse):
    return {file.rpartition("/")[0] for file in warehouse.read(ITEMS).inputFiles()}


def test_merge_rewrites_only_affected_buckets(spark, warehouse, items, configure):
    configure({BUCKETS_SETTING: "8"})
    warehouse.overwrite(ITEMS, spark.range(400))
    warehouse.merge(ITEMS, spark.range(400, 800))
    folders_before = get_data_folders(warehouse)
    configure({BUCKETS_SETTING: "3"})
    warehouse.merge(ITEMS, spark.range(7, 8).selectExpr("id", "'new' AS note"))
    assert (
        len(folders_before) == 8
        and len(folders_before - get_data_folders(warehouse)) == 1
    )
    assert collect_sorted_rows(warehouse.read(ITEMS), "id", "note") == [
        (key, "new" if key == 7 else None) for key in range(800)
    ]
    assert spark.read.parquet(*warehouse.superseded_folders(ITEMS.name)).count() == 400


@pytest.mark.parametrize("most_queued", [2, 256])
def test_reading_queued_batches_matches_sequential_merges(
    spark, warehouse, items, monkeypatch, most_queued
):
    monkeypatch.setattr("rollbook.sources.warehouse.MAX_QUEUED_BATCHES", most_queued)
    warehouse.append(
        ITEMS, items((1, "old", 1), (2, "old", None), (2, "copy", 5), (3, "kept", 1))
    )
    first_df = items((1, "a", 7), (4, "a", None), (5, "a", 7))
    last_df = items((1, None, 8), (2, "b", 8), (4, "b", 8), (5,))
    for source_df in (first_df, items(), last_df):
        warehouse.queue_merge(ITEMS, source_df, preserve=["born"])
    expected = [
        (1, None, 1),
        (2, "b", None),
        (2, "b", 5),
        (3, "kept", 1),
        (4, "b", None),
        (5, None, 7),
    ]
    assert (
        collect_sorted_rows(Warehouse(spark, warehouse.root).read(ITEMS.name))
        == expected
    )
    warehouse.apply_queued(ITEMS)
    assert (
        collect_sorted_rows(spark.read.parquet(*get_data_folders(warehouse)))
        == expected
    )


def test_queued_merges_are_applied_before_subsequent_writes(warehouse, items):
    warehouse.queue_merge(ITEMS, items((1, "queued", 1), (2, "queued", 1)))
    assert list(warehouse.superseded_folders(ITEMS.name)) == []
    warehouse.append(ITEMS, items((1, "appended", 2)))
    warehouse.queue_merge(ITEMS, items((3, "queued", 3), (4, "queued", 3)))
    warehouse.queue_merge(ITEMS, items((2, None, 4), (3, None, 4)).drop("note"))
    warehouse.delete(ITEMS, items((2,)))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [
        (1, "appended", 2),
        (1, "queued", 1),
        (3, "queued", 4),
        (4, "queued", 3),
    ]


def test_matching_on_non_key_columns_searches_all_buckets(warehouse, items):
    warehouse.merge(
        ITEMS, items(*((key, "odd" if key % 2 else "even") for key in range(12)))
    )
    warehouse.replace(
        ITEMS, items((99, "new")), matching=items((None, "odd")).select("note")
    )
    warehouse.delete(ITEMS, items((0,), (2,), (500,)))
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == [
        (4,),
        (6,),
        (8,),
        (10,),
        (99,),
    ]
    with pytest.raises(ValueError, match="did not announce"):
        warehouse.rewrite(
            ITEMS, items(), lambda existing_df: existing_df.union(items((4,)))
        )


def test_adopt_preserves_partition_columns(warehouse, items, tmp_path):
    items((1, "a", 5), (2, "b", None)).write.partitionBy("born").parquet(
        str(tmp_path / "source")
    )
    warehouse.adopt(ITEMS, str(tmp_path / "source"))
    warehouse.append(ITEMS, items((3, "c", 7)))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [
        (1, "a", 5),
        (2, "b", None),
        (3, "c", 7),
    ]


def test_replace_overwrites_all_rows_with_matching_key(warehouse, items):
    warehouse.append(ITEMS, items((1, "a"), (1, "b"), (2, "c")))
    for _ in range(2):
        warehouse.replace(ITEMS, items((1, "x"), (3, "y"), (3, "z")))
        assert collect_sorted_rows(warehouse.read(ITEMS), "id", "note") == [
            (1, "x"),
            (2, "c"),
            (3, "y"),
            (3, "z"),
        ]


def test_insert_missing_never_updates(warehouse, items):
    warehouse.insert_missing(ITEMS, items((1, "first")))
    warehouse.insert_missing(ITEMS, items((1, "second"), (2, "second")))
    assert collect_sorted_rows(warehouse.read(ITEMS), "id", "note") == [
        (1, "first"),
        (2, "second"),
    ]


def test_append_merges_old_and_new_schemas_by_column_name(spark, warehouse):
    old_table = Table("test.log", columns(id="int!"))
    new_table = Table("test.log", columns(extra="string!", id="int!"))
    for table, row in ((old_table, (1,)), (new_table, ("x", 2)), (old_table, (3,))):
        warehouse.append(table, make_df(spark, [row], table.schema))
    assert warehouse.schema("test.log") == columns(id="int!", extra="string")
    assert collect_sorted_rows(warehouse.read("test.log")) == [
        (1, None),
        (2, "x"),
        (3, None),
    ]


def test_appends_keep_folder_count_bounded(warehouse, items, monkeypatch, configure):
    monkeypatch.setattr("rollbook.sources.warehouse.MAX_LOOSE_FOLDERS", 2)
    configure({BUCKETS_SETTING: "1"})
    for key in range(7):
        warehouse.append(ITEMS, items((key,)))
        assert len(get_data_folders(warehouse)) <= 3
    assert collect_sorted_rows(warehouse.read(ITEMS), "id") == list(zip(range(7)))


def test_write_rejects_null_in_non_nullable_column(warehouse, items):
    with pytest.raises(Exception, match=r"test\.items\.id must not be null"):
        warehouse.append(ITEMS, items((None, "x")))
    assert not warehouse.exists(ITEMS)


def test_transaction_is_atomic(spark, warehouse, items):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.append(ITEMS, items((1,)))
        raise ZeroDivisionError
    with warehouse.transaction() as txn:
        txn.append(ITEMS, items((2,)))
        txn.append(OTHER, txn.read(ITEMS))
        txn.advance("counter", 3)
        assert warehouse.tables() == []
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.tables(), reopened.progress("counter")) == (
        [ITEMS.name, OTHER.name],
        3,
    )
    assert collect_sorted_rows(reopened.read(OTHER), "id") == [(2,)]


def test_merge_and_drop_preserve_external_files_and_earlier_snapshots(
    spark, warehouse, items, tmp_path
):
    source_path = str(tmp_path / "source")
    items((1, "old")).write.parquet(source_path)
    warehouse.adopt(ITEMS, source_path)
    snapshot_df = warehouse.read(ITEMS)
    warehouse.merge(ITEMS, items((1, "new")))
    warehouse.drop(ITEMS)
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(spark.read.parquet(source_path))
        == [(1, "old", None)]
    )


def test_resolve_returns_first_existing_table(warehouse, items):
    warehouse.append(ITEMS, items())
    assert warehouse.resolve(["test.absent", ITEMS.name]) == ITEMS.name
    assert warehouse.resolve(["test.absent"], required=False) is None
    with pytest.raises(MissingTableError, match=r"test\.a, test\.b"):
        warehouse.resolve(["test.a", "test.b"])
    with pytest.raises(MissingTableError):
        warehouse.read("test.absent")
