"""Tests that shuffle volume scales with batch size rather than table size. All test data is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.jobs.load import load_inbox, load_raw
from rollbook.operators.joins import HotKeys, KeySet
from rollbook.schemas import RAW
from rollbook.streaming.exports import raw_load_stream
from tests.builders import (
    collect_multiset,
    day,
    write_delivery,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

USERS = RAW["users"]
STORED, PAYLOAD_BYTES = 100_000, 256
RANDOM_PAYLOAD_EXPR = "sha2(string(id), 512) || sha2(string(-id), 512)"
TENTH_OF_TABLE_BYTES = STORED * PAYLOAD_BYTES // 10

# Half of these IDs already exist in the table and half are new.
BATCH = [{"id": key} for key in range(STORED - 100, STORED + 100)]

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def landed(spark, warehouse):
    warehouse.overwrite(
        USERS,
        spark.range(STORED).selectExpr("id", f"{RANDOM_PAYLOAD_EXPR} AS raw_payload"),
    )
    return warehouse


def get_load_counts(warehouse):
    return collect_sorted_rows(
        warehouse.read(USERS),
        "count(*)",
        "count_if(startswith(raw_payload, '{'))",
        "count(ingested_at)",
    )[0]


def count_rows_written(warehouse):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root, USERS.name).rglob("*.parquet")
    )


@pytest.mark.parametrize("max_words", [1, 20, 1 << 20])
def test_key_set_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr("rollbook.operators.joins._MAX_WORDS", max_words)
    join_keys = ["a", "b"]
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) AS a", "nullif(string(id % 4), '1') AS b", "id"
    )
    keys_df = df.filter("id % 5 = 0").select(*join_keys).distinct()
    assert collect_multiset(
        KeySet(keys_df).others(df, HotKeys(df, join_keys))
    ) == collect_multiset(df.join(keys_df, join_keys, "left_anti"))
    assert (
        collect_multiset(df.join(keys_df, join_keys, "left_semi"))
        <= collect_multiset(KeySet(keys_df).candidates(df))
        <= collect_multiset(df)
    )


def test_key_set_matches_keys_across_integer_types(spark):
    df = make_df(spark, [(1,), (2,), (3,)], id="int")
    key_set = KeySet(spark.range(3))
    assert collect_sorted_rows(key_set.others(df, HotKeys(df, ["id"]))) == [(3,)]
    assert {(1,), (2,)} <= set(collect_sorted_rows(key_set.candidates(df)))


@pytest.mark.parametrize("broadcast_limit", ["-1", "64k"])
def test_load_with_restamp_does_not_shuffle_existing_payloads(
    spark, landed, configure, tmp_path, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    delivery = write_delivery(tmp_path, "users", day(1), *BATCH)
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_raw(landed, [delivery], USERS.name, restamp=True)
        )
        < TENTH_OF_TABLE_BYTES
    )
    assert get_load_counts(landed) == (STORED + 100, 200, 200)


def test_compression_defaults_to_zstd_unless_session_sets_codec(landed, configure):
    assert {file.split(".")[-2] for file in landed.read(USERS).inputFiles()} == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    landed.overwrite(USERS, landed.read(USERS))
    assert {file.split(".")[-2] for file in landed.read(USERS).inputFiles()} == {
        "snappy"
    }


@pytest.mark.parametrize("method", ["merge", "replace"])
def test_merging_or_replacing_many_keys_does_not_shuffle_table(spark, landed, method):
    batch_df = make_raw_df(
        spark, ((payload["id"], payload, day(1)) for payload in BATCH)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: getattr(landed, method)(USERS, batch_df))
        < TENTH_OF_TABLE_BYTES
    )
    assert get_load_counts(landed) == (STORED + 100, 200, 200)


def test_incremental_load_of_multiple_files_does_not_shuffle_table(
    spark, landed, tmp_path
):
    write_delivery(tmp_path, "users", day(1), *BATCH[::2])
    write_delivery(tmp_path, "users", day(2), *BATCH[1::2])
    assert (
        measure_shuffle_bytes(
            spark, lambda: load_inbox(landed, str(tmp_path), incremental=True)
        )
        < TENTH_OF_TABLE_BYTES
    )
    assert get_load_counts(landed) == (STORED + 100, 200, 100)


def test_raw_load_stream_resumes_without_shuffling_table(spark, landed, tmp_path):
    for batch_index in range(2):
        write_delivery(tmp_path, "users", day(batch_index), *BATCH[batch_index::2])
        assert (
            measure_shuffle_bytes(
                spark, raw_load_stream(landed, str(tmp_path), "users").catch_up
            )
            < TENTH_OF_TABLE_BYTES
        )
    assert get_load_counts(landed) == (STORED + 100, 200, 100)


def test_initial_merge_into_few_buckets_does_not_shuffle_rows(spark, warehouse):
    source_df = spark.range(STORED).selectExpr(
        "string(id) AS id", f"{RANDOM_PAYLOAD_EXPR} AS raw_payload"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: warehouse.merge(USERS, source_df))
        < TENTH_OF_TABLE_BYTES
    )
    warehouse.merge(
        USERS,
        make_raw_df(spark, ((payload["id"], payload, day(1)) for payload in BATCH)),
    )
    assert get_load_counts(warehouse) == (STORED + 100, 200, 200)


def test_incremental_load_rewrites_table_once_for_all_files(landed, tmp_path):
    for batch_index in range(4):
        write_delivery(tmp_path, "users", day(batch_index), *BATCH[batch_index::4])
    load_inbox(landed, str(tmp_path), incremental=True)
    assert count_rows_written(landed) == STORED + len(BATCH) + (STORED + 100)
    assert get_load_counts(landed) == (STORED + 100, 200, 100)


def test_raw_load_stream_defers_rewrite_until_queued_data_reaches_threshold(
    landed, tmp_path
):
    stream = raw_load_stream(landed, str(tmp_path), "users")
    for batch_index in range(2):
        write_delivery(tmp_path, "users", day(batch_index), *BATCH[batch_index::2])
        stream.catch_up()
    assert count_rows_written(landed) == STORED + len(BATCH)
    assert get_load_counts(landed) == (STORED + 100, 200, 100)

    num_updates, rng = STORED // 2, random.Random(1)
    write_delivery(
        tmp_path,
        "users",
        day(2),
        *({"id": key, "note": rng.randbytes(128).hex()} for key in range(num_updates)),
    )
    stream.catch_up()
    assert count_rows_written(landed) == STORED + len(BATCH) + num_updates + (
        STORED + 100
    )
    assert get_load_counts(landed) == (STORED + 100, 200 + num_updates, 100)
