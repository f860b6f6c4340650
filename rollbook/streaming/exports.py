"""Streaming jobs for incoming exports: raw ingestion, per-file line counts and the version log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs
from rollbook.jobs.load import load_new_files
from rollbook.operators.lines import IS_GOOD, REJECT_REASONS, classify_lines
from rollbook.schemas import Table, columns
from rollbook.sources.jsonl import FILE_LISTING_SCHEMA, feed_folder
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.journal import (
    TableStream,
    append_available_rows,
    create_file_stream_reader,
    get_stream_folder,
)

_LINE_COUNTS = {
    "total_lines": "true",
    **{
        verdict: f"verdict = '{verdict}'"
        for verdict in ("blank", *REJECT_REASONS, "good")
    },
    "undated": f"{IS_GOOD} AND updated_at IS NULL",
}

FEED_QUALITY = Table(
    "meta.feed_quality",
    columns(
        feed="string!",
        delivered_at="time!",
        **dict.fromkeys(_LINE_COUNTS, "bigint!"),
        newest_update="time",
        reject_rate="double",
    ),
    ("feed", "delivered_at"),
)

_VERSION_SALTS = 256

# A stream compacts its raw table once the queued batches reach this fraction of the table's size.
# This keeps write volume proportional to input volume, and readers never join much more than this fraction.
_MAX_QUEUED_FRACTION = 0.25


def raw_load_stream(
    warehouse: Warehouse, inbox: str, feed: str, restamp: bool = False
) -> TableStream:
    """Incrementally load a feed's deliveries as they land in an inbox. Each delivery must appear atomically.

    The watermark advances once per file and line order determines which version is kept, so the stream
    carries file paths rather than lines, and the loader reads each file in parallel splits.

    A file's rows are readable as soon as it is loaded, but small files do not each trigger a table rewrite.
    When no more files are expected, call `Warehouse.apply_queued` to remove the remaining merge-on-read cost.
    """
    reader = (
        create_file_stream_reader(warehouse.spark, FILE_LISTING_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )

    def load(_: Warehouse, files: DataFrame) -> None:
        # The loader detects replays itself, so it commits per file, outside the stream's transaction.
        load_new_files(warehouse, feed, files, restamp, _MAX_QUEUED_FRACTION)

    return TableStream(
        warehouse,
        f"load_{feed}",
        reader.load(f"{feed_folder(inbox, feed)}/*").select("path"),
        load,
    )


def feed_quality_stream(warehouse: Warehouse, lines: DataFrame) -> TableStream:
    """Maintain running counts of valid, blank and rejected lines per file in `FEED_QUALITY`, including late data."""
    key = FEED_QUALITY.key

    def update_counts(txn: Warehouse, batch: DataFrame) -> None:
        batch_counts = batch.groupBy(*key).agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in _LINE_COUNTS.items()
                ),
                "max(updated_at) AS newest_update",
            )
        )

        def merge_counts(existing_counts: DataFrame) -> DataFrame:
            return (
                existing_counts.drop("reject_rate")
                .unionByName(batch_counts)
                .groupBy(*key)
                .agg(
                    *exprs(
                        *(f"sum({name}) AS {name}" for name in _LINE_COUNTS),
                        "max(newest_update) AS newest_update",
                    )
                )
                .selectExpr(
                    "*",
                    f"try_divide({' + '.join(REJECT_REASONS)}, total_lines - blank) AS reject_rate",
                )
            )

        txn.rewrite(FEED_QUALITY, batch_counts.select(*key), merge_counts)

    return TableStream(
        warehouse,
        "feed_quality",
        classify_lines(lines).select(*key, "verdict", "updated_at"),
        update_counts,
    )


def log_versions(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append each new version, keyed by (feed, id, updated_at), to the version log and return the log.

    The raw layer stores only the latest payload; this log retains every version for replay. An old version
    can be redelivered at any time, so no event-time watermark is used to expire keys from the state store.
    """
    version_key = ["feed", "id", "updated_at"]
    timestamped = classify_lines(lines).filter("updated_at IS NOT NULL")
    # Streaming deduplication only runs after the shuffle, so deduplicate per salt first to reduce hot-key skew.
    salted = timestamped.selectExpr(
        *version_key,
        "raw_payload",
        f"pmod(xxhash64(line_id), {_VERSION_SALTS}) AS salt",
    )
    deduplicated = (
        salted.dropDuplicates([*version_key, "salt"])
        .drop("salt")
        .dropDuplicates(version_key)
    )
    return append_available_rows(
        deduplicated, get_stream_folder(warehouse, "version_log")
    )
