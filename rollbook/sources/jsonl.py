"""Order-preserving readers for JSONL exports, and helpers for the inbox where they land.

An export is a single file or a folder of part files, which are treated as one file in file name
order. An inbox stores each export at `feed=<feed>/delivered=<YYYY-MM-DDThhmmss>`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollbook.functions.sql import exprs, string_literal, time_literal
from rollbook.operators.joins import lookup_small
from rollbook.runtime import union_all
from rollbook.sources.files import FileSystem

# Sort key that preserves line order regardless of input splits. It must be computed before any shuffle.
_POSITION_EXPR = """struct(
    struct(_metadata.file_path, _metadata.file_block_start) AS split,
    monotonically_increasing_id() AS sequence) AS position"""

# Spark would otherwise write invalid UTF-8 bytes to Parquet, which other readers reject.
_LINE_TEXT_EXPR = "make_valid_utf8(value) AS line_text"

_DELIVERY_FOLDER_PATTERN = ".*/delivered=([^/]+)"

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# A file's path relative to its feed folder, which stays the same if the inbox is moved.
FEED_RELATIVE_PATH = "concat('delivered=', substring_index(path, '/delivered=', -1))"

_BYTE_ORDER_MARK = "'\ufeff'"


@dataclass(frozen=True, order=True)
class Delivery:
    """An export and its UTC arrival time. `parts` optionally restricts it to a subset of its files."""

    delivered_at: datetime
    path: str
    parts: tuple[str, ...] = field(default=(), compare=False)

    @classmethod
    def containing(cls, path: str) -> Delivery:
        """Return the delivery that contains the given inbox file or folder."""
        folder_match = re.match(_DELIVERY_FOLDER_PATTERN, path)
        if folder_match is None:
            raise ValueError(f"not inside a delivered=<time> folder: {path}")
        return cls(datetime.fromisoformat(folder_match[1]), folder_match[0])


def group_into_deliveries(files: Iterable[str]) -> list[Delivery]:
    """Group inbox files into deliveries, oldest first."""
    pairs = sorted((Delivery.containing(file), file) for file in files)
    return [
        replace(key, parts=tuple(file for _, file in group))
        for key, group in groupby(pairs, itemgetter(0))
    ]


def read_lines(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    """Read all lines, including blank ones, as `delivered_at`, `export`, a sortable `position` and `line_text`.

    `export` is the delivery's path, or the path of its first part if `parts` is set.
    """

    def read_delivery(delivery: Delivery) -> DataFrame:
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", part) for part in delivery.parts
        ]
        return spark.read.text(escaped_paths or delivery.path).selectExpr(
            f"{time_literal(delivery.delivered_at)} AS delivered_at",
            f"{string_literal(min(delivery.parts, default=delivery.path))} AS export",
            _POSITION_EXPR,
            _LINE_TEXT_EXPR,
        )

    return union_all(map(read_delivery, deliveries))


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read all deliveries in an inbox in one scan. Like `read_lines`, but with `feed` instead of `export`."""
    lines = spark.read.schema("value string, feed string, delivered string").text(inbox)
    if not lines.inputFiles():
        lines = spark.read.text(inbox).selectExpr(
            "value", "'' AS feed", "string(NULL) AS delivered"
        )
    delivered_at = "CAST(regexp_replace(delivered, 'T(..)(..)', ' $1:$2:') AS timestamp_ntz) AS delivered_at"
    return lines.selectExpr("feed", delivered_at, _POSITION_EXPR, _LINE_TEXT_EXPR)


def with_line_numbers(
    subset: DataFrame, lines: DataFrame, export_key: Iterable[str]
) -> DataFrame:
    """Add a 1-based `line_no` to a `subset` of `lines`. The `export_key` columns identify each export.

    Lines are counted per split in parallel and only the counts are sorted, so no task has to process a whole export.
    Both inputs must come from the same checkpoint: a second scan may split the files differently, for example
    after executors are added or removed.
    """
    export_key = list(export_key)
    splits = lines.groupBy(*export_key, "position.split").agg(
        *exprs("count(*) AS size", "min(position.sequence) AS start")
    )
    # A single partition is safe here: with one row per input split, this is no larger than the scan's task list.
    offsets = splits.coalesce(1).selectExpr(
        *export_key,
        "split",
        f"sum(size) OVER (PARTITION BY {', '.join(export_key)} ORDER BY split) - size - start AS shift",
    )
    with_offsets = subset.selectExpr("*", "position.split").join(
        broadcast(offsets), [*export_key, "split"]
    )
    return with_offsets.selectExpr(
        *subset.columns, "position.sequence + shift + 1 AS line_no"
    )


def write_inbox(export_lines: DataFrame, inbox: str) -> None:
    """Write archived lines (feed, delivered_at, line_id, line_text) to an inbox as JSONL exports.

    A large export is split into part files, each written by its own task and named in line order. Readers strip
    a leading byte order mark (U+FEFF), so an extra one is prepended if a part's first line starts with one.
    """
    export_key = ["feed", "delivered_at"]
    sort_columns = ("feed", "delivered", "line_id")
    first_lines = export_lines.groupBy(*export_key).agg(
        *exprs("min(line_id) AS first_line_id")
    )
    is_partition_start = "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33) AS starts_task"
    needs_bom = f"(starts_task OR line_id = first_line_id) AND startswith(line_text, {_BYTE_ORDER_MARK})"
    (
        lookup_small(export_lines, first_lines, export_key)
        .selectExpr(
            "*", "translate(CAST(delivered_at AS string), ' :', 'T') AS delivered"
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("*", is_partition_start)
        .selectExpr(
            "feed",
            "delivered",
            f"if({needs_bom}, {_BYTE_ORDER_MARK} || line_text, line_text) AS line_text",
        )
        .write.mode("append")
        .partitionBy("feed", "delivered")
        .text(inbox)
    )


def feed_folder(inbox: str, feed: str) -> str:
    return f"{inbox}/feed={feed}"


def list_deliveries(spark: SparkSession, inbox: str, feed: str) -> list[Delivery]:
    """List a feed's deliveries, oldest first."""
    folder = feed_folder(inbox, feed)
    fs = FileSystem(spark, folder)
    return (
        sorted(Delivery.containing(entry.path) for entry in fs.entries(folder))
        if fs.exists(folder)
        else []
    )


def list_files(spark: SparkSession, deliveries: Iterable[Delivery]) -> DataFrame:
    """Return the `path` of every file in the deliveries. Spark lists the files without reading their contents."""
    reader = (
        spark.read.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load([delivery.path for delivery in deliveries]).select("path")
