"""Storage for a corpus as one compressed stream of token ids, readable by document or from any offset.

    segments/   batches of whole documents: token ids as `pfor` blocks, block offsets and document lengths
    manifest/   the stream offset of each write partition; written last, it marks the folder as complete

Parquet is only the container. It provides atomic task commits, splittable files and support for all Spark file systems.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from rollbook.llm import pfor
from rollbook.llm.arrays import lengths_to_offsets, iter_run_bounds
from rollbook.llm.records import select_texts
from rollbook.llm.tasks import Columns, map_partitions
from rollbook.llm.tokenizer import worker_encoder

SEGMENT_TOKENS = 1 << 16

_SEGMENT_SCHEMA = (
    "part int, offset bigint, tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, block_starts array<int>, blocks binary"
)
_MANIFEST_SCHEMA = "part int, part_start bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Tokenize each row's full text, append `end_id`, and write the token ids to a new folder in `doc_id` order.

    `tokenizer` is a definition from `read_tokenizer`. Null text is treated as empty and produces only `end_id`. Null
    document ids sort first, ties are ordered by text hash, and duplicate rows are kept.
    Other columns are ignored, and empty input produces a folder that reads back empty.
    """
    if not (0 < percentile <= 100 and 0 <= end_id < 1 << 32):
        raise ValueError(
            "the percentile must be in (0, 100], and the end id an unsigned 32-bit number"
        )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            ids, offsets = worker_encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for start, end in iter_run_bounds(offsets[:-1] // SEGMENT_TOKENS):
                blocks, block_starts = pfor.pack(
                    ids[offsets[start] : offsets[end]], percentile
                )
                yield {
                    "part": [partition_id],
                    "offset": [tokens_written + offsets[start]],
                    "tokens": [offsets[end] - offsets[start]],
                    "doc_ids": [batch["doc_id"][start:end].to_pylist()],
                    "lengths": [np.diff(offsets[start : end + 1])],
                    "block_starts": [block_starts.astype(np.int32)],
                    "blocks": [blocks],
                }
            tokens_written += len(ids)

    sort_keys = "doc_id", xxhash64("text")
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = map_partitions(sorted_df, encode_segments, _SEGMENT_SCHEMA).write.option(
        "parquet.enable.dictionary", "false"
    )
    writer.parquet(f"{folder}/segments", compression="none")

    partition_sizes = (
        _read_segments(docs.sparkSession, folder)
        .groupBy("part")
        .agg(expr("sum(tokens) AS tokens"))
    )
    manifest = partition_sizes.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS part_start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            ids = pfor.unpack(
                segment["blocks"].as_buffer(), segment["block_starts"].values.to_numpy()
            )
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            yield {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + offsets[:-1],
                "n_tokens": segment["lengths"].values,
                "ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets)[1:-1]
                ],
            }

    return map_partitions(
        _read_segments_with_start(spark, folder),
        decode_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the token range [start, end) as chunks with `start` and `ids`. Only overlapping blocks are decoded."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            segment_start = segment["start"].as_py()
            low = max(start - segment_start, 0)
            high = min(end - segment_start, segment["tokens"].as_py())
            block_starts = segment["block_starts"].values.to_numpy()[
                low // pfor.BLOCK_SIZE : (high - 1) // pfor.BLOCK_SIZE + 1
            ]
            ids = pfor.unpack(segment["blocks"].as_buffer(), block_starts)[
                low % pfor.BLOCK_SIZE :
            ][: high - low]
            yield {"start": [segment_start + low], "ids": [ids.tobytes()]}

    overlapping_df = _read_segments_with_start(spark, folder).filter(
        f"greatest(start, {start}) < least(start + tokens, {end})"
    )
    return map_partitions(overlapping_df, decode_range, "start bigint, ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_start(spark: SparkSession, folder: str) -> DataFrame:
    # The manifest is small enough to broadcast: 12 bytes per write partition.
    manifest = broadcast(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    )
    return (
        _read_segments(spark, folder)
        .join(manifest, "part")
        .selectExpr("*", "part_start + offset AS start")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
