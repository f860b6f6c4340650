"""Shuffle numeric data through Spark as compressed columnar blocks.

Shuffling one row per token is too expensive for a corpus: a row costs about 30 bytes and a microsecond, while a
value in a block costs about two bytes. Each block is one row containing its destination `shard`, its `kind`, a `tag`
that orders blocks of the same kind, and its packed `columns`. `total` is a value for the job to sum.

Partitioning a batch across many shards in one pass would leave only a few values per block. In that case rows are
shuffled in multiple passes, as in a radix sort, and each intermediate block covers `span` consecutive shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from rollbook.llm.arrays import iter_run_bounds
from rollbook.llm.tasks import Columns, ddl_to_arrow_schema, map_batches
from rollbook.runtime import union_all

BLOCK_SCHEMA = (
    "shard int, kind string, tag int, columns array<binary>, total bigint, span int"
)

FAN_OUT = 256

# Values below this are stored as three byte planes, which compress well. Other values are replaced
# by this sentinel and stored separately.
_OVERFLOW_SENTINEL = (1 << 24) - 1
_BYTE_PLANES = 3


class Block(NamedTuple):
    """A block of 64-bit `columns`, which are deserialized as `int64` with the same bit pattern."""

    shard: int
    kind: str
    columns: Sequence[np.ndarray]
    tag: int = 0
    total: int = 0
    span: int = 1


class Shard:
    """The blocks shuffled to a single shard."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows
        self.number: int = rows["shard"][0].as_py()

    def blocks(self, kind: str) -> Iterator[Block]:
        """Yield blocks of the given kind in tag order, unpacking them lazily."""
        tags = self._rows["tag"].to_numpy()
        packed = self._rows["columns"]
        totals = self._rows["total"].to_numpy()
        indices = np.flatnonzero(pc.equal(self._rows["kind"], kind))
        for i in indices[np.argsort(tags[indices])]:
            yield Block(
                self.number,
                kind,
                _unpack_columns(packed[i].as_py()),
                int(tags[i]),
                int(totals[i]),
            )

    def each(self, kind: str) -> Iterator[Sequence[np.ndarray]]:
        return (block.columns for block in self.blocks(kind))

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate each column across blocks of the given kind. Return an empty list if there are none."""
        return _concat_columns(self.each(kind))


class Exchange(NamedTuple):
    """Partitions rows across `shards` shards. Rows from one `scatter` call keep their order within each shard."""

    shards: int
    fan_out: int = FAN_OUT

    @property
    def relays(self) -> int:
        return next(
            passes for passes in count() if self.fan_out ** (passes + 1) >= self.shards
        )

    def scatter(
        self, shard_ids: np.ndarray, kind: str, *columns: np.ndarray
    ) -> Iterator[Block]:
        return _scatter(self.fan_out**self.relays, kind, shard_ids, *columns)

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Run all but the last shuffle pass, so each block targets one shard. Single-shard blocks pass through."""
        for _ in range(self.relays):
            sorted_blocks = blocks.hint("rebalance", "shard").sortWithinPartitions(
                "span", "shard", "kind"
            )
            blocks = map_to_blocks(sorted_blocks, self._relay)
        return blocks

    def _relay(self, batch: pa.RecordBatch) -> Iterator[Block]:
        unpacked = (
            Block(**row)._replace(columns=_unpack_columns(row["columns"]))
            for row in batch.to_pylist()
        )
        for (span, _, kind), group in groupby(
            unpacked, attrgetter("span", "shard", "kind")
        ):
            if span == 1:
                yield from group
            else:
                yield from _scatter(
                    span // self.fan_out,
                    kind,
                    *_concat_columns(block.columns for block in group),
                )


def map_to_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Block]]
) -> DataFrame:
    return map_batches(df, lambda batch: _serialize_blocks(func(batch)), BLOCK_SCHEMA)


def map_shards(
    func: Callable[[Shard], Iterable[Block]], *blocks: DataFrame
) -> DataFrame:
    """Group blocks by shard and apply `func` to each shard to produce new blocks."""
    return reduce_shards(
        lambda shard: _serialize_blocks(func(shard)), BLOCK_SCHEMA, *blocks
    )


def reduce_shards(
    func: Callable[[Shard], Columns], schema: str, *blocks: DataFrame
) -> DataFrame:
    """Group blocks by shard and apply `func` to each shard to produce rows matching `schema`."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_shard(rows: pa.Table) -> pa.Table:
        return pa.table(func(Shard(rows)), arrow_schema)

    return union_all(blocks).groupBy("shard").applyInArrow(process_shard, schema)


def join_shards(
    func: Callable[[Shard, Shard], Iterable[Block]], left: DataFrame, right: DataFrame
) -> DataFrame:
    """Like `map_shards`, for shards present on both sides. Each side has its own shuffle so it can be reused."""
    arrow_schema = ddl_to_arrow_schema(BLOCK_SCHEMA)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        output_blocks = (
            func(Shard(left_rows), Shard(right_rows))
            if len(left_rows) and len(right_rows)
            else []
        )
        return pa.table(_serialize_blocks(output_blocks), arrow_schema)

    return (
        left.groupBy("shard")
        .cogroup(right.groupBy("shard"))
        .applyInArrow(process_cogroup, BLOCK_SCHEMA)
    )


def filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.filter(blocks["kind"].isin(*kinds))


def _scatter(
    span: int, kind: str, shard_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[Block]:
    buckets = shard_ids // span
    payload = [shard_ids, *columns] if span > 1 else columns
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    for start, end in iter_run_bounds(buckets[order]):
        indices = order[start:end]
        yield Block(
            int(buckets[indices[0]]) * span,
            kind,
            [column[indices] for column in payload],
            span=span,
        )


def _concat_columns(blocks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return list(map(np.concatenate, zip(*blocks, strict=True)))


def _serialize_blocks(blocks: Iterable[Block]) -> Columns:
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        block._replace(columns=list(map(compress, _pack_columns(block.columns))))
        for block in blocks
    ]
    return {name: [getattr(block, name) for block in packed] for name in Block._fields}


def _pack_columns(columns: Sequence[np.ndarray]) -> Iterator[bytes]:
    for column in columns:
        bits = column.view("<u8")
        planes = (
            np.minimum(bits, _OVERFLOW_SENTINEL)
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        yield from (planes[:, plane].tobytes() for plane in range(_BYTE_PLANES))
        yield bits[bits >= _OVERFLOW_SENTINEL].tobytes()


def _unpack_columns(buffers: Sequence[bytes]) -> list[np.ndarray]:
    columns = []
    for *planes, overflow in batched(
        map(zstandard.ZstdDecompressor().decompress, buffers), _BYTE_PLANES + 1
    ):
        column = np.zeros(len(planes[0]), "<i8")
        for plane, plane_bytes in enumerate(planes):
            column.view(np.uint8)[plane::8] = np.frombuffer(plane_bytes, np.uint8)
        column[column == _OVERFLOW_SENTINEL] = np.frombuffer(overflow, "<i8")
        columns.append(column)
    return columns
