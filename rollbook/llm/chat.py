"""Format conversations as training text with a loss mask, and parse that text back into turns.

Batch formatting is vectorized: offsets are computed from the segment lengths, and markers, roles and texts are
each scattered into one preallocated Arrow buffer by a single indexed copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
)
from rollbook.llm.records import replicate_rows, sanitize_text
from rollbook.llm.tasks import Columns, ddl_to_arrow_schema, map_batches, map_partitions
from rollbook.operators.joins import HotKeys
from rollbook.operators.ordered import sum_before, with_running_aggregates
from rollbook.runtime import stage_with_metrics, union_all

PART_BYTES = 256 << 10

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, text string, loss array<struct<start: int, end: int>>"
)
_DIGEST_COLUMN_TYPES = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}
_DIGEST_SCHEMA = ", ".join(map(" ".join, _DIGEST_COLUMN_TYPES.items()))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, `separator`, text, `end`. Loss applies to `trained_roles` text.

    Markers and `reserved` strings in a role or text are escaped with a backslash after their first character.
    Already escaped occurrences get an extra backslash, so escaping is reversible and leaves other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars.intersection(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and none's first character inside"
            )
        markers = self.controls[:3]
        if any(
            sum(other.startswith(marker) for other in markers) > 1 for marker in markers
        ):
            raise ValueError("no marker may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        for head, tail in self._patterns:
            texts = pc.replace_substring_regex(texts, head + tail, r"\1\\\2")
        return texts

    def unescape(self, text: str) -> str:
        for head, tail in self._patterns:
            text = re.sub(rf"{head}\\{tail}", r"\1\2", text)
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into its original (role, text) pairs."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in formatted.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _patterns(self) -> list[tuple[str, str]]:
        return [
            (
                f"({re.escape(head)})",
                rf"(\\*(?:{'|'.join(re.escape(token[1:]) for token in tokens)}))",
            )
            for head, tokens in groupby(sorted(self.controls), itemgetter(0))
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part`, `text` and `loss`.

    `loss` lists the spans of `text` to train on, in code points, end exclusive. Each conversation yields one row
    (part 0) unless it exceeds `part_bytes`, in which case it is split at turn boundaries into ascending parts.

    Each row is one turn, and duplicates are kept. Rows are ordered by turn (nulls last), then by role and text. A
    null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored,
    a single turn is never split, and empty input produces no rows.
    """
    return _format_parts(
        union_all(_split_conversations(turns_df, template, part_bytes)), template
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and compute counts and hashes for validation against its source.

    `turns_sha256` covers role, newline, text and newline of every turn, and `loss_sha256` the unescaped loss spans.
    Hashing is order-dependent, so all parts of a conversation stream through one task, a batch at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_partitions(
        sorted_df, partial(_compute_digests, template), _DIGEST_SCHEMA
    )


def compute_round_trip_digests(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Combine `format_conversations` and `compute_conversation_digests` for callers that only need the digests.

    Single-part conversations are formatted and parsed in the same Python worker to avoid a second shuffle.
    """
    schema = ddl_to_arrow_schema(_FORMATTED_SCHEMA)

    def format_and_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _compute_digests(
            template,
            (
                pa.RecordBatch.from_pydict(_format_batch(template, batch), schema)
                for batch in batches
            ),
        )

    single_part_df, *oversized_dfs = _split_conversations(
        turns_df, template, part_bytes
    )
    oversized_digests = [
        compute_conversation_digests(_format_parts(df, template), template)
        for df in oversized_dfs
    ]
    return union_all(
        [
            map_partitions(single_part_df, format_and_digest, _DIGEST_SCHEMA),
            *oversized_digests,
        ]
    )


def _split_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of sorted `turns` per `part`: single-part conversations first, then any oversized ones.

    Only oversized conversations need a sort to assign parts, and that sort is distributed across tasks.
    """
    marker_bytes = len((template.start + template.separator + template.end).encode())
    normalized_df = turns_df.selectExpr(
        "CAST(conv_id AS bigint) AS conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        f"{sanitize_text('role')} AS role",
        f"{sanitize_text()} AS text",
    ).selectExpr(
        "*",
        "xxhash64(conv_id) AS key",
        f"{marker_bytes}L + octet_length(role) + octet_length(text) AS size",
    )
    sizes_df = normalized_df.groupBy("key").agg(expr("sum(size) AS size"))
    oversized_keys_df, metrics = stage_with_metrics(
        sizes_df.filter(f"size > {part_bytes}").select("key")
    )
    hot_keys = HotKeys(normalized_df, ["key"])

    def collect_turns(df: DataFrame, *group_cols: str) -> DataFrame:
        sorted_turns_expr = (
            f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)}))) AS turns"
        )
        return (
            df.repartition(*group_cols)
            .groupBy(*group_cols)
            .agg(expr(sorted_turns_expr))
        )

    single_part_df = (
        hot_keys.join(normalized_df, oversized_keys_df, "left_anti")
        if metrics["rows"]
        else normalized_df
    )
    yield collect_turns(single_part_df, "conv_id").selectExpr("*", "0L AS part")
    if metrics["rows"]:
        columns = "conv_id", *_TURN_ORDER
        counts_df = (
            hot_keys.join(normalized_df, oversized_keys_df, "left_semi")
            .groupBy(*columns, "size")
            .agg(expr("count(*) AS copies"))
        )
        offsets_df = with_running_aggregates(
            counts_df, ["conv_id"], _TURN_ORDER, before=sum_before("size * copies")
        )
        parts_df = replicate_rows(offsets_df, "copies").selectExpr(
            *columns, f"(before + copy * size) DIV {part_bytes} AS part"
        )
        yield collect_turns(parts_df, "conv_id", "part")


def _format_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    return map_batches(parts_df, partial(_format_batch, template), _FORMATTED_SCHEMA)


def _compute_digests(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns = template.parse(part["text"])
            loss_text = "".join(
                template.unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    )
    for rows in batched(
        (compute_digest(*conversation) for conversation in conversations), 4096
    ):
        yield dict(
            zip(_DIGEST_COLUMN_TYPES, map(list, zip(*rows, strict=True)), strict=True)
        )


def _format_batch(template: ChatTemplate, batch: pa.RecordBatch) -> Columns:
    turns = batch["turns"].flatten()
    turn_counts = batch["turns"].value_lengths().to_numpy()
    turn_offsets = lengths_to_offsets(turn_counts)
    segments = [
        pa.repeat(template.start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.end, len(turns)),
    ]
    stride, text_index = len(segments), 3

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for column, segment in enumerate(segments):
        output[
            concat_ranges(byte_offsets[column:-1:stride], byte_lengths[:, column])
        ] = flatten_strings(segment)[0]

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    part_starts = np.repeat(char_offsets[stride * turn_offsets[:-1]], turn_counts)
    is_trained = np.asarray(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    span_bounds = [
        (char_offsets[index:-1:stride] - part_starts)[is_trained]
        for index in (text_index, text_index + 1)
    ]
    return {
        "conv_id": batch["conv_id"],
        "part": batch["part"],
        "text": to_string_array(buffer, byte_offsets[stride * turn_offsets]),
        "loss": to_list_array(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
            lengths_to_offsets(is_trained)[turn_offsets],
        ),
    }
