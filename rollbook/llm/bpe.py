"""Distributed byte-level BPE encoding using a tree merge, and decoding.

Long texts are recursively split at the midpoint into short leaves, which are encoded by separate tasks. The
encodings are then merged bottom-up by re-encoding a window around each split boundary. The window grows until its
outer halves match the ids on both sides, so the result is identical to encoding the unsplit text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rollbook.llm.arrays import (
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
)
from rollbook.llm.records import replicate_rows, select_texts
from rollbook.llm.tasks import (
    Columns,
    with_batch_columns,
    map_batches,
    prepare_workers,
    utf8_texts,
)
from rollbook.llm.tokenizer import Encoder, worker_encoder

LEAF_BYTES = 16 << 10

# Maximum distance from a split boundary at which pre-tokenization can change, excluding added tokens.
_BOUNDARY_WINDOW_BYTES = 16


class Vocabulary:
    """Maps the token ids of a byte-level tokenizer to their bytes."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                "a byte-level tokenizer that leaves its input unchanged is needed"
            )
        # In token strings, printable bytes map to themselves and the rest map, in order, to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        added = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        vocab = spec["model"]["vocab"].items()
        id_to_bytes = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in vocab
            if id_ not in added
        }
        id_to_bytes |= added
        self._tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.reach = _BOUNDARY_WINDOW_BYTES + max(map(len, added.values()), default=0)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets for the given token ids. Unknown ids produce no bytes."""
        unknown_id = len(self._tokens) - 1
        return flatten_strings(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        data, token_offsets = self.spell(ids.flatten().fill_null(-1).to_numpy())
        text_offsets = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(text, "utf-8", "replace")
                for text in np.split(data, text_offsets)[1:-1]
            ],
            pa.string(),
        )

    def continues_character(self, token_id: int) -> bool:
        return _is_continuation_byte(self._tokens[token_id].as_py()[0])


def encode(
    docs: DataFrame, tokenizer: str, leaf_bytes: int = LEAF_BYTES, decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, exactly matching the `tokenizers` encoding of the full text.

    `tokenizer` is a definition from `read_tokenizer`. Null text is treated as empty and produces no tokens. Null
    document ids and duplicate rows are preserved, and other columns are ignored. There is no length limit, and only
    texts longer than `leaf_bytes` are shuffled. Empty input returns no rows.

    Set `decoded` to also include the `text` column that `decode` would add, without a second Python worker per task.
    """
    if leaf_bytes < 8:
        raise ValueError("leaves must hold at least 8 bytes")
    vocabulary = Vocabulary(tokenizer)
    texts = select_texts(docs)
    encode_batch = partial(_with_token_ids, tokenizer)
    out_schema = "doc_id bigint, ids array<int>" + ", text string" * decoded

    def build_output(
        df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        def with_decoded_text(batch: pa.RecordBatch) -> Columns:
            columns = func(batch)
            return {**columns, "text": vocabulary.decode(columns["ids"])}

        return map_batches(df, with_decoded_text if decoded else func, schema)

    is_long = expr(f"coalesce(octet_length(text), 0) > {leaf_bytes}")
    short_encoded = build_output(texts.filter(~is_long), encode_batch, out_schema)

    leaf_schema = "doc_id bigint, digest string, leaf int"
    long_texts = texts.filter(is_long).selectExpr("*", "md5(text) AS digest")
    leaves = map_batches(
        long_texts,
        partial(_split_into_leaves, leaf_bytes),
        f"{leaf_schema}, text string",
    )
    # This shuffle distributes each text's leaves across tasks and deduplicates the leaves of duplicate rows.
    distinct_leaves = leaves.groupBy(*leaves.columns).agg(expr("count(*) AS copies"))
    trees = (
        map_batches(
            distinct_leaves,
            encode_batch,
            f"{leaf_schema}, copies bigint, ids array<int>",
        )
        .repartition("doc_id", "digest")
        .groupBy("doc_id", "digest", "copies")
        .agg(expr("sort_array(collect_list(struct(leaf, ids))).ids AS leaves"))
    )
    merged = build_output(
        trees,
        partial(_merge_leaf_encodings, tokenizer, vocabulary),
        f"{out_schema}, copies bigint",
    )
    return short_encoded.union(
        replicate_rows(merged, "copies").select(*short_encoded.columns)
    )


def decode(df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and add or replace the `text` column.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    vocabulary = Vocabulary(tokenizer)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("text", arrow_udf(decode_batch, "string")("ids"))


def concat_encodings(
    left: np.ndarray, right: np.ndarray, encoder: Encoder, vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the token ids of two adjacent texts into the encoding of their concatenation.

    A BPE encoding is valid if every adjacent token pair is valid. A re-encoded window can therefore be spliced in
    once it shares a run of tokens with each side that neither the split boundary nor the window's edge can affect.
    """
    overlap = 2 * vocabulary.reach
    while True:
        start = max(len(left) - 2 * overlap, 0)
        end = min(2 * overlap, len(right))
        while start > 0 and vocabulary.continues_character(left[start]):
            start -= 1
        while end < len(right) and vocabulary.continues_character(right[end]):
            end += 1
        text, _ = vocabulary.spell(np.concatenate([left[start:], right[:end]]))
        window = np.array(encoder.encode_one(str(text, "utf-8")), np.int32)
        left_matches = start == 0 or np.array_equal(
            window[:overlap], left[start : start + overlap]
        )
        right_matches = end == len(right) or np.array_equal(
            window[-overlap:], right[end - overlap : end]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        overlap *= 2


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _split_recursively(text: bytes, leaf_bytes: int) -> Iterator[bytes]:
    if len(text) <= leaf_bytes:
        yield text
        return
    middle = len(text) // 2
    while _is_continuation_byte(text[middle]):
        middle -= 1
    yield from _split_recursively(text[:middle], leaf_bytes)
    yield from _split_recursively(text[middle:], leaf_bytes)


def _split_into_leaves(leaf_bytes: int, batch: pa.RecordBatch) -> Columns:
    indexed_leaves = [
        (row, *leaf)
        for row, text in enumerate(utf8_texts(batch))
        for leaf in enumerate(_split_recursively(text, leaf_bytes))
    ]
    rows, leaf_ids, texts = map(list, zip(*indexed_leaves, strict=True))
    return {
        "doc_id": batch["doc_id"].take(rows),
        "digest": batch["digest"].take(rows),
        "leaf": leaf_ids,
        "text": texts,
    }


def _with_token_ids(tokenizer: str, batch: pa.RecordBatch) -> Columns:
    return with_batch_columns(
        batch, ids=to_list_array(*worker_encoder(tokenizer).encode(batch["text"]))
    )


def _merge_leaf_encodings(
    tokenizer: str, vocabulary: Vocabulary, batch: pa.RecordBatch
) -> Columns:
    encoder = worker_encoder(tokenizer)

    def merge(leaves: pa.ListArray) -> np.ndarray:
        if len(leaves) == 1:
            return flatten_lists(leaves)[0]
        middle = len(leaves) // 2
        return concat_encodings(
            merge(leaves[:middle]), merge(leaves[middle:]), encoder, vocabulary
        )

    return with_batch_columns(
        batch,
        ids=pa.array(
            [merge(tree.values) for tree in batch["leaves"]], pa.list_(pa.int32())
        ),
    )
