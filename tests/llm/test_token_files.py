"""Lossless round-trip tests for packed token files."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rollbook.llm import pfor, token_files
from rollbook.llm.queries import WORD_TOKENIZER
from rollbook.llm.tokenizer import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.floats(0, 1),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_values(
    count, bit_width, outlier_factor, percentile
):
    rng = np.random.default_rng(count)
    values = np.where(
        rng.random(count) < outlier_factor**4,
        (1 << 32) - 1,
        rng.integers(1 << bit_width, size=count),
    )
    packed, block_offsets = pfor.pack(values, percentile)
    assert pfor.unpack(packed, block_offsets)[:count].tolist() == values.tolist()
    assert (
        pfor.unpack(packed, block_offsets[2:3])[: max(count - 256, 0)].tolist()
        == values[256:384].tolist()
    )


def test_pfor_encodes_outlier_as_exception_without_increasing_bit_width():
    values = 50_000 + np.arange(128) % 8
    values[5] += 1 << 10
    packed, _ = pfor.pack(values)
    header = (50_000).to_bytes(4, "little") + bytes([3, 1, 2])
    exception = bytes([5, 1 << 7])
    assert (
        packed.startswith(header)
        and packed.endswith(exception)
        and len(packed) == 7 + 3 * 16 + 2
    )


def test_edge_case_documents_round_trip_in_order_and_support_range_reads(
    spark, tmp_path, many_partitions
):
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    output_dir = str(tmp_path)
    token_files.write_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), output_dir, tokenizer_json, end_id=2
    )
    stored_rows = sorted(
        token_files.read_documents(spark, output_dir).collect(),
        key=lambda row: row.start,
    )

    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        (
            doc_id,
            np.array([*reference_tokenizer.encode(text or "").ids, 2], "<u4").tobytes(),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()

    token_stream = b"".join(row.ids for row in stored_rows)
    for start, end in (130, 131), (1000, len(token_stream) // 4 - 77):
        chunks = sorted(token_files.read_range(spark, output_dir, start, end).collect())
        assert (
            b"".join(chunk.ids for chunk in chunks) == token_stream[4 * start : 4 * end]
        )


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        read_tokenizer(WORD_TOKENIZER),
        2,
    )
    token_files.write_tokens(*write_args)
    assert token_files.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(*write_args)
