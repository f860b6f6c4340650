"""Test BPE encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import bpe
from rollbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from rollbook.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents_df

TEXT_FRAGMENTS = [
    *"a Z 7 ' 's 'll . , ? - é Σ İ 語 \U0001f600 \u0301 the ing <|endoftext|> <|startoftext|> <|end".split(),
    *" \n\t\x1c\x85\xa0\u1680\u2003\u3000\x00",
    "  ",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 1, 2, 3, 301]),
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=40).map("".join)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def tools(definition):
    return Encoder(definition), bpe.Vocabulary(definition)


@pytest.mark.parametrize("file", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_reference_under_cache_eviction(file, monkeypatch):
    monkeypatch.setattr("rollbook.llm.tokenizer._REMEMBERED_WORDS", 20)
    encoder = Encoder(read_tokenizer(file))
    reference = Tokenizer.from_str(read_tokenizer(file))

    @settings(deadline=None, derandomize=True, database=None, max_examples=200)
    @given(st.lists(TEXTS, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]
        ] == expected

    assert_matches_reference()


def test_encodes_whole_text_when_tokens_can_span_words(definition):
    spec = json.loads(definition) | {
        "normalizer": {"type": "Replace", "pattern": {"String": " "}, "content": ""}
    }
    ids, _ = Encoder(json.dumps(spec)).encode(pa.array(["in to"]))
    assert ids.tolist() == Tokenizer.from_str(definition).encode("into").ids


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(TEXTS, st.floats(0, 1))
def test_concat_encodings_matches_full_encoding_at_any_split(
    tools, text, split_fraction
):
    encoder, vocabulary = tools
    split_index = int(split_fraction * len(text))
    encoded_parts = (
        np.array(encoder.encode_one(part), np.int32)
        for part in (text[:split_index], text[split_index:])
    )
    assert bpe.concat_encodings(
        *encoded_parts, encoder, vocabulary
    ).tolist() == encoder.encode_one(text)


@pytest.mark.parametrize("leaf_bytes", [700, bpe.LEAF_BYTES])
def test_edge_case_documents_match_reference_encoding_and_round_trip(
    spark, definition, leaf_bytes
):
    rows = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[-2],
        (None, "語\U0001f600<|endoftext|>" * 1001),
        (20, " " * 17_001),
    ]
    reference = Tokenizer.from_str(definition)
    expected = Counter(
        (doc_id, tuple(reference.encode(text or "").ids), text or "")
        for doc_id, text, *_ in rows
    )
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), definition, leaf_bytes), definition
    )
    assert collect_multiset(decoded_df, "doc_id", "ids", "text") == expected
    assert (
        collect_multiset(
            bpe.encode(
                make_documents_df(spark, rows), definition, leaf_bytes, decoded=True
            ),
            "*",
        )
        == expected
    )


def test_decoding_arbitrary_ids_matches_reference(spark, definition):
    id_lists = [
        [],
        [50256, 99_999, 64],
        *np.random.default_rng(3).integers(0, 300, (50, 9)).tolist(),
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))})
    )
    expected = Tokenizer.from_str(definition).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [row.text for row in bpe.decode(ids_df, definition).collect()] == [
        *expected,
        "",
        "",
    ]


def test_handles_empty_input_and_rejects_lossy_tokenizer(spark, definition):
    assert bpe.encode(make_documents_df(spark, []), definition).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(read_tokenizer(WORD_TOKENIZER))
