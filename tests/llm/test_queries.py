"""Tests comparing the named corpus queries with Python references, on an extract with edge-case documents added."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.tokenizer import read_tokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.llm.test_boilerplate import reference_quality_metrics
from tests.llm.test_personal_data import REFERENCE_RULES
from tests.llm.test_simhash import (
    ALL_BITS,
    find_pairs_within_distance,
    connected_components,
    reference_simhash,
)


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("corpus")
    for name in "documents", "labels", "embeddings":
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        extra_rows = [
            {"doc_id": -i, "text": text}
            for i, (_, text, _) in enumerate(EDGE_CASE_ROWS, 1)
            if name == "documents"
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def reference_token_ids(texts, tokenizer_file):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_nearest_neighbours(spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").to_pydict()
    ids = np.array(embeddings["vec_id"])
    points = np.array(embeddings["embedding"])
    expected = set()
    for query_id, point in zip(
        ids[ids % 100 == 0], points[ids % 100 == 0], strict=True
    ):
        nearest_ids = ids[np.linalg.norm(points - point, axis=1).argsort()]
        expected.update(
            (query_id, vec_id) for vec_id in nearest_ids[nearest_ids != query_id][:10]
        )
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_bpe_round_trip(spark, folder, texts):
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, ids in reference_token_ids(texts, queries.BYTE_TOKENIZER).items()
    ]


def test_quality_results(spark, folder, texts):
    actual = collect_sorted_rows(queries.quality_results(spark, folder))
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_quality_metrics(text)[:6]) for doc_id, text in texts.items()
    ]
    outcomes = Counter(row[6:8] for row in actual)
    assert (
        outcomes[True, True] == 0
        and outcomes[False, False] < 0.01 * outcomes[False, True]
    )


def test_simhash_groups(spark, folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = connected_components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()))
    )
    min_doc_ids = {}
    expected = [
        (
            doc_id,
            f"{fp & ALL_BITS:016x}",
            min_doc_ids.setdefault(components[fp], doc_id),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, folder)) == expected


def test_packed_token_files(spark, folder, texts):
    expected, offset = [], 0
    for doc_id, ids in reference_token_ids(texts, queries.WORD_TOKENIZER).items():
        expected.append(
            (doc_id, offset, len(ids) + 1, crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert collect_sorted_rows(queries.packed_token_files(spark, folder)) == expected


def test_domain_mixture(spark, folder, texts):
    plan = queries.domain_mixture(spark, folder).toPandas()
    token_totals = np.array(
        [
            (plan.rate * plan.n_tokens * plan[f"p_{domain}"]).sum()
            for domain in queries.DOMAIN_WEIGHTS
        ]
    )
    assert sorted(plan.doc_id) == list(texts)
    assert token_totals / token_totals.sum() == pytest.approx(
        list(queries.DOMAIN_WEIGHTS.values()), abs=0.001
    )


def test_language_model_scores(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*split_words(text, lower=True), ""] for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    unigram_scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for tokens in tokens_by_doc.values()
    ]

    actual = collect_sorted_rows(queries.language_model_scores(spark, folder))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert [row[5] for row in actual] == pytest.approx(unigram_scores, rel=1e-12)
    assert sum(row[6] - row[5] for row in actual if row[1] and row[0] >= 0) > 0


def test_personal_data_spans(spark, folder, texts):
    actual = collect_sorted_rows(queries.personal_data_spans(spark, folder))
    for row, (doc_id, text) in zip(actual, texts.items(), strict=True):
        spans = sorted(
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            if kind != "email" or "@" in text
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        counts_by_rule, expected_spans = Counter(
            rule_idx for _, rule_idx, _ in spans
        ), [span for *_, span in spans]
        assert row[:6] == (
            doc_id,
            *(counts_by_rule[rule_idx] for rule_idx in range(4)),
            sha256_hex(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(row[6].split(",")) and (
            row[6] == "" or re.search("[0-9@]", text)
        )


def test_shuffled_shards(spark, folder, texts):
    actual = collect_sorted_rows(queries.shuffled_shards(spark, folder))
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    shard_sizes = Counter(row[4] for row in actual)
    assert [row[:4] for row in actual] == expected
    assert sorted(row[4:6] for row in actual) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
