"""Convert texts to bigrams of word ids and partition the bigrams evenly across shards.

Texts are tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token. The end token
is also the context of the first word, so every token appears once as a target and once as a context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from rollbook.llm import blocks
from rollbook.llm.arrays import lengths_to_offsets, find_sorted_indices
from rollbook.llm.tasks import Columns
from rollbook.runtime import shuffle_partitions, stage_with_metrics

# Only words with a relative frequency of at least 1 / N get a rank as their id, so at most N words are ranked.
_MAX_RANKED_WORDS = 1 << 22

# The word of rank r accounts for at most 1 / r of all tokens, so beyond this many ranks per shard it adds little skew.
_HOT_RANKS_PER_SHARD = 16


@dataclass(frozen=True)
class WordIndex:
    """Maps words to ids: frequent words to their rank, which compresses well, and others to a negative 64-bit hash.

    `hashes` holds the sorted hashes of the frequent words. `tokens` and `distinct` are the total and distinct
    token counts of the source corpus.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    tokens: int
    distinct: int
    shards: int

    def pairs(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct word ids, each bigram's context and word indices into them, and tokens per text."""
        word_ids, word_indices, lengths = _tokenize(texts)
        hash_indices = find_sorted_indices(self.hashes, word_ids)
        word_ids[hash_indices < len(self.hashes)] = self.ranks[
            hash_indices[hash_indices < len(self.hashes)]
        ]
        return word_ids, np.roll(word_indices, 1), word_indices, lengths

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Shard bigrams by their rarer word, so most words occur in few shards and frequent words span all shards."""
        contexts = contexts.view(np.uint64)
        words = words.view(np.uint64)
        rarer_ids = np.maximum(contexts, words)
        both_hot = rarer_ids < _HOT_RANKS_PER_SHARD * self.shards
        return (
            np.where(both_hot, 1_000_003 * contexts + words, rarer_ids).view(np.int64)
            % self.shards
        )


def build_word_index(texts: DataFrame, shard_tokens: int) -> WordIndex:
    """Build an index from the word counts of the `text` column, with shards of about `shard_tokens` tokens each."""
    exchange = blocks.Exchange(4 * shuffle_partitions(texts.sparkSession))

    def count_words(batch: pa.RecordBatch) -> Iterator[blocks.Block]:
        hashes, codes, _ = _tokenize(batch["text"])
        return exchange.scatter(
            hashes % exchange.shards,
            "counts",
            hashes,
            np.bincount(codes, minlength=len(hashes)),
        )

    def merge_counts(shard: blocks.Shard) -> Columns:
        hashes, counts = shard.joined("counts")
        unique_hashes, word_indices = np.unique(hashes, return_inverse=True)
        return {
            "hash": unique_hashes,
            "tokens": sum_by_group(word_indices, counts, len(unique_hashes)),
        }

    counts = exchange.relayed(blocks.map_to_blocks(texts, count_words))
    words = blocks.reduce_shards(merge_counts, "hash bigint, tokens bigint", counts)
    words, stats = stage_with_metrics(words, "nvl(sum(tokens), 0) AS tokens")
    frequent = (
        words.filter(f"tokens > greatest({stats['tokens'] // _MAX_RANKED_WORDS}, 1)")
        .toArrow()
        .sort_by("hash")
    )
    ranks = np.argsort(np.argsort(-frequent["tokens"].to_numpy(), kind="stable"))
    num_shards = math.ceil(max(stats["tokens"], 1) / shard_tokens)
    return WordIndex(
        frequent["hash"].to_numpy(), ranks, stats["tokens"], stats["rows"], num_shards
    )


def sum_by_group(groups: np.ndarray, counts: np.ndarray, num_groups: int) -> np.ndarray:
    return np.bincount(groups, counts, num_groups).astype(np.int64)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # The end token is the empty string, at index 0. Leading and trailing whitespace also produce empty strings.
    encoded = pa.concat_arrays(
        [pa.array([""], texts.type), tokens.flatten()]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()[1:]
    ends = lengths_to_offsets(indices > 0)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ) | np.uint64(1 << 63)
    return (
        hashes.view(np.int64),
        np.insert(indices[indices > 0], ends[1:], 0).astype(np.int64),
        np.diff(ends) + 1,
    )
