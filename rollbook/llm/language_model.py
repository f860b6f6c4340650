"""Document scoring with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

Each context word is modelled as a Chinese restaurant process whose customers are the tokens that follow it. Each
table adds a customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word. Seating arrangements are Gibbs sampled, and token probabilities are averaged over the final sweeps.

Within a sweep all dishes are resampled in parallel, each conditioned on the others' table counts from the previous
sweep, as is usual in distributed Gibbs sampling. Bigrams and words are partitioned into shards of bounded size and
stored as the following block kinds:

    bigram shard         pairs      the shard's vocabulary, and each bigram's context index, word index and count
                         seats      the same for bigrams whose seating can vary, plus fixed table counts by word
                         tables     one sweep's table counts for those bigrams
                         standing   one sweep's `parent` statistics for the shard's vocabulary
    word (home) shard    usage      one bigram shard's partial token, context table and customer counts by word
                         words      the words and their token counts
                         parent     one sweep's context table, parent customer and parent table counts by word
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollbook.llm import blocks
from rollbook.llm.arrays import lengths_to_offsets, find_sorted_indices
from rollbook.llm.bigrams import WordIndex, build_word_index, sum_by_group
from rollbook.llm.blocks import Block, Exchange, Shard, filter_by_kind
from rollbook.llm.records import select_texts
from rollbook.llm.seating import PitmanYor
from rollbook.llm.tasks import Columns
from rollbook.runtime import stage_with_metrics, union_all

_NULL_ID_SENTINEL = -(1 << 63)
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: keep `samples` sweeps after `burn_in`, with about `shard_tokens` tokens per shard."""

    process: PitmanYor = PitmanYor()
    burn_in: int = 3
    samples: int = 3
    shard_tokens: int = 2_000_000
    fan_out: int = blocks.FAN_OUT
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1 or self.fan_out < 2:
            raise ValueError(
                "burn_in must be at least 0, samples at least 1 and fan_out at least 2"
            )


class _ParentState(NamedTuple):
    """The parent restaurant's totals after a sweep, and the uniform base probability of a word."""

    customers: int
    tables: int
    base: float


@dataclass(frozen=True)
class LanguageModel:
    """A fitted bigram model. `lanes` holds each shard's salt bucket count, which spreads hot bigrams across tasks."""

    numbering: WordIndex
    sampling: SamplingConfig
    parents: Sequence[_ParentState]
    state: DataFrame
    lanes: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known`, log10 probabilities `score` and `base_score`, and `perplexity` per `doc_id`.

        `base_score` is a unigram baseline with add-one smoothing. Null text is treated as empty, so it has only the
        end token. Rows with the same id, including null, are scored separately and summed as one document.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        """
        numbering = self.numbering
        salt_counts = self.lanes
        homes = Exchange(self.numbering.shards, self.sampling.fan_out)
        # Salt 0 keeps the original shard id; the extra salt buckets are numbered after the last shard.
        salt_offsets = homes.shards + lengths_to_offsets(salt_counts - 1)
        scorers = homes._replace(shards=int(salt_offsets[-1]))

        def partition_tokens(batch: pa.RecordBatch) -> Iterator[Block]:
            word_ids, contexts, words, lengths = numbering.pairs(batch["text"])
            contexts = word_ids[contexts]
            words = word_ids[words]
            ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
            shard = numbering.shard_of(contexts, words)
            salt = np.repeat(batch["spread"].to_numpy(), lengths) % salt_counts[shard]
            salted_shard = np.where(salt > 0, salt_offsets[shard] + salt - 1, shard)
            return scorers.scatter(
                salted_shard, "tokens", np.repeat(ids, lengths), contexts, words
            )

        token_blocks = blocks.map_to_blocks(
            select_texts(docs).selectExpr("*", "xxhash64(doc_id, text) AS spread"),
            partition_tokens,
        )
        tokens = scorers.relayed(token_blocks).repartition("shard")
        requests = homes.relayed(
            blocks.map_shards(partial(_request_word_stats, homes), tokens)
        )
        lookup_stats = partial(_lookup_word_stats, len(self.parents), scorers)
        word_stats = scorers.relayed(
            blocks.map_shards(
                lookup_stats, requests, filter_by_kind(self.state, "words", "parent")
            )
        )
        add_one_total = numbering.tokens + numbering.distinct + 1
        score_shard = partial(
            _score_tokens, self.sampling.process, self.parents, add_one_total, homes
        )
        partial_sums = homes.relayed(
            blocks.join_shards(
                score_shard,
                tokens,
                word_stats.unionByName(self._pairs_by_lane(salt_offsets)),
            )
        )
        return blocks.reduce_shards(
            _aggregate_document_scores, _SCORE_SCHEMA, partial_sums
        ).selectExpr(
            f"nullif(doc_id, {_NULL_ID_SENTINEL}L) AS doc_id",
            "* EXCEPT (doc_id)",
            "pow(10, -score / n_tokens) AS perplexity",
        )

    def _pairs_by_lane(self, salt_offsets: np.ndarray) -> DataFrame:
        hot_shards = np.flatnonzero(self.lanes > 1)
        salt_ranges = pa.table(
            {
                "shard": hot_shards,
                "first": salt_offsets[hot_shards],
                "last": salt_offsets[hot_shards + 1] - 1,
            }
        )
        pairs = filter_by_kind(self.state, "pairs", "tables")
        replicate_expr = "explode(CAST(array_append(nvl(sequence(first, last), array()), shard) AS array<int>)) AS shard"
        pairs_with_ranges = pairs.join(
            broadcast(pairs.sparkSession.createDataFrame(salt_ranges)), "shard", "left"
        )
        return pairs_with_ranges.selectExpr(
            replicate_expr, "* EXCEPT (shard, first, last)"
        )


def fit_language_model(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Fit the model on all tokens in the `text` column, without pruning rare words or bigrams.

    Null text is treated as empty, and duplicate rows are all counted. Words are identified by a 63-bit hash. With
    empty input, every token is the unknown word and has probability 1. Sampling is determined by the seed and the
    counts, so the model does not depend on partitioning or task retries.
    """
    corpus = select_texts(docs).select("text")
    with _shuffle_cleanup_enabled(docs.sparkSession):
        numbering = build_word_index(corpus, sampling.shard_tokens)
        exchange = Exchange(numbering.shards, sampling.fan_out)
        partial_counts = exchange.relayed(
            blocks.map_to_blocks(corpus, partial(_count_pairs, numbering, exchange))
        )
        pair_counts, _ = stage_with_metrics(
            blocks.map_shards(_merge_pair_counts, partial_counts)
        )

        seating_blocks = filter_by_kind(pair_counts, "seats")
        state, parents, parent_stats = (
            [pair_counts],
            [_ParentState(0, numbering.distinct, 1 / (numbering.distinct + 1))],
            [],
        )
        # Sweep 0 initialises the chain with one table per bigram.
        for sweep in range(1 + sampling.burn_in + sampling.samples):
            sweep_args = sampling, sweep, parents[-1], exchange
            context_blocks = exchange.relayed(
                blocks.map_shards(
                    partial(_sample_context_seating, *sweep_args),
                    seating_blocks,
                    *parent_stats,
                )
            )
            sweep_state, totals = stage_with_metrics(
                blocks.map_shards(
                    partial(_sample_parent_seating, *sweep_args), context_blocks
                ),
                "nvl(sum(if(kind = 'tables', total, 0)), 0) AS customers",
                "nvl(sum(if(kind = 'parent', total, 0)), 0) AS tables",
            )
            parent_stats = [exchange.relayed(filter_by_kind(sweep_state, "standing"))]
            parents.append(
                parents[-1]._replace(
                    customers=totals["customers"], tables=totals["tables"]
                )
            )
            if sweep == 0 or sweep > sampling.burn_in:
                state.append(
                    sweep_state if sweep else filter_by_kind(sweep_state, "words")
                )

    salt_counts = np.ones(numbering.shards, np.int64)
    for shard, token_count in (
        seating_blocks.filter(f"total > {2 * sampling.shard_tokens}")
        .select("shard", "total")
        .collect()
    ):
        salt_counts[shard] = math.ceil(token_count / sampling.shard_tokens)
    return LanguageModel(
        numbering, sampling, parents[-sampling.samples :], union_all(state), salt_counts
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _make_rng(
    sampling: SamplingConfig, sweep: int, level: str, shard: Shard
) -> np.random.Generator:
    return np.random.default_rng(
        [sampling.seed, sweep, zlib.crc32(level.encode()), shard.number]
    )


def _count_pairs(
    numbering: WordIndex, exchange: Exchange, batch: pa.RecordBatch
) -> Iterator[Block]:
    word_ids, contexts, words, _ = numbering.pairs(batch["text"])
    pair_keys, counts = np.unique(contexts * len(word_ids) + words, return_counts=True)
    contexts, words = (
        word_ids[indices] for indices in np.divmod(pair_keys, len(word_ids))
    )
    return exchange.scatter(
        numbering.shard_of(contexts, words), "counts", contexts, words, counts
    )


def _distinct_words(columns: Iterator[np.ndarray]) -> np.ndarray:
    return np.sort(
        pa.chunked_array([pa.array(column).unique() for column in columns])
        .unique()
        .to_numpy()
    )


def _merge_pair_counts(shard: Shard) -> Iterator[Block]:
    words = _distinct_words(
        column for columns in shard.each("counts") for column in columns[:2]
    )
    keyed_counts = [
        (
            np.searchsorted(words, context) * len(words) + np.searchsorted(words, word),
            count,
        )
        for context, word, count in shard.each("counts")
    ]
    keys, counts = map(np.concatenate, zip(*keyed_counts, strict=True))
    keyed_counts.clear()
    counts = counts[np.argsort(keys)]
    keys.sort()
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    customers, (context, word) = np.add.reduceat(counts, group_starts), np.divmod(
        keys[group_starts], len(words)
    )
    yield Block(shard.number, "pairs", [words, context, word, customers])

    needs_sampling = customers > 1
    fixed_tables = [
        np.bincount(indices[~needs_sampling], minlength=len(words))
        for indices in (context, word)
    ]
    seating_columns = [
        words,
        context[needs_sampling],
        word[needs_sampling],
        customers[needs_sampling],
        *fixed_tables,
    ]
    yield Block(shard.number, "seats", seating_columns, total=int(customers.sum()))


def _sample_context_seating(
    sampling: SamplingConfig,
    sweep: int,
    parent: _ParentState,
    exchange: Exchange,
    shard: Shard,
) -> Iterator[Block]:
    process = sampling.process
    words, context, word, customers, fixed_context_tables, fixed_parent_customers = (
        shard.joined("seats")
    )
    home_shards = words % exchange.shards
    tables, token_counts = np.ones_like(customers), []
    if sweep:
        # Each home shard returns its responses in request order.
        source_shards, *responses = shard.joined("standing")
        response_idx = np.argsort(source_shards, kind="stable")[
            np.argsort(np.argsort(home_shards, kind="stable"))
        ]
        context_tables, parent_customers, parent_tables = (
            column[response_idx] for column in responses
        )
        new_table_weight = process.opening_weight(
            context_tables[context],
            process.predict(parent_customers, parent_tables, *parent)[word],
        )
        tables = process.reseat(
            customers, new_table_weight, _make_rng(sampling, sweep, "contexts", shard)
        )
    else:
        token_counts = [
            fixed_parent_customers + sum_by_group(word, customers, len(words))
        ]
    context_tables = fixed_context_tables + sum_by_group(context, tables, len(words))
    parent_customers = fixed_parent_customers + sum_by_group(word, tables, len(words))
    yield Block(shard.number, "tables", [tables], sweep, int(parent_customers.sum()))
    source_shard = np.full_like(words, shard.number)
    yield from exchange.scatter(
        home_shards,
        "usage",
        source_shard,
        words,
        context_tables,
        parent_customers,
        *token_counts,
    )


def _sample_parent_seating(
    sampling: SamplingConfig,
    sweep: int,
    parent: _ParentState,
    exchange: Exchange,
    shard: Shard,
) -> Iterator[Block]:
    yield from shard.blocks("tables")
    if not (usage := shard.joined("usage")):
        return
    source_shards, requested_words, *partial_counts = usage
    words, word_idx = np.unique(requested_words, return_inverse=True)
    context_tables, customers, *token_counts = (
        sum_by_group(word_idx, counts, len(words)) for counts in partial_counts
    )
    new_table_weight = sampling.process.opening_weight(parent.tables, parent.base)
    tables = sampling.process.reseat(
        customers, new_table_weight, _make_rng(sampling, sweep, "parent", shard)
    )
    if token_counts:
        yield Block(shard.number, "words", [words, *token_counts])
    yield Block(
        shard.number,
        "parent",
        [context_tables, customers, tables],
        sweep,
        int(tables.sum()),
    )
    responses = context_tables[word_idx], customers[word_idx], tables[word_idx]
    yield from exchange.scatter(
        source_shards,
        "standing",
        np.full_like(requested_words, shard.number),
        *responses,
    )


def _request_word_stats(homes: Exchange, tokens: Shard) -> Iterator[Block]:
    words = _distinct_words(
        column for columns in tokens.each("tokens") for column in columns[1:]
    )
    return homes.scatter(
        words % homes.shards, "wanted", np.full_like(words, tokens.number), words
    )


def _lookup_word_stats(samples: int, scorers: Exchange, home: Shard) -> Iterator[Block]:
    """Return each requested word's token count and per-sample `parent` statistics, or zeros for unknown words."""
    stored_columns = [
        *home.joined("words"),
        *(column for columns in home.each("parent") for column in columns),
    ]
    words, *word_stats = stored_columns or np.zeros((2 + 3 * samples, 0), np.int64)
    source_shards, requested_words = home.joined("wanted") or np.zeros((2, 0), np.int64)
    responses = np.pad(word_stats, [(0, 0), (0, 1)]).take(
        find_sorted_indices(words, requested_words), axis=1
    )
    return scorers.scatter(source_shards, "facts", requested_words, *responses)


def _score_tokens(
    process: PitmanYor,
    parents: Sequence[_ParentState],
    add_one_total: int,
    homes: Exchange,
    tokens: Shard,
    model: Shard,
) -> Iterator[Block]:
    words, counts, *word_stats = model.joined("facts")
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    context_tables = np.column_stack(word_stats[::3])[order]
    parent_probs = np.column_stack(
        [
            process.predict(*stats, *parent)
            for *stats, parent in zip(word_stats[1::3], word_stats[2::3], parents)
        ]
    )
    parent_probs = parent_probs[order]
    base_scores = np.log10((counts + 1) / add_one_total)
    word_stats.clear()

    # Append a sentinel entry that all unseen bigrams map to.
    vocab, keys, next_words, customers = model.joined("pairs") or np.zeros(
        (4, 0), np.int64
    )
    stride = len(vocab) + 1
    vocab_idx = find_sorted_indices(vocab, words)
    keys = keys * stride + next_words
    customers = np.append(customers, 0)
    tables = np.repeat(np.minimum(customers, 1)[:, None], len(parents), axis=1)
    for sample, (sampled_tables,) in enumerate(model.each("tables")):
        tables[customers > 1, sample] = sampled_tables

    partial_sums = []
    for ids, context, word in tokens.each("tokens"):
        context = np.searchsorted(words, context)
        word = np.searchsorted(words, word)
        pair_idx = find_sorted_indices(
            keys, vocab_idx[context] * stride + vocab_idx[word]
        )
        sample_probs = process.predict(
            customers[pair_idx, None],
            tables[pair_idx],
            counts[context, None],
            context_tables[context],
            parent_probs[word],
        )
        doc_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        token_metrics = (
            np.ones_like(ids),
            np.minimum(counts[word], 1),
            base_scores[word],
            np.log10(sample_probs.mean(axis=1)),
        )
        partial_sums.append(
            [
                ids[doc_starts],
                *(np.add.reduceat(metric, doc_starts) for metric in token_metrics),
            ]
        )
    ids, *columns = map(np.concatenate, zip(*partial_sums, strict=True))
    return homes.scatter(_fibonacci_hash(ids) % homes.shards, "sums", ids, *columns)


def _fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing to avoid skew when all ids are multiples of the shard count."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).view(
        np.int64
    )


def _aggregate_document_scores(shard: Shard) -> Columns:
    ids, token_counts, known_counts, base_scores, scores = shard.joined("sums")
    unique_ids, doc_idx = np.unique(ids, return_inverse=True)
    return {
        "doc_id": unique_ids,
        "n_tokens": sum_by_group(doc_idx, token_counts, len(unique_ids)),
        "n_known": sum_by_group(doc_idx, known_counts, len(unique_ids)),
        "base_score": np.bincount(doc_idx, base_scores.view(np.float64)),
        "score": np.bincount(doc_idx, scores.view(np.float64)),
    }
