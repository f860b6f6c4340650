"""Test the language model against exact enumeration, a sequential reference sampler and held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rollbook.llm.language_model import SamplingConfig, fit_language_model
from rollbook.llm.seating import PitmanYor
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words

PROCESS = PitmanYor()


def extract_bigrams(text):
    return list(pairwise(["", *split_words(text, lower=True), ""]))


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three likely successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(rng.randrange(5, 40)):
        state = (
            (7 * state + rng.randrange(3)) % 60
            if rng.random() < 0.85
            else int(rng.paretovariate(0.6))
        )
        words.append(f"w{state}")
    return " ".join(words)


class SequentialSampler:
    """Reference Gibbs sampler for the hierarchical Chinese restaurant process.

    Tracks every table and resamples one customer at a time. The parent (unigram) restaurant has context None.
    """

    def __init__(self, bigrams):
        self.pairs, self.rng = bigrams, random.Random(0)
        self.base = 1 / (len({word for _, word in bigrams}) + 1)
        self.sizes = defaultdict(list)
        self.customers = Counter()
        self.tables = Counter()
        for bigram in bigrams:
            self.add(*bigram)

    def weights(self, context, word):
        parent_prob = self.base if context is None else self.predict(None, word)
        new_table_weight = (
            PROCESS.strength + PROCESS.discount * self.tables[context]
        ) * parent_prob
        return [
            *(size - PROCESS.discount for size in self.sizes[context, word]),
            new_table_weight,
        ]

    def predict(self, context, word):
        return sum(self.weights(context, word)) / (
            PROCESS.strength + self.customers[context]
        )

    def add(self, context, word):
        sizes = self.sizes[context, word]
        (table,) = self.rng.choices(range(len(sizes) + 1), self.weights(context, word))
        self.customers[context] += 1
        if table == len(sizes):
            sizes.append(0)
            self.tables[context] += 1
            if context is not None:
                self.add(None, word)
        sizes[table] += 1

    def remove(self, context, word):
        sizes = self.sizes[context, word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        self.customers[context] -= 1
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables[context] -= 1
            if context is not None:
                self.remove(None, word)

    def sweep(self):
        for bigram in self.pairs:
            self.remove(*bigram)
            self.add(*bigram)


@pytest.mark.parametrize("customers", [2, 9, 256, 257, 2000])
@pytest.mark.parametrize("opening", [0.01, 3.0, 200.0, 1e5])
def test_sampled_table_counts_match_exact_distribution(customers, opening):
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        log_join_weights = np.log(
            num_seated - PROCESS.discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_weights + log_join_weights, -np.inf),
            np.append(-np.inf, log_weights + math.log(opening)),
        )
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    table_counts = np.arange(1, customers + 1)
    mean = pmf @ table_counts
    std = math.sqrt(pmf @ (table_counts - mean) ** 2)

    samples = PROCESS.reseat(
        np.full(20_000, customers), opening, np.random.default_rng(6)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)


def test_held_out_scores_match_sequential_sampler(spark):
    training_rows, held_out_rows = (
        [(doc_id, generate_markov_text(doc_id)) for doc_id in doc_ids]
        for doc_ids in (range(150), range(150, 190))
    )
    sampler = SequentialSampler(
        [bigram for _, text in training_rows for bigram in extract_bigrams(text)]
    )
    held_out_bigrams = [
        bigram for _, text in held_out_rows for bigram in extract_bigrams(text)
    ]
    samples = []
    for _ in range(30):
        sampler.sweep()
        samples.append([sampler.predict(*bigram) for bigram in held_out_bigrams])
    expected = np.log10(np.mean(samples[10:], axis=0)).sum()

    model = fit_language_model(
        make_documents_df(spark, training_rows), SamplingConfig(shard_tokens=1200)
    )
    scores = model.score(make_documents_df(spark, held_out_rows)).collect()
    assert model.numbering.shards == 3
    assert sum(row.score for row in scores) == pytest.approx(expected, rel=0.01)
    assert expected > 0.7 * sum(row.base_score for row in scores)


def test_edge_case_base_scores_are_exact_and_scores_are_independent_of_partitioning_and_fan_out(
    spark,
):
    training_rows = [*EDGE_CASE_ROWS, (10, "la " * 40_000)]
    scoring_rows = [*training_rows, (11, "unseen words la"), (0, "La la")]
    counts = Counter(
        word for _, text, *_ in training_rows for _, word in extract_bigrams(text)
    )
    expected = defaultdict(lambda: np.zeros(3))
    for doc_id, text, *_ in scoring_rows:
        token_freqs = np.array([counts[word] for _, word in extract_bigrams(text)])
        expected[doc_id] += (
            len(token_freqs),
            (token_freqs > 0).sum(),
            np.log10((token_freqs + 1) / (counts.total() + len(counts) + 1)).sum(),
        )

    results = []
    for partitions, fan_out in (1, 256), (3, 2):
        config = SamplingConfig(
            burn_in=0, samples=2, shard_tokens=9000, fan_out=fan_out
        )
        model = fit_language_model(
            make_documents_df(spark, training_rows, partitions), config
        )
        results.append(
            {
                row.doc_id: row
                for row in model.score(
                    make_documents_df(spark, scoring_rows, partitions)
                ).collect()
            }
        )
    assert model.lanes.max() > 1 and results[0].keys() == expected.keys()
    for doc_id, row in results[0].items():
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            tuple(expected[doc_id])
        )
        assert row.score < 0 and row.score == pytest.approx(results[1][doc_id].score)


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(
        make_documents_df(spark, []), SamplingConfig(burn_in=0, samples=1)
    )
    assert list(
        map(tuple, model.score(make_documents_df(spark, [(1, "a b")])).collect())
    ) == [(1, 3, 0, 0, 0, 1)]
    assert model.score(make_documents_df(spark, [])).isEmpty()
