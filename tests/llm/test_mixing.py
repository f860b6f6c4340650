"""Test domain posteriors by held-out accuracy, and sampling rates by the resulting token totals."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.mixing import fit_rates, plan_mixture
from rollbook.llm.softmax import fit_softmax, softmax
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)

WEIGHTS = {"plain": 0.3, "maths": 0.5, "loud": 0.2}


def memberships(spark, token_counts, posteriors):
    table = pa.table(
        {
            "digest": np.arange(len(token_counts)),
            "tokens": token_counts,
            "posteriors": list(posteriors),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


def test_softmax_regression_recovers_true_probabilities():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(500, 6))
    targets = softmax(features @ rng.normal(size=(6, 3)))
    assert softmax(features @ fit_softmax(features, targets, 1e-3)) == pytest.approx(
        targets, abs=2e-3
    )


def test_expected_totals_meet_targets_with_rates_within_bounds(spark):
    rng = np.random.default_rng(5)
    token_counts = rng.integers(0, 200, 6000)
    posteriors = rng.dirichlet([0.21, 0.06, 0.03], 6000)
    mixture = fit_rates(
        memberships(spark, token_counts, posteriors),
        [1, 4, 5],
        budget=300_000,
        max_rate=3,
    )
    rates_table = mixture.rates.toArrow().sort_by("digest")
    rates = rates_table["rate"].to_numpy()
    copies = rates_table["copies"].to_numpy()
    assert rates.min() == 0 and rates.max() <= 3 and (np.abs(copies - rates) < 1).all()
    assert rates * token_counts @ posteriors == pytest.approx(
        [30_000, 120_000, 150_000], rel=0.01
    )
    assert rates * token_counts @ posteriors == pytest.approx(mixture.expected)
    assert copies * token_counts @ posteriors == pytest.approx(mixture.targets, rel=0.1)


def test_infeasible_target_is_capped_by_max_rate_and_reported(spark):
    mixture = fit_rates(
        memberships(spark, [10, 90], np.eye(2)), [1, 1], budget=100, max_rate=2
    )
    assert mixture.expected == pytest.approx(
        [20, 50]
    ) and mixture.targets == pytest.approx([50, 50])


def test_classifies_unlabelled_documents_and_applies_sampling_plan(spark):
    domains = {
        doc_id: ["maths", "loud", "plain", "plain", "plain"][doc_id % 5]
        for doc_id in range(100, 500)
    }
    formatters = {"plain": str, "maths": "{} lemma proof".format, "loud": str.upper}
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (doc_id, formatters[domain](generate_text(doc_id, 40)))
                for doc_id, domain in domains.items()
            ),
        ],
    )
    labels = [
        *list(domains.items())[::2],
        (100, "maths"),
        (None, "loud"),
        (1, None),
        (4, "unlisted"),
        (9999, "loud"),
    ]
    mixture = plan_mixture(
        docs_df,
        make_df(spark, labels, doc_id="bigint", domain="string"),
        WEIGHTS,
        max_labelled=150,
    )

    plan = mixture.rates.collect()
    held_out_rows = [row for row in plan if row.doc_id in domains and row.doc_id % 2]
    assert len(plan) == len(EDGE_CASE_ROWS) + len(domains)
    assert (
        np.mean(
            [
                list(WEIGHTS)[np.argmax(row.posteriors)] == domains[row.doc_id]
                for row in held_out_rows
            ]
        )
        > 0.95
    )
    assert mixture.expected / mixture.expected.sum() == pytest.approx(
        list(WEIGHTS.values()), abs=0.01
    )
    mixed_df = mixture.apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_redistributes_weight_of_domain_without_labelled_documents(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id, 40).upper()
                    if doc_id % 2
                    else generate_text(doc_id, 40)
                ),
            )
            for doc_id in range(100)
        ],
    )
    labels = [(doc_id, "loud" if doc_id % 2 else "plain") for doc_id in range(60)]
    mixture = plan_mixture(
        docs_df, make_df(spark, labels, doc_id="bigint", domain="string"), WEIGHTS
    )
    assert mixture.available[1] == 0
    assert mixture.expected / mixture.expected.sum() == pytest.approx(
        [0.6, 0, 0.4], abs=0.01
    )
    assert mixture.apply(docs_df).count() > 70


def test_samples_nothing_when_only_absent_domains_have_weight(spark):
    mixture = fit_rates(memberships(spark, [10, 90], np.eye(3)[:2]), [0, 0, 1])
    assert [row.copies for row in mixture.rates.collect()] == [
        0,
        0,
    ] and not mixture.targets.any()


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[3:8]])
def test_rates_are_uniform_without_labels(spark, rows):
    mixture = plan_mixture(
        make_documents_df(spark, rows),
        make_df(spark, [], doc_id="bigint", domain="string"),
        WEIGHTS,
    )
    rates = [row.rate for row in mixture.rates.collect()]
    assert len(rates) == len(rows) and len(set(rates)) <= 1 and np.isfinite(rates).all()
