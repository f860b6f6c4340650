"""Tests for PII detection, using reference regexes and held-out spans. All names, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.labelers import candidates
from rollbook.llm.personal_data import estimate_reliabilities, fit_detector
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * 2 if position % 2 else digit
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a é @ . - + ( ) 0 1 255 256 x@y.z @b.c 1.2.3.4 +1 5550 4111111111111111 00000000000000 ٣".split(),
    *" \n",
]


def generate_labelled_sentence(seed):
    """Return a sentence and a list of at most one (kind, value) label, for a PII span no base pattern matches."""
    rng = random.Random(seed)
    name = f"{rng.choice(['Maria', 'Peter', 'Sarah'])} {rng.choice(['Schmidt', 'Lewis', 'Dupont'])}"
    rare_name = (
        f"{generate_text(seed, 1).title()}x {generate_text(seed + 1, 1).title()}y"
    )
    date = f"19{rng.randint(10, 99)}-0{rng.randint(1, 9)}-11"
    key = f"{rng.getrandbits(152):038x}a1"
    prefix, kind, value = [
        ("we met", "name", name),
        ("dear", "name", rng.choice([name, rare_name])),
        ("call", "phone", f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"),
        (
            "my ssn is",
            "national_id",
            f"{rng.randint(100, 599)}-45-{rng.randint(1000, 9999)}",
        ),
        ("token =", "secret", key),
        ("born on", "birth_date", date),
        ("ship to", "address", f"{rng.randint(1, 99)} Elm Street"),
        ("account", "iban", "DE89 3704 0044 0532 0130 00"),
        ("commit", None, key),
        ("updated on", None, date),
        ("order", None, "4111 1111 1111 1112"),
        ("under the", None, "General Public License"),
        ("near", None, rare_name),
    ][seed % 13]
    return f"{generate_text(seed, 8)} {prefix} {value} {generate_text(seed + 2, 8)}", (
        [(kind, value)] if kind else []
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                *((seed, generate_labelled_sentence(seed)[0]) for seed in range(650)),
            ],
        ),
        500,
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span[:3] for span in candidates(text) if span.base] == expected


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1 ", "Ab ", "A", "x-"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    list(candidates(f"@ 1 {unit * 100_000}"))
    assert time.process_time() - start_time < 5


def test_estimates_reliabilities_from_labeler_agreement_alone():
    rng = np.random.default_rng(7)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(
        rng.random((30_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((30_000, 4)) < 0.7)
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_detects_held_out_spans_and_ignores_hard_negatives(detector):
    correct_by_template = Counter()
    for seed in range(1300, 1690):
        text, expected = generate_labelled_sentence(seed)
        correct_by_template[seed % 13] += [
            (span.kind, text[span.start : span.end]) for span in detector.spans(text)
        ] == expected
    assert min(correct_by_template.values()) >= 27, correct_by_template


def test_redacts_overlapping_spans_and_preserves_other_text(spark, detector):
    text = "\U0001f600 10.0.0.1@mail.example.com, +30569309025904."
    assert [span[:3] for span in detector.spans(text)] == [
        ("email", 2, 27),
        ("ip", 2, 10),
        ("phone", 29, 44),
        ("card", 30, 44),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (20, text)])
    expected = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        (20, "\U0001f600 [EMAIL], [PHONE]."),
    ]
    redacted_df = detector.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_multiset(
        redacted_df, "doc_id", "text", "n_chars <=> length(text)"
    ) == Counter((*row, True) for row in expected)
    assert collect_multiset(detector.find(docs_df), "doc_id", "size(spans)") == Counter(
        (doc_id, 4 * (doc_id == 20)) for doc_id, _ in expected
    )


def test_detector_fitted_on_empty_input_finds_only_base_spans(spark):
    untrained_detector = fit_detector(make_documents_df(spark, []))
    assert [
        span.kind for span in untrained_detector.spans("Dear Maria Schmidt, a@b.test")
    ] == ["email"]
    assert untrained_detector.redact(make_documents_df(spark, [])).isEmpty()
