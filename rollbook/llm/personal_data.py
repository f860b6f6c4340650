"""Finding and redacting personal data by weak supervision (Ratner and others, NeurIPS 2016).

Regex, gazetteer and context labelers vote on every candidate span of the corpus. Expectation-maximisation
estimates from their agreement how reliable each is, which turns votes into probabilities. A classifier trained on
those also learns the spans' shapes and surroundings, and makes the final decision.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, expr

from rollbook.llm.arrays import flatten_lists
from rollbook.llm.labelers import BASE_KINDS, LABELERS, Candidate, candidates, votes
from rollbook.llm.records import (
    select_texts,
    sanitize_text,
    unwrap_with_text,
    wrap_records,
)
from rollbook.llm.softmax import fit_softmax
from rollbook.llm.tasks import Columns, map_batches, prepare_workers
from rollbook.runtime import stage_with_metrics

MAX_EXAMPLES = 10_000
THRESHOLD = 0.6

# Before any vote is seen, a labeler counts as having been right so many times out of so many.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_RELIABILITY_RANGE = 0.55, 0.99
_MAX_EM_STEPS = 100_000

# Candidates are gathered generously, so one on which no labeler votes is seldom personal data.
_NO_VOTE_PROBABILITY = 0.1

_NUM_HASHED_FEATURES = 256
_RIDGE = 0.1


class Span(NamedTuple):
    """In code points, end exclusive. A `base` span is a valid email, IP address, card or international phone number."""

    kind: str
    start: int
    end: int
    base: bool
    probability: float


_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>"


@dataclass(frozen=True)
class Detector:
    """The labelers' `reliabilities` by name, and the span classifier's `weights` for votes and hashed features."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float = THRESHOLD

    def spans(self, text: str) -> list[Span]:
        """All base spans, and the accepted candidates that overlap no base or likelier span, by start and kind."""
        scored = [
            Span(*candidate[:4], self._probability(candidate))
            for candidate in candidates(text)
        ]
        taken, chosen = bytearray(len(text)), []
        for span in sorted(scored, key=lambda span: (not span.base, -span.probability)):
            if span.base or (
                span.probability > self.threshold
                and not any(taken[span.start : span.end])
            ):
                taken[span.start : span.end] = b"\1" * (span.end - span.start)
                chosen.append(span)
        return sorted(
            chosen,
            key=lambda span: (
                span.start,
                BASE_KINDS.index(span.kind) if span.base else 0,
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """`doc_id` and `spans` for every row, also for repeated rows and null ids. A null text has no spans.

        Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
        """

        def found(batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                "spans": list(map(self.spans, batch["text"].to_pylist())),
            }

        return map_batches(
            select_texts(docs), found, f"doc_id bigint, spans {_SPANS_SCHEMA}"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Every row with all its columns, and a mark such as `[EMAIL]` for each span or run of overlapping spans.

        A text without spans, null included, stays as it is.
        """
        prepare_workers(docs.sparkSession)

        def redacted(values: pa.Array) -> pa.Array:
            return pa.array(
                [_redact_spans(text, self.spans(text)) for text in values.to_pylist()],
                pa.string(),
            )

        changed = arrow_udf(redacted, "string")(expr(sanitize_text("record.text")))
        return unwrap_with_text(wrap_records(docs), coalesce(changed, "record.text"))

    def _probability(self, candidate: Candidate) -> float:
        by_vote = self.weights[: len(LABELERS)]
        by_feature = self.weights[len(LABELERS) :]
        return float(
            _sigmoid(
                by_vote @ votes(candidate) + by_feature[_features(candidate)].sum()
            )
        )


def fit_detector(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, threshold: float = THRESHOLD
) -> Detector:
    """Learn a detector from the unlabelled texts of `docs`.

    Reliabilities rest on all candidates, of which only the count of each pattern of votes is collected. The classifier
    is fitted on at most `max_examples` distinct candidates, drawn by hash so that every pattern gets about the same
    share. A corpus without candidates gives a detector that finds only base spans.
    """

    def described(batch: pa.RecordBatch) -> Columns:
        found = [
            candidate
            for text in batch["text"].to_pylist()
            for candidate in candidates(text)
        ]
        return {
            "votes": list(map(votes, found)),
            "features": list(map(_features, found)),
        }

    found = map_batches(
        select_texts(docs).select("text"),
        described,
        "votes array<tinyint>, features array<smallint>",
    )
    examples, _ = stage_with_metrics(
        found.groupBy("votes", "features").agg(expr("count(*) AS copies"))
    )
    # Three possible votes per labeler bound the number of patterns.
    patterns, _ = stage_with_metrics(
        examples.groupBy("votes").agg(
            expr("sum(copies) AS spans"), expr("count(*) AS examples")
        )
    )
    counted = patterns.toArrow()
    reliabilities = estimate_reliabilities(
        _vote_matrix(counted), counted["spans"].to_numpy()
    )

    turn = expr("double(shiftrightunsigned(xxhash64(votes, features), 1)) * examples")
    sample = (
        examples.join(broadcast(patterns), "votes")
        .orderBy(turn)
        .limit(max_examples)
        .toArrow()
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return Detector(
        dict(zip(names, reliabilities.tolist(), strict=True)),
        _train_span_classifier(sample, reliabilities),
        threshold,
    )


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each labeler is right when it votes, given how often each row of votes occurs."""
    reliabilities = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    says_yes = counts[:, None] * (patterns > 0)
    says_no = counts[:, None] * (patterns < 0)
    cast = (says_yes + says_no).sum(axis=0)
    for _ in range(_MAX_EM_STEPS):
        truth = _posterior(patterns, reliabilities)
        right = truth @ says_yes + (1 - truth) @ says_no
        previous = reliabilities
        reliabilities = np.clip(
            (right + _PRIOR_RIGHT) / (cast + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - previous).max() < 1e-5:
            return reliabilities
    raise RuntimeError(
        f"the labelers' reliabilities did not converge in {_MAX_EM_STEPS} steps"
    )


def _train_span_classifier(sample: pa.Table, reliabilities: np.ndarray) -> np.ndarray:
    """Every example is shown with and without its votes, so that shape and surroundings learn to stand alone."""
    cast = _vote_matrix(sample)
    truth = np.tile(
        np.where(
            cast.any(axis=1), _posterior(cast, reliabilities), _NO_VOTE_PROBABILITY
        ),
        2,
    )
    features, offsets = flatten_lists(sample["features"].combine_chunks())
    width = len(LABELERS) + _NUM_HASHED_FEATURES
    views = np.zeros((2, len(sample), width))
    views[0, :, : len(LABELERS)] = cast
    views[
        :, np.repeat(np.arange(len(sample)), np.diff(offsets)), len(LABELERS) + features
    ] = 1
    weights = fit_softmax(
        views.reshape(-1, width), np.column_stack([truth, 1 - truth]), _RIDGE
    )
    return weights[:, 0] - weights[:, 1]


def _features(span: Candidate) -> list[int]:
    classes = (
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in span.value
    )
    names = [
        "kind",
        "shape " + re.sub(r"(.)\1+", r"\1", "".join(classes)),
        f"length {len(span.value).bit_length()}",
        f"follows {span.before.rstrip(' ')[-1:]}",
        *(f"before {word}" for word in span.words_before[-2:]),
        *(f"after {word}" for word in span.words_after[:1]),
    ]
    return sorted(
        {
            zlib.crc32(f"{span.kind} {name}".encode()) % _NUM_HASHED_FEATURES
            for name in names
        }
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str | None:
    """The text with marks in place of its spans, or None if it has none."""
    pieces, reached = [], 0
    for span in spans:
        if span.start >= reached:
            pieces += text[reached : span.start], f"[{span.kind.upper()}]"
        reached = max(reached, span.end)
    return "".join([*pieces, text[reached:]]) if spans else None


def _vote_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["votes"].combine_chunks())[0].reshape(-1, len(LABELERS))


def _posterior(cast: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(cast @ np.log(reliabilities / (1 - reliabilities)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
