"""Train a classifier on labelled documents and predict each document's posterior distribution over domains.

The model is a multinomial logistic regression with chi-square feature selection. A text's features (`traits`) are
its distinct words and bucketed measures of its length, capitalization, punctuation and repetition.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from rollbook.functions.sql import exprs, string_literal
from rollbook.llm.arrays import to_list_array, flatten_lists
from rollbook.llm.records import select_texts_with_digest, select_texts
from rollbook.llm.softmax import fit_softmax, softmax
from rollbook.llm.tasks import Columns, map_batches, utf8_texts
from rollbook.runtime import stage_with_metrics

MAX_LABELLED = 20_000
MAX_FEATURES = 256

_RIDGE = 0.1
_MIN_DOCUMENT_FREQUENCY = 3

# The intercept feature. Its name contains a space, so it cannot collide with a word feature.
_BIAS_FEATURE = b"any text"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted domain classifier. `weights` has one row per feature in `traits` and one column per domain."""

    domains: tuple[str, ...]
    traits: tuple[bytes, ...]
    weights: np.ndarray

    def memberships(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `digest`, `tokens` (word count) and `posteriors` (in `domains` order)."""
        feature_index = {feature: index for index, feature in enumerate(self.traits)}

        def predict(batch: pa.RecordBatch) -> Columns:
            token_counts, logits = [], []
            for text in utf8_texts(batch):
                token_counts.append(len(text.split()))
                logits.append(
                    self.weights[
                        sorted(
                            map(
                                feature_index.get,
                                feature_index.keys() & _extract_features(text),
                            )
                        )
                    ].sum(axis=0)
                )
            posteriors = to_list_array(
                softmax(np.array(logits)).ravel(),
                len(self.domains) * np.arange(len(batch) + 1),
            )
            return {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "tokens": token_counts,
                "posteriors": posteriors,
            }

        schema = "doc_id bigint, digest bigint, tokens bigint, posteriors array<double>"
        return map_batches(select_texts_with_digest(docs_df), predict, schema)


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
) -> DomainClassifier:
    """Fit a classifier on the documents that `labels_df` (`doc_id`, `domain`) assigns to one of `domains`.

    At most `max_labelled` documents are sampled by id hash. Identical texts are deduplicated, and conflicting
    labels resolve to the earliest entry in `domains`. A domain with no labelled documents gets a posterior of 0.
    If no domain has any, the posterior is uniform.
    """
    label_expr = (
        f"array_position(array({', '.join(map(string_literal, domains))}), domain) - 1"
    )
    sampled_labels_df = (
        labels_df.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", f"{label_expr} AS label"
        )
        .filter("label >= 0")
        .groupBy("doc_id")
        .agg(expr("min(label) AS label"))
        .join(select_texts(docs_df).select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    deduplicated_df = (
        select_texts(docs_df)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(expr("min(label) AS label"))
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "label": batch["label"],
            "traits": [sorted(_extract_features(text)) for text in utf8_texts(batch)],
        }

    count_exprs = [
        f"count_if(label = {label}) AS in_{label}" for label in range(len(domains))
    ]
    sample_df, metrics = stage_with_metrics(
        map_batches(
            deduplicated_df, featurize_batch, "label bigint, traits array<binary>"
        ),
        *count_exprs,
    )
    priors = {
        name: count / metrics["rows"]
        for name, count in metrics.items()
        if count and name != "rows"
    }
    chi_square = " + ".join(
        f"pow({name} - {prior}D * size, 2) / ({prior}D * size)"
        for name, prior in priors.items()
    )
    ranked_features_df = (
        sample_df.selectExpr("label", "explode(traits) AS trait")
        .groupBy("trait")
        .agg(*exprs("count(*) AS size", *count_exprs))
        .filter(f"size >= {_MIN_DOCUMENT_FREQUENCY}")
        .orderBy(expr(chi_square or "size").desc(), "trait")
    )
    vocabulary = tuple(
        dict.fromkeys(
            [
                _BIAS_FEATURE,
                *(bytes(row.trait) for row in ranked_features_df.take(max_features)),
            ]
        )
    )

    def encode_features(batch: pa.RecordBatch) -> Columns:
        feature_indices = pc.index_in(batch["traits"].flatten(), pa.array(vocabulary))
        row_indices = pc.list_parent_indices(batch["traits"]).filter(
            feature_indices.is_valid()
        )
        multi_hot = np.zeros((len(batch), len(vocabulary)), np.int8)
        multi_hot[row_indices, feature_indices.drop_null()] = 1
        return {"label": batch["label"], "present": list(multi_hot)}

    # Reapply the limit: duplicate ids with different texts could push the sample past `max_labelled`.
    training_data = map_batches(
        sample_df, encode_features, "label bigint, present array<tinyint>"
    )
    training_data = (
        training_data.orderBy(xxhash64("label", "present"))
        .limit(max_labelled)
        .toArrow()
    )
    features = (
        flatten_lists(training_data["present"].combine_chunks())[0]
        .reshape(-1, len(vocabulary))
        .astype(np.float64)
    )
    targets = np.eye(len(domains))[training_data["label"].to_numpy()]
    domain_mask = targets.any(axis=0) | (len(targets) == 0)
    weights = np.full((len(vocabulary), len(domains)), -np.inf)
    weights[:, domain_mask] = fit_softmax(features, targets[:, domain_mask], _RIDGE)
    return DomainClassifier(tuple(domains), vocabulary, weights)


def _extract_features(text: bytes) -> set[bytes]:
    unpunctuated = text.translate(None, _PUNCTUATION)
    words = unpunctuated.lower().split()
    features, n_bytes = set(words), max(len(text), 1)
    buckets = {
        b"length": len(words).bit_length(),
        b"capitals": (
            32 * (len(text) - len(text.translate(None, _CAPITALS))) // n_bytes
        ).bit_length(),
        b"punctuation": (32 * (len(text) - len(unpunctuated)) // n_bytes).bit_length(),
        b"repetition": (len(words) // max(len(features), 1)).bit_length(),
    }
    features.update([_BIAS_FEATURE], (b"%s %d" % bucket for bucket in buckets.items()))
    return features
