"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output, and the directory of the input tables. All but the last
preserve their input columns, regardless of name, and update `n_chars` whenever the text changes.
Every stage processes texts of any length without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import boilerplate, bpe, simhash
from rollbook.llm.mixing import plan_mixture
from rollbook.llm.personal_data import fit_detector
from rollbook.llm.queries import (
    BYTE_TOKENIZER,
    DOMAIN_WEIGHTS,
    domain_labels,
    read_table,
)
from rollbook.llm.tokenizer import read_tokenizer
from rollbook.runtime import repartition_small_scan, stage_with_metrics


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop documents that are short, repetitive or lose too much content.

    Null and empty texts are dropped. Null sources form one group. Null ids and duplicate rows get no special handling.
    """
    return boilerplate.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster.

    Exactly one row per cluster is kept, even with tied, duplicate or null ids. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every document.

    Null and empty texts are unchanged. Null ids and duplicate rows are preserved.
    """
    return fit_detector(docs).redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each domain learned from `labels` reaches its target share of words.

    Null and empty texts count as zero words. Rows with null ids are sampled normally, and duplicate rows get the
    same sampling decision.
    """
    return plan_mixture(docs, domain_labels(spark, sf_dir), DOMAIN_WEIGHTS).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return `doc_id`, `ids`, `n_tokens` and the SHA-256 of the decoded text.

    Null and empty texts produce no tokens. Rows with a null `doc_id` and duplicate rows are kept.
    """
    encoded_df = bpe.encode(docs, read_tokenizer(BYTE_TOKENIZER), decoded=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = stage_with_metrics(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs
