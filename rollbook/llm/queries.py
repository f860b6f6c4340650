"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, source, ...), `labels` (doc_id, quality, toxic) and `embeddings`
(vec_id, embedding). Large outputs are summarized as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import boilerplate, bpe, sharding, simhash, token_files
from rollbook.llm.labelers import BASE_KINDS
from rollbook.llm.language_model import fit_language_model
from rollbook.llm.mixing import plan_mixture
from rollbook.llm.neighbours import build_index
from rollbook.llm.personal_data import fit_detector
from rollbook.llm.tokenizer import read_tokenizer
from rollbook.runtime import create_scratch_folder, repartition_small_scan

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40
DOMAIN_WEIGHTS = {"clean": 0.96, "low_quality": 0.03, "toxic": 0.01}

_HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS string)) % 7 = 2, false)"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))


def domain_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled document's domain, or null if undetermined. Toxicity takes precedence over quality."""
    domain_expr = """CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality'
        WHEN quality = 1 AND toxic = 0 THEN 'clean' END"""
    return read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", f"{domain_expr} AS domain"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector id, scored by Euclidean distance."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return (
        build_index(vectors)
        .search(vectors.filter("vec_id % 100 = 0"))
        .withColumnRenamed("distance", "score")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    return bpe.encode(
        read_documents(spark, sf_dir), read_tokenizer(BYTE_TOKENIZER), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is kept after per-source boilerplate removal."""
    return boilerplate.evaluate_quality(read_documents(spark, sf_dir)).drop("cleaned")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as packed token files, and read back each document's offset, length and checksum."""
    folder = create_scratch_folder(spark)
    token_files.write_tokens(
        read_table(spark, sf_dir, "documents"),
        folder,
        read_tokenizer(WORD_TOKENIZER),
        END_ID,
    )
    return token_files.read_documents(spark, folder).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, with its sampling rate and copy count for the target weights."""
    mixture = plan_mixture(
        read_documents(spark, sf_dir), domain_labels(spark, sf_dir), DOMAIN_WEIGHTS
    )
    posterior_exprs = [
        f"posteriors[{position}] AS p_{domain}"
        for position, domain in enumerate(DOMAIN_WEIGHTS)
    ]
    return mixture.rates.selectExpr(
        "doc_id", "tokens AS n_tokens", *posterior_exprs, "rate", "copies"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a language model with a one-seventh holdout and return each document's log10 probability and perplexity."""
    docs = read_documents(spark, sf_dir)
    model = fit_language_model(docs.filter(f"NOT {_HOLDOUT_CONDITION}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.numbering.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans matched by fixed patterns."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_documents(spark, sf_dir)
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    ]
    digest_expr = (
        f"sha2({format_spans('filter(spans, s -> s.base)')}, 256) AS base_sha256"
    )
    return (
        fit_detector(docs)
        .find(docs)
        .selectExpr(
            "doc_id", *count_exprs, digest_expr, f"{format_spans('spans')} AS spans"
        )
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents into shards of equal row counts, and read back each document's size, checksum and position."""
    sharded_df = sharding.write_shards(
        read_table(spark, sf_dir, "documents"),
        f"{create_scratch_folder(spark)}/shards",
        SHARDS,
    )
    return sharded_df.selectExpr(
        "record.doc_id",
        "bigint(octet_length(nvl(record.text, ''))) + 16 AS size",
        "crc32(nvl(record.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
