"""Helpers for passing whole input rows through an operator, regardless of column names or duplicate rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rollbook.operators.joins import HotKeys
from rollbook.runtime import shuffle_partitions, stage_with_metrics

_WRAPPER_COLUMNS = ("record", "digest")


def sanitize_text(column: str = "text") -> str:
    """Build the SQL that all operators use to read text: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({column} AS string), ''))"


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{sanitize_text()} AS text"
    )


def wrap_records(df: DataFrame) -> DataFrame:
    """Wrap each row in a `record` struct to avoid name collisions, and add a 64-bit `digest` of all its values."""
    is_hashable = not any(
        re.search(r"\b(map<|variant\b)", data_type) for _, data_type in df.dtypes
    )
    digest_expr = "xxhash64(record)" if is_hashable else "xxhash64(to_json(record))"
    return df.selectExpr("struct(*) AS record").selectExpr(
        "record", f"{digest_expr} AS digest"
    )


def select_texts_with_digest(docs: DataFrame) -> DataFrame:
    """Return the `select_texts` columns plus the `wrap_records` digest, used to join results back to their rows."""
    return wrap_records(docs).selectExpr(
        "CAST(record.doc_id AS bigint) AS doc_id",
        "digest",
        f"{sanitize_text('record.text')} AS text",
    )


def unwrap_with_text(records: DataFrame, text: Column) -> DataFrame:
    """Unwrap records and replace their text. If `n_chars` is present, recompute it where the text changed."""
    record_schema = records.schema["record"].dataType
    record = col("record").withField("text", col("text"))
    if "n_chars" in record_schema.names:
        length = expr("if(text <=> record.text, record.n_chars, length(text))")
        record = record.withField(
            "n_chars", length.cast(record_schema["n_chars"].dataType)
        )
    return (
        records.select("record", text.alias("text"))
        .select(record.alias("record"))
        .select("record.*")
    )


def replicate_rows(
    df: DataFrame, count_col: str, partition_col: str | None = None
) -> DataFrame:
    """Repeat each row `count_col` times with a zero-based `copy` index, exploding in chunks to avoid large arrays.

    If `partition_col` is given, repartition by it and the chunk so that one row's copies are spread across tasks.
    """
    chunk_size = 1 << 16
    chunks = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size})) AS _first"
    )
    copy_expr = f"explode(sequence(_first, least(_first + {chunk_size}, {count_col}) - 1)) AS copy"
    if partition_col:
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), partition_col, "_first"
        )
    return chunks.selectExpr("* EXCEPT (_first)", copy_expr)


def with_copy_numbers(records: DataFrame, digests: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index per digest to the output of `wrap_records`, deterministic across task retries.

    `digests` holds the records' digests and should be cheap to scan. Identical records are counted before the shuffle.
    """
    unique_df, duplicates_df = _split_unique_and_duplicates(records, digests)
    numbered_df = unique_df.selectExpr("*", "0L AS copy")
    if duplicates_df is None:
        return numbered_df
    return numbered_df.unionByName(
        replicate_rows(duplicates_df, "copies", "digest").selectExpr(
            *_WRAPPER_COLUMNS, "before + copy AS copy"
        )
    )


def deduplicate_records(records: DataFrame, digests: DataFrame) -> DataFrame:
    """Keep one record per digest: the one that `with_copy_numbers` would number 0."""
    unique_df, duplicates_df = _split_unique_and_duplicates(records, digests)
    return (
        unique_df
        if duplicates_df is None
        else unique_df.unionByName(
            duplicates_df.filter("before = 0").select(*_WRAPPER_COLUMNS)
        )
    )


def _split_unique_and_duplicates(
    records: DataFrame, digests: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split records into those with a unique digest and aggregated duplicates (None if there are none).

    Each duplicate has its row count in `copies`, and the number of preceding rows with the same digest in `before`.
    """
    duplicate_digests, metrics = stage_with_metrics(
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if not metrics["rows"]:
        return records, None
    hot_keys = HotKeys(digests, ["digest"])
    window_spec = (
        "PARTITION BY digest ORDER BY to_json(record) ROWS UNBOUNDED PRECEDING"
    )
    counts_df = (
        hot_keys.join(records, duplicate_digests, "left_semi")
        .groupBy(*_WRAPPER_COLUMNS)
        .agg(expr("count(*) AS copies"))
    )
    duplicates_df = counts_df.selectExpr(
        "*", f"sum(copies) OVER ({window_spec}) - copies AS before"
    )
    return hot_keys.join(records, duplicate_digests, "left_anti"), duplicates_df
