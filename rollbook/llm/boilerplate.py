"""Remove boilerplate lines shared by many documents from a host, and reject documents with too little text left.

The first pass hashes and counts lines, and the second removes the frequent ones. A small set of frequent lines is
broadcast to avoid shuffling text; otherwise each document is joined to its frequent lines, with the same result.
Hosts, texts and lines are identified by 64-bit hashes.
Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    inline,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from rollbook.functions.sql import identifier
from rollbook.llm.records import sanitize_text, unwrap_with_text, wrap_records
from rollbook.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    with_batch_columns,
    map_batches,
    utf8_texts,
)
from rollbook.operators.joins import lookup
from rollbook.runtime import fits_broadcast, stage_with_metrics

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)

# This many hashes use tens of megabytes of memory in a Python worker.
_MAX_BROADCAST_LINES = 500_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `max_documents` documents from a host, regardless of host size.
    A document must have at least `min_words` words before and after cleaning, and retain at least `min_kept_share`
    of its words. At most `max_repeat_percent` percent of its words may be covered by repeated 8-grams.
    """

    max_documents: int = 5
    min_words: int = 20
    min_kept_share: float = 0.3
    max_repeat_percent: int = 30


class _QualityResult(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    n_removed_lines: int
    n_removed_words: int
    cleaned: str | None


_QUALITY_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_removed_lines bigint, n_removed_words bigint, cleaned string"
)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return a quality result for every row, including duplicate rows and rows with null ids.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the original text, and
    `base_failed` flags text that is too short or repetitive before cleaning. `n_removed_lines` and `n_removed_words`
    count the boilerplate, and `kept` indicates whether the document passes. `cleaned` holds the remaining text if
    the document passes and had lines removed, and is null otherwise.

    Line matching ignores case, spacing and digit values; blank lines are never removed. Identical texts from a host
    count as one document, so exact duplicates are left to deduplication. Null text is treated as empty and
    rejected. Rows with a null host are grouped as one host.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _evaluate_records(docs, rules, host_col).selectExpr(
        "CAST(record.doc_id AS bigint) AS doc_id", *_QualityResult._fields
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed and all columns preserved."""
    return unwrap_with_text(
        _evaluate_records(docs, rules, host_col).filter("kept"),
        coalesce("cleaned", "record.text"),
    )


def _evaluate_records(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    text = expr(sanitize_text("record.text"))
    result_type = pa.struct(ddl_to_arrow_schema(_QUALITY_RESULT_SCHEMA))
    keyed_docs = wrap_records(docs).select(
        "record",
        expr(f"xxhash64(record.{identifier(host_col)}) AS host"),
        xxhash64(text).alias("content"),
    )
    contents = keyed_docs.select("host", "content", text.alias("text"))
    hashed, _ = stage_with_metrics(
        map_batches(
            contents,
            _with_line_hashes,
            "host bigint, content bigint, lines array<bigint>",
        )
    )
    lines = hashed.selectExpr("host", "content", "explode(lines) AS line")
    frequent_lines, metrics = stage_with_metrics(_find_frequent_lines(lines, rules))
    if metrics["rows"] <= _MAX_BROADCAST_LINES and fits_broadcast(frequent_lines):
        lines_by_host = docs.sparkSession.sparkContext.broadcast(
            _collect_lines_by_host(frequent_lines)
        )
        df, lookup_col = keyed_docs, "host"

        def get_boilerplate(host_hash: pa.Scalar) -> Set[int]:
            return lines_by_host.value.get(host_hash.as_py(), frozenset())

    else:
        lines_by_document = _join_frequent_lines(lines, frequent_lines)
        df = lookup(
            keyed_docs, lines_by_document, ["host", "content"], same_keys=hashed
        )
        lookup_col = "common"

        def get_boilerplate(line_hashes: pa.Scalar) -> Set[int]:
            return set(
                line_hashes.values.to_numpy().tolist() if line_hashes.is_valid else ()
            )

    def evaluate_batch(texts: pa.Array, lookup_values: pa.Array) -> pa.Array:
        pairs = zip(
            texts.cast(pa.large_binary()).to_pylist(),
            map(get_boilerplate, lookup_values),
            strict=True,
        )
        return pa.array(
            [
                _evaluate_text(doc_text, boilerplate, rules)
                for doc_text, boilerplate in pairs
            ],
            result_type,
        )

    # Wrap the UDF in a generator expression so that filtering on its result cannot make Spark evaluate it twice.
    return df.select(
        "record",
        inline(
            array(arrow_udf(evaluate_batch, _QUALITY_RESULT_SCHEMA)(text, lookup_col))
        ),
    )


def _find_frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Find each host's frequent lines. The distinct count partitions by document first, avoiding host or line skew."""
    counts = lines.groupBy("host", "line").agg(
        expr("count(DISTINCT content) AS documents")
    )
    return counts.filter(f"documents > {rules.max_documents}").select("host", "line")


def _collect_lines_by_host(lines: DataFrame) -> dict[int, frozenset[int]]:
    return {
        host: frozenset(hashes)
        for host, hashes in lines.groupBy("host").agg(collect_list("line")).collect()
    }


def _join_frequent_lines(lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Collect each document's frequent lines into `common` using a salted join.

    Documents with no frequent lines are omitted. Each list is bounded by its document's line count.
    """
    matched = lookup(
        lines, frequent_lines, ["host", "line"], "left_semi", same_keys=lines
    )
    return stage_with_metrics(
        matched.groupBy("host", "content").agg(
            expr("sort_array(collect_set(line)) AS common")
        )
    )[0]


def _hash_line(words: list[bytes]) -> int:
    return xxh3_64_intdigest(
        b" ".join(words).decode().lower().encode().translate(_DIGITS_TO_ZERO)
    ) - (1 << 63)


def _with_line_hashes(batch: pa.RecordBatch) -> Columns:
    lines = (
        filter(None, map(bytes.split, text.split(b"\n"))) for text in utf8_texts(batch)
    )
    return with_batch_columns(
        batch, lines=[list(set(map(_hash_line, doc_lines))) for doc_lines in lines]
    )


def _evaluate_text(
    text: bytes, boilerplate: Set[int], rules: QualityRules
) -> _QualityResult:
    lines = text.split(b"\n")
    words = []
    retained_lines = []
    removed_words = 0
    for line in lines:
        words += (line_words := line.split())
        if line_words and boilerplate and _hash_line(line_words) in boilerplate:
            removed_words += len(line_words)
        else:
            retained_lines.append(line)
    nonblank_lines = [line for line in lines if line.strip()]
    repeated_words = _count_repeated_words(words)
    base_failed = len(
        words
    ) < rules.min_words or 100 * repeated_words > rules.max_repeat_percent * len(words)
    passed = not base_failed and len(words) - removed_words >= max(
        rules.min_words, rules.min_kept_share * len(words)
    )
    return _QualityResult(
        n_words=len(words),
        word_chars=len(b"".join(words).decode()),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeat_words=repeated_words,
        base_failed=base_failed,
        kept=passed,
        n_removed_lines=len(lines) - len(retained_lines),
        n_removed_words=removed_words,
        cleaned=(
            b"\n".join(retained_lines).decode() if passed and removed_words else None
        ),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs at least twice."""
    shifted = [words[shift:] for shift in range(_WINDOW_WORDS)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    covered_words = last_end = 0
    for end, ngram in enumerate(zip(*shifted), _WINDOW_WORDS):
        if ngram_counts[ngram] > 1:
            covered_words += min(_WINDOW_WORDS, end - last_end)
            last_end = end
    return covered_words
