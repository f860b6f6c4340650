"""Test the line-frequency boilerplate rules against a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest

from rollbook.llm.boilerplate import QualityRules, clean_documents, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_quality_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(1, 11)} {generate_text(2, 70)} {generate_text(1, 11)}"),
    ]
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    expected = Counter(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(
            evaluate_quality(make_documents_df(spark, rows)), "doc_id", *columns
        )
        == expected
    )


def test_removes_frequent_lines_per_host_and_drops_documents_left_too_short(
    spark, many_partitions
):
    def make_footer(variant):
        return f"{'  ' * variant}{'ÜBER' if variant % 2 else 'über'} uns 202{variant} {generate_text(99, 25)}"

    with_boilerplate = [
        (doc_id, f"{generate_text(doc_id, 30)}\n\n{make_footer(doc_id)}", None)
        for doc_id in range(4)
    ]
    short_after_cleaning = [(4, f"{make_footer(4)}\n{generate_text(4, 19)}", None)]
    rare_in_host = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{make_footer(1)}", "b")
        for doc_id in range(10, 13)
    ]
    large_host_rows = [
        (
            doc_id,
            generate_text(doc_id, 30) + f"\n{make_footer(1)}" * (doc_id < 24),
            "large",
        )
        for doc_id in range(20, 70)
    ]
    duplicates = [
        (doc_id, generate_text(5, 30), "b") for doc_id in (70, 71, 72, 73, 73, None)
    ]
    with_boilerplate += large_host_rows[:4]
    unchanged = [*rare_in_host, *large_host_rows[4:], *duplicates]
    docs_df = make_documents_df(
        spark,
        [
            *with_boilerplate,
            *short_after_cleaning,
            *unchanged,
            (80, None, "b"),
            (81, "too short", "b"),
        ],
    )

    cleaned_df = clean_documents(docs_df, QualityRules(max_documents=3))
    expected = [
        *((doc_id, f"{generate_text(doc_id, 30)}\n") for doc_id in range(4)),
        *(row[:2] for row in unchanged),
    ]
    expected += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20, 24)]
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_chars", "kept") == Counter(
        (*row, len(row[1]), "extra") for row in expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_footer_regardless_of_host_size(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Synthetic pages: the footer appears in six distinct texts (one over the threshold), the notice in five.
    footer = generate_text(1_000_001, 25)
    notice = generate_text(1_000_002, 9)
    footer_rows = [
        (doc_id, f"{generate_text(doc_id, 30)}\n{notice}\n{footer}")
        for doc_id in range(5)
    ]
    footer_rows += [(5, f"{footer}\n{generate_text(5, 10)}")] * 300
    rows = [(*row, host) for row in footer_rows for host in ("small", "large")]
    rows += [(6, generate_text(seed, 20), "large") for seed in range(6, 20_000)]
    rows += [(7, footer_rows[0][1], "elsewhere")]

    actual = collect_multiset(
        evaluate_quality(make_documents_df(spark, rows)),
        "doc_id",
        "base_failed",
        "kept",
        "n_removed_lines",
        "cleaned",
    )
    expected = {
        (doc_id, False, True, 1, f"{generate_text(doc_id, 30)}\n{notice}"): 2
        for doc_id in range(5)
    }
    expected |= {
        (5, False, False, 1, None): 600,
        (6, False, True, 0, None): 19_994,
        (7, False, True, 0, None): 1,
    }
    assert actual == expected


def test_empty_input_returns_empty_output(spark):
    assert clean_documents(make_documents_df(spark, [])).isEmpty()


def test_plan_for_few_hosts_has_no_hash_shuffle_and_one_python_udf_pass(
    spark, data_root, capsys
):
    clean_documents(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
