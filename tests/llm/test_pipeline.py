"""End-to-end pipeline tests on the smallest extract, with synthetic documents added."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.queries import BYTE_TOKENIZER
from rollbook.llm.tokenizer import read_tokenizer
from rollbook.runtime import stage_with_metrics
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = data_root / "sf0.001"
    synthetic_rows = [
        (5000, generate_text(50, 3000), "x"),
        (5001, generate_text(50, 3000), "y"),
        (5002, f"{generate_text(50, 3000)} more", "x"),
        (5003, f"{generate_text(51, 80)} someone@mail.example.org", "x"),
        (5004, "too short", "x"),
        *(
            (doc_id and doc_id + 6000, text, source)
            for doc_id, text, source in EDGE_CASE_ROWS
        ),
    ]
    source_table = pq.read_table(data_dir / "documents.parquet")
    synthetic_table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in synthetic_rows],
        source_table.schema,
    )
    docs_df = input_df = with_conflicting_columns(
        spark.createDataFrame(
            pa.concat_tables([source_table, synthetic_table])
        ).coalesce(2)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df, _ = stage_with_metrics(stage(spark, docs_df, str(data_dir)))
        stage_outputs.append(docs_df.collect())

    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:4]
    )
    assert sorted(filtered.keys() & range(5000, 6000)) == [
        5000,
        5001,
        5002,
        5003,
    ] and len(filtered) > 0.8 * len(source_table)
    assert sorted(deduplicated.keys() & range(5000, 6000)) == [5000, 5003] and len(
        deduplicated
    ) > 0.7 * len(filtered)
    assert (
        redacted.keys() == deduplicated.keys() and redacted[5000] == deduplicated[5000]
    )
    assert redacted[5003] == f"{generate_text(51, 80)} [EMAIL]"
    assert mixed and mixed.keys() < redacted.keys()

    reference_tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    expected = [
        (
            reference_tokenizer.encode(row.text).ids,
            sha256(row.text.encode()).hexdigest(),
        )
        for row in stage_outputs[3]
    ]
    assert sorted((row.ids, row.decoded_sha256) for row in stage_outputs[4]) == sorted(
        expected
    )


def test_empty_tables_pass_through_all_stages(spark, data_root, tmp_path):
    for name in "documents.parquet", "labels.parquet":
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
