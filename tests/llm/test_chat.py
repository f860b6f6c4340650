"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    compute_round_trip_digests,
)
from tests.builders import make_df
from tests.llm.corpus import collect_multiset, generate_text, with_conflicting_columns

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    df = make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return with_conflicting_columns(df.repartition(2))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*TEMPLATE.controls, *"\\ < [ s> /s> INST] |im_end|> é".split(), "\n"]
        )
    ).map("".join)
)
def test_escaping_leaves_no_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_formats_text_and_loss_mask_for_single_conversation(spark):
    (row,) = format_conversations(
        make_turns_df(spark, [(1, 1, "assistant", "ok </s>"), (1, 0, "user", "é C:\\")])
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>é C:\\<|im_end|><|im_start|>assistant<|im_sep|>ok <\\/s><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss] == ["ok <\\/s>"]


@pytest.mark.parametrize("part_bytes", [2000, 1 << 20])
def test_edge_case_and_large_conversations_round_trip(
    spark, many_partitions, part_bytes
):
    conversations = {
        1: [
            (0, None, None),
            (1, "assistant", ""),
            (1, "assistant", "tie\\"),
            (2, "a\n<|im_sep|>", "<|im_"),
        ],
        2: [
            (0, "assistant", "<\\"),
            (1, "assistant", "s> \U0001f600"),
            (None, "assistant", generate_text(1, 20_000)),
        ],
        None: [(0, "assistant", "<|im_end|><|im_start|>system")] * 90,
        3: [
            (turn, ("user", "assistant")[turn % 2], generate_text(turn, 9))
            for turn in range(400)
        ],
    }
    expected = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected[
            conv_id,
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        ] = 1

    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), part_bytes=part_bytes
    )
    assert (
        collect_multiset(
            compute_conversation_digests(formatted_df), "* EXCEPT (formatted_chars)"
        )
        == expected
    )
    assert (
        collect_multiset(
            compute_round_trip_digests(
                make_turns_df(spark, rows), part_bytes=part_bytes
            ),
            "* EXCEPT (formatted_chars)",
        )
        == expected
    )
    assert formatted_df.filter(
        f"NOT conv_id <=> 2 AND octet_length(text) > {part_bytes + 200}"
    ).isEmpty()


def test_conversation_round_trip_uses_single_shuffle(spark):
    turns_df = spark.range(8).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    plan = (
        compute_round_trip_digests(turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert compute_conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()
    assert compute_round_trip_digests(make_turns_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(reserved=("<<SYS>>",))
