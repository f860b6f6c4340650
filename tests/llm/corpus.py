"""Small test corpora. All text, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

_SYLLABLES = "an ber che dor el fi gu hé is ka lö mu ne or pa qui ri so tu ver".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "record digest copy copies content kept lines fingerprint ids shard slot bucket key size part _salt"


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r ", None),
    (4, "One", "b"),
    (5, "Two  WÖRDS", "b"),
    (
        6,
        "no\xa0break\u2003nor\x1cthis \x00 \U0001f600 e\u0301 <|endoftext|> #*$%&|<>\r\nx\r\nx\r\n\n\nx",
        "a",
    ),
    (7, generate_text(7, 60), "a"),
    (7, generate_text(7, 60), "a"),
    (7, generate_text(8, 40), "b"),
    (8, generate_text(7, 60), None),
    (None, generate_text(9, 30), "a"),
    (None, None, None),
    (-(1 << 62), generate_text(10, 20_000), "b"),
    (1 << 62, "z" * 40_000, "b"),
    (9, "la " * 50, "a"),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in _CONFLICTING_COLUMNS.split()),
        "map(1, 2) AS `odd.name`",
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create documents from (doc_id, text) or (doc_id, text, source) tuples, adding columns to test for name collisions."""
    df = make_df(
        spark, rows, doc_id="bigint", text="string", source="string"
    ).repartition(partitions)
    return with_conflicting_columns(
        df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def collect_multiset(df: DataFrame, *expressions: str) -> Counter:
    """Collect the selected expressions into a multiset of rows, converting arrays to tuples."""
    rows = df.selectExpr(*expressions).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
