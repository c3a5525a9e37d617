"""Helpers for building small synthetic corpora, including edge cases every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from wavelift.llm.tokens import get_tokenizer_path

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "dän", "pi", "ez", "or"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows(rng: Random) -> list[tuple]:
    """Return duplicate rows and rows with null or duplicate ids and null, empty, blank or very long text."""
    duplicate_row_text = random_text(rng, 60)
    shared_text = random_text(rng, 70)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\x0b\x0c "),
        (9003, "one"),
        (9004, duplicate_row_text),
        (9004, duplicate_row_text),
        (9005, random_text(rng, 50)),
        (9005, random_text(rng, 50)),
        (None, None),
        (None, shared_text),
        (None, random_text(rng, 45)),
        (-7, shared_text),
        (9006, random_text(rng, 40_000)),
        (9007, "nul\x00 no break 漢字 🙂 " + "w" * 3000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    return create_df(spark, f"doc_id long, text string{extra_ddl}", *rows).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, each set to its own name, plus columns with edge-case names and types."""
    column_names = (*column_names, "other_0", "other_2", "a.b c")
    docs = docs.selectExpr(
        "*", "TIMESTAMP '2024-03-10' AS seen", "struct(1.5 AS price) AS nested"
    )
    return docs.select("*", *(lit(name).alias(name) for name in column_names))


def assert_columns_preserved(result: DataFrame, *column_names: str) -> None:
    column_names = (*column_names, "other_0", "other_2", "a.b c")
    actual = result.toArrow()
    assert len(actual) and len(set(result.columns)) == len(result.columns)
    assert all(set(actual[name].to_pylist()) == {name} for name in column_names)


def reference_token_ids(
    tokenizer_name: str, texts: Sequence[str | None], end_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(
        str(get_tokenizer_path(tokenizer_name))
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [[*encoding.ids, end_id] for encoding in encodings]
