"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from importlib.resources import files
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.sources.tables import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tas vu el ond".split()
_VOCABULARY = [
    "".join(parts)
    for length in range(1, 5)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)
# Names that the operators use for output or temporary columns.
_CONFLICTING_COLUMNS = """
    size shard slot target taken copies spans quota epoch weight place count key rank score leaf vector bits
    first document fingerprint component_id kept base_failed N_WORDS n_tokens secrets quality run length pool offset
    lines range language perplexity threshold before total col __text __range __rank __point __ring __source __copy
""".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of Zipf-distributed synthetic words, one sentence per line."""
    sampled_words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    lines = (
        " ".join(sampled_words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS, "odd.name"], lit("clash"))
    )


# Covers nulls in every column; empty, blank and very long texts; unusual characters; and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (0, None, "en", "web", None),
    (1, "", "en", "web", 0),
    (2, " \t\n\x0b\x0c\r", "en", None, 6),
    (3, "One", None, "web", 3),
    (4, "Two WORDS", "en", "", 9),
    (5, generate_text(5, 40_000), "en", "books", None),
    (6, "x" * 5_000 + " " * 700 + "ha" * 900, "en", "books", 7500),
    (
        7,
        "ÀÉİß ΟΔΟΣ cafe\u0301 a\xa0b c\u2003d e\x1cf\x85g \x00 "
        "日本語 😀 ▁ ▁▁x <s> <|endoftext|> it's 12",
        "xx",
        "😀",
        1,
    ),
    (8, generate_text(8, 60), "en", "web", 1),
    (8, generate_text(8, 60), "en", "web", 1),
    (8, generate_text(9, 70), "de", "\uffff", 1),
    (9, generate_text(8, 60), "en", "news", 1),
    (None, generate_text(10, 50), "en", "news", 1),
    (None, generate_text(11, 55), None, None, 1),
    (None, None, None, None, None),
    (-(2**63), generate_text(12, 30), "de", "news", 1),
]


def read_sql_statement(name: str) -> str:
    return (files("foldwise.llm") / "sql" / f"{name}.sql").read_text("utf-8")
