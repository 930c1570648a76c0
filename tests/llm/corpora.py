"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from changelake.operators.reports import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "ly", "ea", "sh", "ed"),
    "de": ("sch", "ung", "ei", "keit", "ü", "ß", "pf", "ge"),
    "es": ("ción", "ñ", "os", "ado", "rr", "ll", "ó", "ja"),
    "ru": ("ст", "но", "ов", "ий", "пр", "ая", "ть", "же"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12345 !!! ...",
    "One\ttwo\x0bthree\x0cfour\rfive\x1csix\u00a0seven\u2028eight",
    "İSTANBUL ǅ Straße ÉCOLE \u212a",
    "😀 漢字かな 😀 漢字かな 😀 漢字かな 😀",
    "nul\x00byte del\x7fchar",
    "\u0301\u0301",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "a a a a a a a a",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_word_matches(text: str | None) -> list[re.Match]:
    """Find runs of letters, digits and non-ASCII characters in the ASCII-lowercased text."""
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    """Generate random words with occasional capitalization, punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        (word.title() if rng.random() < 0.1 else word) + sep
        for word, sep in zip(words, separators)
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def table(
    spark: SparkSession,
    rows: Sequence[Sequence[object]],
    schema: str = DOCUMENTS_SCHEMA,
) -> DataFrame:
    return create_literal_df(spark, rows, schema).coalesce(3)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[Row]:
    """Collect the rows sorted by id, with nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is not None, row[id_column])
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others whose names collide with internal columns or need escaping."""
    conflicting_names = (
        "row",
        "key",
        "bin",
        "position",
        "_salt",
        "_slice",
        "dotted.name",
        "back`tick",
        *names,
    )
    return df.select("*", *[F.lit("mine").alias(name) for name in conflicting_names])
