"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import functions as F

from quayside.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "de": "sch ein ung ach ü ß keit ver".split(),
    "en": "th ing er an wh ly sh ou".split(),
    "fr": "é eau que oi ment è aux ç".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row words host node digest origin shard data ids spans start score kept item lengths"
).split()


def generate_text(seed, n_words, lang="en"):
    """Generate a list of random words that is very unlikely to contain a duplicate passage."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def text(seed, n_words, lang="en"):
    return " ".join(generate_text(seed, n_words, lang))


def split_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def ascii_lower(value):
    return (value or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "odd.example"),
    (9003, " \t\r\n\x0b\x0c ", None, "odd.example"),
    (9004, "one", "en", None),
    (9005, "ÉCOLE école   a b \x00 \x1c 😀😀 K İ ǅ﻿", "fr", "odd.example"),
    (9006, text("long", 30_000), "en", "long.example"),
    (9007, "x" * 70_000, None, None),
    (9008, "la " * 5_000, None, None),
    (9009, text("repeated", 70), "en", "long.example"),
    (9009, text("repeated", 70), "en", "long.example"),
    (9009, text("same id", 70), "en", "long.example"),
    (None, text("no id", 70), "en", "long.example"),
    (None, text("repeated", 70), "en", "long.example"),
    (-(2**63), "12 34", None, None),
]


def make_rows(texts):
    return [(doc_id, value, "en", None) for doc_id, value in enumerate(texts)]


def make_corpus_df(spark, rows):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    docs_df = create_local_df(spark, rows, SCHEMA).coalesce(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
