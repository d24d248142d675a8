"""Test token attribution against the offsets reported by the tokenizers library."""

import re
from bisect import bisect_left, bisect_right

import pytest

from quayside.llm.token_counts import LINE, SENTENCE, count_by_field, count_by_section
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, make_corpus_df, make_rows

TEXTS = [
    "One. Two!\n\nThree… 語😀 é? a",
    "international",
    "a. b.\nc",
    "\n\nx<|endoftext|>y",
]
TWO_CHARACTER_PATTERN = "(?s)..?"


def expected_token_counts(tokenizer, doc_id, text, pattern, rule):
    spans = [match.span() for match in re.finditer(pattern, text or "", re.ASCII)] or [
        (0, 0)
    ]
    starts = [start for start, _ in spans]
    token_offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
    counts = [0] * len(spans)
    crossing_counts = [0] * len(spans)
    for start, end in token_offsets:
        sections = range(bisect_right(starts, start) - 1, bisect_left(starts, end))
        overlaps = {
            n: min(end, spans[n][1]) - max(start, spans[n][0]) for n in sections
        }
        majority_section = max(overlaps, key=overlaps.get)
        assigned_section = {
            "first": sections[0],
            "last": sections[-1],
            "majority": majority_section,
        }.get(rule)
        for n, overlap in overlaps.items():
            counts[n] += (
                overlap / (end - start)
                if assigned_section is None
                else n == assigned_section
            )
            crossing_counts[n] += len(sections) > 1
    return [
        (
            doc_id,
            n,
            *span,
            round(float(counts[n]), 6),
            crossing_counts[n],
            len(token_offsets),
        )
        for n, span in enumerate(spans)
    ]


@pytest.mark.parametrize(
    ("rows", "pattern", "rule"),
    [
        (make_rows(TEXTS) + EDGE_CASE_ROWS, SENTENCE, "majority"),
        (make_rows(TEXTS), LINE, "first"),
        (make_rows(TEXTS), TWO_CHARACTER_PATTERN, "first"),
        (make_rows(TEXTS), TWO_CHARACTER_PATTERN, "last"),
        (make_rows(TEXTS), TWO_CHARACTER_PATTERN, "majority"),
        (make_rows(TEXTS), TWO_CHARACTER_PATTERN, "proportional"),
        (make_rows([None]), SENTENCE, "majority"),
        ([], SENTENCE, "majority"),
    ],
)
def test_counts_match_brute_force(spark, vocabulary, tokenizer, rows, pattern, rule):
    actual = count_by_section(
        make_corpus_df(spark, rows), vocabulary, pattern, rule
    ).collect()
    expected = [
        section
        for row in rows
        for section in expected_token_counts(tokenizer, *row[:2], pattern, rule)
    ]
    assert sorted_rows(
        (*row[:4], round(float(row[4]), 6), *row[5:]) for row in actual
    ) == sorted_rows(expected)


def test_field_counts_sum_to_document_total(spark, vocabulary):
    docs = make_corpus_df(spark, [(1, "national day", None, "inter")])
    counts_df = count_by_field(
        docs, vocabulary, ["source", "lang", "text"], separator=""
    )
    assert counts_df.select(
        "field", "n_tokens", "n_crossing", "doc_tokens"
    ).collect() == [
        ("source", 0, 1, 2),
        ("lang", 0, 0, 2),
        ("text", 2, 1, 2),
    ]
