"""Test license scanning against a brute-force comparison of every block and template."""

import random
import re

import pytest

from quayside.llm.license_notices import LICENSE_PHRASES
from quayside.llm.license_scan import LicenseCatalog, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sorted_rows,
    make_corpus_df,
    make_rows,
    text,
)


def split(doc_text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(doc_text))


def unigrams_and_bigrams(words):
    return {*words, *zip(words, words[1:])}


def brute_force_scan(doc_id, doc_text, catalog):
    words = split(doc_text)
    mentions = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    matches = []
    for start in range(0, len(words), catalog.stride):
        block_ngrams = unigrams_and_bigrams(words[start : start + 2 * catalog.stride])
        for label, template in catalog.templates:
            template_ngrams = unigrams_and_bigrams(split(template))
            if 100 * len(block_ngrams & template_ngrams) >= catalog.percent * len(
                template_ngrams
            ):
                matches.append(
                    (
                        start,
                        label,
                        len(block_ngrams & template_ngrams) / len(template_ngrams),
                    )
                )
    return doc_id, len(words), mentions, sorted(matches)


def assert_matches_brute_force(spark, rows, catalog):
    results = scan_licenses(make_corpus_df(spark, rows), catalog).collect()
    actual = [
        (*row[:2], [*map(tuple, row.mentions)], [*map(tuple, row.matches)])
        for row in results
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_scan(*row[:2], catalog) for row in rows
    )
    return {row.doc_id: row for row in results}


def test_detects_licenses_by_name_and_template(spark):
    reworded_notice = """/* Redistribution and use in source and binary forms, with or without
     * changes, are permitted provided that the following conditions are met: */"""
    texts = [
        "CC-BY, cc by cc_by; the MIT\nLicense. MİT license, mit licenseé,"
        " GNU general public license",
        f"{text(1, 85)} {reworded_notice} {text(2, 200)}",
        "Released under the Apache License",
        "All of the seats are reserved, and nobody has rights to more",
    ]
    results = assert_matches_brute_force(
        spark, make_rows(texts) + EDGE_CASE_ROWS, LicenseCatalog()
    )
    assert results[0].labels == ["cc-by", "gpl", "mit"]
    assert results[1].labels == ["bsd"] and 0.9 <= results[1].score < 1
    assert (results[2].labels, results[2].score) == (["apache"], 0)
    assert (results[3].labels, results[9001].labels, results[9001].score) == ([], [], 0)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    words = [f"w{n}" for n in range(24)]
    weights = [1 / rank for rank in range(1, 25)]
    templates = [
        (f"t{n}", " ".join(rng.choices(words, weights, k=3 + n % 6))) for n in range(30)
    ]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 40))) for _ in range(150)
    ]
    results = assert_matches_brute_force(
        spark, make_rows(texts), LicenseCatalog(templates, percent, 8)
    )
    assert sum(len(row.matches) for row in results.values()) > 100


def test_rejects_template_too_long_for_block():
    with pytest.raises(ValueError, match="48 words"):
        LicenseCatalog([("long", text(1, 100))])


def test_empty_corpus(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
