"""Test quality metrics against a brute-force reference, and check host-level filtering."""

from collections import Counter

import pytest

from quayside.llm.quality import (
    COUNT_COLUMNS,
    BetaPrior,
    evaluate_documents,
    evaluate_hosts,
    filter_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_corpus_df,
    make_rows,
    text,
    split_words,
)


def expected_quality_metrics(doc_id, doc_text):
    words = split_words(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in doc_text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed


def make_host_pages(host, n_good, n_bad):
    word_counts = [60] * n_good + [5] * n_bad
    return [
        (n, text(f"{host}{n}", n_words), "en", host)
        for n, n_words in enumerate(word_counts)
    ]


HOST_PAGES = [
    *make_host_pages("https://www.Spam.example/a", 5, 30),
    *make_host_pages("spam.example", 0, 15),
    *make_host_pages("unlucky.example", 1, 2),
    *make_host_pages(None, 1, 30),
    *(page for n in range(12) for page in make_host_pages(f"good{n}.example", 19, 1)),
]


def test_counts_match_brute_force(spark):
    half_repeated = f"{text(1, 15)} {text(2, 30)} {text(1, 15)}"
    texts = [
        "a a a a",
        "a b c a b c d",
        "x\n\n \n \nx\nx \nx\r\n<#|>",
        half_repeated,
        text(3, 50),
    ]
    rows = (
        make_rows([*texts, text(3, 49), half_repeated + " " + text(1, 3)])
        + EDGE_CASE_ROWS
    )
    actual = evaluate_documents(make_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    actual = actual.collect()
    assert sorted_rows(row[:-1] for row in actual) == sorted_rows(
        expected_quality_metrics(*row[:2]) for row in rows
    )
    assert {row.doc_id for row in actual if row.kept} == {3, 4, 9006, 9009, None}


def test_reports_failed_rule_names(spark):
    line = text(1, 2)
    texts = [
        text(1, 60).upper(),
        text(1, 60).replace(" ", " | "),
        text(1, 60) + f"\n{line}" * 4,
    ]
    actual = (
        evaluate_documents(make_corpus_df(spark, make_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in actual] == [
        "capitals",
        "symbols",
        "duplicate_lines",
    ]
    assert not any(row.kept or row.base_failed for row in actual)


def test_rejects_only_hosts_with_enough_failures(spark):
    hosts = {
        row.host: row
        for row in evaluate_hosts(make_corpus_df(spark, HOST_PAGES)).collect()
    }
    assert [name for name, host in hosts.items() if host.host_rejected] == [
        "spam.example"
    ]
    assert (hosts["spam.example"].n_docs, hosts["spam.example"].failed_short) == (
        50,
        45,
    )
    assert (
        0.05
        < hosts["good0.example"].host_rate
        < hosts["unlucky.example"].host_rate
        < 0.5
    )
    assert hosts[""].host_rate is None


def test_drops_passing_pages_from_rejected_hosts(spark, nothing_is_small):
    docs = make_corpus_df(spark, HOST_PAGES)
    filtered_df = filter_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row
        for row in HOST_PAGES
        if len(split_words(row[1])) == 60 and "pam." not in (row[3] or "")
    ]
    assert sorted_rows(row[:4] for row in filtered_df.collect()) == sorted_rows(
        expected
    )


def test_beta_prior_recovers_known_distribution():
    # Beta(2, 8) has variance 16/1100. The rest is sampling variance from 20 documents per host.
    variance = 0.16 / 20 + 16 / 1100 * (1 - 1 / 20)
    assert BetaPrior.from_moments(0.2, variance, 1 / 20).weight == pytest.approx(10)


def test_empty_corpus(spark):
    assert evaluate_documents(make_corpus_df(spark, [])).collect() == []
