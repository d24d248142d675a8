"""Test secret scanning and redaction. All keys and passwords here are dummy values."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from quayside.llm import secret_scan
from quayside.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_corpus_df,
    make_rows,
    generate_text,
)

HEX_SECRET = "3f9a1c07be45d2e8f60b7a9c14d3e5f0"
RANDOM_SECRET = "q7Zx2LkP9vRt4WmB8nYc5HdJ"

TEXTS = [
    f'😀é Token = "{HEX_SECRET}" and API_KEY: abcdefgh, apikey=short',
    "token: token: abcdefgh passwd':'a+b/c_d.e=f-g secret\n=\nabcdefghij ſecret=abcdefgh",
    f"AKIA{'A' * 11} AKIAAKIA{'7' * 8} xAKIA{'B' * 20}y {HEX_SECRET[1:]} g{HEX_SECRET}{HEX_SECRET}g {HEX_SECRET.upper()}",
    " ".join(f"é password={n:08d}" for n in range(3000)),
]


def find_spans_with_regex(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    spans = [
        (match.start(), rank, (kind, *match.span()))
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.train(
        secret_scan.generate_training_samples(make_corpus_df(spark, EDGE_CASE_ROWS))
    )


def test_pattern_spans_match_brute_force(spark, model):
    rows = make_rows(TEXTS) + EDGE_CASE_ROWS
    results = secret_scan.find_secrets(make_corpus_df(spark, rows), model).collect()
    spans = [
        (doc_id, [tuple(s) for s in doc_spans if s.kind != "random"])
        for doc_id, doc_spans in results
    ]
    assert sorted_rows(spans) == sorted_rows(
        (row[0], find_spans_with_regex(row[1])) for row in rows
    )


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        HEX_SECRET,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(200)
    ]
    identifiers = [
        "getElementsByTagName",
        "MAXIMUM_RETRY_ATTEMPTS",
        "parse_command_line_arguments",
    ]
    identifiers += [
        "internationalization",
        "src/main/resources/templates",
        "AbstractSingletonProxy2",
    ]
    identifiers += ["".join(generate_text(n, 4)) for n in range(200)]
    values_df = create_local_df(
        spark, [(value,) for value in keys + identifiers], "value string"
    )
    flagged = {
        row.value for row in values_df.filter(model.is_random(F.col("value"))).collect()
    }
    assert flagged <= set(keys)
    assert len(flagged) >= 0.97 * len(keys)


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark, model):
    texts = [f'😀 token="{HEX_SECRET}"﻿ {RANDOM_SECRET} é', HEX_SECRET]
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9007]
    docs = make_corpus_df(spark, make_rows(texts) + clean_rows)
    redacted_df = secret_scan.redact_secrets(docs, model, mask="#")
    assert redacted_df.dtypes == docs.dtypes
    expected = make_rows(['😀 #"﻿ # é', "#"]) + clean_rows
    assert sorted_rows(row[:4] for row in redacted_df.collect()) == sorted_rows(
        expected
    )


def test_single_class_model_detects_nothing(spark):
    samples = [(RANDOM_SECRET, True), (None, False), ("word", None)]
    model = secret_scan.train(
        create_local_df(spark, samples, "value string, is_random boolean")
    )
    assert (
        secret_scan.find_secrets(
            make_corpus_df(spark, make_rows([RANDOM_SECRET])), model
        )
        .first()
        .spans
        == []
    )


def test_empty_corpus(spark, model):
    assert secret_scan.find_secrets(make_corpus_df(spark, []), model).collect() == []
