"""Test the built-in corpus queries on the sample dataset."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries, sql
from tests.llm.corpus import sorted_rows, split_words
from tests.llm.test_secret_scan import find_spans_with_regex


@pytest.fixture(scope="module")
def documents(sample_dataset):
    return pq.read_table(f"{sample_dataset}/documents.parquet")


@pytest.fixture
def paired(spark, sample_dataset, documents):
    """Return a function that runs a query and pairs each result row with its source document."""

    def run_query(query):
        rows = query(spark, sample_dataset).collect()
        docs = documents.sort_by("doc_id").to_pylist()
        return list(zip(sorted(rows), docs, strict=True))

    return run_query


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.WORDS_NOT_IN_EARLIER_WINDOWS),
        (queries.near_duplicates, sql.SHINGLE_COMPONENTS),
    ],
    ids=["substrings", "near duplicates"],
)
def test_query_matches_reference_sql(
    spark, sample_dataset, documents, query, statement
):
    expected = duckdb.connect().register("documents", documents).sql(statement)
    actual_df = query(spark, sample_dataset)
    assert actual_df.columns == expected.columns
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(paired):
    pairs = paired(queries.languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_language_model_trains_only_on_training_split(paired):
    pairs = paired(queries.katz_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row, _ in pairs
    )
    n_tokens = sum(
        len(split_words(doc["text"])) + 1 for row, doc in pairs if not row.held_out
    )
    assert {row.train_tokens for row, _ in pairs} == {n_tokens}
    assert sum(row.score - row.base_score for row, _ in pairs if row.held_out) > 0


def test_token_digests(paired, tokenizer):
    for row, doc in paired(queries.bpe_round_trip):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            doc["text"].encode()
        )
        assert row[1:] == (len(ids), *digests)


def test_secret_digests(paired):
    for row, doc in paired(queries.secret_spans):
        spans = [
            "{}:{}:{}".format(*span) for span in find_spans_with_regex(doc["text"])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert bool(row.spans) == bool(spans)


def test_license_columns(paired):
    for row, doc in paired(queries.license_labels):
        assert ("mit" in row.base_labels) == ("MIT License" in doc["text"])
        assert (row.first_word is None) == (row.last_word is None) == (row.n_base == 0)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
