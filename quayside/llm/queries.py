"""Queries that run each operator with production settings over all documents in a dataset.

Texts and lists are returned as digests, so two runs can be compared row by row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, katz, language_id, secret_scan
from quayside.llm.dataset import read_benchmark, read_documents
from quayside.llm.decontamination import find_contamination
from quayside.llm.expressions import WORD, find_all
from quayside.llm.hyperminhash import SimilarityConfig
from quayside.llm.license_scan import scan_licenses
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import evaluate_documents
from quayside.llm.substrings import remove_duplicate_substrings
from quayside.llm.token_counts import count_by_section
from quayside.llm.vocabulary import Vocabulary
from quayside.scratch import Scratch


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, failed rules, smoothed host failure rate and keep flag."""
    return evaluate_documents(read_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token spanning two goes to the sentence it overlaps most."""
    return count_by_section(read_documents(spark, data_dir), Vocabulary.load())


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind. The digest covers regex hits only."""
    docs = read_documents(spark, data_dir)
    secrets = secret_scan.find_secrets(
        docs, secret_scan.train(secret_scan.generate_training_samples(docs))
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    regex_spans = F.filter("spans", lambda span: span.kind != "random")
    return secrets.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a seventh of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    with Scratch(spark) as scratch:
        model = katz.train(docs.filter(~held_out), path=scratch.new_path())
        scores = katz.score(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    vocabulary = Vocabulary.load()
    decoded = bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    kept_words = F.array_join(find_all("text", WORD), " ")
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(kept_words, 256).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. The base columns cover licenses mentioned by name."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity, and whether it is kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max word overlap."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = F.sort_array(F.array_distinct("overlaps.item_id"))
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size(item_ids).cast("long").alias("n_items"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("overlaps.n_equal"), F.lit(0))
        .cast("long")
        .alias("max_equal_words"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test membership in a deterministic hash-based fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    flat_ids = lists.flatten().to_numpy().astype("<u4")
    ids_per_doc = np.split(flat_ids, np.cumsum(lists.value_lengths()))[:-1]
    return pa.array(
        [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc],
        pa.string(),
    )
