"""Identify the language of documents using a classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import rechunk_batches, limit_arrow_batch_size
from quayside.llm.expressions import find_all, sanitized_text
from quayside.llm.subword_classifier import Classifier, SGDConfig, fit

UNDETERMINED = "und"
PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double, rejected boolean"

# Texts are split into labelled passages of at most this many characters, at whitespace if possible.
PASSAGE_CHARS = 240
PASSAGE = rf"(?s).{{1,{PASSAGE_CHARS}}}(?=\s|$)|.{{{PASSAGE_CHARS}}}"

# Each passage is split into examples with one of these word counts, so training covers short texts.
EXAMPLE_WORD_COUNTS = (2, 6, 20, PASSAGE_CHARS)

# Every Nth passage is held out for calibration.
CALIBRATION_INTERVAL = 5


def train(
    docs: DataFrame,
    max_passages: int = 8_000,
    precision: float = 0.99,
    sgd_config: SGDConfig = SGDConfig(),
) -> Classifier | None:
    """Fit a classifier on the ``text`` and ``lang`` columns of the documents.

    Training runs on the driver, on at most ``max_passages`` passages sampled from all parts of
    the texts with an equal quota per language. The rejection threshold is set to reach
    ``precision`` on the accepted calibration examples. Rows with no language or no letters are
    ignored, and passages are deduplicated. Returns None if no training data remains.
    """
    sample = _sample_passages(docs, max_passages)
    languages = sorted({lang for lang, _, _ in sample})
    if not languages:
        return None
    texts, labels, is_holdout = [], [], []
    for lang, rank, passage in sample:
        words, size = (
            passage.split(),
            EXAMPLE_WORD_COUNTS[rank % len(EXAMPLE_WORD_COUNTS)],
        )
        examples = [
            " ".join(words[start : start + size])
            for start in range(0, len(words), size)
        ]
        texts += examples
        labels += [languages.index(lang)] * len(examples)
        is_holdout += [rank % CALIBRATION_INTERVAL == 0] * len(examples)
    texts = pa.array(texts)
    labels = np.array(labels)
    is_holdout = np.array(is_holdout)
    classifier = fit(
        texts.filter(~is_holdout), labels[~is_holdout], languages, sgd_config
    )
    return classifier.calibrate(texts.filter(is_holdout), labels[is_holdout], precision)


def identify_languages(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Return doc_id, lang_pred, score and rejected for each row of ``docs``, without a shuffle.

    ``score`` is the calibrated probability of ``lang_pred``, computed from the full text alone.
    ``rejected`` is true if the score is too low to rely on. Ties between languages are broken
    alphabetically. A text that is null or has no letters is "und" with score 0, as is every
    text if ``classifier`` is None. Null ids and duplicate rows are preserved, and empty input
    produces an empty result.
    """

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*classifier.languages, UNDETERMINED])
        for chunk in rechunk_batches(batches):
            predictions, scores = classifier.predict(chunk["text"])
            has_letter = np.array(pc.match_substring_regex(chunk["text"], r"\pL"))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(
                        np.where(has_letter, predictions, len(labels) - 1)
                    ),
                    "score": np.where(has_letter, scores, 0.0),
                    "rejected": ~has_letter | (scores < classifier.threshold),
                }
            )

    input_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    if classifier is None:
        return input_df.selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "true AS rejected",
        )
    return limit_arrow_batch_size(input_df).mapInArrow(
        predict_partition, PREDICTIONS_SCHEMA
    )


def _sample_passages(docs: DataFrame, max_passages: int) -> list[tuple[str, int, str]]:
    """Return (language, rank within language, passage) tuples, sampled by content hash.

    Each language's documents are first downsampled to roughly its quota to avoid skewed tasks.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.xxhash64("text")
    distinct_df = labelled_df.select("lang", text_hash).distinct()
    lang_counts = distinct_df.groupBy("lang").count().limit(max_passages + 1).collect()
    if not lang_counts:
        return []
    if len(lang_counts) > max_passages:
        raise ValueError("max_passages must be at least the number of languages")
    quota = max_passages // len(lang_counts)
    sampling_intervals = F.create_map(
        *(F.lit(x) for lang, n in lang_counts for x in (lang, max(1, n // quota)))
    )
    lang_window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    passages_df = (
        labelled_df.filter(F.pmod(text_hash, sampling_intervals[F.col("lang")]) == 0)
        .select("lang", F.explode(find_all("text", PASSAGE)).alias("passage"))
        .filter(F.col("passage").rlike(r"\p{L}"))
        .distinct()
        .select("lang", F.row_number().over(lang_window).alias("place"), "passage")
    )
    return sorted(map(tuple, passages_df.filter(F.col("place") <= quota).collect()))
