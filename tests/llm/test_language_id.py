"""Test language identification: held-out accuracy, calibration and rejection."""

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import language_id, subword_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    sorted_rows,
    make_corpus_df,
    text,
)


def make_labelled_rows(seeds, n_words):
    return [
        (n, text(n, n_words, lang), lang, None) for n in seeds for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return language_id.train(
        make_corpus_df(spark, make_labelled_rows(range(40), 120) + EDGE_CASE_ROWS),
        max_passages=600,
    )


def test_identifies_unseen_texts_without_using_labels(spark, classifier):
    labelled_rows = make_labelled_rows(range(100, 200), 8)
    rows = [
        (n, doc_text, "wrong", "wrong")
        for n, (_, doc_text, _, _) in enumerate(labelled_rows)
    ]
    predictions = (
        language_id.identify_languages(make_corpus_df(spark, rows), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        lang for _, _, lang, _ in labelled_rows
    ]
    assert not any(row.rejected for row in predictions)


def test_edge_case_rows(spark, classifier):
    rows = [*EDGE_CASE_ROWS, (1, "дом книга", None, None)]
    predictions = language_id.identify_languages(
        make_corpus_df(spark, rows), classifier
    ).collect()
    assert sorted_rows(row[:1] for row in predictions) == sorted_rows(
        row[:1] for row in rows
    )
    undetermined_ids = {
        row.doc_id for row in predictions if row[1:] == ("und", 0.0, True)
    }
    assert undetermined_ids == {9001, 9002, 9003, -(2**63)}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {
        row.lang_pred for row in predictions if row.doc_id in (9006, 9009, None)
    } == {"en"}
    (cyrillic_row,) = (row for row in predictions if row.doc_id == 1)
    assert cyrillic_row.rejected and cyrillic_row.lang_pred in SYLLABLES


def test_prediction_uses_full_text(classifier):
    predicted, _ = classifier.predict(
        pa.array([text(1, 2_000, "en") + " " + text(2, 9_000, "fr")])
    )
    assert classifier.languages[predicted[0]] == "fr"


def test_scores_are_calibrated_with_noisy_labels():
    def make_noisy_examples(seeds):
        labels = np.array([n % 2 for n in seeds])
        texts = pa.array([text(n, 6, ("en", "fr")[n % 2]) for n in seeds])
        return texts, labels ^ (
            np.random.default_rng(seeds[0]).random(len(labels)) < 0.2
        )

    fitted = subword_classifier.fit(*make_noisy_examples(range(2000)), ["en", "fr"])
    calibrated = fitted.calibrate(
        *make_noisy_examples(range(2000, 4000)), precision=0.99
    )
    texts, labels = make_noisy_examples(range(4000, 6000))
    predicted, scores = calibrated.predict(texts)
    assert scores.mean() == pytest.approx((predicted == labels).mean(), abs=0.04)
    assert (scores < calibrated.threshold).mean() > 0.9


def test_subwords_are_independent_of_slice_size(monkeypatch):
    def collect_subwords():
        slices = subword_classifier.extract_subwords(pa.array(["Ab, c", "", "déjà-vu"]))
        return [
            pair
            for text_indices, buckets in slices
            for pair in zip(text_indices, buckets, strict=True)
        ]

    unsliced = collect_subwords()
    monkeypatch.setattr(subword_classifier, "SLICE_CHARS", 3)
    assert collect_subwords() == unsliced
    assert sum(text_index == 0 for text_index, _ in unsliced) == 8 + 4


def test_unlabelled_training_data_predicts_undetermined(spark, classifier):
    docs = make_corpus_df(spark, [(1, "words", None, None)])
    assert language_id.identify_languages(docs, language_id.train(docs)).collect() == [
        (1, "und", 0.0, True)
    ]
    assert (
        language_id.identify_languages(make_corpus_df(spark, []), classifier).collect()
        == []
    )
