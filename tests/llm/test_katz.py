"""Test the Katz backoff model against a dictionary-based reference implementation."""

import json
import math
import random
from collections import Counter, defaultdict
from dataclasses import asdict
from functools import cache

import pytest

from quayside.llm import blocks, katz
from quayside.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus_df,
    make_rows,
    generate_text,
    split_words,
)

START = ("start",)
END = ("end",)
UNKNOWN = ("unknown",)


def ngrams(text, n):
    tokens = [START] * (n - 1) + split_words(ascii_lower(text)) + [END]
    return list(zip(*(tokens[offset:] for offset in range(n))))


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
            self.discounts[n] = katz.good_turing_discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def _seen(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def _weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (
            1 - lower_order_mass if context else 1
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        unigrams = self.followers[()]
        counts = [unigrams[word] for (word,) in ngrams(text, 1)]
        total = unigrams.total() + len(unigrams) + 1
        return (
            len(counts),
            sum(count > 0 for count in counts),
            sum(math.log10((count + 1) / total) for count in counts),
            sum(
                math.log10(self.probability(g[:-1], g[-1]))
                for g in ngrams(text, self.order)
            ),
        )


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = generate_text(0, 3000)
    weights = [rank**-1.3 for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 80)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 2), (2, 3), (3, blocks.MAX_FAN_OUT)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    train_rows = make_rows(generate_zipf_texts(1, 300)) + [
        row for row in EDGE_CASE_ROWS if row[0] != 9006
    ]
    rows = (
        make_rows(generate_zipf_texts(1, 10) + generate_zipf_texts(2, 40))
        + EDGE_CASE_ROWS
    )
    model = katz.load(spark, katz.train(make_corpus_df(spark, train_rows), order).path)
    reference = ReferenceKatzModel([row[1] for row in train_rows], order)
    assert all(min(discounts) < 1 for discounts in model.discounts)

    def sort_scores(scored_rows):
        return sorted(scored_rows, key=lambda row: (repr(row[0]), row[-1]))

    actual = sort_scores(
        map(tuple, katz.score(make_corpus_df(spark, rows), model).collect())
    )
    expected = sort_scores((row[0], *reference.scores(row[1])) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_reference_probabilities_sum_to_one_per_context():
    texts = generate_zipf_texts(1, 300) + ["always the same"] * 20
    reference = ReferenceKatzModel(texts, 3)
    words = [*reference.followers[()], UNKNOWN]
    for ngram in ngrams(f"{texts[0]} {texts[-1]} never seen", 3):
        probabilities = [reference.probability(ngram[:-1], word) for word in words]
        assert min(probabilities) > 0
        assert sum(probabilities) == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    discounts = katz.good_turing_discounts(count_of_counts)
    assert sum(
        c * n * (1 - discounts[c]) for c, n in count_of_counts.items()
    ) == pytest.approx(1000)


def test_empty_corpus(spark):
    model = katz.train(make_corpus_df(spark, []))
    assert katz.score(make_corpus_df(spark, make_rows(["a b"])), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert katz.score(make_corpus_df(spark, []), model).collect() == []


def test_backoff_weights_do_not_shuffle_ngram_hashes(spark, monkeypatch):
    shuffled = []
    original_with_replies = blocks.with_replies

    def spy_with_replies(requesters_df, *args):
        shuffled.extend(
            blocks.unpack_columns(bytes(row.data)) for row in requesters_df.collect()
        )
        return original_with_replies(requesters_df, *args)

    monkeypatch.setattr(blocks, "with_replies", spy_with_replies)
    katz.train(make_corpus_df(spark, make_rows(generate_zipf_texts(1, 30))))
    assert shuffled and all(slots.max() < len(slots) for _, slots, _ in shuffled)


def test_marked_contexts_skip_unigram_lookup_and_match_unmarked_scores(spark, tmp_path):
    texts = [*generate_zipf_texts(1, 100), *["always the same"] * 20, None, "", " "]
    model = katz.train(
        make_corpus_df(spark, make_rows(texts)), path=str(tmp_path / "marked")
    )
    docs = make_corpus_df(spark, make_rows([*texts[-5:], texts[0], "never seen"]) * 2)

    tables = {f"counts-{n}": model.counts(spark, n).blocks for n in (1, 2)}
    marked_blocks = model.contexts(spark, 2).blocks.collect()
    rows = [
        (*row[:2], blocks.pack_columns(*blocks.unpack_columns(bytes(row.data))[:-1]))
        for row in marked_blocks
    ]
    tables["contexts-2"] = create_local_df(spark, rows, blocks.BLOCK_SCHEMA)
    for name, table in tables.items():
        blocks.store(table, str(tmp_path / name))
    metadata = {
        name: value
        for name, value in asdict(model).items()
        if name != "marks_set_aside"
    }
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    expected = sorted(katz.score(docs, katz.load(spark, str(tmp_path))).collect())

    # Add a deliberately corrupt file so that any lookup in the unigram counts would fail.
    (tmp_path / "marked" / "counts-1" / "damaged.parquet").write_text("not Parquet")
    assert sorted(katz.score(docs, model).collect()) == expected
