"""Tests for decontamination, compared with a brute-force search over all item alignments."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from quayside.llm.decontamination import (
    OverlapThreshold,
    drop_contaminated,
    find_contamination,
)
from quayside.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    make_corpus_df,
    make_rows,
    generate_text,
    text,
)

BENCHMARK_ITEMS = [(n, text(f"item {n}", 14 + 4 * n)) for n in range(8)]
EDGE_CASE_ITEMS = [(None, None), (20, ""), (21, "la la"), BENCHMARK_ITEMS[0]]


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def find_overlapping_items(doc_text):
    positions_by_word = defaultdict(list)
    for position, word in enumerate(re.findall(r"\w+", (doc_text or "").lower())):
        positions_by_word[word].append(position)
    matches_by_alignment = defaultdict(list)
    for item_id, item_text in BENCHMARK_ITEMS:
        for offset, word in enumerate(item_text.split()):
            for position in positions_by_word[word]:
                matches_by_alignment[item_id, position - offset].append(position)
    overlaps = (
        key
        for key, matches in matches_by_alignment.items()
        if any(b - a < 16 for a, b in zip(matches, matches[12:]))
    )
    return sorted({item_id for item_id, _ in overlaps})


def generate_contaminated_texts(count):
    rng = random.Random(1)
    for n in range(count):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.randint(0, 5) :]
        noisy_words = [word if rng.random() > n % 4 / 10 else "other" for word in words]
        yield f"{text(n, n % 5)} {', '.join(noisy_words).upper()} {text(-n, n % 3)}"


def test_overlapping_items_match_brute_force(spark):
    rows = (
        make_rows(generate_contaminated_texts(200))
        + EDGE_CASE_ROWS
        + [(None, BENCHMARK_ITEMS[3][1], None, None)] * 2
    )
    result_rows = find_contamination(
        make_corpus_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
    ).collect()
    actual = [
        (row.doc_id, [overlap.item_id for overlap in row.overlaps])
        for row in result_rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        (row[0], find_overlapping_items(row[1])) for row in rows
    )
    assert 100 < sum(row.contaminated for row in result_rows) < 190


def test_detects_overlap_with_any_three_substitutions(spark, nothing_is_small):
    item_words = generate_text("item", 16)
    texts = [
        " ".join(
            "other" if position in replaced_positions else word
            for position, word in enumerate(item_words)
        )
        for replaced_positions in [*combinations(range(16), 3), (12, 13, 14, 15)]
    ]
    docs_df = make_corpus_df(spark, make_rows(texts) + EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted_rows(row[:4] for row in clean_df.collect()) == sorted_rows(
        make_rows(texts)[-1:] + EDGE_CASE_ROWS
    )


def test_short_item_requires_full_match(spark):
    docs_df = make_corpus_df(spark, make_rows([f"x y {text(1, 9)} z", text(1, 8)]))
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(7, text(1, 9))])
    ).orderBy("doc_id")
    assert [row.overlaps for row in result_df.collect()] == [[(2, 11, 7, 9)], []]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapThreshold(masks=("1111111",))


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    docs_df = make_corpus_df(spark, make_rows([BENCHMARK_ITEMS[0][1]]))
    assert find_contamination(docs_df, make_benchmark_df(spark, [])).collect() == [
        (0, False, [])
    ]
