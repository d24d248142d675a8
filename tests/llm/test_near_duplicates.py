"""Test near-duplicate detection against an all-pairs comparison, and check sketch accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import hyperminhash
from quayside.llm.arrays import lengths_to_offsets, mix64
from quayside.llm.linking import SimilarityLinker
from quayside.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sorted_rows,
    make_corpus_df,
    make_rows,
    generate_text,
    text,
    split_words,
)


def shingles(doc_text):
    words = split_words(ascii_lower(doc_text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows, percent=80):
    shingle_sets = [shingles(row[1]) for row in rows]
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            old, new = components[a], components[b]
            components = [
                new if component == old else component for component in components
            ]
    for row, shingle_set, component in zip(rows, shingle_sets, components, strict=True):
        ids = {
            other[0]
            for other, other_component in zip(rows, components, strict=True)
            if other_component == component
        }
        min_id = min(ids - {None}, default=None)
        yield row[0], len(shingle_set), min_id, row[0] == min_id


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def make_near_duplicate_clusters():
    """Return variants of one text, a chain of cumulative edits, and pairs at the threshold."""
    rng = random.Random(1)
    base = generate_text("base", 150)
    variants = [apply_random_edits(base, rng, rng.randint(0, 4)) for _ in range(120)]
    chain = [base]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [" ".join(words) for words in variants + chain]
    rng.shuffle(texts)
    short_texts = ["a b", "A\tB", "a b c", "b a", "É", "é", "", ""]
    return [*texts, *short_texts, text(1, 24), text(1, 21), text(2, 24), text(2, 20)]


def test_components_match_brute_force(spark):
    rows = make_rows(make_near_duplicate_clusters()) + EDGE_CASE_ROWS
    actual = find_near_duplicates(
        make_corpus_df(spark, rows), hyperminhash.SimilarityConfig(85)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_near_duplicates(rows, 85))


def test_keeps_one_row_per_component_when_groups_exceed_block_size(
    spark, nothing_is_small
):
    rows = make_rows(make_near_duplicate_clusters()) + EDGE_CASE_ROWS
    docs = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, block_shingles=6_000)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        row
        for row, result in zip(rows, brute_force_near_duplicates(rows), strict=True)
        if result[-1]
    }
    assert sorted_rows(row[:4] for row in deduplicated_df.collect()) == sorted_rows(
        expected
    )


def test_texts_sharing_only_boilerplate_are_not_paired_across_blocks(
    spark, monkeypatch
):
    texts = [
        f"{text('boilerplate', 120)} {text(n % 150, 40)} end{n}" for n in range(160)
    ]
    paired_nodes = set()
    original_method = SimilarityLinker._tiles_across_blocks

    def spy(linker, members):
        paired_nodes.update(row.node for row in members.collect())
        return original_method(linker, members)

    monkeypatch.setattr(SimilarityLinker, "_tiles_across_blocks", spy)
    actual = find_near_duplicates(
        make_corpus_df(spark, make_rows(texts)), block_shingles=4_000
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n % 150 for n in range(160)
    }
    assert 0 < len(paired_nodes) <= 20


def test_copies_similar_only_to_original_avoid_skew_and_pairwise_comparison(
    spark, monkeypatch
):
    original = generate_text("original", 204)
    copies = [
        [
            f"edit{n}" if position % 50 == 4 + n % 40 else word
            for position, word in enumerate(original)
        ]
        for n in range(400)
    ]
    tile_sizes = []
    original_method = SimilarityLinker._judge

    def spy(linker, tiles, contents):
        tile_sizes.extend(
            row[-1] for row in tiles.groupBy("home", "left", "right").count().collect()
        )
        return original_method(linker, tiles, contents)

    monkeypatch.setattr(SimilarityLinker, "_judge", spy)
    rows = make_rows(" ".join(words) for words in [*copies, original])
    actual = find_near_duplicates(make_corpus_df(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_near_duplicates(rows))
    assert {row.component_id for row in actual} == {0}
    assert max(tile_sizes) < len(rows) / 4
    assert sum(tile_sizes) < 3 * len(rows)


def test_empty_corpus(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []


def build_sketches(*ranges):
    hashes = [
        np.sort(mix64(np.arange(r.start, r.stop, dtype=np.uint64))) for r in ranges
    ]
    return hyperminhash.compute_sketches(
        np.concatenate(hashes), lengths_to_offsets([len(r) for r in ranges])
    )


@pytest.mark.parametrize("size", [20, 200, 5_000])
def test_pairs_at_threshold_share_band_and_meet_min_estimate(size):
    config = hyperminhash.SimilarityConfig(85)
    estimates = []
    for start in range(0, 300 * size, size):
        sketches = build_sketches(
            range(start, start + size), range(start, start + size * 85 // 100)
        )
        left_keys, right_keys = hyperminhash.compute_band_keys(
            sketches, config.band_width
        )
        assert (left_keys == right_keys).any()
        sizes = np.array([size * 0.85])
        estimates.extend(
            hyperminhash.estimate_jaccard(sketches[0], size, sketches[1:], sizes)
        )
    assert min(estimates) >= config.min_estimate
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)


def test_expected_collisions_match_observed_mean():
    size = 2_000
    registers = build_sketches(*(range(n * size, (n + 1) * size) for n in range(400)))
    collision_counts = [
        (registers[:n] == registers[n]).sum(axis=1) for n in range(1, len(registers))
    ]
    expected = hyperminhash.expected_collisions(size, np.array([size]))[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.1)
