"""Find license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a given fraction of its distinct tokens.
Tokens are word unigrams and bigrams, so scattered words do not match a notice. They are sorted by
ascending corpus frequency, and lossless prefix, length and positional filters select the
candidate pairs (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). The templates' inverted index is broadcast, so blocks are never shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import is_in
from quayside.llm.expressions import (
    ascii_lower,
    find_all,
    indices,
    sanitized_text,
    with_columns_no_inline,
)
from quayside.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from quayside.scratch import Scratch

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limit on the total word count across all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 50_000

_POSTINGS_SCHEMA = """array<struct<
    rank: int, template_place: int, label: string, template: array<int>, needed: int>>"""


def _tokenize_template(template: str) -> list[str]:
    return re.findall(WORD, template.encode().lower().decode())


@dataclass(frozen=True)
class LicenseCatalog:
    """Labelled templates, and the percentage of a template's tokens that a block must contain.

    Blocks are sliding windows of ``2 * stride`` words that start every ``stride`` words, so a
    notice of up to ``stride`` words falls entirely within some block, regardless of line wrapping.
    """

    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
    percent: int = 90
    stride: int = 48

    def __post_init__(self) -> None:
        word_counts = [len(_tokenize_template(text)) for _, text in self.templates]
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        if not word_counts or not all(
            0 < count <= self.stride for count in word_counts
        ):
            raise ValueError(f"templates must have from 1 to {self.stride} words")
        if sum(word_counts) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")

    def token_sets(self) -> list[tuple[str, set[str]]]:
        tokenized = (
            (label, _tokenize_template(text)) for label, text in self.templates
        )
        return [
            (label, {*words, *map(" ".join, pairwise(words))})
            for label, words in tokenized
        ]

    def vocabulary(self) -> list[str]:
        return sorted(set().union(*(tokens for _, tokens in self.token_sets())))


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = LicenseCatalog()
) -> DataFrame:
    """Return one row per row of ``docs`` with the licenses that it mentions or quotes.

    ``mentions`` lists (word, label) for each position where one of the ``LICENSE_PHRASES`` starts.
    ``matches`` lists (word, label, containment) for each matching block and template, where
    ``word`` is the block's start. Templates that differ by a word or two may all match, and all
    are listed. ``labels`` holds the sorted labels from both lists. ``score`` is the highest
    containment, or 0 if nothing matches. Word positions are zero-based.

    Null and empty texts have no words and no labels. Null ids and duplicate rows are preserved,
    and empty input produces an empty result.
    """
    features_df = Scratch(docs.sparkSession).store(_extract_features(docs, catalog))
    blocks_df = features_df.select(
        "row", F.posexplode("blocks").alias("block", "tokens")
    )
    match = F.struct(
        (F.col("block") * catalog.stride).alias("word"), "label", "containment"
    )
    matches_df = (
        _containment_join(blocks_df, catalog)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    scanned_df = features_df.join(matches_df, "row", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        "mentions",
        "matches",
        F.sort_array(F.array_union("mentions.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def _extract_features(docs: DataFrame, catalog: LicenseCatalog) -> DataFrame:
    """Extract word counts, mentions and token blocks in a single pass over the texts.

    Tokens that appear in no template are dropped, since they cannot affect containment.
    """
    words = F.col("words")
    vocabulary = catalog.vocabulary()
    block_size = 2 * catalog.stride
    bigram_sql = "IF(word IS NULL, NULL, concat(word, ' ', get(known, i + 1)))"

    def null_if_unknown(token_sql: str) -> str:
        return f"IF({is_in(token_sql, vocabulary)}, {token_sql}, NULL)"

    def build_block(start: Column) -> Column:
        tokens = F.slice("known", start + 1, block_size), F.slice(
            "pairs", start + 1, block_size - 1
        )
        return F.array_compact(F.array_union(*tokens))

    tokenized_df = with_columns_no_inline(
        docs.select("doc_id", sanitized_text()),
        words=find_all(ascii_lower("text"), WORD),
        known=F.expr(f"transform(words, word -> {null_if_unknown('word')})"),
        pairs=F.expr(f"transform(known, (word, i) -> {null_if_unknown(bigram_sql)})"),
    )
    return tokenized_df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        _find_mentions(words).alias("mentions"),
        F.transform(indices(F.size(words), catalog.stride), build_block).alias(
            "blocks"
        ),
    )


def _find_mentions(words: Column) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            indices(F.size(words)),
            lambda i: F.slice(words, i + 1, len(phrase)) == F.lit(phrase),
        )
        label_col = F.lit(label).alias("label")
        mentions = F.transform(
            starts, lambda start: F.struct(start.alias("word"), label_col)
        )
        return F.when(F.array_contains(words, phrase[0]), mentions).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                find_phrase(text.split(), label)
                for text, label in LICENSE_PHRASES.items()
            )
        )
    )


def _containment_join(blocks_df: DataFrame, catalog: LicenseCatalog) -> DataFrame:
    """Return the label and containment for every matching pair of block and template."""
    sorted_tokens = _sort_tokens_by_frequency(blocks_df, catalog.vocabulary())
    postings = _build_postings(catalog, sorted_tokens)
    min_overlap = min(posting["needed"] for posting in postings)
    postings_array = F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA)
    index_df = blocks_df.sparkSession.range(1).select(F.inline(postings_array))

    vocab_array = F.split(F.lit(",".join(sorted_tokens)), ",")
    ranks = F.transform(
        "tokens", lambda token: (F.array_position(vocab_array, token) - 1).cast("int")
    )
    eligible_df = blocks_df.filter(F.size("tokens") >= min_overlap)
    ranked_df = with_columns_no_inline(eligible_df, ranks=F.sort_array(ranks))
    size = F.size("ranks")
    required_overlap = F.col("needed")
    prefixes_df = ranked_df.select(
        "*",
        F.posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias(
            "place", "rank"
        ),
    )
    is_long_enough = size >= required_overlap
    remaining_tokens = F.least(
        size - F.col("place"), F.size("template") - F.col("template_place")
    )
    candidates_df = prefixes_df.join(F.broadcast(index_df), "rank").filter(
        is_long_enough & (remaining_tokens >= required_overlap)
    )

    # A pair may share several prefix tokens. Deduplicate by keeping the row for the rarest one.
    verified_df = with_columns_no_inline(
        candidates_df, shared=F.array_intersect("ranks", "template")
    ).filter(
        (F.size("shared") >= required_overlap)
        & (F.array_min("shared") == F.col("rank"))
    )
    containment = F.size("shared") / F.size("template")
    return verified_df.select("row", "block", "label", containment.alias("containment"))


def _build_postings(catalog: LicenseCatalog, sorted_tokens: list[str]) -> list[dict]:
    """Index each template by the ranks of its prefix tokens. Any match contains at least one."""
    rank_by_token = {token: rank for rank, token in enumerate(sorted_tokens)}
    postings = []
    for label, tokens in catalog.token_sets():
        ranks = sorted(rank_by_token[token] for token in tokens)
        required_overlap = -(-catalog.percent * len(ranks) // 100)
        template = {"label": label, "template": ranks, "needed": required_overlap}
        for position, rank in enumerate(ranks[: len(ranks) - required_overlap + 1]):
            postings.append(template | {"rank": rank, "template_place": position})
    return postings


def _sort_tokens_by_frequency(blocks_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template tokens by the number of blocks in the corpus that contain them, rarest first."""
    tokens_df = blocks_df.select(F.explode("tokens").alias("token"))
    counts = dict(tokens_df.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
