"""Find and redact credentials.

Regular expressions match secrets with a known format. For the rest, two character-level Markov
chains are trained, one on random strings and one on ordinary identifiers. A long run of key
characters is flagged as a secret if it is far more likely under the first chain than the second.
"""

from __future__ import annotations

import codecs
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import (
    find_all,
    indices,
    let,
    prefix_scan,
    sanitized_text,
    with_columns_no_inline,
)

SECRET_KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"

KEY_CHARACTER = "[A-Za-z0-9+/_-]"
N_KEY_CHARACTERS = 66
CANDIDATE = KEY_CHARACTER + "{16,}"

# The Markov states are the ASCII codes from "*" (the start symbol) to "z".
START_SYMBOL = "*"
N_STATES = ord("z") - ord(START_SYMBOL) + 1
SMOOTHING = 0.5

# Words that are common in source code identifiers but may be missing from prose.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication
    backup buffer build cache callback check class client column config connection context
    controller count create current database debug default delete display document download
    element error event exception execute export factory field file filter format function get
    handler header http image implementation index input instance interface item json key layout
    length library list load manager max message method model module name network number object
    option output package parameter path process project property provider public query queue
    read request resource response result schema server service session set size source status
    stream string system table task test thread timeout type update url user util value version
    view window worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Holds log2(P(random) / P(ordinary)) for each character transition.

    A string is classified as random if its transition scores total at least ``min_bits`` and
    average at least ``min_bits_per_char``.
    """

    step_bits: tuple[float, ...]
    min_bits: float = 16.0
    min_bits_per_char: float = 0.5

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Score a string of key characters in bits. Higher means more likely to be random."""
        serialized = ",".join(f"{bits:.2f}" for bits in self.step_bits)
        return let(
            F.split(F.lit(serialized), ",").cast("array<double>"),
            lambda table: F.aggregate(
                _steps(value),
                F.lit(0.0),
                lambda acc, transition: acc + table[transition],
            ),
        )

    def is_random(self, value: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_bits), self.min_bits_per_char * F.length(value)
        )
        return self.log_likelihood_ratio(value) >= threshold


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to ``samples`` (value, is_random).

    Only transition counts are collected to the driver. Samples with a null field are ignored, as
    are non-key characters. Unless both classes have samples, the model detects nothing.
    """
    runs = samples.filter("is_random IS NOT NULL").select(
        "is_random", F.explode(find_all("value", KEY_CHARACTER + "+")).alias("run")
    )
    transitions = runs.select(
        "is_random", F.explode(_steps(F.col("run"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
        totals[is_random, transition // N_STATES] += count
    if not (totals[True, 0] and totals[False, 0]):
        return RandomnessModel((0.0,) * N_STATES**2)

    def log_prob(is_random: bool, transition: int) -> float:
        total = totals[is_random, transition // N_STATES] + SMOOTHING * N_KEY_CHARACTERS
        return math.log2((counts[is_random, transition] + SMOOTHING) / total)

    return RandomnessModel(
        tuple(log_prob(True, t) - log_prob(False, t) for t in range(N_STATES**2))
    )


def generate_training_samples(
    docs: DataFrame, n_generated: int = 4_000, max_corpus_words: int = 20_000
) -> DataFrame:
    """Generate labelled samples for :func:`train` from an unlabelled corpus.

    Positive samples are ``n_generated`` hashes, each in the common key encodings. Negative samples
    are as many identifiers built from ``CODE_WORDS``, plus up to ``max_corpus_words`` distinct
    words sampled across the corpus, so long words in its languages are not flagged as secrets.
    """
    seeds = docs.sparkSession.range(n_generated)
    keys = seeds.select(F.explode(_generate_encoded_keys(F.col("id"))).alias("value"))
    identifiers = seeds.select(
        F.explode(_generate_identifiers(F.col("id"))).alias("value")
    )

    # Assume that a document of reasonable length contributes twenty distinct words.
    sample_interval = max(1, 20 * docs.count() // max_corpus_words)
    sampled_docs = docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(sample_interval)) == 0
    )
    words = (
        sampled_docs.select(
            F.explode(find_all(sanitized_text(), "[A-Za-z]+")).alias("word")
        )
        .filter(F.col("word").rlike("^[A-Za-z][a-z]{3,39}$"))
        .distinct()
        .orderBy(F.xxhash64("word"), "word")
        .limit(max_corpus_words)
    )
    case_variants = F.array(F.lower("word"), F.upper("word"), F.initcap("word"))
    negatives = identifiers.union(words.select(F.explode(case_variants)))
    return keys.withColumn("is_random", F.lit(True)).union(
        negatives.withColumn("is_random", F.lit(False))
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return doc_id and ``spans``, an array of (kind, start, end), for each row of ``docs``.

    Spans are end-exclusive code point ranges, sorted by start and then in ``SECRET_KINDS`` order.
    Spans of different kinds may overlap. An assignment's span includes the variable name. Null and
    empty texts have no spans. Rows are scanned independently, so null and duplicate ids are kept.
    """
    texts = docs.select("doc_id", sanitized_text())
    return with_columns_no_inline(
        texts, spans=_find_secret_spans(F.col("text"), model)
    ).drop("text")


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each run of overlapping secret spans with one ``mask``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), sanitized_text())
    scanned = with_columns_no_inline(
        rows, spans=_find_secret_spans(F.col("text"), model)
    )
    redacted = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"), mask)
    )
    row = F.col("row").withField("text", F.coalesce(redacted, "row.text"))
    return scanned.select(F.inline(F.array(row)))


def _steps(value: Column) -> Column:
    """Return the character transitions in ``value``, encoded as ``previous * N_STATES + next``."""
    characters = F.split(F.concat(F.lit(START_SYMBOL), value), "")
    return let(
        F.transform(
            characters, lambda character: F.ascii(character) - ord(START_SYMBOL)
        ),
        lambda states: F.transform(
            indices(F.size(states) - 1), lambda i: states[i] * N_STATES + states[i + 1]
        ),
    )


def _generate_encoded_keys(seed: Column) -> Column:
    """Encode a hash as hex, base64, URL-safe base64, and mixed- and single-case alphanumerics."""
    hexadecimal = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hexadecimal)).substr(1, 40)
    alphanumerics = [
        F.regexp_replace(base64, pattern, "")
        for pattern in ("[+/]", "[a-z+/]", "[A-Z+/]")
    ]
    return F.array(
        hexadecimal.substr(1, 32),
        base64,
        F.translate(base64, "+/", "-_"),
        *alphanumerics,
    )


def _generate_identifiers(seed: Column) -> Column:
    """Combine three code words and an optional number in each common naming convention."""
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    hashes = [
        F.abs(F.hash(seed, F.lit(position)).cast("long")) for position in range(4)
    ]
    words = [
        vocabulary[(word_hash % len(CODE_WORDS)).cast("int")]
        for word_hash in hashes[:3]
    ]
    number = F.when(seed % 4 == 0, (hashes[3] % 2100).cast("string"))
    joined = [
        F.concat_ws(separator, *words, number) for separator in ("_", "-", "/", "")
    ]
    camel_case = F.concat_ws("", *map(F.initcap, words), number)
    return F.array(*joined, F.upper(joined[0]), camel_case)


def _find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS
        )

    spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT, is_long_enough),
        _find_match_spans(text, "access", ACCESS_KEY),
        _find_match_spans(text, "hex", HEX_KEY),
        _find_match_spans(text, "random", CANDIDATE, model.is_random),
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of the regex matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed as a cumulative sum of lengths.
    """

    def locate_matches(matches: Column, accepted_indices: Column) -> Column:
        def build_span(end: Column, match: Column) -> Column:
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
            )

        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = let(
            prefix_scan(segment_lengths),
            lambda ends: F.transform(
                accepted_indices, lambda i: build_span(ends[i], matches[i])
            ),
        )
        return F.when(F.size(accepted_indices) > 0, spans).otherwise(F.array())

    def filter_and_locate(matches: Column) -> Column:
        accepted_indices = F.filter(
            indices(F.size(matches)), lambda i: predicate(matches[i])
        )
        return let(accepted_indices, lambda accepted: locate_matches(matches, accepted))

    return let(find_all(text, pattern), filter_and_locate)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text between spans with ``mask``. Fixed-width UTF-32 avoids a scan per slice."""

    def extract_gaps(utf32: Column, max_ends: Column) -> Column:
        def extract_gap_before(i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            end = F.coalesce(F.get(spans, i).start, F.length(text))
            gap_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            with_bom = F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes)
            return F.when(end >= start, F.decode(with_bom, "UTF-32"))

        return F.transform(indices(F.size(spans) + 1), extract_gap_before)

    gaps = let(
        prefix_scan(spans.end, F.greatest),
        lambda max_ends: let(
            F.encode(text, "UTF-32"), lambda utf32: extract_gaps(utf32, max_ends)
        ),
    )
    return F.array_join(gaps, mask)
