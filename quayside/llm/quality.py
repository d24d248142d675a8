"""Quality rules for documents and their source hosts.

Every document is checked against a set of rules. A host whose pages mostly fail is a poor source
even for the pages that pass, so failures are also aggregated per host. Rates from small samples
are unreliable, so each host's rate is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.expressions import (
    WORD,
    digest,
    find_all,
    indices,
    let,
    sanitized_text,
    with_columns_no_inline,
)
from quayside.llm.joins import join_to_aggregate, measured, anti_join
from quayside.scratch import Scratch

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A document fails below ``min_words`` or above any percentage limit. A host is rejected above
    ``host_failure_rate``.
    """

    min_words: int = 50
    repeated_word_percent: int = 50
    symbol_percent: int = 8
    duplicate_line_percent: int = 50
    capital_percent: int = 50
    host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        def exceeds(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * F.col(count_col) > percent * F.col(total_col)

        return {
            "short": F.col("n_words") < self.min_words,
            "repetitive": exceeds(
                "n_repeat_words", self.repeated_word_percent, "n_words"
            ),
            "symbols": exceeds("n_symbols", self.symbol_percent, "word_chars"),
            "duplicate_lines": exceeds(
                "n_dup_lines", self.duplicate_line_percent, "n_lines"
            ),
            "capitals": exceeds("n_capitals", self.capital_percent, "word_chars"),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta(mean * weight, (1 - mean) * weight)."""

    mean: float
    weight: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> BetaPrior:
        """Fit to host failure rates by the method of moments, subtracting sampling variance."""
        bernoulli_variance = mean * (1 - mean)
        between_host_variance = variance - bernoulli_variance * mean_inverse_size
        if between_host_variance <= 0:
            return cls(mean, MAX_PRIOR_WEIGHT)
        weight = (
            bernoulli_variance * (1 - mean_inverse_size) / between_host_variance - 1
        )
        return cls(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))

    def posterior_mean(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.weight) / (n_docs + self.weight)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return counts, failed rules and a keep flag for each row of ``docs`` (doc_id, text, source).

    ``base_failed`` marks short or repetitive documents, and ``failed_rules`` lists every failed
    rule. A document is ``kept`` if it passes all rules and its host is not rejected.

    ``source`` is a URL or a host name. Documents without one skip the host check. Null and empty
    texts count as short. Duplicate rows each count towards their host, and null ids are preserved.
    A percentage or rate equal to its threshold passes. Empty input returns an empty result.
    """
    return _apply_rules(docs, rules, Scratch(docs.sparkSession)).drop("key")


def evaluate_hosts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each host's document count, failures by rule, smoothed rate and rejection flag."""
    return _compute_host_stats(
        _compute_document_stats(docs), rules, Scratch(docs.sparkSession)
    )


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` marks as kept, preserving all columns."""
    scratch = Scratch(docs.sparkSession)
    return anti_join(
        docs,
        _document_key(),
        _apply_rules(docs, rules, scratch).filter("NOT kept"),
        scratch,
    )


def _document_key() -> Column:
    return digest("doc_id", "source", "text").alias("key")


def _apply_rules(docs: DataFrame, rules: QualityRules, scratch: Scratch) -> DataFrame:
    doc_stats = scratch.store(_compute_document_stats(docs))
    host_stats = _compute_host_stats(doc_stats, rules, scratch)
    host_results = host_stats.select("host", "n_docs", "host_rate", "host_rejected")
    failures = rules.failures()
    failed_rules = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in failures.items())
    )
    return join_to_aggregate(
        doc_stats, measured(host_results, scratch), "host", "n_docs"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        (failures["short"] | failures["repetitive"]).alias("base_failed"),
        ((failed_rules == "") & ~F.col("host_rejected")).alias("kept"),
        failed_rules.alias("failed_rules"),
        "host",
        "host_rate",
        "host_rejected",
        "key",
    )


def _compute_host_stats(
    doc_stats: DataFrame, rules: QualityRules, scratch: Scratch
) -> DataFrame:
    """Aggregate failures per host and compute smoothed failure rates.

    Hosts are weighted equally when fitting the prior, so a very large host cannot dominate it.
    """
    failures = rules.failures()
    totals = doc_stats.groupBy("host").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.greatest(*failures.values())).alias("n_failed"),
        *(
            F.count_if(failed).alias(f"failed_{name}")
            for name, failed in failures.items()
        ),
    )
    has_host = F.col("host") != ""
    rate = F.when(has_host, F.col("n_failed") / F.col("n_docs"))
    hosts, moments = scratch.store_measured(
        totals,
        mean=F.avg(rate),
        variance=F.var_samp(rate),
        mean_inverse_size=F.avg(F.when(has_host, 1 / F.col("n_docs"))),
    )
    prior = BetaPrior.from_moments(
        **{name: value or 0.0 for name, value in moments.items()}
    )
    smoothed_rate = F.round(prior.posterior_mean(F.col("n_failed"), F.col("n_docs")), 9)
    return hosts.withColumns(
        {
            "host_rate": F.when(has_host, smoothed_rate),
            "host_rejected": has_host & (smoothed_rate > rules.host_failure_rate),
        }
    )


def _compute_document_stats(docs: DataFrame) -> DataFrame:
    tokenized = with_columns_no_inline(
        docs.select(
            "doc_id",
            _document_key(),
            _extract_host(F.col("source")).alias("host"),
            sanitized_text(),
        ),
        words=find_all("text", WORD),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenized.select(
        "doc_id",
        "key",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _extract_host(source: Column) -> Column:
    """Extract the normalized URL host, falling back to the source itself, or "" if it is null."""
    source = F.trim(source.cast("string"))
    host = F.coalesce(F.try_parse_url(source, F.lit("HOST")), source, F.lit(""))
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram_hash.alias("hash"), start.alias("start"))

    def filter_repeated(ngrams: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram, i: (ngram.hash == F.get(ngrams, i - 1).hash)
            | (ngram.hash == F.get(ngrams, i + 1).hash),
        )

    ngrams = F.sort_array(
        F.transform(indices(F.size(words) - REPEAT_WINDOW + 1), hash_ngram)
    )
    covered_positions = F.transform(
        let(ngrams, filter_repeated),
        lambda ngram: F.sequence(ngram.start, ngram.start + REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
