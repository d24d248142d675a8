"""Column expressions for text and arrays. All run in roughly linear time in the input length."""

from __future__ import annotations

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digest(*cols: Column | str) -> Column:
    """Return a null-safe, 32-byte SHA-256 digest of the given columns."""
    hashes = [
        F.coalesce(F.sha2(F.concat(col).cast("string"), 256), F.lit("")) for col in cols
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *hashes), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a per-element lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, wrapping each in a generator so Spark cannot inline it."""
    for name, value in columns.items():
        df = df.select("*", F.explode(F.array(value)).alias(name))
    return df


def indices(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, which is empty if ``stop`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1, F.lit(step))).otherwise(
        empty_array
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sum (default) or running maximum of an array of non-negative integers.

    Appending to an array copies it, so this uses a Hillis-Steele scan instead: log n passes,
    doubling the stride each time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        n_levels = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(indices(n_levels), array, scan_step)

    return let(values.cast("array<int>"), scan)
