"""Test scalar expressions against the pure-Python reference rules on edge cases and fuzzed input.

All inputs are synthetic, and most are intentionally corrupted.
"""

import random
from itertools import product

import pytest

from quayside.functions import conversions, csv_fields, json_values, type_tests
from quayside.functions.quoting import literal, quote
from quayside.operators.staging import split_lines
from quayside.session import create_local_df
from tests.support import odd_dataset, rules


def generate_mutations(seeds, alphabet, count=3000):
    """Return the seeds plus copies with one or two characters inserted, replaced or deleted."""
    rng = random.Random(0)
    texts = [seed for seed in seeds if seed is not None]
    for text in rng.choices(texts, k=count):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return sorted(set(texts))


def evaluate_sql_expr(spark, sql, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", sql).collect())


FUZZED_NUMBERS = generate_mutations(
    odd_dataset.VALID_IDS + odd_dataset.INVALID_IDS, "0019.eE+- d"
)
FUZZED_DATES = generate_mutations(
    odd_dataset.DATES + odd_dataset.FEED_VALUES["time"], "01239-/ T:"
)
FUZZED_JSON_DOCUMENTS = generate_mutations(odd_dataset.JSON_DOCUMENTS, '{}[]",: 1\\')


@pytest.mark.parametrize(
    ("conversion", "rule", "texts"),
    [
        (conversions.to_integer, rules.to_id, FUZZED_NUMBERS),
        (conversions.to_float, rules.to_float, FUZZED_NUMBERS),
        (conversions.to_date, rules.to_date, FUZZED_DATES),
    ],
    ids=["integer", "float", "date"],
)
def test_conversion_matches_reference(spark, conversion, rule, texts):
    assert evaluate_sql_expr(spark, conversion("text"), texts) == {
        text: rule(text) for text in texts
    }


def test_strict_json_accepts_only_a_single_valid_value(spark):
    serialized = evaluate_sql_expr(
        spark, f"to_json({json_values.strict_json('text')})", FUZZED_JSON_DOCUMENTS
    )
    parsed = {text: rules.to_json(json_text) for text, json_text in serialized.items()}
    assert parsed == {text: rules.to_json(text) for text in FUZZED_JSON_DOCUMENTS}


def test_canonical_json_is_equal_iff_values_are_equal(spark):
    numbers = [
        "1e2",
        "100",
        "100.0",
        "1.5e-7",
        "0.00000015",
        "12e6",
        "12000000",
        "-0.0",
        "-0e0",
        "0",
    ]
    valid = [text for text in [*FUZZED_JSON_DOCUMENTS, *numbers] if rules.to_json(text)]
    canonical = evaluate_sql_expr(
        spark, json_values.canonicalize_json("to_json(parse_json(text))"), valid
    )
    pairs = {
        (rules.to_json(text), canonical_text)
        for text, canonical_text in canonical.items()
    }
    assert (
        len(pairs)
        == len(set(canonical.values()))
        == len(set(map(rules.to_json, valid)))
    )


@pytest.mark.parametrize(
    ("reader", "rule"),
    [
        (json_values.member_number, rules.as_float),
        (json_values.member_integer, rules.as_integer),
    ],
    ids=["number", "integer"],
)
def test_json_field_converts_or_returns_null(spark, reader, rule):
    values = [
        *odd_dataset.JSON_FIELD_VALUES,
        "1e400",
        f'"{"9" * 400}"',
        "0.5",
        "-0.5",
        '"0.49999"',
    ]
    texts = [f'{{"m": {value}}}' for value in values]
    expected = {text: rule(rules.member(rules.to_json(text), "m")) for text in texts}
    assert (
        evaluate_sql_expr(spark, reader("parse_json(text)", "$.m"), texts) == expected
    )


def test_split_lines_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(7) for chars in product('a,"\\', repeat=size)
    ]
    split_df = split_lines(
        create_local_df(spark, [(line,) for line in lines], "line string")
    )
    fields_expr = (
        f"IF(n_fields IS NULL, NULL, {csv_fields.parse_header_names('fields')})"
    )
    actual = dict(split_df.selectExpr("line", fields_expr).collect())
    assert actual == {line: rules.split_line(line) for line in lines}


def test_split_lines_preserves_multi_megabyte_field(spark):
    field = 'say "x", ' * 300_000
    lines_df = create_local_df(
        spark, [(odd_dataset.csv_line(["1", field]),)], "line string"
    )
    assert (
        split_lines(lines_df).selectExpr(csv_fields.parse_field("fields[1]")).first()[0]
        == field
    )


def test_value_kinds_match_reference_profile_counters(spark):
    texts = [*FUZZED_NUMBERS, *FUZZED_DATES, *FUZZED_JSON_DOCUMENTS]
    kinds = evaluate_sql_expr(
        spark, type_tests.value_kind(conversions.trim_whitespace("text")), texts
    )
    actual = {
        text: tuple(
            int(kind in counted_kinds)
            for counted_kinds in type_tests.PROFILE_COUNTERS.values()
        )
        for text, kind in kinds.items()
    }
    assert actual == {text: rules.profile_column([text]) for text in texts}


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "a\nb", "'; --"]
)
def test_sql_literal_round_trips(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_quoted_identifier_allows_special_characters(spark):
    assert spark.sql(f"SELECT 1 AS {quote('a.`b`, c')}").columns == ["a.`b`, c"]
