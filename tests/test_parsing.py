"""Tests for line parsing against Python reference parsers.

Inputs include every short string over small alphabets.
"""

import re
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from breachbook.functions import parsing
from tests.samples import make_df

PADDING = "".join(map(chr, range(0x21)))

EDGE_NUMBERS = [
    *"2147483647 2147483648 -2147483648 -2147483649".split(),
    *"999999999999999 999999999999999.994 999999999999999.995 9.99999999999999999e14".split(),
    *"1000000000000000 1e15 -1e15 1000000000000000.001 9e15 0.1e16 0.09e16".split(),
    *"1e-999999999 1e999999999 1e99999999999 0e999 -0.0E+50 1e-000002".split(),
    *"NaN Infinity -inf 1d 1f 0x1p3 1,5".split(),
    *"2.675 -2.675 0.005 0.00499999999999999999".split(),
    "0" * 30 + "7",
    "0." + "4" * 60,
    "7\n",
    "\x007",
    "7\x7f",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "7\N{NO-BREAK SPACE}",
    "7\N{LINE SEPARATOR}",
]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def assert_parsed_values(spark, texts, column_fn, reference_fn):
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    actual = (
        df.select("text", column_fn(F.col("text")).alias("value")).toArrow().to_pylist()
    )
    assert len(actual) == len(texts)
    assert [row for row in actual if row["value"] != reference_fn(row["text"])] == []


def plain_split(line):
    fields = line.split(",")
    while line and fields and not fields[-1]:
        fields.pop()
    return fields


def plain_integer(text):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_valid else None


def reference_parse_number(text, scale):
    text = text.strip(PADDING)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if Decimal(text).copy_abs() >= 10**15:
        return None
    return Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=50)
    )


def plain_quoted(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_split_drops_trailing_empty_fields(spark):
    assert_parsed_values(
        spark, generate_all_strings('a, "', 5), parsing.split_fields, plain_split
    )


def test_split_can_stop_after_required_fields(spark):
    assert_parsed_values(
        spark,
        generate_all_strings("a,", 7),
        lambda line: F.slice(parsing.split_fields(line, needed=2), 1, 2),
        lambda line: plain_split(line)[:2],
    )


def test_trim_strips_control_characters_but_not_no_break_spaces(spark):
    texts = generate_all_strings("a \t\n\x00!\N{NO-BREAK SPACE}\N{FIRE}", 4)
    assert_parsed_values(
        spark, texts, parsing.trim_field, lambda text: text.strip(PADDING)
    )
    assert_parsed_values(
        spark, texts, parsing.parse_label, lambda text: text.strip(PADDING) or None
    )
    assert_parsed_values(
        spark,
        texts,
        lambda col: parsing.equals_trimmed(col, "a !"),
        lambda text: text.strip(PADDING) == "a !",
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_parsing_matches_reference(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    texts = generate_all_strings("07+-. \t", 4) + EDGE_NUMBERS
    assert_parsed_values(
        spark,
        texts,
        parsing.parse_integer,
        lambda text: plain_integer(text.strip(PADDING)),
    )
    assert_parsed_values(
        spark,
        texts,
        lambda text: parsing.parse_integer(text, padded=False),
        plain_integer,
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_parsing_matches_reference(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    texts = generate_all_strings("059-.e ", 5) + EDGE_NUMBERS
    assert_parsed_values(
        spark, texts, parsing.parse_loss, lambda text: reference_parse_number(text, 2)
    )
    assert_parsed_values(
        spark,
        texts,
        parsing.parse_number,
        lambda text: reference_parse_number(text, 15),
    )


def test_quoted_field_parsing_matches_reference(spark):
    long_lines = ['"' + 'a"",' * 20_000 + '"', '"a",' * 20_000, "a," * 20_000 + '"']
    assert_parsed_values(
        spark,
        generate_all_strings('a,"', 8) + long_lines,
        lambda line: F.transform(
            parsing.split_quoted_fields(line), parsing.unquote_field
        ),
        plain_quoted,
    )


@pytest.mark.parametrize("token", ["a", ".", ""])
def test_count_matching_fields_treats_token_as_literal(spark, token):
    assert_parsed_values(
        spark,
        generate_all_strings("a,. ", 4),
        lambda line: parsing.count_matching_fields(line, token),
        lambda line: line.split(",").count(token),
    )


def test_only_ascii_whitespace_and_separator_are_invalid_key_chars(spark):
    texts = [f"a{chr(code_point)}b" for code_point in [*range(0x100), 0x2028, 0x3000]]
    assert_parsed_values(
        spark,
        texts,
        lambda col: parsing.has_invalid_key_chars(col, "|"),
        lambda text: text[1] in " \t\n\v\f\r|",
    )
