"""Unit tests for column expressions. The malformed inputs are synthetic."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.functions import cells, keys, literals, text
from starloom.functions.dates import instant
from tests import by_hand
from tests.support import configured


def evaluate(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "cell string")
    return [row[0] for row in df.select(function(F.col("cell"))).collect()]


def assert_function_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_cast_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {value: value for value in ("None", " nan", " ", "NAN", "0")}
    assert_function_outputs(
        spark,
        cells.present,
        {**dict.fromkeys([None, *cells.MISSING_MARKERS]), **unchanged},
    )


def test_parse_number(spark):
    valid = {"5": 5.0, "+3": 3.0, " 4.25\n": 4.25, "2e1": 20.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        "2f",
        "1d",
        "4,5",
        "inf",
        "NaN",
        "1e999",
        "0x10",
        "٣",
        ".",
        "1 2",
        "\u00a05",
        None,
    ]
    assert_function_outputs(
        spark, cells.parse_number, {**valid, **dict.fromkeys(invalid)}
    )


def test_ratings_round_half_to_even_and_default_to_zero(spark):
    cases = {
        "5": "5.0",
        "4.25": "4.2",
        "4.35": "4.4",
        "-0.25": "-0.2",
        "9.94": "9.9",
        "x": "0.0",
    }
    assert_function_outputs(
        spark,
        cells.coerce_rating,
        {raw: Decimal(value) for raw, value in cases.items()},
    )
    assert_function_outputs(
        spark, lambda col: cells.coerce_rating(col, unknown=3.0), {None: Decimal("3.0")}
    )


def test_ratings_overflow_when_rounded_magnitude_reaches_ten(spark):
    cases = {
        "9.949": False,
        "9.95": True,
        "-10": True,
        "1e300": True,
        "x": False,
        None: False,
    }
    assert_function_outputs(spark, cells.rating_overflows, cases)
    assert_function_outputs(spark, lambda col: cells.coerce_rating(col).isNull(), cases)


def test_epochs_truncate_toward_zero_and_default_to_1970(spark):
    cases = {
        "1297468800.9": datetime(2011, 2, 12),
        "-86400.5": datetime(1969, 12, 31),
        "8999999999": datetime(2255, 3, 14, 15, 59, 59),
        **dict.fromkeys(["9e9", "1297468800000", "x", None], datetime(1970, 1, 1)),
    }
    assert_function_outputs(spark, cells.epoch_to_timestamp, cases)


def test_parse_review_date(spark):
    valid = {"02 12, 2011": date(2011, 2, 12), "1  4,  2013": date(2013, 1, 4)}
    invalid = [
        "02 30, 2011",
        "2011-02-12",
        "02 12, 2011\n",
        "02 12,2011",
        "0 1, 2011",
        "1 1, 0000",
    ]
    assert_function_outputs(
        spark, cells.parse_review_date, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_price(spark):
    prices = {
        "$1,299.50": 1299.5,
        "1e2": 100.0,
        "-3": -3.0,
        "$ 6": 6.0,
        "12,50": 1250.0,
    }
    assert_function_outputs(
        spark,
        cells.parse_price,
        {**prices, **dict.fromkeys(["$5 - $9", "1d", "nan", "$"])},
    )


def test_extract_sales_rank_returns_first_entry(spark):
    cases = {
        "{'Toys': 5, 'Art': 1}": ("Toys", 5),
        '{"Men\'s": -3.9}': ("Men's", -3),
        "{'A': '512'}": ("A", 512),
        "{'A': '3.9'}": ("A", None),
        "{'A': 2147483647.5}": ("A", 2147483647),
        "{'A': 2147483648}": ("A", None),
        "{'A': {'B': 1}}": ("A", None),
        "{'v1. +2 .5': +.5e1}": ("v1. +2 .5", 5),
        **dict.fromkeys(["{}", "[1]", "{bad", "{'A': 1} x", "{'A': 1}, 2] [", None]),
    }
    assert_function_outputs(spark, literals.extract_sales_rank, cases)


def test_extract_first_category(spark):
    cases = {
        **dict.fromkeys(
            ["[['A','B'],['C']]", "['A','B']", "[['A'],'B']", "['A',['B']]"], "A"
        ),
        **dict.fromkeys(
            ["[]", "[[]]", "[[], ['B']]", "['']", "[1]", "[[1]]", "[['A'", "'A'"]
        ),
        "[['']]": "",
        "['7']": "7",
        r"[['\xe9 \\xe9 é \' \n \d']]": "é \\xe9 é ' \n \\d",
    }
    assert_function_outputs(spark, literals.extract_first_category, cases)


def test_literal_parsing_matches_python_on_complete_and_truncated_input(spark):
    rng = random.Random(3)

    def generate_string():
        return "".join(
            rng.choices("ax5'\"\\\n\x07é\xa0\u200b👍[]{},:.+ ", k=rng.randrange(6))
        )

    def generate_value(depth):
        kind = rng.randrange(5 if depth else 3)
        if kind < 3:
            return [
                generate_string(),
                generate_string(),
                rng.choice([0, -7, 2.5, 1e20, 1e-7]),
            ][kind]
        items = [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        return items if kind == 3 else {generate_string(): item for item in items}

    complete = [repr(generate_value(3)) for _ in range(1500)]
    values = complete + [literal[: rng.randrange(len(literal))] for literal in complete]
    expected = [by_hand.parse_literal(value) is not None for value in values]
    assert evaluate(spark, literals.is_literal, values) == expected
    expected = [by_hand.first_category(value) for value in values]
    assert evaluate(spark, literals.extract_first_category, values) == expected


def test_long_literal_is_parsed_without_truncation(spark):
    ids = [f"B\xa0{i}" for i in range(50_000)]
    literal = repr({"also": ids, "half": 0.5}).replace("0.5", ".5")
    assert evaluate(spark, literals.extract_named_lists, [literal]) == [
        {"also": ids, "half": None}
    ]


def test_tokenization_and_blank_detection_are_unicode_aware(spark):
    assert_function_outputs(
        spark,
        text.words,
        {"Isn't ÉTÉ_2x ΟΔΟΣ²": ["isn't", "été", "2x", "οδος"], "…": []},
    )
    blanks = dict.fromkeys(["", "\t\u00a0\u3000\x85"], False)
    assert_function_outputs(
        spark, text.has_text, {**blanks, "\u200b": True, None: None}
    )
    bigram_cases = {"a b, c": ["a b", "b c"], "a": [], "": [], None: None}
    assert_function_outputs(
        spark, lambda col: text.bigrams(text.words(col)), bigram_cases
    )


def test_product_id_format(spark):
    invalid = dict.fromkeys(
        ["b000000001", "B1", "B000000001\n", "Ø000000001", ""], False
    )
    assert_function_outputs(
        spark, keys.is_product_id, {"B000000001": True, None: None, **invalid}
    )


def test_surrogate_keys(spark):
    def build_key(col):
        return keys.surrogate_key(
            col, lit("B000000001"), instant(datetime(2011, 2, 12))
        )

    null_key_input = (
        f"{keys.NULL_KEY_PLACEHOLDER}-B000000001-2011-02-12 00:00:00".encode()
    )
    cases = {
        "A1": "13952e6b24a9264cabd842f626125697",
        None: hashlib.md5(null_key_input).hexdigest(),
    }
    assert_function_outputs(spark, build_key, cases)
