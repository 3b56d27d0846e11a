"""Unit tests for individual SQL expressions."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest

from staylake.functions import csv_text
from staylake.functions.conversions import parse_date, parse_boolean, parse_decimal
from staylake.functions.measures import rounded_ratio
from staylake.functions.sketches import estimate_distinct_count, build_sketch
from staylake.functions.sql import literal
from staylake.functions.text import lower_and_trim, title_case
from staylake.models.performance import occupancy_rate, performance_tier
from staylake.operators.frames import create_small_df
from staylake.schemas import MEAN_RATING, PRICE, WHOLE_NUMBER
from tests import datasets

CSV_FIELDS = f"transform({csv_text.extract_records('text')}, record -> {csv_text.fields('record')})"


@pytest.fixture
def check(spark):
    """Provide a helper that asserts an expression's result for each value of column ``text``."""

    def assert_expression_results(expression, expected: dict):
        input_df = create_small_df(
            spark, [(text,) for text in expected], "text string"
        ).repartition(1)
        assert dict(input_df.selectExpr("text", expression).collect()) == expected

    return assert_expression_results


def test_parse_decimal_rounds_half_away_from_zero(check):
    valid_cases = {
        " 100\t\n": "100",
        "+7.": "7",
        ".5": "0.5",
        "99.995": "100",
        "-0.005": "-0.01",
        "10000e-2": "100",
        "1E+00003": "1000",
        "99999999.994": "99999999.99",
        "0e99": "0",
        "5e-999999999999": "0",
        "0" * 60 + "1." + "4" * 60: "1.44",
    }
    check(
        parse_decimal("text", PRICE),
        {text: Decimal(value) for text, value in valid_cases.items()},
    )
    check(
        parse_decimal("text", WHOLE_NUMBER),
        {"2.5": 3, "-2.5": -3, "9" * 38: 10**38 - 1, "9" * 39: None},
    )


def test_parse_decimal_returns_null_for_invalid_input(check):
    invalid = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "$120",
        "1,250.00",
        "97%",
        "1 2",
        "1e",
        "1d",
    ]
    invalid.append("١٢")
    check(
        parse_decimal("text", PRICE),
        dict.fromkeys([None, "99999999.995", "1e999999999999", *invalid]),
    )


def test_parse_decimal_matches_stdlib_on_random_input(check):
    def parse_with_stdlib(text: str) -> Decimal | None:
        try:
            return Context(10, ROUND_HALF_UP).quantize(Decimal(text), Decimal("0.01"))
        except InvalidOperation:
            return None

    rng = random.Random(4)
    tokens = [*"00159.+-eE \t", "995", "00000"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    check(
        parse_decimal("text", PRICE), {text: parse_with_stdlib(text) for text in texts}
    )


def test_parse_date(check):
    leap_day = [
        "2024-02-29",
        "\t02/29/2024 ",
        " 2024-02-29 23:59:59\n",
        "2024-02-29T23:30-11:00",
    ]
    invalid = [
        "",
        "2024",
        "2024-05",
        "2024-5-1",
        "2023-02-29",
        "31/12/2024",
        "0000-01-01",
        "20240229",
    ]
    bad_suffix = ["02/29/2024 10:00", "2024-02-29x", "2024-02-290"]
    expected = dict.fromkeys(leap_day, date(2024, 2, 29)) | dict.fromkeys(
        [None, *invalid, *bad_suffix]
    )
    check(parse_date("text"), expected)


def test_boolean_parsing_and_label_normalization(check):
    check(
        parse_boolean("text"),
        {"true": True, "TrUe": True, " true": False, "1": False, None: False},
    )
    check(
        lower_and_trim("text"),
        {" CHÈQUE ": "chèque", "A\t ": "a\t", " ": "", None: None},
    )


def test_title_case(check):
    names = {
        "élva o'kerv-THULE jr.": "Élva O'kerv-Thule Jr.",
        "__a_B2C  2ND": "__A_B2c  2nd",
        "ⓐ🌿x": "ⓐ🌿X",
        "": "",
        None: None,
    }
    check(title_case("text"), names)


def test_csv_parsing_matches_stdlib(check):
    rng = random.Random(1)
    tokens = ["a", " ", "\t", '"', ",", "\n", "\r\n", "\r", "\\", "#", "\0", "é", "🌿"]

    def generate_csv() -> str:
        records = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(width)]
            for width in rng.choices(range(4), k=rng.randint(0, 5))
        ]
        quoting, line_ending = rng.choice(
            [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
        )
        text = datasets.csv_text(records, quoting=quoting, lineterminator=line_ending)
        return rng.choice([text, text.removesuffix(line_ending)])

    expected = {
        rng.choice(["", "\ufeff"])
        + text: list(filter(None, csv.reader(io.StringIO(text, ""))))
        for text in (generate_csv() for _ in range(2000))
    }
    check(CSV_FIELDS, expected)


def test_csv_parsing_handles_large_fields_and_unbalanced_quotes(check):
    large_field = 'say "hi",\n' * 50_000
    files = {
        datasets.csv_text([[large_field, "x"]]): [[large_field, "x"]],
        '5" nail,a\nb,c\n': [['5" nail', "a"], ["b", "c"]],
        'a,"never closed\nb,c': [["a", '"never closed'], ["b", "c"]],
    }
    check(CSV_FIELDS, files)


def test_mean_is_rounded_only_once(spark):
    totals_df = create_small_df(
        spark, [(47_949_996,), (47_950_000,), (-47_950_000,)], "total bigint"
    )
    mean = rounded_ratio("cast(total AS decimal(38,2))", "10000000", MEAN_RATING)
    assert [str(row[0]) for row in totals_df.selectExpr(mean).collect()] == [
        "4.79",
        "4.80",
        "-4.80",
    ]


def test_occupancy_is_rounded_twice(check):
    rates = {
        "113": Decimal("0.89"),
        "-113": Decimal("-0.89"),
        "1": 100,
        "0": None,
        "9" * 38: 0,
    }
    check(occupancy_rate("1L", parse_decimal("text", WHOLE_NUMBER)), rates)


@pytest.mark.parametrize("is_superhost", [False, True])
def test_performance_tier(spark, is_superhost):
    tiers = {
        "4.8": "Top rated",
        "4.5": "Top rated",
        "4.49": "Good",
        "4": "Good",
        "3.99": "Needs improvement",
        "0": "No reviews yet",
        "-1": "No reviews yet",
    }
    if is_superhost:
        tiers |= {"4.8": "Elite", "4.79": "Top rated"}
    rows = [(rating, Decimal(rating), is_superhost) for rating in tiers]
    hosts_df = create_small_df(
        spark, rows, f"text string, avg_rating {MEAN_RATING}, is_superhost boolean"
    )
    assert dict(hosts_df.selectExpr("text", performance_tier()).collect()) == tiers


def test_literals_round_trip_through_spark(spark):
    values = [
        None,
        True,
        -3,
        0.1,
        1e-300,
        Decimal("4.80"),
        date(987, 6, 5),
        ["", "é\n🌿"],
    ]
    values += ["it''s", '""', "\\n\\u0041\\%\\", "${spark.master}"]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_sketch_depends_only_on_distinct_values(spark):
    def estimate_distinct_ids(df) -> int:
        return df.selectExpr(estimate_distinct_count(build_sketch("id"))).first()[0]

    ids_df = spark.range(200_000)
    assert estimate_distinct_ids(ids_df) == pytest.approx(200_000, rel=0.03)
    assert estimate_distinct_ids(ids_df) == estimate_distinct_ids(
        ids_df.union(ids_df).repartition(7)
    )
    assert (
        estimate_distinct_ids(
            create_small_df(spark, [("",), (None,), (" ",)], "id string")
        )
        == 2
    )
