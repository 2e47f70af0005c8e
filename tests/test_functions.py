"""Example-based and property-based tests for column expressions."""

import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termwise.functions import dates, measures, parsing, text
from tests.brute_force import fold
from tests.support import column, create_df


def evaluate_expression(spark, expression, values, data_type="string"):
    return column(
        create_df(spark, f"fila int, cell {data_type}", enumerate(values)).withColumn(
            "result", expression
        ),
        "result",
    )


def check(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_clean_label_lowercases_strips_accents_and_punctuation_and_keeps_inner_whitespace(
    spark,
):
    cases = {
        " Diseño ": "diseno",
        "Ing. Mecánica": "ing mecanica",
        "a -": "a ",
        "1-2": "12",
        "- -": " ",
        "\x1f\u00a0JOSE\u0301\tÑ\u3000": "jose\tn",
        "Łódź": "odz",
        "???": "sin definir",
        "": "sin definir",
        None: "sin definir",
    }
    check(spark, text.clean_label("cell"), cases)


def test_normalize_address_keeps_punctuation_and_non_latin_scripts(spark):
    cases = {
        "Cra. 7 # 12-30, Bogotá": "cra. 7 # 12-30, bogota",
        "Nº 5\n${x} \\ 'İ'": "nº 5\n${x} \\ 'i'",
        "ΟΔΌΣ Йошкар": "οδος иошкар",
        "한 가": unicodedata.normalize("NFD", "한 가"),
        None: None,
    }
    check(spark, text.normalize_address("cell"), cases)


def test_normalization_matches_reference_for_stable_unicode_3_2_characters(spark):
    ucd_3_2 = unicodedata.ucd_3_2_0
    characters = [
        char
        for char in map(chr, range(0x30000))
        if ucd_3_2.category(char) not in ("Cn", "Cs", "Co")
    ]
    values = [
        f"a{char}b"
        for char in characters
        if ucd_3_2.category(char) == unicodedata.category(char)
    ]
    assert evaluate_expression(spark, text.normalize_text("cell"), values) == [
        fold(value) for value in values
    ]
    assert evaluate_expression(spark, text.normalize_address("cell"), values) == [
        fold(value, True) for value in values
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x45F) | st.sampled_from(" \t\u00a0")),
        min_size=50,
        max_size=50,
    )
)
def test_normalization_matches_reference_for_generated_text(spark, values):
    assert evaluate_expression(spark, text.normalize_text("cell"), values) == [
        fold(value) for value in values
    ]
    assert evaluate_expression(spark, text.normalize_address("cell"), values) == [
        fold(value, True) for value in values
    ]


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["4,5", "1e3", "+1", ".5", "5.", "NaN", "\t1", "1\n", "١", "", None]
    )
    check(
        spark,
        parsing.parse_number("cell"),
        {" 20.7 ": 20.7, "-3": -3.0, **invalid_cases},
    )


def test_parse_integer_preserves_precision(spark):
    cases = {
        "3.0": 3,
        " -4 ": -4,
        "9007199254740993.00": 2**53 + 1,
        "3.5": None,
        str(2**63): None,
        "x": None,
    }
    check(spark, parsing.parse_integer("cell", "bigint"), cases)


def test_date_parsing_returns_null_for_invalid_and_sentinel_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            "2021-02-30",
            "2020-2-9",
            " 2020-02-29",
            "2020-02-29T00",
            "0000-01-01",
            "2020-02-29\n",
        ]
    )
    check(
        spark,
        parsing.parse_date("cell"),
        {"2020-02-29 a\nb": date(2020, 2, 29), **invalid_cases},
    )
    check(
        spark,
        parsing.parse_non_sentinel_date("cell"),
        {"3999-12-31 00:00": None, "3999-12-30": date(3999, 12, 30)},
    )


def test_parse_flag_treats_only_true_and_one_as_true(spark):
    cases = {
        " TRUE ": True,
        "1": True,
        "1.0": True,
        "100": False,
        "0": False,
        "Sí": False,
        None: False,
    }
    check(spark, parsing.parse_flag("cell"), cases)


def test_repair_phone_strips_one_float_suffix(spark):
    # Synthetic phone numbers.
    cases = {
        "5550001.0": "5550001",
        "1.0.0": "1.0",
        "10.05": "10.05",
        "nan": None,
        "nan.0": None,
        "NaN": "NaN",
    }
    check(spark, parsing.repair_phone("cell"), cases)


def test_date_key_conversions_return_null_for_invalid_and_sentinel_keys(spark):
    null_cases = dict.fromkeys(
        [
            39991231,
            19000229,
            20230431,
            20231301,
            20230100,
            0,
            -20200101,
            2**63 - 1,
            None,
        ]
    )
    check(
        spark,
        dates.date_from_key("cell"),
        {20000229: date(2000, 2, 29), **null_cases},
        "bigint",
    )
    check(
        spark,
        dates.half_year("cell"),
        {20240630: 4048, 20240701: 4049, 20250101: 4050, **null_cases},
        "bigint",
    )
    check(spark, dates.term_code("cell"), {4049: 20242, 4050: 20251}, "int")
    check(spark, dates.date_key("cell"), {date(3999, 12, 31): 39991231}, "date")


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Bogota")
    timestamps = [
        datetime(2026, 1, 2, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    check(
        spark,
        dates.to_utc_date("cell"),
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_round_cents_rounds_half_to_even(spark):
    check(
        spark,
        measures.round_cents(F.col("cell")),
        {0.125: 0.12, 0.375: 0.38, 2.0: 2.0},
        "double",
    )


def test_rounded_percent_rounds_exact_ratio_half_up(spark):
    check(
        spark,
        measures.rounded_percent("cell", "16", 1),
        {1: Decimal("6.3"), 16: Decimal(100)},
        "bigint",
    )
    check(
        spark,
        measures.rounded_percent("cell", "20000", 2),
        {201: Decimal("1.01")},
        "bigint",
    )


@pytest.mark.parametrize("growth", [0, 0.05, -0.05])
def test_future_tuition_matches_term_by_term_sum(spark, growth):
    expected_totals = list(
        accumulate(
            (4_925_000 * (1 + growth) ** term for term in range(1, 101)), initial=0
        )
    )
    expression = measures.future_tuition("4925000D", "cell", growth)
    assert evaluate_expression(spark, expression, range(-1, 101), "int") == [
        0,
        *expected_totals,
    ]


def test_future_tuition_does_not_hang_on_extreme_horizon(spark):
    expressions = [
        measures.future_tuition("1D", "cell", growth) for growth in (0.05, 0, -0.5)
    ]
    totals = [
        evaluate_expression(spark, expression, [2**40], "bigint")
        for expression in expressions
    ]
    assert totals == [[float("inf")], [2**40], [1]]
