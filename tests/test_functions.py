"""Tests for column expressions. The malformed values here are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.builders import parse_datetime, make_df
from tillwise.functions import dates, money, parsing, text
from tillwise.schemas import BIGINT, INT
from tillwise.session import scoped_settings

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
ARABIC_THREE = "\N{ARABIC-INDIC DIGIT THREE}"

NUMBER_LIKE = st.from_regex(
    r"[ \t]?[+-]?[0-9]{0,20}\.?[0-9]{0,6}0{0,3}([eE][+-]?[0-9]{1,2})?[ x]?",
    fullmatch=True,
)
DATE_LIKE = st.from_regex(
    r" ?[12][0-9]{3}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6][0-9](:[0-6][0-9])?)?Z?",
    fullmatch=True,
)
property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values):
    df = make_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_function_outputs(spark, column_fn, expected: dict):
    assert (
        dict(zip(expected, apply_column_function(spark, column_fn, expected)))
        == expected
    )


def test_invoice_numbers_preserve_empty_strings_and_inner_whitespace(spark):
    expected = {
        f"\tc10{NO_BREAK_SPACE}": "C10",
        "007": "007",
        "a  b": "A  B",
        "1\n": "1",
        " ": "",
    }
    assert_function_outputs(spark, text.standard_invoice_no, expected)


def test_decimal_suffix_is_stripped_only_from_numeric_stock_codes(spark):
    expected = {
        " 00420.0 ": "00420",
        "a1.0": "A1.0",
        "1.00": "1.00",
        ".0": ".0",
        f"{ARABIC_THREE}.0": f"{ARABIC_THREE}.0",
        IDEOGRAPHIC_SPACE: None,
        "": None,
    }
    assert_function_outputs(spark, text.standard_stock_code, expected)


def test_descriptions_normalize_whitespace_and_preserve_case(spark):
    expected = {
        f"Tin\t{NO_BREAK_SPACE}POT\r\n": "Tin POT",
        " a  b": "a b",
        "a b ": "a b",
        NO_BREAK_SPACE: "",
    }
    assert_function_outputs(spark, text.squeeze, expected)


def test_country_names_are_capitalized_after_any_non_letter(spark):
    expected = {
        " ostrel-vanne": "Ostrel-Vanne",
        "L'ORRANCE": "L'Orrance",
        "st. orlo  (north)": "St. Orlo (North)",
        "zone 9b": "Zone 9B",
        "\xe9MBRIA": "\xc9mbria",
        "C\xd4TE": "C\xf4te",
        "Eire": "EIRE",
        f"usa{NO_BREAK_SPACE}": "USA",
        "Usa East": "Usa East",
        "RNV": "Rnv",
        " ": "",
        None: None,
    }
    assert_function_outputs(spark, text.standard_country, expected)


def test_integers_are_parsed_exactly(spark):
    expected = {
        "+6": 6,
        "6.": 6,
        "1200e-2": 12,
        ".5e1": 5,
        "-2147483648": -(2**31),
        "0" * 60 + "7": 7,
        "12." + "0" * 60: 12,
        "0e999999999999": 0,
        "12." + "0" * 60 + "1": None,
        "2147483648": None,
        "2147483648.0": None,
        "1e999999999": None,
        "1e-999999999": None,
        "1,200": None,
        ARABIC_THREE: None,
        "6\n7": None,
        "": None,
    }
    assert_function_outputs(
        spark, lambda value: parsing.parse_whole(value, INT), expected
    )


def test_customer_ids_preserve_64_bit_precision(spark):
    expected = {
        f"{2**63 - 1}.0": 2**63 - 1,
        str(2**63): None,
        "9007199254740993": 2**53 + 1,
    }
    assert_function_outputs(
        spark, lambda value: parsing.parse_whole(value, BIGINT), expected
    )


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "2.00005": Decimal("2.0001"),
        "-2.00005": Decimal("-2.0001"),
        "2.00004" + "9" * 60: Decimal("2.0000"),
        "5e-5": Decimal("0.0001"),
        "1e-999999999": Decimal(0),
        "99999999999999.99995": None,
        "1e2147483647": None,
        "NaN": None,
        "inf": None,
        "1d": None,
    }
    assert_function_outputs(spark, parsing.parse_amount, expected)


def test_timestamps_must_be_complete_and_valid(spark):
    expected = {
        "2024-02-29": parse_datetime("2024-02-29"),
        f"2024-03-10T02:30{NO_BREAK_SPACE}": parse_datetime("2024-03-10 02:30"),
        "2023-02-29": None,
        "0000-01-01": None,
        "2024-01-01 24:00": None,
        "2024-01-01 10:00:60": None,
        "2024-1-1": None,
        "2024-01": None,
        "2024-01-01 10:00:00.5": None,
        "2024-01-01 10:00:00Z": None,
        "today": None,
    }
    assert_function_outputs(spark, parsing.parse_clock_time, expected)


@property_test_settings
@given(st.lists(NUMBER_LIKE, min_size=40, max_size=60))
def test_number_parsing_matches_python_decimal(spark, values):
    def parse_integer_and_amount(value):
        return F.struct(parsing.parse_whole(value, BIGINT), parsing.parse_amount(value))

    expected = [
        (by_hand.parse_integer(value, 64), by_hand.parse_amount(value))
        for value in values
    ]
    assert apply_column_function(spark, parse_integer_and_amount, values) == expected


@property_test_settings
@given(st.lists(DATE_LIKE, min_size=40, max_size=60))
def test_timestamp_parsing_matches_python(spark, values):
    assert apply_column_function(spark, parsing.parse_clock_time, values) == list(
        map(by_hand.clock_time, values)
    )


@property_test_settings
@given(
    st.lists(st.text(f"abZ\xe9\xd6 \t{NO_BREAK_SPACE}-'.9"), min_size=40, max_size=60)
)
def test_title_case_matches_python(spark, values):
    assert apply_column_function(spark, text.title_case, values) == [
        " ".join(v.split()).title() for v in values
    ]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("1", "-8", "-0.13"),
        ("49999.9999", "10000000", "0.00"),
        ("1" + "0" * 24, "3", "3" * 24 + ".33"),
        ("1", "0", None),
    ],
)
def test_safe_divide_rounds_only_once(spark, part, whole, expected):
    df = make_df(
        spark, [(Decimal(part), Decimal(whole))], "a decimal(38,4), b decimal(38,4)"
    )
    [actual] = df.select(money.safe_divide_rounded("a", "b", 2)).first()
    assert actual == (expected and Decimal(expected))


def test_day_and_month_names_handle_date_skipped_by_session_time_zone(spark):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        date_df = spark.sql("SELECT DATE '2011-12-30' AS day")
        names = date_df.select(dates.day_name("day"), dates.month_name("day")).first()
    assert names == ("Friday", "December")


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_transition_rows = [
        (parse_datetime("2024-03-10 01:30"), parse_datetime("2024-03-10 03:30:00.9"))
    ]
    earlier, later = F.col("earlier"), F.col("later")
    result_df = make_df(
        spark, dst_transition_rows, "earlier timestamp_ntz, later timestamp_ntz"
    ).select(
        dates.seconds_between(earlier, later),
        F.unix_micros(dates.to_event_time(later))
        - F.unix_micros(dates.to_event_time(earlier)),
        dates.date_key(later),
        dates.next_quarter_start(later),
    )
    assert result_df.first() == (7200, 7_200_900_000, 20240310, date(2024, 4, 1))
