"""Tests for parsing, date arithmetic and banding. The malformed inputs are synthetic."""

from datetime import date

import pytest

from tallyhouse.functions import dates, parsing
from tallyhouse.functions.banding import Bands
from tallyhouse.functions.expressions import literal, translate
from tallyhouse.functions.measures import to_cents, clip_at_zero, percent, round_half_up
from tests.support import evaluate

VALID_NUMBERS = {
    "12": 12.0,
    "+0.50": 0.5,
    "31e-2": 0.31,
    "-.5": -0.5,
    "7.": 7.0,
    "\xa0 4\t\n": 4.0,
    "999999999999999": 999999999999999.0,
}
INVALID_NUMBERS = [
    None,
    "",
    ".",
    "-",
    "?",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1 250,50",
    "1.2.3",
    "1e",
    "1e15",
    "-1e400",
    "٣",
]


def check(spark, sql, cases, value_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, sql, cases, value_type), strict=True)) == cases
    )


@pytest.mark.parametrize(
    "read",
    [parsing.parse_double("x"), parsing.parse_doubles(["x", "'1'"]) + "[0]"],
    ids=["one", "many"],
)
def test_parses_numbers(spark, read):
    check(
        spark,
        parsing.sanitize_number(read),
        VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS),
    )


def test_parses_yymmdd_dates(spark):
    valid = dict.fromkeys(
        ["960229", " 960229 00:00:00", "\xa096022999\n1"], date(1996, 2, 29)
    )
    invalid = dict.fromkeys(
        [
            None,
            "",
            "931399",
            "9604",
            "1996-05-14",
            "000229",
            "96 229",
            "+60229",
            "x960229",
        ]
    )
    check(spark, parsing.parse_yymmdd("x"), valid | invalid)


def test_parses_birth_numbers(spark):
    valid = {
        "35312": "1903-03-12 F",
        "701231": "1970-12-31 M",
        "706231/77": "1970-12-31 F",
        "101": "1900-01-01 M",
    }
    invalid = dict.fromkeys(["705001", "706301", " 70101", "", "70a101"])
    check(
        spark,
        f"concat({parsing.parse_birth_date('x')}, ' ', {parsing.parse_gender('x')})",
        valid | invalid,
    )


def test_trims_unicode_whitespace(spark):
    check(
        spark,
        parsing.trim_whitespace("x"),
        {"\N{EM SPACE}\xa0a b\t\r\n": "a b", "\N{IDEOGRAPHIC SPACE}": "", "é": "é"},
    )


def test_splits_delimited_lines(spark):
    lines = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        ' "a";b"c;\\': [' "a"', 'b"c', "\\"],
        ';"a\\";': ["", "a\\", ""],
        '"' + 'x""' * 5000 + '"': ['x"' * 5000],
        'a;"open': None,
        '"a"b;c': None,
        '"a""': None,
    }
    check(spark, parsing.split_delimited_line("x", ";"), lines)


def test_normalizes_column_names(spark):
    check(
        spark,
        parsing.normalize_column_name("x"),
        {' "emp.var.rate" ': "emp_var_rate", '" Time"': " Time"},
    )


def test_literals_preserve_quotes_and_backslashes(spark):
    text = "d'âge \\n"
    check(
        spark,
        translate("x", {text: text}, "other"),
        {text: text, "d'âge": "other", None: "other"},
    )
    check(spark, f"x + {literal(-1e-7)}", {1e-7: 0.0}, "double")


def test_to_cents_rounds_half_to_even(spark):
    check(
        spark, to_cents("x"), {0.125: 12, 0.375: 38, -0.125: -12, 19.99: 1999}, "double"
    )


def test_round_half_up_rounds_away_from_zero_despite_floating_point_error(spark):
    check(
        spark,
        round_half_up("x / (800D / 3)", 3),
        {3906.0: 14.648, -3906.0: -14.648, 3905.99: 14.647},
        "double",
    )


def test_zero_divisors_and_null_inputs_return_null(spark):
    check(spark, percent("1", "x"), {4.0: 25.0, 0.0: None}, "double")
    check(spark, clip_at_zero("x"), {-1.0: 0.0, 2.0: 2.0, None: None}, "double")


def test_bands_use_first_matching_condition(spark):
    bands = Bands({"= 1": "one", "<= 3": "few"}, "many")
    check(
        spark,
        f"concat({bands.number('x')}, {bands.label('x')})",
        {1: "1one", 0: "2few", 4: "3many"},
        "int",
    )


def test_date_functions_ignore_session_time_zone(spark, configure):
    configure(
        "spark.sql.session.timeZone", "Pacific/Kiritimati"
    )  # This time zone skipped 31 December 1994
    month_end = dates.month_end(
        dates.month_index_from_key(dates.date_key(parsing.parse_yymmdd("x")))
    )
    sql = f"concat({dates.year_month(month_end)}, ' ', {dates.date_key(month_end)})"
    check(spark, sql, {"941231": "1994-12 19941231", "960201": "1996-02 19960229"})
