"""Tests for column expressions using hand-picked values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from tallyforge.functions import dates, parsing
from tallyforge.functions.numbers import percent, two_decimals
from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule, pieces
from tests.support import collect_records, utc

EXPECTED_WORDS_BY_TEXT = {
    "(These country,": ["these", "country"],
    "apple.pie": ["applepie"],
    "marched Mayor springs springfield summers dismay": [],
    "don't naïve five5 abcd these\tthose well-known": [],
    "first  second\n\nthird": ["first", "second", "third"],
    "hello\r": [],
    "hello\N{NEXT LINE} hello\N{LINE SEPARATOR} hello\N{NO-BREAK SPACE}world": [],
    "\N{KELVIN SIGN}elvin İstanbul": ["kelvin"],
    "{{ab;c:d!e?}} [[Title|label]]": ["abcde"],
    "": [],
    None: None,
}


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    result_df = input_df.select(column_fn(col("value")).alias("result"))
    return [row["result"] for row in collect_records(result_df)]


@pytest.mark.parametrize(
    "words",
    [
        DEFAULT_WORD_RULE.words,
        lambda text: F.filter(pieces(text), DEFAULT_WORD_RULE.is_word),
    ],
)
def test_tokenizes_text_into_words(spark, words):
    assert evaluate(spark, words, EXPECTED_WORDS_BY_TEXT) == list(
        EXPECTED_WORDS_BY_TEXT.values()
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (WordRule(whole_word_stop=True), ["marched", "mayor"]),
        (WordRule(min_letters=3, stop_words=()), ["the", "marched", "mayor", "march"]),
        (WordRule(stop_words=("arch",)), ["mayor"]),
    ],
)
def test_word_rule_is_configurable(spark, rule, expected):
    assert evaluate(spark, rule.words, ["The marched Mayor in March"]) == [expected]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_number,
            {"0.25": 0.25, "-3": -3.0, "+.5": 0.5, "1.": 1.0, "1E-2": 0.01},
            ["0,25", "N/A", "3d", "1f", "0x1p3", "Infinity", "nan", "-", "1\n", ""],
        ),
        (
            parsing.parse_whole_number,
            {"007": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1e3", "٣"],
        ),
        (
            parsing.parse_date,
            {"2008-02-29": date(2008, 2, 29)},
            ["2007-02-29", "2007", "2007-2-3", "2007-02-03 10:00", "03/02/2007", "TBA"],
        ),
        (
            parsing.parse_instant,
            {
                "2025-03-01T08:15:00Z": utc("2025-03-01T08:15:00"),
                "2025-03-01T08:15Z": utc("2025-03-01T08:15:00"),
                "2025-03-01T01:00:00.5+02:00": utc("2025-02-28T23:00:00.5"),
                "2025-03-01T08:15:00-0130": utc("2025-03-01T09:45:00"),
                "20250301T081500Z": utc("2025-03-01T08:15:00"),
                "20250301T0815+02": utc("2025-03-01T06:15:00"),
                "20250301T081500,25-0100": utc("2025-03-01T09:15:00.25"),
            },
            [
                "unknown",
                "T1",
                "2025-03-01",
                "2025-03-01T08:15:00",
                "2025-02-30T00:00:00Z",
            ],
        ),
    ],
)
def test_strict_parsing(unusual_session, parse, readable, unreadable):
    results = evaluate(unusual_session, parse, [*readable, *unreadable, None])
    assert results == [*readable.values(), *[None] * (len(unreadable) + 1)]


def test_date_parts_ignore_session_time_zone(unusual_session):
    def format_date_parts(timestamp):
        return concat_ws(
            " ",
            dates.calendar_date(timestamp),
            dates.calendar_date(timestamp, "Europe/Helsinki"),
            dates.month_start(timestamp),
            dates.hour_of_day(timestamp),
        )

    expected = {
        "2025-05-02T22:30:00": "2025-05-02 2025-05-03 2025-05-01 22",
        "2025-10-26T21:30:00": "2025-10-26 2025-10-26 2025-10-01 21",
        "2025-06-01T00:00:00": "2025-06-01 2025-06-01 2025-06-01 0",
        "1969-12-31T23:59:59.5": "1969-12-31 1970-01-01 1969-12-01 23",
    }
    results = evaluate(
        unusual_session, format_date_parts, map(utc, expected), "timestamp"
    )
    assert results == list(expected.values())


def test_rounds_half_up_despite_floating_point_error(spark):
    totals = [1.005, 1.00499999999, 1.0049, -1.005]
    assert evaluate(spark, two_decimals, totals, "double") == [1.01, 1.01, 1.0, -1.01]


def test_percent_is_null_unless_denominator_is_positive(spark):
    results = evaluate(
        spark, lambda denominator: percent(lit(1), denominator), [8, 0, -1, None], "int"
    )
    assert results == [12.5, None, None, None]
