from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import at, frame
from tracklake.functions import dates, display, parsing, text

CASES = {
    parsing.parse_int: {
        "7": 7,
        " +7\t": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(
            ["2147483648", "7.6", "7.", "1e3", "None", "", "+", "7\xa0", "٧", None]
        ),
    },
    parsing.parse_long: {"99999999999": 99999999999, "9223372036854775808": None},
    parsing.parse_number: {
        " 7.5 ": 7.5,
        ".5": 0.5,
        "1e3": 1000.0,
        **dict.fromkeys(["1d", "NaN", "inf", "1e999", "."]),
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2011",
                "2011-04",
                "2011-4-5",
                " 2011-04-05",
                "2011-04-05\n",
                "0000-01-01",
            ]
        ),
    },
    parsing.parse_popularity: {"0": 0, "100 ": 100, "101": None, "-1": None},
    parsing.parse_release_year: {
        " 2011": 2011,
        "1900-13": 1900,
        "1899": None,
        "0000": None,
        "201": None,
    },
    display.format_followers: {
        "1234567": "1.234.567",
        "999": "999",
        "-1000": "-1.000",
        "9007199254740993": "9.007.199.254.740.993",
        "12345678901234567890": "12.345.678.901.234.567.890",
        "2.5": "2",
        "2.500000000000000001": "3",
        "999.5": "1.000",
        **dict.fromkeys(["-0.4", "None", "Infinity", None], "0"),
    },
    display.format_duration: {
        "185000": "3:05",
        "3725000": "62:05",
        "59999.9": "0:59",
        "59999.99999999999999": "0:59",
        " 6e4 ": "1:00",
        **dict.fromkeys(["-1", "None", "NaN", None], "0:00"),
    },
    text.split_genres: {
        "pop, rock ,,pop": ["pop", "rock", "", "pop"],
        "": [""],
        "\tpop, ": ["\tpop", ""],
        None: None,
    },
    text.genre_tags: {"pop, rock ,,pop,Pop": ["pop", "rock", "Pop"], " ": []},
    text.title_key: {" ÁGUA \t Viva ": "água viva", "\t": ""},
    text.name_key: {" E\u0301ra ": "éra", "ÉRA": "éra", None: None},
}


def evaluate(spark, function, values, data_type="string"):
    input_df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in input_df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, any_ansi_mode, function):
    expected = CASES[function]
    assert (
        dict(zip(expected, evaluate(spark, function, expected), strict=True))
        == expected
    )


def test_number_to_text_formats_null_as_none_string(spark):
    assert evaluate(spark, display.number_to_text, [5, None], "bigint") == ["5", "None"]


def test_join_genres_skips_nulls(spark):
    genre_lists = [["pop", None, "rock"], [], None]
    assert evaluate(spark, text.join_genres, genre_lists, "array<string>") == [
        "pop, rock",
        "",
        "",
    ]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    assert evaluate(spark, dates.utc_date, [at(0), at(-1e-6)], "timestamp") == [
        date(2025, 6, 1),
        date(2025, 5, 31),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(0, 10**15), min_size=20, max_size=50))
def test_display_formats_round_trip(spark, numbers):
    inputs = [str(number) for number in numbers]
    assert [
        int(formatted.replace(".", ""))
        for formatted in evaluate(spark, display.format_followers, inputs)
    ] == numbers
    durations = [
        formatted.split(":")
        for formatted in evaluate(spark, display.format_duration, inputs)
    ]
    assert [60 * int(minutes) + int(seconds) for minutes, seconds in durations] == [
        n // 1000 for n in numbers
    ]
