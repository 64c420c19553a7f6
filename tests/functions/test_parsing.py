from datetime import date, datetime

import pytest

from tallyhouse.functions.parsing import (
    parse_date,
    parse_exact_timestamp,
    parse_integer,
    parse_timestamp,
)
from tallyhouse.session import changed_settings
from tallyhouse.sources.literal import create_dataframe
from tests.support import collect_rows

# Synthetic malformed dates and timestamps.
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    " ",
    "n/a",
    "now",
    "2025",
    "2025-03",
    "2025-3-7",
    "12:30:00",
    "17/03/2025",
    "2025-02-30",
]
OUT_OF_RANGE_TIMESTAMPS = [
    "0000-00-00 00:00:00",
    "2025-02-30 10:00:00",
    "2025-03-07 25:00:00",
    "2025-03-07 10:00:60",
]


@pytest.fixture(
    params=[("true", "UTC"), ("false", "America/New_York")],
    ids=["ansi", "legacy-new-york"],
)
def check(request, spark):
    ansi_enabled, time_zone = request.param

    def assert_parses_to(parser, expected):
        df = create_dataframe(
            spark, [(text,) for text in expected], "text string"
        ).repartition(1)
        assert dict(collect_rows(df.select("text", parser("text")))) == expected

    with changed_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": time_zone,
        },
    ):
        yield assert_parses_to


def test_iso_timestamps_default_to_utc_and_respect_offsets(check):
    check(
        parse_timestamp,
        {
            "2025-03-07 10:20:30": datetime(2025, 3, 7, 10, 20, 30),
            "2025-03-07T10:20:30": datetime(2025, 3, 7, 10, 20, 30),
            "  2025-03-07 10:20:30 ": datetime(2025, 3, 7, 10, 20, 30),
            "2025-03-07 10:20:30.75": datetime(2025, 3, 7, 10, 20, 30, 750_000),
            "2025-03-07T10:20:30.123456789Z": datetime(2025, 3, 7, 10, 20, 30, 123_456),
            "2025-03-07T01:20:30+05:30": datetime(2025, 3, 6, 19, 50, 30),
            "2025-03-07T10:20:30-0400": datetime(2025, 3, 7, 14, 20, 30),
            "2025-03-07T10:20": datetime(2025, 3, 7, 10, 20),
            "2025-03-07T10:20+02": datetime(2025, 3, 7, 8, 20),
            "2025-03-07": datetime(2025, 3, 7),
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        },
    )


def test_invalid_timestamps_parse_to_null(check):
    near_misses = [
        "2025-03-07 10:20:30\n",
        "\t2025-03-07",
        "2025-03-07 10:20:30 CET",
        "2025-03-07T",
    ]
    check(
        parse_timestamp,
        dict.fromkeys(UNPARSEABLE_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS + near_misses),
    )


def test_parse_exact_timestamp_accepts_only_one_format(check):
    other_formats = [
        "2025-03-07T10:20:30",
        "2025-03-07",
        " 2025-03-07 10:20:30",
        "2025-03-07 10:20:30.5",
    ]
    invalid_cases = dict.fromkeys(
        UNPARSEABLE_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS + other_formats
    )
    check(
        parse_exact_timestamp,
        {"2025-03-07 10:20:30": datetime(2025, 3, 7, 10, 20, 30)} | invalid_cases,
    )


def test_parse_date(check):
    invalid_cases = dict.fromkeys(
        [*UNPARSEABLE_TIMESTAMPS, "2025-02-29", "2025-03-07 junk"]
    )
    check(
        parse_date,
        {"2024-02-29": date(2024, 2, 29), " 1986-01-01 ": date(1986, 1, 1)}
        | invalid_cases,
    )


def test_parse_integer(check):
    invalid_cases = dict.fromkeys(
        [None, "", "x", "3.9", "98.0", "1e2", "120/80", "--", "\t7", "2147483648", "٣"]
    )
    check(
        parse_integer,
        {" 7 ": 7, "+101": 101, "-1": -1, "0094": 94, "-2147483648": -(2**31)}
        | invalid_cases,
    )
