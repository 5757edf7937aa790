from datetime import date, datetime

from pyspark.sql.functions import struct

from millrace.functions.dates import (
    federal_holidays,
    hour_start,
    parse_dotted_date,
    season,
    seconds_between,
)
from tests.support import evaluate_expression


def test_parse_dotted_date_requires_valid_date_in_exact_format(spark):
    texts = [
        "29.02.2016",
        "29.02.2017",
        "29.02.1500",
        "1.02.2017",
        "01.02.2017\n",
        "01-02-2017",
        "01.01.0000",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, parse_dotted_date("text"), "text string", zip(texts)
    ) == [date(2016, 2, 29), *[None] * 8]


def test_seasons_start_in_december(spark):
    dates = [(date(2013, month, 1),) for month in range(1, 13)]
    assert evaluate_expression(spark, season("day"), "day date", dates) == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_timestamp_ntz_ignores_daylight_saving_gap(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        (datetime(2025, 3, 9, 1, 59, 59, 500000), datetime(2025, 3, 9, 2, 30))
    ]
    actual = evaluate_expression(
        spark,
        struct(hour_start("b"), seconds_between("a", "b")),
        "a timestamp_ntz, b timestamp_ntz",
        timestamps,
    )
    assert tuple(actual[0]) == (datetime(2025, 3, 9, 2), 1800.5)


def test_federal_holidays_include_observed_dates():
    actual = [f"{day:%m-%d}" for day in federal_holidays([2012])]
    assert (
        actual
        == "01-01 01-02 01-16 02-20 05-28 07-04 09-03 10-08 11-11 11-12 11-22 12-25".split()
    )
    assert date(2015, 7, 3) in federal_holidays([2015])
