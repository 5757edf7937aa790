"""Date and ``timestamp_ntz`` helpers. All expressions are independent of the session time zone."""

import calendar
import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, cos, hour, lit, make_dt_interval, sin, when

from millrace.functions.numbers import column

# Fixed-date US federal holidays, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))

# Floating US federal holidays, as (month, weekday, zero-based occurrence in the month). -1 means the last occurrence.
FLOATING_HOLIDAYS = (
    (1, calendar.MONDAY, 2),
    (2, calendar.MONDAY, 2),
    (5, calendar.MONDAY, -1),
    (9, calendar.MONDAY, 0),
    (10, calendar.MONDAY, 1),
    (11, calendar.THURSDAY, 3),
)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string. Return null for other formats and invalid dates."""
    text = column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_dotted_date(text: Column | str) -> Column:
    """Parse a strict DD.MM.YYYY string. Return null for other formats and invalid dates."""
    text = column(text)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"),
        iso_text.try_cast("date"),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_start(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` is before ``start``."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def season(date_col: Column | str) -> Column:
    """Return the meteorological season: 1 for Dec-Feb, 2 for Mar-May, 3 for Jun-Aug and 4 for Sep-Nov."""
    return (F.month(date_col) % 12 / 3).cast("int") + 1


def encode_cyclical(name: str, value: Column, period: float) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine features, so the end of the period is adjacent to its start."""
    angle = 2 * math.pi * value / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def federal_holidays(years: Iterable[int]) -> list[date]:
    """Return US federal holidays, including the observed Friday or Monday for those that fall on a weekend."""
    observed_offsets = {calendar.SATURDAY: -1, calendar.SUNDAY: 1}
    holidays = set()
    for year in years:
        for month, day in FIXED_HOLIDAYS:
            holiday = date(year, month, day)
            holidays |= {
                holiday,
                holiday + timedelta(days=observed_offsets.get(holiday.weekday(), 0)),
            }
        for month, weekday, index in FLOATING_HOLIDAYS:
            matching_days = [
                week[weekday]
                for week in calendar.Calendar().monthdayscalendar(year, month)
            ]
            holidays.add(
                date(year, month, [day for day in matching_days if day][index])
            )
    return sorted(holidays)
