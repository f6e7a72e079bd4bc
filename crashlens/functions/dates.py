"""Date and time-of-day column functions.

Times of day are kept as zero-padded ``HH:mm:ss`` text and timestamps as
``TIMESTAMP_NTZ``: crash times are wall-clock readings, so no session time zone
or daylight-saving gap may shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns the feed uses (month/day/year as published, ISO for re-extracted files),
# each with the text shape it can parse.
DATE_PATTERNS = [
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
]

# A time of day with a one- or two-digit hour 0-23, two-digit minutes and optional seconds.
TIME_OF_DAY_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text to date, trying ``M/d/yyyy`` first, then ``yyyy-MM-dd``; impossible dates give null.

    A pattern is only tried on text of its shape: a failed parse raises and catches an
    exception inside Spark, which costs far more than the shape test.
    """
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt)) for fmt, shape in DATE_PATTERNS])


def format_time(c: Column | str) -> Column:
    """Normalize a time of day: ``2:39`` gives ``02:39:00``; any other shape gives null.

    One regular-expression match validates the shape; plain string functions pad it.
    """
    c = _col(c)
    padded = F.when(F.substring(c, 2, 1) == ":", F.concat(F.lit("0"), c)).otherwise(c)
    full = F.when(F.length(padded) == 5, F.concat(padded, F.lit(":00"))).otherwise(padded)
    return F.when(c.rlike(TIME_OF_DAY_PATTERN), full)


def cast_time_strict(c: Column | str) -> Column:
    """Like :func:`format_time`, but a malformed non-null value fails the query."""
    c = _col(c)
    normalized = format_time(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        normalized.isNotNull(), normalized
    ).otherwise(F.raise_error(F.concat(F.lit("malformed time of day: "), c)))


def build_timestamp(date: Column | str, time: Column | str) -> Column:
    """Wall-clock timestamp from a date and ``HH:mm:ss`` text; null if either is null."""
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time))
    return text.try_cast("timestamp_ntz")


def extract_year(c: Column | str) -> Column:
    """Calendar year of a date or timestamp."""
    return F.year(_col(c))


def datetime_part(c: Column | str, part: str) -> Column:
    """Reduce a datetime to its ``date`` or its ``time`` of day (``HH:mm:ss`` text)."""
    c = _col(c)
    if part == "date":
        return c.cast("date")
    if part == "time":
        return F.substring(c.cast("string"), 12, 8)
    raise ValueError(f"unknown datetime part: {part!r}")


def truncate_month(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def hour_of_day(c: Column | str) -> Column:
    """Wall-clock hour 0-23 of a timestamp."""
    return F.hour(_col(c))


def minute_of_day(c: Column | str) -> Column:
    """Minute of the day 0-1439 of a timestamp."""
    c = _col(c)
    return F.hour(c) * 60 + F.minute(c)
