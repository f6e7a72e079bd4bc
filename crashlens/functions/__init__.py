"""Column functions: each takes and returns a ``Column`` and runs inside Spark's generated code."""

from crashlens.functions.dates import (
    build_timestamp,
    cast_time_strict,
    datetime_part,
    extract_year,
    format_time,
    hour_of_day,
    minute_of_day,
    parse_date,
    truncate_month,
)
from crashlens.functions.keys import dimension_key, surrogate_key
from crashlens.functions.numbers import lenient_integer, safe_cast
from crashlens.functions.text import empty_to_null, register_title_case, sql_function, title_case

__all__ = [
    "build_timestamp",
    "cast_time_strict",
    "datetime_part",
    "dimension_key",
    "empty_to_null",
    "extract_year",
    "format_time",
    "hour_of_day",
    "lenient_integer",
    "minute_of_day",
    "parse_date",
    "register_title_case",
    "safe_cast",
    "sql_function",
    "surrogate_key",
    "title_case",
    "truncate_month",
]
