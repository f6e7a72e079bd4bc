"""Lenient numeric casts.

The feed's casts turn bad text into null instead of failing.  Spark's ``try_cast``
alone is not enough for text: it rejects ``'11208.0'``, which the feed means as
11208.  :func:`lenient_integer` keeps the integer part of a signed decimal and
nulls anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# An optional sign and digits, the integer part, then an optional fraction.
SIGNED_DECIMAL_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"


def safe_cast(c: Column | str, to: str) -> Column:
    """Cast that gives null instead of failing."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(to)


def lenient_integer(c: Column | str, to: str = "int", source_type: DataType | None = None) -> Column:
    """Integer part of trimmed signed-decimal text (``'07030'`` gives 7030); other text and overflow give null.

    Pass ``source_type`` when the input is already numeric; numbers are then cast directly.
    """
    c = F.col(c) if isinstance(c, str) else c
    if source_type is not None and isinstance(source_type, NumericType):
        return c.try_cast(to)
    if source_type is not None and not isinstance(source_type, StringType):
        c = c.cast("string")
    text = F.trim(c)
    return F.when(text.rlike(SIGNED_DECIMAL_PATTERN), F.substring_index(text, ".", 1)).try_cast(to)
