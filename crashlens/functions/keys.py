"""Hash keys: the staging surrogate key and the integer keys of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null part of a surrogate key, as the widely used SQL surrogate-key
# macro writes it, so that keys built here equal keys built by that macro.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; a null part is replaced by a placeholder."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def dimension_key(*cols: Column | str) -> Column:
    """Integer key: the first 15 hex digits (60 bits) of :func:`surrogate_key`, read as base 16."""
    return F.conv(F.substring(surrogate_key(*cols), 1, 15), 16, 10).cast("bigint")
