"""Cleaning the raw crash feed into the typed 17-column crash table.

Cleaning is one narrow projection and one filter: no shuffle, so it scales with the
number of input splits.  Parsing is type-aware, so the same code cleans the Parquet
feed, a typed CSV scan, an all-text CSV stream and the 17-column extract.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from crashlens.functions.dates import build_timestamp, datetime_part, extract_year, format_time, parse_date
from crashlens.functions.numbers import lenient_integer
from crashlens.functions.text import empty_to_null
from crashlens.schema import (
    CLEANED_COLUMNS,
    DROPPED_COLUMNS,
    MEASURES,
    RAW_COUNT_COLUMNS,
    RENAMES,
    TEXT_COLUMNS,
    normalized_name,
)

def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case each column name and turn each space into an underscore."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named columns; names the frame does not have are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names the frame does not have are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def convert(c: Column, dtype, to: str) -> Column:
    """Convert one column to ``to`` with the feed's lenient rules; values that do not convert become null.

    Integers keep the integer part of signed-decimal text, dates read ``M/d/yyyy`` or ISO,
    ``time`` gives ``HH:mm:ss`` text, and ``string`` keeps text exactly.
    """
    if to in ("int", "bigint", "smallint", "tinyint"):
        return lenient_integer(c, to, dtype)
    if to == "date":
        return _date(c, dtype)
    if to == "time":
        return _time(c, dtype)
    if to == "string":
        return c.cast("string")
    return c.try_cast(to)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert the named columns to their types in one projection; bad values become null."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({n: convert(F.col(n), dtypes[n], t) for n, t in types.items() if n in dtypes})


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop every row with a null in any column of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def _date(c: Column, dtype) -> Column:
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return c.cast("date")
    return parse_date(c if isinstance(dtype, StringType) else c.cast("string"))


def _time(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return datetime_part(c, "time")
    return format_time(c if isinstance(dtype, StringType) else c.cast("string"))


def cleaned_columns(df: DataFrame) -> dict[str, Column]:
    """Typed expressions of the 17 cleaned columns over a frame with cleaned names.

    Dates read as ``M/d/yyyy`` or ISO; times become ``HH:mm:ss`` text; ZIP codes and
    counts keep the integer part of signed-decimal text; empty text counts as null;
    the timestamp is wall-clock time with no zone.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: dict[str, Column] = {}
    exprs["crash_date"] = _date(F.col("crash_date"), types["crash_date"])
    exprs["crash_time"] = _time(F.col("crash_time"), types["crash_time"])
    for name in TEXT_COLUMNS:
        exprs[name] = empty_to_null(F.col(name).cast("string"))
    exprs["zip_code"] = convert(F.col("zip_code"), types["zip_code"], "int")
    for name in MEASURES:
        exprs[name] = convert(F.col(name), types[name], "int")
    exprs["collision_id"] = convert(F.col("collision_id"), types["collision_id"], "bigint")
    exprs["crash_timestamp"] = build_timestamp(exprs["crash_date"], exprs["crash_time"])
    return {name: exprs[name] for name in CLEANED_COLUMNS}


def to_cleaned_names(raw: DataFrame) -> DataFrame:
    """Normalize names, drop the 13 unused raw columns (absent ones ignored) and rename the rest."""
    df = normalize_names(raw)
    df = drop_columns(df, DROPPED_COLUMNS)
    return rename_columns(df, RENAMES)


def parse_crashes(raw: DataFrame, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Every raw row with its 17 cleaned columns, nulls included; ``keep`` adds pass-through columns."""
    df = to_cleaned_names(raw)
    extra = {name: expr for name, expr in (keep or {}).items()}
    columns = cleaned_columns(df)
    return df.select(*[e.alias(n) for n, e in columns.items()], *[e.alias(n) for n, e in extra.items()])


def clean_crashes(raw: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Raw feed (or the 17-column extract) to the cleaned crash table.

    A row is dropped when any cleaned column is null; pass ``subset`` to drop only on
    those columns.  Repeated rows stay.
    """
    return drop_incomplete_rows(parse_crashes(raw), subset or CLEANED_COLUMNS)


def extract_crashes(raw: DataFrame) -> DataFrame:
    """Raw feed to the 17-column extract: raw names, parsed date and time, ``crash_year``; every row kept."""
    df = normalize_names(raw)
    types = {f.name: f.dataType for f in df.schema.fields}
    date = _date(F.col("crash_date"), types["crash_date"])
    return df.select(
        F.col("collision_id").cast("bigint").alias("collision_id"),
        date.alias("crash_date"),
        _time(F.col("crash_time"), types["crash_time"]).alias("crash_time"),
        F.col("borough").cast("string"),
        F.col("zip_code").cast("string"),
        F.col("on_street_name").cast("string"),
        *[F.col(c).cast("bigint").alias(c) for c in RAW_COUNT_COLUMNS],
        F.col("contributing_factor_vehicle_1").cast("string"),
        F.col("vehicle_type_code_1").cast("string"),
        extract_year(date).alias("crash_year"),
    )


def failed_columns(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The names of ``columns`` that are null in the row, in column order."""
    names = columns or CLEANED_COLUMNS
    return F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]))


def rejected_crash_rows(raw: DataFrame) -> DataFrame:
    """The raw rows cleaning drops: the raw ``collision_id`` and the cleaned columns that came out null."""
    parsed = parse_crashes(raw, keep={"raw_collision_id": F.col("collision_id").try_cast("bigint")})
    return (
        parsed.select(F.col("raw_collision_id").alias("collision_id"), failed_columns(parsed).alias("failed_columns"))
        .where(F.size("failed_columns") > 0)
    )


def null_loss_by_column(raw: DataFrame) -> DataFrame:
    """For each cleaned column, the raw rows it loses to nulls; ``_any_`` counts rows with any null."""
    parsed = parse_crashes(raw)
    counts = parsed.agg(
        *[F.count_if(F.col(n).isNull()).alias(n) for n in CLEANED_COLUMNS],
        F.count_if(F.size(failed_columns(parsed)) > 0).alias("_any_"),
    )
    return counts.unpivot([], [*CLEANED_COLUMNS, "_any_"], "column_name", "null_rows")
