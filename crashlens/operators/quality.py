"""Data tests: uniqueness, documented column types, repeated and conflicting raw rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Types the column documentation may declare.
DECLARED_TYPES = ["integer", "string", "date", "timestamp"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` found in more than one row, with their row counts; empty means pass."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_unique_collision_ids(models: Mapping[str, DataFrame]) -> DataFrame:
    """``(model, collision_id, row_count)`` for every repeated collision id of each given model."""
    parts = [
        check_unique(df, "collision_id").select(F.lit(name).alias("model"), "collision_id", "row_count")
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _fits(c: Column, dtype: DataType, declared: str) -> Column | bool:
    """Whether a non-null value converts to the declared type; a bool when the column type decides it."""
    if declared == "string":
        return True
    if declared == "integer":
        if isinstance(dtype, IntegralType):
            return True
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            return False
        text = c if isinstance(dtype, StringType) else c.cast("string")
        # the shape test runs first and short-circuits, so failing casts (which raise and
        # catch an exception per value) only run on digit strings
        return text.rlike(r"^\s*[+-]?[0-9]+\s*$") & text.try_cast("bigint").isNotNull()
    if declared in ("date", "timestamp"):
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
            return True
        target = "date" if declared == "date" else "timestamp_ntz"
        return c.cast("string").try_cast(target).isNotNull()
    raise ValueError(f"unknown declared type {declared!r}")


def column_profile(model: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: nulls, and non-null values that do not fit each declarable type.

    Checks the column type decides (a date always is a date, a bigint always an integer)
    are constants; only the others are aggregated, all in one pass.
    """
    aggs = [F.count(F.lit(1)).alias("#rows")]
    stacked = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}#null"))
        nulls = F.col(f"`{f.name}#null`")
        invalid = {}
        for t in DECLARED_TYPES:
            fits = _fits(c, f.dataType, t)
            if fits is True:
                invalid[t] = F.lit(0).cast("bigint")
            elif fits is False:
                invalid[t] = F.col("`#rows`") - nulls
            else:
                aggs.append(F.count_if(c.isNotNull() & ~fits).alias(f"{f.name}#{t}"))
                invalid[t] = F.col(f"`{f.name}#{t}`")
        stacked.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                nulls.alias("null_rows"),
                *[invalid[t].alias(f"invalid_{t}") for t in DECLARED_TYPES],
            )
        )
    row = df.agg(*aggs)
    return row.select(F.lit(model).alias("model"), F.explode(F.array(*stacked)).alias("p")).select("model", "p.*")


def check_column_types(documented: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Check documented columns against the models: present, null rows, values that do not fit.

    ``documented`` has ``model``, ``column_name`` and ``declared_type``.  Each model is
    profiled in one aggregation; both counts are null for an absent column, and
    ``invalid_rows`` is null where no type is declared.
    """
    profiles = reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in models.items()])
    joined = documented.select("model", "column_name", "declared_type").join(
        profiles, ["model", "column_name"], "left"
    )
    present = F.col("null_rows").isNotNull()
    invalid = F.when(present & (F.col("declared_type") == "integer"), F.col("invalid_integer"))
    for t in DECLARED_TYPES[1:]:
        invalid = invalid.when(present & (F.col("declared_type") == t), F.col(f"invalid_{t}"))
    return joined.select(
        "model",
        "column_name",
        "declared_type",
        present.alias("present"),
        F.col("null_rows"),
        invalid.alias("invalid_rows"),
    )


def duplicate_rows(df: DataFrame, key: str = "collision_id") -> DataFrame:
    """Distinct rows occurring more than once (nulls equal nulls): their ``key`` and number of ``copies``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(key, "copies")
    )


def conflicting_versions(df: DataFrame, key: str = "collision_id") -> DataFrame:
    """Keys delivered with more than one distinct content: ``versions`` and ``row_count``.

    Exact copies are combined map-side first; the second aggregation ships one small
    row per distinct content, so a key with many rows is never gathered whole.
    """
    contents = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        contents.groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("row_count"))
        .where(F.col("versions") > 1)
    )


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """``(stage, row_count)`` for each named frame, in the given order."""
    parts = [df.select(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("row_count")) for name, df in stages.items()]
    return reduce(DataFrame.unionByName, parts)


def injury_total_mismatches(staged: DataFrame) -> DataFrame:
    """Staged rows whose persons injured or killed differ from the sum over pedestrians, cyclists and motorists."""
    injured = F.col("pedestrians_injured") + F.col("cyclists_injured") + F.col("motorists_injured")
    killed = F.col("pedestrians_killed") + F.col("cyclists_killed") + F.col("motorists_killed")
    return staged.select(
        "collision_id",
        "crash_date",
        "persons_injured",
        injured.alias("group_injured"),
        "persons_killed",
        killed.alias("group_killed"),
    ).where(
        ~F.col("persons_injured").eqNullSafe(F.col("group_injured"))
        | ~F.col("persons_killed").eqNullSafe(F.col("group_killed"))
    )


def value_shapes(df: DataFrame) -> DataFrame:
    """Formats of every text column: runs of letters as A, digits as 9, all else as it is, with row counts and the smallest value.

    Equal values are counted first, so each distinct value is rewritten and sorted once, however many rows hold it.
    Nulls have a row of their own, with null as shape and example.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    values = df.unpivot([], texts, "column_name", "example").groupBy("column_name", "example").agg(F.count(F.lit(1)).alias("row_count"))
    shape = F.regexp_replace(F.translate("example", "012345678", "9" * 9), r"\p{L}+", "A").alias("shape")
    return values.groupBy("column_name", shape).agg(F.sum("row_count").alias("row_count"), F.min("example").alias("example"))


# Whitespace that street spellings vary in: space, tab, line breaks and the no-break space.
STREET_SPACE = "[ \t\r\n\u00a0]"


def street_key(c: Column | str) -> Column:
    """Street text with outer whitespace removed, inner runs collapsed to one space, lower case."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, f"^{STREET_SPACE}+|{STREET_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{STREET_SPACE}+", " "))


def street_spelling_variants(location: DataFrame) -> DataFrame:
    """Streets of one (zip_code, borough) stored in several spellings that differ only in spacing or case."""
    keyed = location.select("zip_code", "borough", "street_name", street_key("street_name").alias("street_key"))
    return (
        keyed.groupBy("zip_code", "borough", "street_key")
        .agg(F.count_distinct("street_name").alias("spellings"), F.array_sort(F.collect_set("street_name")).alias("variants"))
        .where(F.col("spellings") > 1)
    )


def key_collisions(df: DataFrame, dimension: str, key: str, values: list[str]) -> DataFrame:
    """Keys of ``dimension`` shared by more than one distinct combination of ``values``."""
    distinct = df.select(key, *values).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
        .select(F.lit(dimension).alias("dimension"), F.col(key).alias("key"), "distinct_values")
    )
