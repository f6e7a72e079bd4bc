"""The star schema: staging view, crash fact, and the location, factor and vehicle dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.keys import NULL_KEY_PART, dimension_key, surrogate_key
from crashlens.functions.text import title_case
from crashlens.schema import FACT_KEYS, LOCATION_COLUMNS, MEASURES


def staging_accidents(cleaned: DataFrame) -> DataFrame:
    """The 18-column staging projection of cleaned crashes; keeps every row.

    Adds ``collision_key`` (MD5 of ``collision_id-zip_code``), widens ids and counts to
    64 bits and title-cases the borough.  A ``timestamp`` column serves as
    ``crash_timestamp`` when the input uses that name.
    """
    ts = "crash_timestamp" if "crash_timestamp" in cleaned.columns else "timestamp"
    return cleaned.select(
        surrogate_key("collision_id", "zip_code").alias("collision_key"),
        F.col("collision_id").try_cast("bigint").alias("collision_id"),
        F.col("zip_code").try_cast("bigint").alias("zip_code"),
        title_case(F.col("borough").try_cast("string")).alias("borough"),
        F.col("street_name").try_cast("string").alias("street_name"),
        F.col(ts).alias("crash_timestamp"),
        F.col("crash_date"),
        F.col("crash_time"),
        *[F.col(m).try_cast("bigint").alias(m) for m in MEASURES],
        F.col("contributing_factor").try_cast("string").alias("contributing_factor"),
        F.col("vehicle_type").try_cast("string").alias("vehicle_type"),
    )


def staging_select(table: str) -> str:
    """:func:`staging_accidents` of the cleaned crashes in ``table`` as SQL, for views that outlive a session."""
    key = ", ".join(f"coalesce(CAST({c} AS STRING), '{NULL_KEY_PART}')" for c in ("collision_id", "zip_code"))
    return f"""SELECT md5(concat_ws('-', {key})) AS collision_key,
      CAST(collision_id AS BIGINT) AS collision_id, CAST(zip_code AS BIGINT) AS zip_code, initcap(borough) AS borough,
      street_name, crash_timestamp, crash_date, crash_time,
      {", ".join(f"CAST({m} AS BIGINT) AS {m}" for m in MEASURES)}, contributing_factor, vehicle_type
    FROM {table}"""


def accidents_fact(staged: DataFrame) -> DataFrame:
    """One row per (collision_id, crash_date, crash_time, crash_timestamp) with the measures summed.

    Repeated staged rows add up.  Partial aggregation runs before the shuffle.
    """
    return staged.groupBy(*FACT_KEYS).agg(*[F.sum(m).alias(f"total_{m}") for m in MEASURES])


def location_dim(staged: DataFrame) -> DataFrame:
    """Distinct (zip_code, borough, street_name); streets compared exactly as stored."""
    return staged.select(*LOCATION_COLUMNS).distinct()


def contributing_factors_dim(staged: DataFrame) -> DataFrame:
    """(collision_id, contributing_factor) for every staged row, not deduplicated."""
    return staged.select("collision_id", "contributing_factor")


def vehicle_types_dim(staged: DataFrame) -> DataFrame:
    """(collision_id, vehicle_type) for every staged row, not deduplicated or case-folded."""
    return staged.select("collision_id", "vehicle_type")


def location_dim_keys(dim: DataFrame) -> DataFrame:
    """Location dimension with its 60-bit integer key ``dim_location_key``."""
    return dim.withColumn("dim_location_key", dimension_key(*LOCATION_COLUMNS))


def factor_dim_keys(dim: DataFrame) -> DataFrame:
    """Factor dimension with ``dim_contributing_factors_key``, a hash of the factor text."""
    return dim.withColumn("dim_contributing_factors_key", dimension_key("contributing_factor"))


def vehicle_dim_keys(dim: DataFrame) -> DataFrame:
    """Vehicle dimension with ``dim_vehicle_types_key``, a hash of the exact type text."""
    return dim.withColumn("dim_vehicle_types_key", dimension_key("vehicle_type"))


def star_schema(staged: DataFrame) -> dict[str, DataFrame]:
    """The four models built from staging, by model name."""
    return {
        "accidents_fact": accidents_fact(staged),
        "location_dim": location_dim(staged),
        "contributing_factors_dim": contributing_factors_dim(staged),
        "vehicle_types_dim": vehicle_types_dim(staged),
    }
