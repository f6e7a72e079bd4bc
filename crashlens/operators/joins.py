"""Joins of the fact table with its dimensions.

The dimensions are as long as the fact, so these are shuffle joins on
``collision_id``; adaptive execution turns a join into a broadcast only when the
runtime size of a side is below the broadcast threshold, and splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.schema import FACT_COLUMNS, LOCATION_COLUMNS


def join_contributing_factors(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their factor; inner join on ``collision_id``, so repeated ids multiply."""
    return fact.join(dim.select("collision_id", "contributing_factor"), "collision_id", "inner").select(
        *FACT_COLUMNS, "contributing_factor"
    )


def join_vehicle_types(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their first vehicle's type; inner join on ``collision_id``."""
    return fact.join(dim.select("collision_id", "vehicle_type"), "collision_id", "inner").select(
        *FACT_COLUMNS, "vehicle_type"
    )


def location_bridge(staged: DataFrame) -> DataFrame:
    """Distinct (collision_id, crash_timestamp, zip_code, borough, street_name) of staged rows."""
    return staged.select("collision_id", "crash_timestamp", *LOCATION_COLUMNS).distinct()


def join_location(fact: DataFrame, staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with the distinct locations their crash was staged with.

    The fact has no location, so the join goes through :func:`location_bridge` on
    (collision_id, crash_timestamp), then to the dimension on all three location columns.
    """
    return (
        fact.join(location_bridge(staged), ["collision_id", "crash_timestamp"], "inner")
        .join(dim.select(*LOCATION_COLUMNS), LOCATION_COLUMNS, "inner")
        .select(*FACT_COLUMNS, *LOCATION_COLUMNS)
    )


def denormalized_crashes(located: DataFrame, factors: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One wide row per located fact row, factor row and vehicle row of the same crash."""
    return (
        located.join(factors.select("collision_id", "contributing_factor"), "collision_id", "inner")
        .join(vehicles.select("collision_id", "vehicle_type"), "collision_id", "inner")
        .select(*FACT_COLUMNS, *LOCATION_COLUMNS, "contributing_factor", "vehicle_type")
    )
