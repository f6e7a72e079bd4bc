"""Crashes close to each other in space and time, counted without a list of pairs.

Crashes of one day at one point form a spot.  Spots are compared within cells of space and time; one side is copied to
the neighbour cells that its reach touches, so each near pair of spots meets once.  Most crash ids lie in one spot and are
counted by adding up numbers.  Only ids that the feed reports at several places or days are told apart one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.places import EARTH_RADIUS_M

SPOT = ["x", "y", "z", "crash_date"]


def crash_spots(crashes: DataFrame) -> DataFrame:
    """The distinct ``(collision_id, x, y, z, crash_date)``, with ``several``: whether the id has more than one spot."""
    rows = crashes.select("collision_id", *SPOT).repartition("collision_id").distinct()  # one shuffle for this and both uses below
    repeated = rows.groupBy("collision_id").count().where("count > 1").select("collision_id", F.lit(True).alias("several"))
    return rows.join(repeated, "collision_id", "left").withColumn("several", F.coalesce("several", F.lit(False)))


def chord_length(metres: float) -> float:
    """Straight-line distance, on the unit sphere, of two points ``metres`` apart on the ground."""
    return 2 * math.sin(metres / EARTH_RADIUS_M / 2)


def cell_number(x: Column, y: Column, z: Column) -> Column:
    """One number for a cell of a grid with at most 2 ** 20 cells an axis."""
    return x * (1 << 42) + y * (1 << 21) + z


def own_cell(edge: float, prefix: str = "") -> Column:
    """The cell that holds the point ``x, y, z``, in a grid of cubes of length ``edge``."""
    return cell_number(*[F.floor((F.col(prefix + p) + 1) / edge) for p in SPOT[:3]])


def with_touched_cells(df: DataFrame, edge: float, reach: float, name: str, prefix: str = "") -> DataFrame:
    """Each row once for every cell ``name`` that may hold a point within ``reach`` of it: cells near it that the sphere's surface crosses."""
    columns, cells, slack = df.columns, ["__cx", "__cy", "__cz"], 1e-12
    nearest, least, most = F.lit(-slack), F.lit(-slack), F.lit(slack)
    for p, c in zip(SPOT[:3], cells, strict=True):
        point = F.col(prefix + p)
        df = df.withColumn(c, F.explode(F.sequence(*[F.floor((point + side * reach + 1) / edge) for side in (-1, 1)])))
        low, high = F.col(c) * edge - 1, (F.col(c) + 1) * edge - 1
        gap, inner, outer = F.greatest(low - point, point - high, F.lit(0.0)), F.greatest(low, -high, F.lit(0.0)), F.greatest(-low, high)
        nearest, least, most = nearest + gap * gap, least + inner * inner, most + outer * outer
    return df.where((nearest <= reach * reach) & (least <= 1) & (most >= 1)).select(*columns, cell_number(*map(F.col, cells)).alias(name))


def near_spots(a: DataFrame, b: DataFrame, metres: float, days: int | None = None) -> DataFrame:
    """Rows of ``a`` joined with the rows of ``b`` at most ``metres`` and ``days`` away; spots of ``b`` become ``near_x`` and so on.

    Without ``days`` only the distance counts and spots have no ``crash_date``.
    """
    chord = chord_length(metres)
    reach, edge = chord * (1 + 1e-6), max(3 * chord, 2.0**-19)
    held = a.withColumn("__cell", own_cell(edge))
    touched = with_touched_cells(b.withColumnsRenamed({c: f"near_{c}" for c in SPOT}), edge, reach, "__cell", "near_")
    apart = sum(((F.col(p) - F.col(f"near_{p}")) * (F.col(p) - F.col(f"near_{p}")) for p in SPOT[:3]), F.lit(0.0))
    if days is None:
        return held.join(touched, "__cell").where(apart <= chord * chord).drop("__cell")
    held = held.withColumn("__span", F.floor(F.unix_date("crash_date") / (2 * days)).cast("int"))
    ends = [F.floor((F.unix_date("near_crash_date") + side * days) / (2 * days)).cast("int") for side in (-1, 1)]
    touched = touched.withColumn("__span", F.explode(F.sequence(*ends)))
    near = (apart <= chord * chord) & (F.abs(F.datediff("crash_date", "near_crash_date")) <= days)
    return held.join(touched, ["__cell", "__span"]).where(near).drop("__cell", "__span")


def near_repeats(rows: DataFrame, metres: float = 200, days: int = 7) -> DataFrame:
    """For each crash id of :func:`crash_spots`, how many other ids lie near one of its spots, each counted once."""
    single, several = rows.where("NOT several").drop("several"), rows.where("several").drop("several")
    counted = single.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("singles"))
    others = several.withColumnRenamed("collision_id", "near_id")

    # An id with one spot: all single ids near the spot but itself, and each id with several spots once.
    spots = counted.select(*SPOT)
    by_spot = near_spots(spots, counted, metres, days).groupBy(*SPOT).agg((F.sum("singles") - 1).alias("n"))
    by_spot = by_spot.unionByName(near_spots(spots, others, metres, days).select(*SPOT, "near_id").distinct().groupBy(*SPOT).agg(F.count(F.lit(1)).alias("n")))
    of_single = single.join(by_spot.groupBy(*SPOT).agg(F.sum("n").alias("near_repeats")), SPOT).select("collision_id", "near_repeats")

    # An id with several spots: what lies near two of its spots counts once.
    near = [f"near_{c}" for c in SPOT]
    singles = near_spots(several, counted, metres, days).select("collision_id", *near, "singles").distinct().select("collision_id", F.col("singles").alias("n"))
    ids = near_spots(several, others, metres, days).select("collision_id", "near_id").distinct()
    found = singles.unionByName(ids.select("collision_id", F.when(F.col("near_id") != F.col("collision_id"), 1).otherwise(0).cast("bigint").alias("n")))
    return of_single.unionByName(found.groupBy("collision_id").agg(F.sum("n").alias("near_repeats")))
