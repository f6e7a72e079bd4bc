"""Places where crashes cluster, whatever the borders of boroughs and ZIP codes.

Crashes near a point are counted block by block without a list of pairs.  Dense points in one small cell are near each
other by the cell's size, so only cells are linked into hotspots, and their number depends on the area covered, not on the crashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.near_counts import count_near
from crashlens.operators.near_repeats import SPOT, chord_length, near_spots, own_cell, with_touched_cells

POINT = SPOT[:3]
#: Points that a task compares with as many others at once, about.
BLOCK_ROWS = 200_000


def _cell(metres: float) -> Column:
    """Number of the cell, in a grid of cubes whose corners are at most ``metres`` apart (12 m or more, so that 20 bits hold an axis)."""
    return own_cell(chord_length(metres) / math.sqrt(3) * (1 - 1e-9))


def dense_points(crashes: DataFrame, metres: float, at_least: int, per_10_000: int) -> DataFrame:
    """Points with enough distinct crash ids within ``metres``: ``at_least``, and ``per_10_000`` for every 10,000 ids of the table.

    Each block of the map gets its points and all crashes that reach into it.  Blocks with too few crashes for a dense
    point are left out, and the points and crashes of a very full one are dealt into lots, each of which is counted with each.
    """
    rows = crashes.select("collision_id", *POINT).repartition("collision_id").distinct()
    points_of_id = rows.groupBy("collision_id").agg(F.count(F.lit(1)).alias("points"))
    total = points_of_id.select(F.count(F.lit(1))).first()[0]
    needed = max(at_least, -(-per_10_000 * total // 10_000))
    repeated = points_of_id.where("points > 1").select(F.col("collision_id"), F.col("collision_id").alias("id"))
    # Ids with several points are told apart, as each counts once however many of its points are near.
    spots = rows.join(repeated, "collision_id", "left").groupBy(*POINT, "id").agg(F.count(F.lit(1)).alias("n"))

    chord = chord_length(metres)
    edge = max(4 * chord, 2.0**-19)
    reaching = with_touched_cells(spots, edge, chord * (1 + 1e-6), "block")
    full = reaching.groupBy("block").agg(F.sum("n").alias("ids"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("lots")).where(F.col("ids") >= needed)
    full = F.broadcast(full.select("block", "lots"))  # no more blocks than 10,000 / per_10_000, some copies aside
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("lots") - 1))
    counted = reaching.join(full, "block").withColumn("lot", F.pmod(F.coalesce(F.xxhash64("id"), F.xxhash64(*POINT)), "lots"))
    counted = counted.select("block", every.alias("asked_lot"), "lot", *POINT, "id", "n")
    asked = spots.select(*POINT).distinct().withColumn("block", own_cell(edge)).join(full, "block")
    asked = asked.select("block", F.pmod(F.xxhash64(*POINT), "lots").alias("asked_lot"), every.alias("lot"), *POINT, F.lit(None).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("n"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["n"].to_numpy() == 0
        points, others = group.loc[asks, POINT], group[~asks]
        found = count_near(points.to_numpy(), others[POINT].to_numpy(), others["n"].to_numpy(), others["id"], chord)
        return points.assign(ids=found)[found > 0]

    near = counted.union(asked).groupBy("block", "asked_lot", "lot").applyInPandas(count, "x double, y double, z double, ids bigint")
    ids = near.groupBy(*POINT).agg(F.sum("ids").alias("ids"))
    return ids.where(F.col("ids") >= needed).select(*POINT, _cell(metres).alias("cell"))


def linked_cells(dense: DataFrame, metres: float) -> DataFrame:
    """Pairs of different cells ``a > b`` with dense points within ``metres`` of each other, found by one point of each small part of a cell."""
    some = _some_points(dense, metres)
    pairs = near_spots(some.select(*POINT, F.col("cell").alias("a")), some.select(*POINT, F.col("cell").alias("b")), metres)
    return pairs.where("a > b").select("a", "b").distinct()


def _part(metres: float) -> Column:
    return _cell(max(metres / 4, 12)).alias("part")


def _some_points(dense: DataFrame, metres: float) -> DataFrame:
    return dense.groupBy("cell", _part(metres)).agg(F.min(F.struct(*POINT)).alias("point")).select("cell", "part", "point.*")


def missed_links(dense: DataFrame, groups: DataFrame, metres: float) -> DataFrame:
    """Pairs of cells ``a > b`` of different ``groups`` with dense points within ``metres``, which :func:`linked_cells` may miss.

    Only parts of cells whose known points are little farther apart than ``metres`` are compared point by point.
    """
    root = F.coalesce("b", "cell").alias("root")
    some = _some_points(dense, metres).join(groups, F.col("cell") == F.col("a"), "left").select(*POINT, "part", root)
    one, other = (some.select(*POINT, F.col("part").alias(f"part_{s}"), F.col("root").alias(f"root_{s}")) for s in "ab")
    close = near_spots(one, other, metres + 2 * max(metres / 4, 12)).where("root_a > root_b").select("part_a", "part_b")
    points = dense.withColumn("part", _part(metres))
    a = points.select(F.col("part").alias("part_a"), F.col("cell").alias("cell_a"), *POINT)
    b = points.select(F.col("part").alias("part_b"), F.col("cell").alias("cell_b"), *[F.col(p).alias(f"near_{p}") for p in POINT])
    apart = sum(((F.col(p) - F.col(f"near_{p}")) * (F.col(p) - F.col(f"near_{p}")) for p in POINT), F.lit(0.0))
    pairs = close.join(a, "part_a").join(b, "part_b").where(apart <= chord_length(metres) ** 2)
    return pairs.select(F.greatest("cell_a", "cell_b").alias("a"), F.least("cell_a", "cell_b").alias("b")).distinct()


def smallest_linked(links: DataFrame, write: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """For each ``a`` the smallest node ``b`` it is linked with, also through others.

    Each step links all larger neighbours of a node to its smallest neighbour, then all smaller ones, until every link
    leads to the smallest of its group; long chains halve at each step.  ``write`` stores a step's links and reads them back.
    """
    links, step = write(links, 0), 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        step += 1
        following = write(smaller.where("a > b").distinct(), step)
        if following.exceptAll(links).isEmpty() and links.exceptAll(following).isEmpty():
            return following
        links = following


def hotspots(crashes: DataFrame, dense: DataFrame, groups: DataFrame) -> DataFrame:
    """One row for each hotspot: its smallest crash id, crashes, fatal crashes and bounds in degrees."""
    spot = F.coalesce("b", "cell").alias("hotspot")
    rows = crashes.join(dense.join(groups, F.col("cell") == F.col("a"), "left").select(*POINT, spot), POINT)
    bounds = {"south": F.min("latitude"), "north": F.max("latitude"), "west": F.min("longitude"), "east": F.max("longitude")}
    per_id = rows.groupBy("hotspot", "collision_id").agg(F.max("fatal").alias("fatal"), *[v.alias(n) for n, v in bounds.items()])
    of_all = [(F.min if n in ("south", "west") else F.max)(n).alias(n) for n in bounds]
    counts = [F.min("collision_id").alias("first_collision_id"), F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes")]
    return per_id.groupBy("hotspot").agg(*counts, *of_all).drop("hotspot")
