"""Nearest places on the sphere, found through the bounding boxes of groups of neighbours.

Places are points of the unit sphere in three dimensions, so neither the poles nor the date line need care and
straight-line distance orders them as distance along the surface does.  Groups hold equally many places however
dense these lie, and a search only looks into groups whose box is near enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.numbers import lenient_integer
from crashlens.functions.text import empty_to_null, title_case

EARTH_RADIUS_M = 6_371_000.0
#: Places and searches are handled in groups of two to these powers.
PLACE_BITS, SEARCH_BITS = 8, 10
#: Places at most this much farther than the nearest one count as equally near.
TIE_M = 0.001

_POINT, _LOW, _HIGH = ["x", "y", "z"], ["x0", "y0", "z0"], ["x1", "y1", "z1"]
_SLACK = 2 * TIE_M / EARTH_RADIUS_M
_DECIMAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"


def degrees(c: str) -> Column:
    """Decimal text as a number; null for any other text."""
    text = F.col(c).cast("string")
    return F.when(text.rlike(_DECIMAL), F.trim(text)).try_cast("double")


def crash_places(raw: DataFrame, *keep: Column) -> DataFrame:
    """Raw crashes with usable coordinates: id, title-cased borough, ZIP code (null where missing), point of the unit sphere, and ``keep``."""
    area = [title_case(empty_to_null(F.col("borough").cast("string"))).alias("borough"), lenient_integer(F.col("zip_code").cast("string")).alias("zip_code")]
    rows = raw.select("collision_id", *area, *keep, degrees("latitude").alias("lat"), degrees("longitude").alias("lon"))
    rows = rows.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ((F.col("lat") != 0) | (F.col("lon") != 0)))
    lat, lon = F.radians("lat"), F.radians("lon")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    kept = [c for c in rows.columns if c not in ("lat", "lon")]
    return rows.select(*kept, *(p.alias(n) for p, n in zip(point, _POINT, strict=True)))


def _apart(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum(((p - q) * (p - q) for p, q in zip(a, b, strict=True)), F.lit(0.0)))


def _metres(chord: Column) -> Column:
    return 2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))


def _between(low: list[Column], high: list[Column]) -> tuple[Column, Column]:
    """The least and the greatest distance that a point between ``low`` and ``high`` can have from one in the row's box."""
    ends = [(F.col(a), F.col(b)) for a, b in zip(_LOW, _HIGH, strict=True)]
    gaps = [F.greatest(a - q, p - b, F.lit(0.0)) for p, q, (a, b) in zip(low, high, ends, strict=True)]
    spans = [F.greatest(b - p, q - a) for p, q, (a, b) in zip(low, high, ends, strict=True)]
    return F.sqrt(sum((g * g for g in gaps), F.lit(0.0))), F.sqrt(sum((s * s for s in spans), F.lit(0.0)))


def _spread_bits(c: Column) -> Column:
    """The low 32 bits of a number, each followed by a free bit."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
    return c


def neighbour_groups(points: DataFrame, name: str, bits: int, *first: str) -> DataFrame:
    """Number groups of 2 ** ``bits`` neighbouring points in the column ``name``, sorted by the columns ``first`` before their place.

    Latitude and longitude take turns in the bits of the sort key, so points that follow each other are mostly close.
    """
    lat, lon = F.asin(F.greatest(F.least("z", F.lit(1.0)), F.lit(-1.0))) / math.pi + 0.5, F.atan2("y", "x") / (2 * math.pi) + 0.5
    north, east = (_spread_bits(F.floor(share * (2**31 - 1)).cast("long")) for share in (lat, lon))
    keyed = points.withColumn("key", F.shiftleft(north, 1).bitwiseOR(east))
    ordered = keyed.repartitionByRange(*first, "key").sortWithinPartitions(*first, "key").drop("key")
    return ordered.withColumn(name, F.shiftright(F.monotonically_increasing_id(), bits))  # the id counts the rows of each partition


def _ends(low: list[str], high: list[str]) -> list[Column]:
    return [F.min(p).alias(a) for p, a in zip(low, _LOW, strict=True)] + [F.max(p).alias(b) for p, b in zip(high, _HIGH, strict=True)]


def place_boxes(known: DataFrame) -> DataFrame:
    """The bounding box of each group of places, and the scopes of searches that find a place there."""
    areas = known.groupBy("box", "borough", "zip_code").agg(*_ends(_POINT, _POINT))
    scopes = F.array_union(F.collect_set(F.concat(F.lit("b"), "borough")), F.collect_set(F.concat(F.lit("z"), F.col("zip_code").cast("string"))))
    return areas.groupBy("box").agg(*_ends(_LOW, _HIGH), F.concat(F.array(F.lit("")), scopes).alias("scopes"))


def boxes_around(searches: DataFrame, boxes: DataFrame) -> DataFrame:
    """For each group of searches, the boxes that can hold the nearest place of one of them.

    Compares all groups with all boxes, which are far fewer than searches and places.
    """
    low, high = [f"from_{p}" for p in _POINT], [f"to_{p}" for p in _POINT]
    ends = [F.min(p).alias(a) for p, a in zip(_POINT, low, strict=True)] + [F.max(p).alias(b) for p, b in zip(_POINT, high, strict=True)]
    groups = searches.groupBy("scope", "search_group").agg(*ends)
    boxes = boxes.repartition(32)
    least, most = _between([F.col(c) for c in low], [F.col(c) for c in high])
    in_scope = F.expr("array_contains(scopes, scope)")
    reach = boxes.join(F.broadcast(groups), in_scope).groupBy(*groups.columns).agg(F.min(most).alias("reach"))
    near = boxes.join(F.broadcast(reach), in_scope & (least <= F.col("reach") + _SLACK))
    return near.select("scope", "search_group", "box", *_LOW, *_HIGH)


def nearest_areas(searches: DataFrame, around: DataFrame, known: DataFrame) -> DataFrame:
    """The area of the nearest place for each search (scope, x, y, z), and its distance along the surface.

    The nearest place in the closest box gives the reach; then all boxes within it are searched.
    Searches whose scope has no place at all are left out.
    """
    point, keys = [F.col(p) for p in _POINT], ["scope", *_POINT]
    places = known.select("box", F.struct(*_POINT).alias("place"), F.struct("zip_code", "borough").alias("area"))
    own = F.expr("scope = '' OR scope = concat('b', area.borough) OR scope = concat('z', CAST(area.zip_code AS STRING))")
    apart = _apart(point, [F.col(f"place.{p}") for p in _POINT])

    least, most = _between(point, point)
    first = searches.join(around, ["scope", "search_group"]).groupBy(*keys, "search_group").agg(F.min_by("box", least + most).alias("box"))
    reached = first.join(places, "box").where(own).groupBy(*keys, "search_group").agg(F.min(apart).alias("reach"))
    visits = reached.join(around, ["scope", "search_group"]).where(least <= F.col("reach") + _SLACK).select(*keys, "reach", "box")
    found = visits.join(places, "box").where(own & (apart <= F.col("reach") + _SLACK)).select(*keys, "area", _metres(apart).alias("distance_m"))
    found = found.withColumn("nearest_m", F.min("distance_m").over(Window.partitionBy(*keys))).where(F.col("distance_m") <= F.col("nearest_m") + TIE_M)
    return found.groupBy(*keys).agg(F.min("area").alias("area"), F.min("nearest_m").alias("distance_m"))


def search_scope() -> Column:
    """What limits the search of a crash without full area: the borough or ZIP code it has, if any."""
    return F.coalesce(F.concat(F.lit("b"), "borough"), F.concat(F.lit("z"), F.col("zip_code").cast("string")), F.lit(""))
