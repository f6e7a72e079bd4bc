"""Street names of one area that are probably misspellings of one another.

Two names at most two changes apart share a third: cut one into three parts, and two changes leave one part whole, moved by
no more places than changes lie before it.  Names are joined on such parts, so only likely pairs are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGES = 2
AREA = ["borough", "zip_code"]


def compared_name(street: Column) -> Column:
    """A street name in lower case, without outer white space and with single inner spaces."""
    return F.trim(F.regexp_replace(F.lower(street), r"(?U)\s+", " "))


def area_names(staged: DataFrame) -> DataFrame:
    """The different names of each area, their crashes, and the numbers they contain."""
    names = staged.groupBy(*AREA, compared_name(F.col("street_name")).alias("name")).agg(F.count(F.lit(1)).alias("accidents"))
    return names.where("name <> ''").withColumn("numbers", F.array_join(F.regexp_extract_all("name", F.lit("([0-9]+)")), " "))


def _part(name: Column, whole: Column, nth: int, moved: Column | int = 0) -> Column:
    """Part ``nth`` of a name of length ``whole``, read from ``name`` at a place ``moved`` to the right; null outside it."""
    start, end = (F.floor(whole * n / (CHANGES + 1)).cast("int") for n in (nth, nth + 1))
    first = start + moved
    return F.when((first >= 0) & (end + moved <= F.length(name)), F.substring(name, first + 1, end - start))


def _moves(nth: int, fewer: int) -> range:
    """How far part ``nth`` of a name with ``fewer`` letters may have moved: one whole part has at most ``nth`` changes before it and the rest behind it."""
    behind = CHANGES - nth
    return range(max(-nth, fewer - behind), min(nth, fewer + behind) + 1)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of :func:`area_names` with the same numbers that one or two inserted, deleted or replaced letters turn into each other."""
    name, length, parts = F.col("name"), F.length("name"), range(CHANGES + 1)
    keys = [*AREA, "numbers", "whole", "part"]
    own = F.array(*[F.struct(F.lit(n).alias("nth"), _part(name, length, n).alias("text")) for n in parts])
    shorter = names.select(*AREA, "numbers", name.alias("short"), F.col("accidents").alias("short_accidents"), length.alias("whole"), F.explode(own).alias("part"))
    found = [
        F.struct((length - fewer).alias("whole"), F.struct(F.lit(n).alias("nth"), _part(name, length - fewer, n, moved).alias("text")).alias("part"))
        for fewer in range(CHANGES + 1) for n in parts for moved in _moves(n, fewer)
    ]
    longer = names.select("*", F.explode(F.array(*found)).alias("found")).select(*names.columns, "found.*").where("whole > 0 AND part.text IS NOT NULL")
    distance = F.levenshtein("short", "name", CHANGES)
    # Parts outnumber names many times, which size estimates miss, so neither side may be sent whole to every task.
    pairs = shorter.join(longer.hint("merge"), keys).where((F.col("short") != name) & (distance >= 0))
    in_order = F.col("short") < name
    sides = [F.struct(F.col("short").alias("street"), F.col("short_accidents").alias("accidents")), F.struct(name.alias("street"), F.col("accidents"))]
    pairs = pairs.select(*AREA, distance.alias("distance"), F.when(in_order, sides[0]).otherwise(sides[1]).alias("a"), F.when(in_order, sides[1]).otherwise(sides[0]).alias("b"))
    columns = [F.col("a.street").alias("street_a"), F.col("b.street").alias("street_b"), "distance", F.col("a.accidents").alias("accidents_a"), F.col("b.accidents").alias("accidents_b")]
    return pairs.select(*AREA, *columns).distinct()
