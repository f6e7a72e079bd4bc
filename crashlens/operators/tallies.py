"""Dashboard figures kept as tallies, to which changed crashes are added and from which replaced ones are taken off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.dates import hour_of_day
from crashlens.operators.reports import risk_order

TALLY_KEYS = ["report", "item", "borough", "zip_code"]
MEASURES = ["accidents", "persons_injured", "persons_killed"]
REPORTS = ["accidents_by_borough", "accidents_by_hour", "contributing_factor_share", "riskiest_neighborhoods"]
_HARM_REPORTS = ["accidents_by_borough", "riskiest_neighborhoods"]


def tally(staged: DataFrame) -> DataFrame:
    """Crashes and harm for every item of the four reports. Rows count by their ``weight``: 1 to add, -1 to take off."""
    items = [F.col("borough"), hour_of_day("crash_timestamp").cast("string"), F.col("contributing_factor"), F.concat_ws(" ", "borough", "zip_code")]
    keys = [F.struct(F.lit(r).alias("report"), i.alias("item")) for r, i in zip(REPORTS, items, strict=True)]
    area = [F.when(F.col("key.report") == REPORTS[-1], F.col(c)).alias(c) for c in ("borough", "zip_code")]
    rows = staged.select("weight", "borough", "zip_code", *MEASURES[1:], F.explode(F.array(*keys)).alias("key"))
    rows = rows.select("weight", "key.*", *area, *MEASURES[1:])
    sums = [F.sum("weight").alias("accidents"), *(F.sum(F.col("weight") * F.col(m)).alias(m) for m in MEASURES[1:])]
    return rows.groupBy(*TALLY_KEYS).agg(*sums)


def report_rows(tallies: DataFrame, k: int = 10) -> DataFrame:
    """The items that the four reports show: those with crashes, and of the neighborhoods the ``k`` riskiest."""
    items = tallies.groupBy(*TALLY_KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).where(F.col("accidents") > 0)
    areas = F.col("report") == REPORTS[-1]
    return items.where(~areas).unionByName(items.where(areas).orderBy(*risk_order("zip_code", "borough")).limit(k))


def report_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The four reports with their own columns, from :func:`report_rows`."""
    of = {r: rows.where(F.col("report") == r) for r in REPORTS}
    factors = of["contributing_factor_share"]
    share = F.col("accidents").cast("double") / factors.select(F.sum("accidents")).scalar()
    return {
        "accidents_by_borough": of["accidents_by_borough"].select(F.col("item").alias("borough"), *MEASURES),
        "accidents_by_hour": of["accidents_by_hour"].select(F.col("item").cast("int").alias("crash_hour"), "accidents"),
        "contributing_factor_share": factors.select(F.col("item").alias("contributing_factor"), "accidents", share.alias("share")),
        "riskiest_neighborhoods": of["riskiest_neighborhoods"].select("borough", "zip_code", *MEASURES),
    }


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure that differs between two sets of :func:`report_rows`; null where a report lacks the item."""
    sides = [d.select("report", "item", *MEASURES, F.lit(s).alias("side")) for s, d in (("before", before), ("after", after))]
    figures = sides[0].unionByName(sides[1]).unpivot(["report", "item", "side"], MEASURES, "measure", "value")
    figures = figures.where((F.col("measure") == "accidents") | F.col("report").isin(_HARM_REPORTS))
    values = [F.max(F.when(F.col("side") == s, F.col("value"))).alias(f"value_{s}") for s in ("before", "after")]
    return figures.groupBy("report", "item", "measure").agg(*values).where(~F.col("value_before").eqNullSafe(F.col("value_after")))
