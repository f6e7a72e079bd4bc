"""Dashboard reports over staged crashes.

Every report is a grouped aggregation with map-side partial aggregation, so a hot
key (one ZIP code can hold a tenth of all crashes) is combined inside each task
before anything is shuffled.  Top-k reports keep k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import extract_year, hour_of_day, truncate_month



def _harm() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("accidents"),
        F.coalesce(F.sum("persons_injured"), F.lit(0)).alias("persons_injured"),
        F.coalesce(F.sum("persons_killed"), F.lit(0)).alias("persons_killed"),
    ]


def risk_order(*tie_breakers: str) -> list[Column]:
    """Most crashes first, then most deaths, then most injuries."""
    return [
        F.col("accidents").desc(),
        F.col("persons_killed").desc(),
        F.col("persons_injured").desc(),
        *[F.col(c).asc() for c in tie_breakers],
    ]


def accidents_by_borough(staged: DataFrame) -> DataFrame:
    """Borough heat map: crashes, people injured and people killed per borough."""
    return staged.groupBy("borough").agg(*_harm())


def accidents_by_hour(staged: DataFrame) -> DataFrame:
    """Time-of-day chart: crashes per wall-clock hour that occurs."""
    return (
        staged.groupBy(hour_of_day("crash_timestamp").alias("crash_hour"))
        .agg(F.count(F.lit(1)).alias("accidents"))
    )


def borough_hour_heatmap(staged: DataFrame) -> DataFrame:
    """Crashes per (borough, hour of day) that occurs."""
    return staged.groupBy("borough", hour_of_day("crash_timestamp").alias("crash_hour")).agg(
        F.count(F.lit(1)).alias("accidents")
    )


def weekday_hour_heatmap(staged: DataFrame) -> DataFrame:
    """Crashes per (borough, ISO weekday 1=Monday..7=Sunday, hour of day) that occurs."""
    return staged.groupBy(
        "borough",
        (F.weekday("crash_date") + 1).alias("crash_weekday"),
        hour_of_day("crash_timestamp").alias("crash_hour"),
    ).agg(F.count(F.lit(1)).alias("accidents"))


def contributing_factor_share(staged: DataFrame) -> DataFrame:
    """Pie chart: crashes per exact factor text and each factor's share of all crashes."""
    counts = staged.groupBy("contributing_factor").agg(F.count(F.lit(1)).alias("accidents"))
    total = counts.select(F.sum("accidents")).scalar()
    return counts.withColumn("share", F.col("accidents").cast("double") / total)


def factor_share_by_borough(staged: DataFrame) -> DataFrame:
    """Each factor's share of the crashes of its borough."""
    counts = staged.groupBy("borough", "contributing_factor").agg(F.count(F.lit(1)).alias("accidents"))
    borough_total = F.sum("accidents").over(Window.partitionBy("borough"))
    return counts.withColumn("share", F.col("accidents").cast("double") / borough_total)


def riskiest_neighborhoods(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k (borough, zip_code) areas with the most crashes, then deaths, then injuries."""
    return (
        staged.groupBy("borough", "zip_code")
        .agg(*_harm())
        .orderBy(*risk_order("zip_code", "borough"))
        .limit(k)
    )


def riskiest_neighborhoods_by_year(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k riskiest (borough, zip_code) areas of each calendar year, with their rank."""
    per_year = staged.groupBy(
        extract_year("crash_date").alias("crash_year"), "borough", "zip_code"
    ).agg(*_harm())
    rank = F.row_number().over(
        Window.partitionBy("crash_year").orderBy(*risk_order("zip_code", "borough"))
    )
    return (
        per_year.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("crash_year", "rank", "borough", "zip_code", "accidents", "persons_injured", "persons_killed")
    )


def riskiest_streets(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k (borough, street_name) combinations with the most crashes; streets compared exactly."""
    return (
        staged.groupBy("borough", "street_name")
        .agg(*_harm())
        .orderBy(*risk_order("borough", "street_name"))
        .limit(k)
    )


def vulnerable_road_users_by_borough(staged: DataFrame) -> DataFrame:
    """Pedestrians, cyclists and motorists injured and killed per borough."""
    groups = [
        "pedestrians_injured",
        "pedestrians_killed",
        "cyclists_injured",
        "cyclists_killed",
        "motorists_injured",
        "motorists_killed",
    ]
    return staged.groupBy("borough").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in groups])


def monthly_crash_trend(staged: DataFrame) -> DataFrame:
    """Crashes, injuries and deaths per (calendar month, borough)."""
    return staged.groupBy(truncate_month("crash_date").alias("crash_month"), "borough").agg(*_harm())


def neighborhood_alerts(staged: DataFrame, least: int = 3, deviations: int = 3) -> DataFrame:
    """Months in which a (borough, zip_code) area had at least ``least`` crashes and far more than in the 12 months before.

    Far more means above their mean by over ``deviations`` standard deviations.  Months without crashes count as 0, and are
    never written out: they add nothing to either sum.  Both sides are compared as whole numbers, so rounding cannot decide.
    """
    month_number = (F.year("crash_month") * 12 + F.month("crash_month")).alias("month_number")
    by_month = staged.groupBy("borough", "zip_code", truncate_month("crash_date").alias("crash_month")).agg(F.count(F.lit(1)).alias("accidents"))
    months = by_month.select("*", month_number)
    year_before = Window.partitionBy("borough", "zip_code").orderBy("month_number").rangeBetween(-12, -1)
    n = F.col("accidents").cast("decimal(18,0)")
    sums = {"total": F.coalesce(F.sum(n).over(year_before), F.lit(0)), "squares": F.coalesce(F.sum(n * n).over(year_before), F.lit(0))}
    above = (12 * n - F.col("total")).cast("decimal(19,0)")
    spread = (12 * F.col("squares") - F.col("total") * F.col("total")) * deviations**2
    flagged = (F.col("accidents") >= least) & (above > 0) & (above * above > spread)
    first = months.select(F.min("month_number")).scalar()
    usual = (F.col("total").cast("double") / 12).alias("usual_accidents")
    return months.withColumns(sums).where(flagged & (F.col("month_number") >= first + 12)).select("borough", "zip_code", "crash_month", "accidents", usual)


def fatal_crashes_by_factor(joined: DataFrame) -> DataFrame:
    """Per factor: fact rows with a death, and the deaths summed, from the fact joined to its factors."""
    return joined.groupBy("contributing_factor").agg(
        F.count_if(F.col("total_persons_killed") > 0).alias("fatal_crashes"),
        F.coalesce(F.sum("total_persons_killed"), F.lit(0)).alias("persons_killed"),
    )


def injuries_by_vehicle_type(joined: DataFrame) -> DataFrame:
    """Per exact vehicle type: fact rows, injuries and deaths, from the fact joined to vehicle types."""
    return joined.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("total_persons_injured"), F.lit(0)).alias("persons_injured"),
        F.coalesce(F.sum("total_persons_killed"), F.lit(0)).alias("persons_killed"),
    )


def zip_codes_in_several_boroughs(location: DataFrame) -> DataFrame:
    """ZIP codes the location dimension places in more than one borough, with those boroughs."""
    pairs = location.select("zip_code", "borough").distinct()
    return (
        pairs.groupBy("zip_code")
        .agg(F.count(F.lit(1)).alias("boroughs"), F.array_sort(F.collect_list("borough")).alias("borough_list"))
        .where(F.col("boroughs") > 1)
    )


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order: ``order_by`` first, then the other columns, nulls first."""
    first = list(order_by or [])
    keys = first + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def vehicle_pairs(raw: DataFrame) -> DataFrame:
    """Crashes and fatal crashes of every two vehicle types that were in one crash, from all five vehicles of a raw row.

    Types are compared without surrounding spaces and in lower case. A crash counts once for a pair however
    many rows it has, and is fatal if one of its rows with the pair reports a death.
    """
    types = [F.lower(F.trim(F.col(f"vehicle_type_code_{i}"))) for i in range(1, 6)]
    pairs = [
        F.when((a != "") & (b != ""), F.struct(F.least(a, b).alias("vehicle_a"), F.greatest(a, b).alias("vehicle_b")))
        for i, a in enumerate(types)
        for b in types[i + 1 :]
    ]
    fatal = F.coalesce(F.col("number_of_persons_killed") > 0, F.lit(False)).alias("fatal")
    rows = raw.select("collision_id", fatal, F.explode(F.array_distinct(F.array_compact(F.array(*pairs)))).alias("pair"))
    crashes = rows.groupBy("pair", "collision_id").agg(F.max("fatal").alias("fatal"))
    return crashes.groupBy("pair").agg(F.count("collision_id").alias("crashes"), F.count_if("fatal").alias("fatal_crashes")).select(
        "pair.*", "crashes", "fatal_crashes"
    )


def _month_start_from(c: str) -> Column:
    """The first month that starts at ``c`` or later."""
    start = F.trunc(c, "month")
    return F.when(F.col(c) > start, F.add_months(start, 1)).otherwise(start)


def riskiest_as_of_months(history: DataFrame, first: str, last: str, k: int = 10) -> DataFrame:
    """The k riskiest (borough, zip_code) areas as of the first day of each month from ``first`` to ``last``.

    A version of a crash counts from the first such day after the crash on which it was current.  It is added to its area
    in that month and taken off in the month when it ends, so no version is copied to all the dates between.
    """
    known = history.withColumn("known", F.date_add("crash_date", 1))
    begins = F.greatest(_month_start_from("known"), _month_start_from("valid_from"), F.lit(first).cast("date"))
    spans = known.select("borough", F.col("zip_code").cast("bigint").alias("zip_code"), "persons_injured", "persons_killed",
                         begins.alias("begins"), _month_start_from("valid_to").alias("ends"))
    spans = spans.where(F.col("ends").isNull() | (F.col("ends") > F.col("begins")))
    steps = F.array(F.struct(F.col("begins").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("month"), F.lit(-1).alias("sign")))
    steps = spans.select("borough", "zip_code", "persons_injured", "persons_killed", F.inline(steps)).where(F.col("month") <= F.lit(last).cast("date"))
    measures = {"accidents": F.col("sign"), **{m: F.col("sign") * F.col(m) for m in ("persons_injured", "persons_killed")}}
    changes = steps.groupBy("borough", "zip_code", "month").agg(*[F.sum(v).alias(m) for m, v in measures.items()])

    in_time = Window.partitionBy("borough", "zip_code").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.lit(last).cast("date"))
    totals = changes.select("borough", "zip_code", "month", until.alias("until"), *[F.sum(m).over(in_time).alias(m) for m in measures])
    dates = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("report_date")
    rank = F.row_number().over(Window.partitionBy("report_date").orderBy(*risk_order("zip_code", "borough")))
    ranked = totals.where("accidents > 0").select(dates, "borough", "zip_code", *measures).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("report_date", "rank", "borough", "zip_code", *measures)
