"""How many different streets had crashes in any range of months, answered from one small summary per borough and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import truncate_month
from crashlens.plans.workspace import new_workspace, staged_crashes
from crashlens.schema import MONTH_COLUMN
from crashlens.sources.tables import materialize_table

#: A sketch of 2^14 registers has a standard error of 0.8 % and takes at most 16 KB.
SKETCH_BITS = 14


def street_summaries(staged: DataFrame) -> DataFrame:
    """One distinct-count sketch of the street names for each borough and month, built inside the tasks before the shuffle."""
    by_month = staged.select("borough", "street_name", truncate_month("crash_date").alias(MONTH_COLUMN)).groupBy("borough", MONTH_COLUMN)
    return by_month.agg(F.hll_sketch_agg("street_name", SKETCH_BITS).alias("streets")).select("borough", "streets", MONTH_COLUMN)


def store_summaries(staged: DataFrame, table: str) -> str:
    """Write the summaries of the months in ``staged`` to ``table``. Months it already holds are replaced, others stay as they are."""
    spark, summaries = staged.sparkSession, street_summaries(staged)
    if not spark.catalog.tableExists(table):
        return materialize_table(summaries, table, [MONTH_COLUMN])
    summaries.hint("rebalance", MONTH_COLUMN).write.mode("overwrite").insertInto(table)
    return table


def streets_in_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated distinct streets of each borough for every range between two months that occur.

    Each range adds one month to the range before it, so the work grows with the ranges and not with their lengths.
    """
    months = summaries.select(F.collect_set(MONTH_COLUMN)).scalar()
    first = summaries.select("borough").distinct().withColumn("months", months).select("borough", "months", F.explode("months").alias("first_month"))
    grid = first.select("borough", "first_month", F.explode(F.filter("months", lambda m: m >= F.col("first_month"))).alias("last_month"))
    held = grid.join(summaries.withColumnRenamed(MONTH_COLUMN, "last_month"), ["borough", "last_month"], "left")
    so_far = Window.partitionBy("borough", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("streets").over(so_far)).alias("distinct_streets")
    return held.select("borough", "first_month", "last_month", estimate).where("distinct_streets > 0")


def distinct_streets_in_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct street names with crashes, for each borough and range of months."""
    table = new_workspace(spark, "street_counts").table("street_summaries")
    return streets_in_ranges(spark.table(store_summaries(staged_crashes(spark, data_dir), table)))
