"""Dashboard reports kept current as deliveries arrive, with a log of every figure that a delivery changes.

Beside a table that takes deliveries (:mod:`crashlens.plans.deliveries`) lie ``<name>__tallies``, with one partition of
added and retracted counts for each delivery, and the log ``<name>__report_changes``.  A delivery reads the rows of its own
crash ids only.  All steps can be repeated; the last one marks the delivery as reported.  After a delivery is withdrawn,
start the reports anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import tallies
from crashlens.operators.deliveries import DELIVERY_COLUMN, merged_select
from crashlens.operators.models import staging_accidents
from crashlens.plans.deliveries import arrivals, create_delivered_table, delivery_days, merge_delivery, readers_condition, stored_table
from crashlens.plans.workspace import CLEANED_CRASHES_SQL, cleaned_crashes, cleaned_rows_sql, new_workspace
from crashlens.sources.tables import materialize_table

CHANGE_COLUMNS = [DELIVERY_COLUMN, "report", "item", "measure", "value_before", "value_after"]


def report_table(name: str, report: str) -> str:
    """The table that holds ``report`` of the crash table ``name``."""
    return f"{name}__{report}"


def _mark_reported(spark: SparkSession, log: str, day: str) -> None:
    spark.sql(f"ALTER TABLE {log} SET TBLPROPERTIES ('reported.{day}' = 'true')")


def _write_reports(name: str, rows: DataFrame) -> None:
    tables = tallies.report_tables(rows)
    with ThreadPoolExecutor(len(tables)) as pool:  # four small jobs at a time
        list(pool.map(lambda report: materialize_table(tables[report].coalesce(1), report_table(name, report)), tables))


def start_reports(spark: SparkSession, name: str) -> None:
    """Count the crash table ``name`` once, in full, and write its four reports.

    Deliveries that it has taken count as reported. An earlier log stays.
    """
    counted = tallies.tally(staging_accidents(spark.table(name)).withColumn("weight", F.lit(1)))
    start = counted.withColumn(DELIVERY_COLUMN, F.lit(None).cast("date"))
    materialize_table(start, f"{name}__tallies", [DELIVERY_COLUMN], rebalance=False)
    kinds = "report string, item string, measure string, value_before bigint, value_after bigint, delivered_on date"
    log = f"{name}__report_changes"
    if not spark.catalog.tableExists(log):
        materialize_table(spark.createDataFrame([], kinds), log, [DELIVERY_COLUMN], rebalance=False)
    for day in delivery_days(spark, name):
        _mark_reported(spark, log, day)
    _write_reports(name, tallies.report_rows(spark.table(f"{name}__tallies")))


def report_delivery(spark: SparkSession, name: str, day: str, rows: DataFrame) -> None:
    """Merge the raw ``rows`` delivered on ``day``, bring the reports up to date and log what changed.

    Finish one delivery before the next. One that was reported before changes nothing.
    """
    log = f"{name}__report_changes"
    if spark.sql(f"SHOW TBLPROPERTIES {log}").where(F.col("key") == f"reported.{day}").count():
        return
    merge_delivery(spark, name, day, rows)
    stored, deliveries, others = stored_table(spark, name), f"{name}__deliveries", readers_condition(spark, name)
    ids = f"SELECT collision_id FROM {deliveries} WHERE {DELIVERY_COLUMN} = DATE'{day}'"
    after = spark.sql(merged_select(stored, deliveries, others, ids))
    before = spark.sql(merged_select(stored, deliveries, f"{others} AND {DELIVERY_COLUMN} <> DATE'{day}'", ids))
    changed = [staging_accidents(d).withColumn("weight", F.lit(w)) for d, w in ((after, 1), (before, -1))]
    counted = tallies.tally(changed[0].unionByName(changed[1])).where("accidents <> 0 OR persons_injured <> 0 OR persons_killed <> 0")
    _add_partition(counted, f"{name}__tallies", day)

    kept = spark.table(f"{name}__tallies")
    now = tallies.report_rows(kept)
    earlier = tallies.report_rows(kept.where(~F.col(DELIVERY_COLUMN).eqNullSafe(F.lit(day).cast("date"))))
    _add_partition(tallies.changed_figures(earlier, now), log, day)
    _write_reports(name, now)
    _mark_reported(spark, log, day)


def _add_partition(df: DataFrame, table: str, day: str) -> None:
    """Write the partition ``day`` of ``table``, again if a stopped run left it."""
    columns = df.sparkSession.table(table).columns
    df.withColumn(DELIVERY_COLUMN, F.lit(day).cast("date")).select(*columns).coalesce(1).write.mode("overwrite").insertInto(table)


def report_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the four dashboard reports that a delivery changed, before and after it."""
    name = create_delivered_table(cleaned_crashes(spark, data_dir), new_workspace(spark, "report_deltas").table("crashes"))
    start_reports(spark, name)
    for day, rows in arrivals(spark, data_dir):
        report_delivery(spark, name, day, rows)
    return spark.table(f"{name}__report_changes").select(*CHANGE_COLUMNS)


# DuckDB SQL that builds all reports anew as of each delivery and compares neighbouring ones.
REPORT_DELTAS_SQL = f"""{CLEANED_CRASHES_SQL}, {cleaned_rows_sql('crash_deliveries', 'arrived', 'extracted_at, delivered_on')},
days AS (
  SELECT day, lag(day) OVER (ORDER BY day) AS previous
  FROM (SELECT DISTINCT delivered_on AS day FROM crash_deliveries UNION ALL SELECT DATE '0001-01-01')
), newest AS (
  SELECT day, a.* FROM days JOIN arrived a ON a.delivered_on <= day
  QUALIFY row_number() OVER (PARTITION BY day, collision_id ORDER BY extracted_at DESC, delivered_on) = 1
), found AS (
  SELECT day, c.* FROM days, cleaned c WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.day = days.day AND n.collision_id = c.collision_id)
  UNION ALL SELECT * EXCLUDE (extracted_at, delivered_on) FROM newest
), staged AS (
  SELECT * REPLACE (array_to_string(list_transform(string_split(lower(borough), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS borough) FROM found
), shown AS (
  SELECT day, 'accidents_by_borough' AS report, borough AS item, count(*) AS accidents, sum(persons_injured) AS injured, sum(persons_killed) AS killed
  FROM staged GROUP BY 1, 2, 3
  UNION ALL SELECT day, 'accidents_by_hour', CAST(hour(crash_timestamp) AS VARCHAR), count(*), NULL, NULL FROM staged GROUP BY 1, 2, 3
  UNION ALL SELECT day, 'contributing_factor_share', contributing_factor, count(*), NULL, NULL FROM staged GROUP BY 1, 2, 3
  UNION ALL SELECT day, 'riskiest_neighborhoods', borough || ' ' || zip_code, accidents, injured, killed FROM (
    SELECT day, borough, zip_code, count(*) AS accidents, sum(persons_injured) AS injured, sum(persons_killed) AS killed FROM staged GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY accidents DESC, killed DESC, injured DESC, zip_code, borough) <= 10)
), figures AS (
  SELECT day, report, item, 'accidents' AS measure, accidents AS value FROM shown
  UNION ALL SELECT day, report, item, 'persons_injured', injured FROM shown WHERE injured IS NOT NULL
  UNION ALL SELECT day, report, item, 'persons_killed', killed FROM shown WHERE killed IS NOT NULL
), sides AS (
  SELECT day, report, item, measure, NULL AS value_before, value AS value_after FROM figures WHERE day > DATE '0001-01-01'
  UNION ALL SELECT days.day, report, item, measure, value, NULL FROM figures JOIN days ON days.previous = figures.day
)
SELECT day AS delivered_on, report, item, measure, max(value_before) AS value_before, max(value_after) AS value_after
FROM sides GROUP BY 1, 2, 3, 4 HAVING max(value_before) IS DISTINCT FROM max(value_after)"""
