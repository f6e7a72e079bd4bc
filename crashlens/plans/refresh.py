"""Refresh jobs: merge a later extract into the month-partitioned crash table and keep the fact current.

Only the months whose rows change are rewritten (dynamic partition overwrite); a month
left with no rows is dropped through the catalog.  Applying the same refresh twice
changes nothing, because the second time no month's rows differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import models, refresh
from crashlens.plans.workspace import CLEANED_CRASHES_SQL, Workspace, cleaned_crashes, cleaned_rows_sql, new_workspace
from crashlens.schema import CLEANED_COLUMNS, FACT_COLUMNS, ID_BUCKET_COLUMN, MONTH_COLUMN
from crashlens.sources.raw import read_table
from crashlens.sources.tables import (
    id_bucket,
    materialize_table,
    partition_by_month,
    replace_partitions,
    table_id_buckets,
    with_month,
    with_partitions,
)


def pending_months(spark: SparkSession, table: str) -> list:
    """Months of ``table`` that merges have changed since the fact table was last refreshed."""
    name = f"{table}__pending"
    return [r[0] for r in spark.table(name).collect()] if spark.catalog.tableExists(name) else []


def set_pending(spark: SparkSession, table: str, months: list) -> None:
    rows = spark.createDataFrame([(m,) for m in sorted(months)], f"{MONTH_COLUMN} date")
    materialize_table(rows.coalesce(1), f"{table}__pending")


def apply_refresh(spark: SparkSession, table: str, refresh_rows: DataFrame) -> tuple[str, list, list]:
    """Merge ``refresh_rows`` (raw refresh rows) into the month-partitioned ``table`` by collision id.

    Writes the cleaned refresh rows, their latest versions and the touched months next to
    ``table`` (``<table>__refresh``, ``<table>__latest``, ``<table>__months``) and rewrites
    only the touched months.  Returns the months table's name, the touched months and
    the months left empty.
    """
    return merge_latest(spark, table, write_latest_versions(spark, table, refresh_rows))


def write_latest_versions(spark: SparkSession, table: str, refresh_rows: DataFrame) -> DataFrame:
    """The latest cleaned version of each id in raw refresh rows, written next to ``table``."""
    cleaned = materialize_table(refresh.clean_refresh(refresh_rows), f"{table}__refresh")
    return spark.table(materialize_table(refresh.latest_versions(spark.table(cleaned)), f"{table}__latest"))


def rows_in_buckets_of(spark: SparkSession, table: str, latest: DataFrame) -> DataFrame:
    """The rows of ``table`` in the id buckets that hold ids of ``latest``; all rows if it has no id buckets."""
    buckets = table_id_buckets(spark, table)
    if not buckets:
        return spark.table(table)
    # bucket numbers are bounded by the bucket count
    held = [r[0] for r in latest.select(id_bucket("collision_id", buckets)).distinct().collect()]
    return spark.table(table).where(F.col(ID_BUCKET_COLUMN).isin(held))


def merge_latest(
    spark: SparkSession, table: str, latest: DataFrame, report: bool = True
) -> tuple[str | None, list, list]:
    """Merge one-row-per-id ``latest`` versions (a written table) into ``table``; see :func:`apply_refresh`.

    Columns of ``table`` other than its partition columns travel with the rows (a stored
    version column such as ``extracted_at`` included).  In a table
    partitioned by id bucket too, only the buckets holding refreshed ids are read, and
    only the changed (month, bucket) partitions are rewritten.  Without ``report`` the
    months table is not written (stream batches need only the rewrite).
    """
    before = spark.table(table)
    buckets = table_id_buckets(spark, table)
    partitions = [MONTH_COLUMN] + ([ID_BUCKET_COLUMN] if buckets else [])
    columns = [c for c in before.columns if c not in partitions]
    placed = with_partitions(latest.select(*columns), buckets)
    scope = rows_in_buckets_of(spark, table, latest)
    removed, _ = refresh.changed_rows(scope, latest, columns)
    changes = refresh.partition_changes(with_partitions(removed, buckets), placed, partitions, columns)
    counts = (before if report else scope).groupBy(*partitions).agg(F.count(F.lit(1)).alias("rows_before"))
    touched_table = materialize_table(
        changes.join(counts, partitions, "left").select(
            *partitions, (F.coalesce(F.col("rows_before"), F.lit(0)) + F.col("net")).alias("rows_after"), "net"
        ),
        f"{table}__partitions",
    )
    touched_parts = spark.table(touched_table)
    # Touched partitions are partition values: at most one per calendar month (and bucket).
    rows = touched_parts.select(*partitions, "rows_after").collect()
    months_table, touched, emptied_months = None, sorted({r[MONTH_COLUMN] for r in rows}), []
    if report:
        month_counts = counts.groupBy(MONTH_COLUMN).agg(F.sum("rows_before").alias("rows_before"))
        months_table = materialize_table(refresh.months_report(touched_parts, month_counts), f"{table}__months")
        months = spark.table(months_table).select(MONTH_COLUMN, "rows_after").collect()
        touched = [r[MONTH_COLUMN] for r in months]
        emptied_months = [r[MONTH_COLUMN] for r in months if r["rows_after"] == 0]
    if rows:
        in_scope = F.col(MONTH_COLUMN).isin(sorted({r[MONTH_COLUMN] for r in rows}))
        if buckets:
            in_scope = in_scope & F.col(ID_BUCKET_COLUMN).isin(sorted({r[ID_BUCKET_COLUMN] for r in rows}))
        parts = F.broadcast(touched_parts.select(*partitions))
        current = before.where(in_scope).join(parts, partitions, "left_semi")
        incoming = placed.where(in_scope).join(parts, partitions, "left_semi")
        # every refreshed id leaves the rewritten partitions, even one whose newest version
        # lies in an unchanged partition; only rows of rewritten partitions come back
        kept = current.join(refresh.refreshed_ids(latest), "collision_id", "left_anti")
        after = kept.select(*columns).unionByName(incoming.select(*columns))
        emptied = [tuple(r[c] for c in partitions) for r in rows if r["rows_after"] == 0]
        if report:  # noted before the table changes, so that a rerun after a lost job still knows them
            set_pending(spark, table, {*pending_months(spark, table), *touched})
        replace_partitions(spark, with_partitions(after, buckets), table, partitions, emptied)
    return months_table, touched, emptied_months


def refresh_fact(spark: SparkSession, crash_table: str, fact_table: str) -> None:
    """Recompute the fact rows of the months changed since the last refresh; other months stay untouched."""
    months = pending_months(spark, crash_table)
    if not months:
        return
    changed = spark.table(crash_table).where(F.col(MONTH_COLUMN).isin(months))
    held = {r[0] for r in changed.select(MONTH_COLUMN).distinct().collect()}
    fact = with_month(models.accidents_fact(models.staging_accidents(changed.select(*CLEANED_COLUMNS))), "crash_date")
    replace_partitions(spark, fact, fact_table, MONTH_COLUMN, [m for m in months if m not in held])
    set_pending(spark, crash_table, [])


def _crash_table(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    return partition_by_month(cleaned_crashes(spark, data_dir), ws.table("crashes"), "crash_timestamp")


def upsert_crash_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned crash table after merging ``crash_refresh`` into it."""
    ws = new_workspace(spark, "upsert")
    table = _crash_table(spark, data_dir, ws)
    apply_refresh(spark, table, read_table(spark, data_dir, "crash_refresh"))
    return spark.table(table).select(*CLEANED_COLUMNS)


def months_touched_by_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash months whose rows the merge of ``crash_refresh`` changes, with row counts before and after."""
    ws = new_workspace(spark, "touched_months")
    table = _crash_table(spark, data_dir, ws)
    months_table, _, _ = apply_refresh(spark, table, read_table(spark, data_dir, "crash_refresh"))
    return spark.table(months_table)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the merge, recomputed only for the months the merge changed."""
    ws = new_workspace(spark, "fact_refresh")
    table = _crash_table(spark, data_dir, ws)
    fact = with_month(models.accidents_fact(models.staging_accidents(spark.table(table))), "crash_date")
    fact_table = materialize_table(fact, ws.table("accidents_fact"), [MONTH_COLUMN])
    apply_refresh(spark, table, read_table(spark, data_dir, "crash_refresh"))
    refresh_fact(spark, table, fact_table)
    return spark.table(fact_table).select(*FACT_COLUMNS)


def refresh_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refreshed crash id classified as ``insert``, ``update`` or ``unchanged``.

    The cleaned table and the cleaned refresh are written first, as they are in a
    running deployment, so the comparison joins two plain scans.
    """
    ws = new_workspace(spark, "change_summary")
    table = materialize_table(cleaned_crashes(spark, data_dir), ws.table("crashes"))
    cleaned = materialize_table(
        refresh.clean_refresh(read_table(spark, data_dir, "crash_refresh")), ws.table("refresh_cleaned")
    )
    return refresh.refresh_change_summary(spark.table(table), refresh.latest_versions(spark.table(cleaned)))


def refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``crash_refresh`` brings to the cleaned table: rows, rejected rows and ids by merge status."""
    ws = new_workspace(spark, "refresh_audit")
    table = materialize_table(cleaned_crashes(spark, data_dir), ws.table("crashes"))
    raw = read_table(spark, data_dir, "crash_refresh")
    cleaned = spark.table(materialize_table(refresh.clean_refresh(raw), ws.table("refresh_cleaned")))
    summary = refresh.refresh_change_summary(spark.table(table), refresh.latest_versions(cleaned))
    return refresh.refresh_audit(raw, cleaned, summary)


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each crash with the time span in which it was current, for reports as of a past date."""
    ws = new_workspace(spark, "version_history")
    start = spark.table(materialize_table(refresh.start_history(cleaned_crashes(spark, data_dir)), ws.table("start")))
    arrived = materialize_table(refresh.clean_refresh(read_table(spark, data_dir, "crash_refresh")), ws.table("arrived"))
    return spark.table(materialize_table(refresh.extend_history(start, spark.table(arrived)), ws.table("crash_history")))


def late_reported_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh rows extracted 30 or more days after their crash date."""
    return refresh.late_reported_crashes(read_table(spark, data_dir, "crash_refresh"), 30)


# DuckDB SQL stating each refresh job's result over crash_records and crash_refresh.
AFTER_REFRESH_SQL = f"""{CLEANED_CRASHES_SQL}, {cleaned_rows_sql('crash_refresh', 'cleaned_refresh', 'extracted_at')},
versions AS (SELECT DISTINCT * FROM cleaned_refresh),
latest AS (
  SELECT v.* FROM versions v
  JOIN (SELECT collision_id, max(extracted_at) AS extracted_at FROM versions GROUP BY 1) m
    USING (collision_id, extracted_at)
),
after AS (
  SELECT * FROM cleaned WHERE collision_id NOT IN (SELECT collision_id FROM latest)
  UNION ALL SELECT * EXCLUDE (extracted_at) FROM latest
)"""

_VERSION = ", ".join(CLEANED_COLUMNS)
CRASH_VERSION_HISTORY_SQL = f"""{AFTER_REFRESH_SQL},
starts AS (SELECT DISTINCT {_VERSION} FROM cleaned),
only_start AS (SELECT collision_id, any_value(row({_VERSION})) AS content FROM starts GROUP BY 1 HAVING count(*) = 1),
ordered AS (
  SELECT *, lag(row({_VERSION})) OVER w AS previous, row_number() OVER w AS nth
  FROM versions WINDOW w AS (PARTITION BY collision_id ORDER BY extracted_at)
),
opened AS (
  SELECT {_VERSION}, extracted_at FROM ordered LEFT JOIN only_start USING (collision_id)
  WHERE CASE WHEN nth = 1 THEN content ELSE previous END IS DISTINCT FROM row({_VERSION})
),
first_change AS (SELECT collision_id, min(extracted_at) AS valid_to FROM opened GROUP BY 1)
SELECT {_VERSION}, CAST(NULL AS TIMESTAMP) AS valid_from, valid_to FROM starts LEFT JOIN first_change USING (collision_id)
UNION ALL
SELECT {_VERSION}, extracted_at, lead(extracted_at) OVER (PARTITION BY collision_id ORDER BY extracted_at) FROM opened"""
UPSERT_CRASH_REFRESH_SQL = f"{AFTER_REFRESH_SQL} SELECT * FROM after"
MONTHS_TOUCHED_BY_REFRESH_SQL = f"""{AFTER_REFRESH_SQL},
b AS (SELECT *, count(*) AS n FROM cleaned GROUP BY ALL),
a AS (SELECT *, count(*) AS n FROM after GROUP BY ALL),
diff AS (
  SELECT CAST(date_trunc('month', coalesce(b.crash_date, a.crash_date)) AS DATE) AS crash_month
  FROM b FULL OUTER JOIN a ON b.collision_id = a.collision_id AND b.crash_date = a.crash_date
    AND b.crash_time = a.crash_time AND b.borough = a.borough AND b.zip_code = a.zip_code
    AND b.street_name = a.street_name AND b.persons_injured = a.persons_injured
    AND b.persons_killed = a.persons_killed AND b.pedestrians_injured = a.pedestrians_injured
    AND b.pedestrians_killed = a.pedestrians_killed AND b.cyclists_injured = a.cyclists_injured
    AND b.cyclists_killed = a.cyclists_killed AND b.motorists_injured = a.motorists_injured
    AND b.motorists_killed = a.motorists_killed AND b.contributing_factor = a.contributing_factor
    AND b.vehicle_type = a.vehicle_type AND b.n = a.n
  WHERE b.collision_id IS NULL OR a.collision_id IS NULL
),
months AS (SELECT DISTINCT crash_month FROM diff)
SELECT m.crash_month,
  (SELECT count(*) FROM cleaned c WHERE date_trunc('month', c.crash_date) = m.crash_month) AS rows_before,
  (SELECT count(*) FROM after c WHERE date_trunc('month', c.crash_date) = m.crash_month) AS rows_after
FROM months m"""
INCREMENTAL_FACT_REFRESH_SQL = f"""{AFTER_REFRESH_SQL}
SELECT collision_id, crash_date, crash_time, crash_timestamp,
    sum(persons_injured) AS total_persons_injured, sum(persons_killed) AS total_persons_killed,
    sum(pedestrians_injured) AS total_pedestrians_injured, sum(pedestrians_killed) AS total_pedestrians_killed,
    sum(cyclists_injured) AS total_cyclists_injured, sum(cyclists_killed) AS total_cyclists_killed,
    sum(motorists_injured) AS total_motorists_injured, sum(motorists_killed) AS total_motorists_killed
FROM after GROUP BY 1, 2, 3, 4"""
REFRESH_CHANGE_SUMMARY_SQL = f"""{AFTER_REFRESH_SQL},
per_id AS (
  SELECT l.collision_id, count(c.collision_id) AS table_rows,
    count(*) FILTER (WHERE c.collision_id IS NOT NULL AND c.crash_date = l.crash_date
      AND c.crash_time = l.crash_time AND c.borough = l.borough AND c.zip_code = l.zip_code
      AND c.street_name = l.street_name AND c.persons_injured = l.persons_injured
      AND c.persons_killed = l.persons_killed AND c.pedestrians_injured = l.pedestrians_injured
      AND c.pedestrians_killed = l.pedestrians_killed AND c.cyclists_injured = l.cyclists_injured
      AND c.cyclists_killed = l.cyclists_killed AND c.motorists_injured = l.motorists_injured
      AND c.motorists_killed = l.motorists_killed AND c.contributing_factor = l.contributing_factor
      AND c.vehicle_type = l.vehicle_type AND c.crash_timestamp = l.crash_timestamp) AS equal_rows
  FROM latest l LEFT JOIN cleaned c USING (collision_id) GROUP BY 1
)
SELECT collision_id, CASE WHEN table_rows = 0 THEN 'insert'
  WHEN table_rows = 1 AND equal_rows = 1 THEN 'unchanged' ELSE 'update' END AS status FROM per_id"""
REFRESH_AUDIT_SQL = f"""WITH s AS ({REFRESH_CHANGE_SUMMARY_SQL})
SELECT 'refresh_rows' AS measure, (SELECT count(*) FROM crash_refresh) AS value
UNION ALL SELECT 'rejected_rows', (SELECT count(*) FROM crash_refresh) - ({CLEANED_CRASHES_SQL},
  {cleaned_rows_sql('crash_refresh', 'cleaned_refresh', 'extracted_at')} SELECT count(*) FROM cleaned_refresh)
UNION ALL SELECT 'refreshed_ids', (SELECT count(*) FROM s)
UNION ALL SELECT 'insert_ids', (SELECT count(*) FROM s WHERE status = 'insert')
UNION ALL SELECT 'update_ids', (SELECT count(*) FROM s WHERE status = 'update')
UNION ALL SELECT 'unchanged_ids', (SELECT count(*) FROM s WHERE status = 'unchanged')"""
LATE_REPORTED_CRASHES_SQL = f"""{CLEANED_CRASHES_SQL}, {cleaned_rows_sql('crash_refresh', 'cleaned_refresh', 'extracted_at')},
dated AS (
  SELECT collision_id, CASE WHEN regexp_full_match(crash_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
           THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(crash_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_strptime(crash_date, '%Y-%m-%d')::DATE END AS crash_date, extracted_at
  FROM crash_refresh
)
SELECT DISTINCT collision_id, crash_date, extracted_at,
  CAST(date_diff('day', crash_date, CAST(extracted_at AS DATE)) AS INTEGER) AS delay_days
FROM dated WHERE crash_date IS NOT NULL AND date_diff('day', crash_date, CAST(extracted_at AS DATE)) >= 30"""
