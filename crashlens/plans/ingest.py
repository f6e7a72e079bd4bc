"""Ingest jobs: cleaning the feed and the extract, file round trips, and raw-feed data tests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.dates import cast_time_strict
from crashlens.functions.text import register_title_case
from crashlens.operators import cleaning, quality, reports
from crashlens.plans.workspace import (
    CLEANED_CRASHES_SQL,
    cleaned_crashes,
    cleaned_rows_sql,
    new_workspace,
    raw_crashes,
)
from crashlens.schema import CLEANED_SCHEMA
from crashlens.sources.csv import csv_scan_kept, csv_scan_typed, csv_sink
from crashlens.sources.parquet import compact_output as compact
from crashlens.sources.parquet import parquet_sink
from crashlens.sources.raw import read_raw_feed, read_table

# Column types of the cleaned table when it is read back from CSV.
CLEANED_CSV_TYPES = {n: ("time" if n == "crash_time" else t) for n, t in CLEANED_SCHEMA}

# Column types of the 17-column extract when it is read back from CSV.
EXTRACT_TYPES = {
    "collision_id": "bigint",
    "crash_date": "date",
    "crash_time": "time",
    "borough": "string",
    "zip_code": "string",
    "on_street_name": "string",
    **{c: "bigint" for c in cleaning.RAW_COUNT_COLUMNS},
    "contributing_factor_vehicle_1": "string",
    "vehicle_type_code_1": "string",
    "crash_year": "int",
}


def clean_feed_files(spark: SparkSession, raw_path: str, output: str) -> DataFrame:
    """Clean the raw files at ``raw_path`` into Parquet at ``output`` (replacing it); returns the written rows."""
    parquet_sink(cleaning.clean_crashes(read_raw_feed(spark, raw_path)), output)
    return spark.read.parquet(output)


def clean_feed_csv(spark: SparkSession, raw_csv: str, output: str) -> DataFrame:
    """Clean raw crash CSV files (typed scan by header name) into Parquet at ``output``; returns the written rows."""
    parquet_sink(cleaning.clean_crashes(csv_scan_kept(spark, raw_csv)), output)
    return spark.read.parquet(output)


def extract_feed_csv(spark: SparkSession, raw_csv: str, output: str) -> DataFrame:
    """Turn raw crash CSV files into the 17-column extract, written as CSV at ``output``; returns it read back."""
    csv_sink(cleaning.extract_crashes(csv_scan_typed(spark, raw_csv)), output)
    return csv_scan_typed(spark, output, EXTRACT_TYPES)


def clean_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned crash table, written as Parquet and read back."""
    ws = new_workspace(spark, "clean")
    return clean_feed_files(spark, f"{data_dir.rstrip('/')}/crash_records.parquet", ws.path("cleaned"))


def clean_crash_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column extract cleaned into the crash table, written as Parquet and read back."""
    ws = new_workspace(spark, "clean_extract")
    parquet_sink(cleaning.clean_crashes(read_table(spark, data_dir, "crash_extract")), ws.path("cleaned"))
    return spark.read.parquet(ws.path("cleaned"))


def clean_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed and the extract cleaned into one table, each row marked with its source."""
    ws = new_workspace(spark, "clean_all")
    feed = cleaning.clean_crashes(raw_crashes(spark, data_dir)).withColumn("source", F.lit("feed"))
    extract = cleaning.clean_crashes(read_table(spark, data_dir, "crash_extract")).withColumn(
        "source", F.lit("extract")
    )
    parquet_sink(feed.unionByName(extract), ws.path("cleaned"))
    return spark.read.parquet(ws.path("cleaned"))


def extract_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column extract of the raw feed, written as CSV and read back."""
    ws = new_workspace(spark, "extract")
    csv_sink(cleaning.extract_crashes(raw_crashes(spark, data_dir)), ws.path("extract_csv"))
    return csv_scan_typed(spark, ws.path("extract_csv"), EXTRACT_TYPES)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned crashes written as CSV and read back with the cleaned types."""
    ws = new_workspace(spark, "csv_round_trip")
    csv_sink(cleaned_crashes(spark, data_dir), ws.path("cleaned_csv"))
    return csv_scan_typed(spark, ws.path("cleaned_csv"), CLEANED_CSV_TYPES)


def compact_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned crashes written as a single Parquet data file and read back."""
    ws = new_workspace(spark, "compact")
    parquet_sink(compact(cleaned_crashes(spark, data_dir), 1), ws.path("cleaned"))
    return spark.read.parquet(ws.path("cleaned"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before cleaning, rows cleaning keeps (counted during the write) and rows read back."""
    ws = new_workspace(spark, "row_counts")
    raw = raw_crashes(spark, data_dir)
    written = Observation("cleaned")
    parquet_sink(cleaning.clean_crashes(raw).observe(written, F.count(F.lit(1)).alias("rows")), ws.path("cleaned"))
    kept = written.get["rows"]
    cleaned = spark.range(1).select(F.lit(kept).cast("bigint").alias("row_count"))
    read_back = spark.read.parquet(ws.path("cleaned"))
    return (
        quality.row_counts({"raw": raw})
        .unionByName(cleaned.select(F.lit("cleaned").alias("stage"), "row_count"))
        .unionByName(quality.row_counts({"read_back": read_back}))
    )


def value_shapes_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text formats that each raw column holds, so that a new one shows before cleaning drops its rows."""
    return quality.value_shapes(raw_crashes(spark, data_dir))


def null_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows each cleaned column loses to nulls, and rows with any null."""
    return cleaning.null_loss_by_column(raw_crashes(spark, data_dir))


def rejected_crash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning drops, with the cleaned columns that came out null, written beside the cleaned rows."""
    ws = new_workspace(spark, "rejected")
    raw = raw_crashes(spark, data_dir)
    parquet_sink(cleaning.clean_crashes(raw), ws.path("cleaned"))
    parquet_sink(cleaning.rejected_crash_rows(raw), ws.path("rejected"))
    return spark.read.parquet(ws.path("rejected"))


def duplicate_crash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in all 29 columns."""
    return quality.duplicate_rows(raw_crashes(spark, data_dir))


def conflicting_collision_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash ids delivered with more than one distinct content."""
    return quality.conflicting_versions(raw_crashes(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten cleaned rows ordered by id, timestamp, then the other columns."""
    return reports.preview_rows(cleaned_crashes(spark, data_dir), 10, ["collision_id", "crash_timestamp"])


def title_case_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned boroughs and their title case, computed by the SQL function ``title_case``."""
    register_title_case(spark)
    view = f"cleaned_boroughs_{uuid.uuid4().hex[:12]}"
    cleaned_crashes(spark, data_dir).select("borough").distinct().createOrReplaceTempView(view)
    return spark.sql(f"SELECT borough, title_case(borough) AS borough_title FROM {view}")


def strict_time_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned crash times cast strictly; any malformed time fails the query."""
    return cleaned_crashes(spark, data_dir).select("collision_id", cast_time_strict("crash_time").alias("crash_time"))


# DuckDB SQL stating each job's result over the landed tables, used to test the jobs above.
_CLEANED_COLS_SQL = """crash_date, crash_time, borough, zip_code, street_name, persons_injured, persons_killed,
    pedestrians_injured, pedestrians_killed, cyclists_injured, cyclists_killed, motorists_injured, motorists_killed,
    contributing_factor, collision_id, vehicle_type, crash_timestamp"""
_NULL_NAMES_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END"
    for c in [
        "crash_date", "crash_time", "borough", "zip_code", "street_name", "persons_injured", "persons_killed",
        "pedestrians_injured", "pedestrians_killed", "cyclists_injured", "cyclists_killed", "motorists_injured",
        "motorists_killed", "contributing_factor", "collision_id", "vehicle_type", "crash_timestamp",
    ]
)

CLEAN_CRASHES_SQL = f"{CLEANED_CRASHES_SQL} SELECT * FROM cleaned"
CLEAN_CRASH_EXTRACT_SQL = f"WITH {cleaned_rows_sql('crash_extract', 'cleaned_extract')} SELECT * FROM cleaned_extract"
CLEAN_ALL_FEEDS_SQL = f"""{CLEANED_CRASHES_SQL}, {cleaned_rows_sql('crash_extract', 'cleaned_extract')}
SELECT *, 'feed' AS source FROM cleaned UNION ALL SELECT *, 'extract' AS source FROM cleaned_extract"""
EXTRACT_CRASHES_SQL = f"""{CLEANED_CRASHES_SQL}
SELECT r.collision_id, p.crash_date, p.crash_time, r.borough, r.zip_code, r.on_street_name,
  r.number_of_persons_injured, r.number_of_persons_killed, r.number_of_pedestrians_injured,
  r.number_of_pedestrians_killed, r.number_of_cyclist_injured, r.number_of_cyclist_killed,
  r.number_of_motorist_injured, r.number_of_motorist_killed, r.contributing_factor_vehicle_1, r.vehicle_type_code_1,
  CAST(year(p.crash_date) AS INTEGER) AS crash_year
FROM (SELECT *, row_number() OVER () AS rn FROM crash_records) r
JOIN (SELECT crash_date, crash_time, row_number() OVER () AS rn FROM parsed) p USING (rn)"""
CSV_ROUND_TRIP_SQL = CLEAN_CRASHES_SQL
COMPACT_OUTPUT_SQL = CLEAN_CRASHES_SQL
STAGE_ROW_COUNTS_SQL = f"""{CLEANED_CRASHES_SQL}
SELECT 'raw' AS stage, (SELECT count(*) FROM crash_records) AS row_count
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'read_back', (SELECT count(*) FROM cleaned)"""
NULL_LOSS_BY_COLUMN_SQL = f"""{CLEANED_CRASHES_SQL}, flags AS (
  SELECT list_filter([{_NULL_NAMES_SQL}], lambda x: x IS NOT NULL) AS failed FROM parsed
), names AS (
  SELECT unnest(['crash_date', 'crash_time', 'borough', 'zip_code', 'street_name', 'persons_injured',
    'persons_killed', 'pedestrians_injured', 'pedestrians_killed', 'cyclists_injured', 'cyclists_killed',
    'motorists_injured', 'motorists_killed', 'contributing_factor', 'collision_id', 'vehicle_type',
    'crash_timestamp']) AS column_name
)
SELECT n.column_name, (SELECT count(*) FROM flags WHERE list_contains(failed, n.column_name)) AS null_rows
FROM names n
UNION ALL SELECT '_any_', count(*) FROM flags WHERE len(failed) > 0"""
REJECTED_CRASH_ROWS_SQL = f"""{CLEANED_CRASHES_SQL}
SELECT collision_id, failed_columns FROM (
  SELECT collision_id, list_filter([{_NULL_NAMES_SQL}], lambda x: x IS NOT NULL) AS failed_columns FROM parsed
) WHERE len(failed_columns) > 0"""
DUPLICATE_CRASH_ROWS_SQL = """SELECT collision_id, copies
FROM (SELECT *, count(*) AS copies FROM crash_records GROUP BY ALL) WHERE copies > 1"""
CONFLICTING_COLLISION_VERSIONS_SQL = """SELECT collision_id, count(*) AS versions, sum(copies) AS row_count
FROM (SELECT *, count(*) AS copies FROM crash_records GROUP BY ALL) GROUP BY 1 HAVING count(*) > 1"""
PREVIEW_ROWS_SQL = f"""{CLEANED_CRASHES_SQL}
SELECT * FROM cleaned ORDER BY collision_id, crash_timestamp, crash_date, crash_time, borough, zip_code,
  street_name, persons_injured, persons_killed, pedestrians_injured, pedestrians_killed, cyclists_injured,
  cyclists_killed, motorists_injured, motorists_killed, contributing_factor, vehicle_type NULLS FIRST LIMIT 10"""
TITLE_CASE_FUNCTION_SQL = f"""{CLEANED_CRASHES_SQL}
SELECT borough, array_to_string(list_transform(string_split(lower(borough), ' '),
  lambda w: upper(w[1]) || w[2:]), ' ') AS borough_title FROM (SELECT DISTINCT borough FROM cleaned)"""
STRICT_TIME_CAST_SQL = f"{CLEANED_CRASHES_SQL} SELECT collision_id, crash_time FROM cleaned"

VALUE_SHAPES_SQL = r"""SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\p{L}+', 'A', 'g') AS shape,
  count(*) AS row_count, min(value) AS example
FROM (SELECT COLUMNS(lambda c: c <> 'collision_id' AND NOT starts_with(c, 'number_of')) FROM crash_records)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
GROUP BY ALL"""
