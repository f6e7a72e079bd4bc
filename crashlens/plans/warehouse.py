"""Warehouse jobs: cleaned files to a landing table and a month-partitioned, borough-clustered table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.cleaning import clean_crashes
from crashlens.plans.workspace import CLEANED_CRASHES_SQL, Workspace, new_workspace, raw_crashes
from crashlens.sources.layout import files_by_value, store_layout
from crashlens.sources.parquet import parquet_sink
from crashlens.sources.tables import load_table_truncate, month_range_filter, partition_by_month

LANDING_TABLE = "crashes_landing"
WAREHOUSE_TABLE = "crashes"
#: Columns that readers of the crash table filter by, alone or together.
FILTER_COLUMNS = ["borough", "zip_code", "crash_date"]


def load_warehouse_from_files(spark: SparkSession, cleaned_files: str, landing: str, table: str) -> str:
    """Replace ``landing`` with the cleaned Parquet files, then replace ``table`` partitioned by month.

    Within each month, rows are range-partitioned and sorted by borough, so each file
    holds a contiguous borough range and Parquet statistics skip the others.
    """
    load_table_truncate(spark, cleaned_files, landing)
    return partition_by_month(spark.table(landing), table, "crash_timestamp", cluster=["borough"])


def load_warehouse_job(spark: SparkSession, raw: DataFrame, ws: Workspace) -> str:
    """Clean ``raw`` to Parquet in the workspace and load it into the warehouse table; returns its name."""
    cleaned_path = ws.path("cleaned")
    parquet_sink(clean_crashes(raw), cleaned_path)
    return load_warehouse_from_files(spark, cleaned_path, ws.table(LANDING_TABLE), ws.table(WAREHOUSE_TABLE))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month-partitioned warehouse table built from the raw feed."""
    ws = new_workspace(spark, "warehouse")
    return spark.table(load_warehouse_job(spark, raw_crashes(spark, data_dir), ws))


def crashes_between(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Rows of the warehouse ``table`` whose crash_date lies in [start, end]; only overlapping months are read."""
    return spark.table(table).where(month_range_filter(start, end))


def crashes_in_date_range(
    spark: SparkSession, data_dir: str, start: str = "2020-03-01", end: str = "2021-06-30"
) -> DataFrame:
    """Crashes of a date range, read from the month-partitioned warehouse table."""
    ws = new_workspace(spark, "date_range")
    table = load_warehouse_job(spark, raw_crashes(spark, data_dir), ws)
    return crashes_between(spark, table, start, end)


def multi_column_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash table stored for filters on borough, ZIP code or date alone, and how many of its files each value needs."""
    ws = new_workspace(spark, "layout")
    parquet_sink(clean_crashes(raw_crashes(spark, data_dir)), ws.path("cleaned"))
    table = store_layout(spark.read.parquet(ws.path("cleaned")), ws.table(WAREHOUSE_TABLE), FILTER_COLUMNS)
    return files_by_value(spark, table, FILTER_COLUMNS)


# DuckDB SQL stating the warehouse table and a date-range read of it, used to test the jobs above.
LOAD_WAREHOUSE_SQL = (
    f"{CLEANED_CRASHES_SQL} SELECT *, CAST(date_trunc('month', crash_timestamp) AS DATE) AS crash_month FROM cleaned"
)
CRASHES_IN_DATE_RANGE_SQL = (
    f"{CLEANED_CRASHES_SQL} SELECT *, CAST(date_trunc('month', crash_timestamp) AS DATE) AS crash_month "
    "FROM cleaned WHERE crash_date BETWEEN DATE '2020-03-01' AND DATE '2021-06-30'"
)
