"""Files and tables: CSV round trips, header binding, folder scans, warehouse layout and pruning."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.operators import cleaning
from crashlens.plans import warehouse
from crashlens.plans.workspace import new_workspace
from crashlens.schema import RAW_COLUMNS
from crashlens.sources.csv import csv_scan_directory, csv_scan_inferred, csv_scan_typed, csv_sink
from crashlens.sources.parquet import compact_output, parquet_sink
from tests.fixtures import crash, raw_rows

# Made-up streets with padding, inner commas, quotes and non-ASCII letters.
ODD_STREETS = ["  LEADING", "TRAILING   ", 'SAY "HI", FRIEND', "CAFÉ STRAẞE", "NO BREAK ", "A,B,,C"]


def _odd_feed(spark):
    return raw_rows(spark, [crash(i + 1, street=s, zip_code="07030" if i % 2 else "11208.0")
                            for i, s in enumerate(ODD_STREETS)])


def test_csv_round_trip_keeps_every_value(spark):
    ws = new_workspace(spark, "t_csv")
    cleaned = cleaning.clean_crashes(_odd_feed(spark))
    csv_sink(cleaned, ws.path("csv"))
    from crashlens.plans.ingest import CLEANED_CSV_TYPES

    back = csv_scan_typed(spark, ws.path("csv"), CLEANED_CSV_TYPES)
    assert sorted(back.collect()) == sorted(cleaned.collect())
    assert dict(back.dtypes) == dict(cleaned.dtypes)


def test_csv_writes_one_header_and_no_index(spark):
    ws = new_workspace(spark, "t_csv_header")
    csv_sink(cleaning.clean_crashes(_odd_feed(spark)).coalesce(1), ws.path("csv"))
    path = glob.glob(ws.path("csv").replace("file:", "") + "/*.csv")[0]
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0].split(",")[0] == "crash_date" and sum(line.startswith("crash_date,") for line in lines) == 1


def test_typed_scan_binds_by_header_name(spark):
    ws = new_workspace(spark, "t_bind")
    raw = _odd_feed(spark)
    csv_sink(raw.select(*reversed(RAW_COLUMNS)), ws.path("reversed"))
    back = csv_scan_typed(spark, ws.path("reversed"))
    assert back.columns == RAW_COLUMNS
    assert sorted(back.select("collision_id", "on_street_name").collect()) == sorted(
        raw.select("collision_id", "on_street_name").collect()
    )


def test_typed_scan_rejects_unknown_header(spark):
    ws = new_workspace(spark, "t_header")
    csv_sink(_odd_feed(spark).withColumnRenamed("borough", "district"), ws.path("bad"))
    with pytest.raises(ValueError, match="header"):
        csv_scan_typed(spark, ws.path("bad"))


def test_inferred_scan_keeps_time_of_day(spark):
    ws = new_workspace(spark, "t_infer")
    csv_sink(_odd_feed(spark), ws.path("csv"))
    df = csv_scan_inferred(spark, ws.path("csv"))
    assert {r.crash_time for r in df.collect()} <= {"08:30:00", "8:30"}


def test_directory_scan_reads_only_csv_files_at_top_level(spark):
    folder = tempfile.mkdtemp(prefix="crashlens-landing-")
    ws = new_workspace(spark, "t_dir")
    csv_sink(_odd_feed(spark).repartition(3), ws.path("parts"))
    for i, f in enumerate(sorted(glob.glob(ws.path("parts").replace("file:", "") + "/*.csv"))):
        os.rename(f, f"{folder}/feed_{i}.csv")
    decoy = open(f"{folder}/feed_0.csv", encoding="utf-8").read()
    for name in ["_SUCCESS", "notes.txt", "upload.csv.tmp"]:
        open(f"{folder}/{name}", "w", encoding="utf-8").write(decoy)
    os.makedirs(f"{folder}/nested")
    open(f"{folder}/nested/more.csv", "w", encoding="utf-8").write(decoy)
    assert csv_scan_directory(spark, folder).count() == len(ODD_STREETS)


def test_compact_output_writes_one_file(spark):
    ws = new_workspace(spark, "t_compact")
    cleaned = cleaning.clean_crashes(_odd_feed(spark)).repartition(5)
    parquet_sink(compact_output(cleaned, 1), ws.path("one"))
    files = glob.glob(ws.path("one").replace("file:", "") + "/*.parquet")
    assert len(files) == 1
    assert spark.read.parquet(ws.path("one")).count() == len(ODD_STREETS)


def test_the_task_of_a_single_file_reads_columns(spark):
    """Rows are not shuffled to the task that writes the file; without rows there is still one file."""
    ws = new_workspace(spark, "t_compact_columns")
    cleaned = cleaning.clean_crashes(_odd_feed(spark)).repartition(5)
    for name, rows in {"some": cleaned, "none": cleaned.where("collision_id < 0")}.items():
        single = compact_output(rows, 1)
        assert "Exchange" not in single._jdf.queryExecution().toString()
        parquet_sink(single, ws.path(name))
        assert len(glob.glob(ws.path(name).replace("file:", "") + "/*.parquet")) == 1
        assert sorted(spark.read.parquet(ws.path(name)).collect()) == sorted(rows.collect())


def test_warehouse_layout_and_partition_pruning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ws = new_workspace(spark, "t_wh")
    table = warehouse.load_warehouse_job(spark, spark.read.parquet(f"{data_dir}/crash_records.parquet"), ws)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    months = [d for d in os.listdir(location.replace("file:", "")) if d.startswith("crash_month=")]
    assert len(months) == spark.table(table).select("crash_month").distinct().count()
    for f in glob.glob(location.replace("file:", "") + "/crash_month=*/*.parquet")[:20]:
        boroughs = [r.borough for r in spark.read.parquet(f).select("borough").collect()]
        assert boroughs == sorted(boroughs)
    ranged = warehouse.crashes_between(spark, table, "2020-03-01", "2021-06-30")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "crash_month" in partition_filters and "2020-03-01" in partition_filters
    assert ranged.where(~F.col("crash_date").between("2020-03-01", "2021-06-30")).count() == 0
    # a second load replaces both tables instead of appending
    rows = spark.table(table).count()
    warehouse.load_warehouse_job(spark, spark.read.parquet(f"{data_dir}/crash_records.parquet"), ws)
    assert spark.table(table).count() == rows


def test_files_with_different_column_orders_are_read_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="crashlens-orders-")
    ws = new_workspace(spark, "t_orders")
    raw = _odd_feed(spark)
    csv_sink(raw.select(*RAW_COLUMNS).coalesce(1), ws.path("a"))
    csv_sink(raw.select(*reversed(RAW_COLUMNS)).coalesce(1), ws.path("b"))
    for name in ("a", "b"):
        src = glob.glob(ws.path(name).replace("file:", "") + "/*.csv")[0]
        os.rename(src, f"{folder}/{name}.csv")
    twice = csv_scan_typed(spark, f"{folder}/a.csv")
    assert sorted(csv_scan_directory(spark, folder).collect(), key=str) == sorted(twice.union(twice).collect(), key=str)


def test_large_tables_become_many_csv_files(spark, tmp_path):
    """One task reads a CSV file, so a table in one partition still has to give several."""
    csv_sink(spark.range(0, 250_000, 1, 1), f"{tmp_path}/rows")
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 3
    assert spark.read.option("header", "true").csv(f"{tmp_path}/rows").distinct().count() == 250_000
