"""Jobs stopped halfway are finished by a rerun; files that differ from the usual ones lose nothing."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from crashlens.functions.dates import format_time
from crashlens.operators import cleaning, models
from crashlens.plans import daily, ingest
from crashlens.plans import refresh as refresh_jobs
from crashlens.plans.workspace import new_workspace
from crashlens.sources.csv import csv_scan_directory, csv_scan_typed, csv_sink
from crashlens.sources.tables import materialize_table, partition_by_month, with_month
from crashlens.streaming.refresh import create_versioned_table, merge_delivery, merge_refresh_batch
from tests.fixtures import crash, raw_rows
from tests.oracle import assert_same_rows

EXTRACTED = datetime.datetime(2021, 1, 1)


def _extract(spark, *rows):
    return raw_rows(spark, list(rows)).withColumn("extracted_at", F.lit(EXTRACTED).cast("timestamp_ntz"))


def test_replayed_batch_finishes_a_merge_lost_before_the_old_month_was_dropped(spark, monkeypatch):
    ws = new_workspace(spark, "t_lost_merge")
    table = create_versioned_table(spark, cleaning.clean_crashes(raw_rows(spark, [crash(1, date="01/10/2020")])), ws.table("crashes"))
    moved = _extract(spark, crash(1, date="04/10/2020"))
    whole = refresh_jobs.replace_partitions
    with monkeypatch.context() as patched:
        patched.setattr(refresh_jobs, "replace_partitions", lambda *a: whole(*a[:-1], []))  # lost before the drop
        merge_refresh_batch(spark, table, moved)
    assert spark.table(table).count() == 2
    for _ in range(2):
        merge_refresh_batch(spark, table, moved)
        assert [r.crash_date for r in spark.table(table).collect()] == [datetime.date(2020, 4, 10)]


def test_fact_catches_up_after_a_job_lost_between_merge_and_fact_refresh(spark):
    ws = new_workspace(spark, "t_lost_fact")
    rows = raw_rows(spark, [crash(1, date="01/10/2020"), crash(2, date="02/10/2020")])
    table = partition_by_month(cleaning.clean_crashes(rows), ws.table("crashes"), "crash_timestamp")
    fact = with_month(models.accidents_fact(models.staging_accidents(spark.table(table))), "crash_date")
    fact = materialize_table(fact, ws.table("fact"), ["crash_month"])
    changed = _extract(spark, crash(1, date="03/10/2020", injured=7))
    refresh_jobs.apply_refresh(spark, table, changed)  # the job is lost here
    refresh_jobs.apply_refresh(spark, table, changed)
    refresh_jobs.refresh_fact(spark, table, fact)
    held = {(r.collision_id, r.crash_date.month, r.total_persons_injured) for r in spark.table(fact).collect()}
    assert held == {(1, 3, 7), (2, 2, 0)}
    assert refresh_jobs.pending_months(spark, table) == []


@pytest.mark.parametrize("csv", [False, True])
def test_feed_without_an_unused_column_is_cleaned(spark, csv):
    ws = new_workspace(spark, "t_absent")
    rows = raw_rows(spark, [crash(1, date="01/10/2020")]).drop("latitude")
    if csv:
        csv_sink(rows, ws.path("feed"))
        assert ingest.clean_feed_csv(spark, ws.path("feed"), ws.path("out")).count() == 1
    else:
        rows.write.parquet(ws.path("feed"))
        assert ingest.clean_feed_files(spark, ws.path("feed"), ws.path("out")).count() == 1


def test_line_break_in_a_street_survives_csv(spark):
    ws = new_workspace(spark, "t_break")
    rows = raw_rows(spark, [crash(1, date="01/10/2020")]).withColumn("on_street_name", F.lit("MAIN\nSTREET"))
    csv_sink(rows, ws.path("feed"))
    assert [r.on_street_name for r in csv_scan_typed(spark, ws.path("feed")).collect()] == ["MAIN\nSTREET"]


def test_csv_files_with_hidden_names_are_read(spark, tmp_path):
    for name, number in [("_late.csv", 1), (".early.csv", 2), ("plain.csv", 3), ("_other.txt", 4), ("empty.csv", None)]:
        (tmp_path / name).write_text(f"street,collision_id\n\"MAIN\nSTREET\",{number}\n" if number else "")
    read = csv_scan_directory(spark, str(tmp_path), {"collision_id": "bigint", "street": "string"})
    assert sorted(map(tuple, read.collect())) == [(i, "MAIN\nSTREET") for i in (1, 2, 3)]
    assert (tmp_path / "_late.csv").exists() and (tmp_path / ".early.csv").exists()


def test_folder_without_csv_files_is_an_error(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("collision_id\n1\n")
    with pytest.raises(ValueError, match="no CSV file"):
        csv_scan_directory(spark, str(tmp_path))


def test_rebuild_is_found_by_a_new_session(spark, tmp_path):
    """A second run replaces the first one's relations, and the staging view equals the staging rows."""
    ws = new_workspace(spark, "t_rebuild")
    for run in range(2):
        rows = raw_rows(spark, [crash(i, street=f"{run} AVENUE") for i in range(2 + run)])
        csv_sink(rows.drop("latitude") if run else rows, ws.path(f"landing{run}"))
        kinds = daily.rebuild_from_csv_job(spark, ws.path(f"landing{run}"), ws.folder, ws.database)
    later = spark.newSession()
    counts = {r.name: r.row_count for r in daily.relation_counts(later, ws.database, kinds).collect()}
    assert counts["pre_processed"] == counts["staging_accidents"] == counts["accidents_fact"] == 3 and len(counts) == 11
    staged = models.staging_accidents(spark.table(ws.table("pre_processed")))
    view = later.table(ws.table("staging_accidents"))
    assert view.schema.simpleString() == staged.schema.simpleString() and sorted(view.collect()) == sorted(staged.collect())


def test_time_with_a_trailing_line_break_is_null(spark):
    times = spark.createDataFrame([("2:39\n",), ("2:39",)], "t string")
    assert [r[0] for r in times.select(format_time(F.col("t"))).collect()] == [None, "02:39:00"]


def test_daily_rebuild_from_csv_twice_with_the_same_locations(spark, data_root):
    ws = new_workspace(spark, "t_daily_csv")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "crash_records.parquet"))
    csv_sink(raw, ws.path("feed"))
    first = daily.daily_refresh_job(spark, ws.path("feed"), ws.path("out"), csv=True).collect()
    assert daily.daily_refresh_job(spark, ws.path("feed"), ws.path("out"), csv=True).collect() == first
    assert spark.table(f"{daily.DATABASE}.accidents_fact").count() > 0


def test_one_crash_id_with_many_rows_is_spread_over_files(spark):
    ws = new_workspace(spark, "t_hot_id")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        rows = raw_rows(spark, [crash(1 if i % 3 else i + 2, date="01/10/2020") for i in range(900)])
        rows = rows.withColumn("on_street_name", F.sha2(F.monotonically_increasing_id().cast("string"), 256))
        table = partition_by_month(cleaning.clean_crashes(rows.repartition(8)), ws.table("crashes"), cluster=["borough"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = spark.table(table).where("collision_id = 1").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1


def test_warehouse_refresh_finishes_a_lost_run_and_changes_nothing_when_repeated(spark, data_root):
    ws, data_dir = new_workspace(spark, "t_refresh"), os.path.join(data_root, "sf0.001")
    daily.daily_refresh_job(spark, os.path.join(data_dir, "crash_records.parquet"), ws.folder, ws.database)
    extract = spark.read.parquet(os.path.join(data_dir, "crash_refresh.parquet"))
    daily.merge_into_warehouse(spark, extract, ws.database)  # the first run is lost here
    assert_same_rows(daily.refresh_warehouse_job(spark, extract, ws.database), data_dir, daily.REFRESH_WAREHOUSE_SQL)
    again = daily.refresh_warehouse_job(spark, extract, ws.database)
    assert again.where("rows_added <> 0 or rows_removed <> 0").isEmpty()


def test_merge_audit_counts_each_outcome_once_and_keeps_its_row_on_replay(spark):
    ws, day = new_workspace(spark, "t_audit"), datetime.date(2021, 4, 1)
    start = raw_rows(spark, [crash(1), crash(2), crash(3), crash(3)])
    table, audit = create_versioned_table(spark, cleaning.clean_crashes(start), ws.table("crashes")), ws.table("audit")
    first = _extract(spark, crash(1), crash(2, injured=1), crash(3), crash(4), crash(4))
    older = _extract(spark, crash(2, injured=9)).withColumn("extracted_at", F.lit(datetime.datetime(2020, 6, 1)).cast("timestamp_ntz"))
    second = older.unionByName(_extract(spark, crash(4, injured=5)))
    for _ in range(2):
        merge_delivery(spark, table, audit, first, 0, day)
    merge_delivery(spark, table, audit, second, 1, day.replace(year=2022))
    merge_delivery(spark, table, audit, _extract(spark, crash(9, borough=None)), 2, day.replace(year=2023))
    counted = spark.table(audit).orderBy("batch_id").select("inserted", "updated", "skipped_older", "unchanged").collect()
    assert [tuple(r) for r in counted] == [(1, 2, 0, 1), (0, 0, 1, 1), (0, 0, 0, 0)]
    held = {(r.collision_id, r.persons_injured) for r in spark.table(table).collect()}
    assert held == {(1, 0), (2, 1), (3, 0), (4, 0)}  # at equal times the version delivered first stays
