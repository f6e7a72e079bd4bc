"""Refresh merges and streams on small made-up feeds: idempotence, untouched months, restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.operators import cleaning, refresh
from crashlens.plans import refresh as refresh_jobs
from crashlens.plans.workspace import new_workspace
from crashlens.schema import CLEANED_COLUMNS, RAW_COLUMNS
from crashlens.sources.csv import csv_sink
from crashlens.sources.tables import partition_by_month
from crashlens.streaming import counts, landing
from crashlens.streaming import refresh as stream_refresh
from tests.fixtures import crash, raw_rows

T0 = datetime.datetime(2020, 6, 1, 12, 0)


def _refresh_rows(spark, rows):
    """Raw refresh rows: (extracted_at, crash dict) pairs."""
    df = raw_rows(spark, [r for _, r in rows])
    stamps = spark.createDataFrame([(r["collision_id"], t) for t, r in rows], "cid bigint, extracted_at timestamp_ntz")
    with_ids = df.withColumn("_n", F.monotonically_increasing_id())
    stamps = stamps.withColumn("_n", F.monotonically_increasing_id())
    return with_ids.join(stamps, "_n").drop("_n", "cid")


def _table(spark, ws, rows):
    return partition_by_month(cleaning.clean_crashes(raw_rows(spark, rows)), ws.table("crashes"), "crash_timestamp")


def test_upsert_replaces_ids_keeps_others_and_is_idempotent(spark):
    ws = new_workspace(spark, "t_upsert")
    table = _table(spark, ws, [
        crash(1, date="01/10/2020"), crash(1, date="01/10/2020"),
        crash(2, date="02/10/2020"), crash(3, date="03/10/2020"),
    ])
    feed = _refresh_rows(spark, [
        (T0, crash(1, date="01/10/2020", injured=5)),
        (T0 + datetime.timedelta(days=1), crash(1, date="01/11/2020", injured=6)),
        (T0, crash(9, date="03/12/2020")),
        (T0, crash(2, date="bad date")),
    ])
    _, touched, emptied = refresh_jobs.apply_refresh(spark, table, feed)
    rows = {(r.collision_id, r.persons_injured) for r in spark.table(table).collect()}
    assert rows == {(1, 6), (2, 0), (3, 0), (9, 0)}
    assert spark.table(table).where("collision_id = 1").count() == 1
    assert sorted(touched) == [datetime.date(2020, 1, 1), datetime.date(2020, 3, 1)] and emptied == []
    before = sorted(spark.table(table).collect())
    _, touched_again, _ = refresh_jobs.apply_refresh(spark, table, feed)
    assert touched_again == [] and sorted(spark.table(table).collect()) == before


def test_untouched_month_files_stay_and_emptied_month_is_dropped(spark):
    ws = new_workspace(spark, "t_months")
    table = _table(spark, ws, [crash(1, date="01/10/2020"), crash(2, date="02/10/2020")])
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    february = location.replace("file:", "") + "/crash_month=2020-02-01"
    files_before = {f: os.path.getmtime(f"{february}/{f}") for f in os.listdir(february)}
    feed = _refresh_rows(spark, [(T0, crash(1, date="04/10/2020"))])
    _, touched, emptied = refresh_jobs.apply_refresh(spark, table, feed)
    assert emptied == [datetime.date(2020, 1, 1)]
    assert {f: os.path.getmtime(f"{february}/{f}") for f in os.listdir(february)} == files_before
    months = {r.crash_month for r in spark.table(table).select("crash_month").distinct().collect()}
    assert months == {datetime.date(2020, 2, 1), datetime.date(2020, 4, 1)}


def test_change_summary_statuses(spark):
    table = cleaning.clean_crashes(raw_rows(spark, [crash(1), crash(2), crash(2), crash(3)]))
    latest = refresh.latest_versions(refresh.clean_refresh(_refresh_rows(spark, [
        (T0, crash(1)), (T0, crash(2)), (T0, crash(3, injured=2)), (T0, crash(4)),
    ])))
    got = {r.collision_id: r.status for r in refresh.refresh_change_summary(table, latest).collect()}
    assert got == {1: "unchanged", 2: "update", 3: "update", 4: "insert"}


def test_stream_merge_ignores_older_versions_and_replays(spark):
    ws = new_workspace(spark, "t_stream_merge")
    table = stream_refresh.create_versioned_table(
        spark, cleaning.clean_crashes(raw_rows(spark, [crash(1), crash(2)])), ws.table("crashes")
    )
    newer = _refresh_rows(spark, [(T0 + datetime.timedelta(days=2), crash(1, injured=7))])
    older = _refresh_rows(spark, [(T0, crash(1, injured=3)), (T0, crash(5))])
    stream_refresh.merge_refresh_batch(spark, table, newer)
    stream_refresh.merge_refresh_batch(spark, table, older)
    stream_refresh.merge_refresh_batch(spark, table, older)
    rows = {(r.collision_id, r.persons_injured) for r in spark.table(table).collect()}
    assert rows == {(1, 7), (2, 0), (5, 0)}


def _land_csv(spark, rows, folder, name):
    ws = new_workspace(spark, "t_land_src")
    csv_sink(raw_rows(spark, rows).select(*RAW_COLUMNS).coalesce(1), ws.path("out"))
    src = [f for f in os.listdir(ws.path("out").replace("file:", "")) if f.endswith(".csv")][0]
    os.rename(ws.path("out").replace("file:", "") + "/" + src, f"{folder}/{name}.csv")


def test_landing_load_resumes_without_duplicates(spark):
    landing_dir = tempfile.mkdtemp(prefix="crashlens-landing-")
    for i in range(4):
        _land_csv(spark, [crash(10 * i + j) for j in range(1, 4)], landing_dir, f"part{i}")
    ws = new_workspace(spark, "t_resume")
    first = landing.clean_landing_files(spark, landing_dir, ws.path("out"), ws.path("cp"), max_files_per_trigger=1)
    first.awaitTermination()
    landing.clean_landing_files(spark, landing_dir, ws.path("out"), ws.path("cp")).awaitTermination()
    _land_csv(spark, [crash(99)], landing_dir, "late")
    landing.clean_landing_files(spark, landing_dir, ws.path("out"), ws.path("cp")).awaitTermination()
    ids = sorted(r.collision_id for r in spark.read.parquet(ws.path("out")).collect())
    assert ids == sorted([10 * i + j for i in range(4) for j in range(1, 4)] + [99])


def test_stream_dedupe_and_counts_survive_restart(spark):
    ws = new_workspace(spark, "t_stream")
    folder = tempfile.mkdtemp(prefix="crashlens-stream-")
    batch1 = _refresh_rows(spark, [(T0, crash(1)), (T0, crash(1)), (T0, crash(2, date="01/01/2020"))])
    batch2 = _refresh_rows(spark, [(T0, crash(1)), (T0 + datetime.timedelta(days=1), crash(1))])
    schema = batch1.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(folder)
        q = stream_refresh.write_deduped(stream_refresh.dedupe_stream(stream), ws.path("dedup"), ws.path("cp1"))
        q.awaitTermination()
        c = counts.keep_counts_in_table(
            spark, counts.borough_month_counts(spark.readStream.schema(schema).parquet(folder)),
            ws.table("counts"), ws.path("cp2"),
        )
        c.awaitTermination()

    batch1.write.mode("append").parquet(folder)
    run()
    batch2.write.mode("append").parquet(folder)
    run()
    deduped = spark.read.parquet(ws.path("dedup"))
    assert deduped.count() == 3
    total = spark.table(ws.table("counts")).agg(F.sum("accidents")).first()[0]
    assert total == 5


def test_late_rows_go_aside(spark):
    ws = new_workspace(spark, "t_late")
    folder = tempfile.mkdtemp(prefix="crashlens-late-")
    first = _refresh_rows(spark, [(T0, crash(1, date="06/01/2020")), (T0, crash(2, date="06/02/2020"))])
    second = _refresh_rows(spark, [(T0, crash(3, date="06/01/2020")), (T0, crash(4, date="01/01/2020"))])
    schema = first.schema
    for batch in (first, second):
        batch.write.mode("append").parquet(folder)
        counts.daily_counts_with_late_rows(
            spark, spark.readStream.schema(schema).parquet(folder), ws.database, ws.path("cp"), "30 days"
        ).awaitTermination()
    got = {r.crash_date: (r.crashes, r.late_crashes) for r in counts.daily_counts(spark, ws.database).collect()}
    assert got == {
        datetime.date(2020, 6, 1): (2, 0),
        datetime.date(2020, 6, 2): (1, 0),
        datetime.date(2020, 1, 1): (0, 1),
    }
    assert CLEANED_COLUMNS[0] in spark.table(f"{ws.database}.late_crash_rows").columns


def test_merge_interrupted_before_overwrite_is_rerun_cleanly(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    ws = new_workspace(spark, "t_interrupt")
    table = _table(spark, ws, [crash(1, date="01/10/2020"), crash(2, date="02/10/2020")])
    before = sorted(spark.table(table).collect())
    feed = _refresh_rows(spark, [(T0, crash(1, date="01/10/2020", injured=4)), (T0, crash(3, date="03/10/2020"))])
    original = DataFrameWriter.insertInto

    def fail(self, *args, **kwargs):
        raise RuntimeError("lost the job before the overwrite")

    monkeypatch.setattr(DataFrameWriter, "insertInto", fail)
    try:
        refresh_jobs.apply_refresh(spark, table, feed)
    except RuntimeError:
        pass
    monkeypatch.setattr(DataFrameWriter, "insertInto", original)
    assert sorted(spark.table(table).collect()) == before
    refresh_jobs.apply_refresh(spark, table, feed)
    rows = {(r.collision_id, r.persons_injured) for r in spark.table(table).collect()}
    assert rows == {(1, 4), (2, 0), (3, 0)}


@pytest.mark.parametrize("buckets", [None, 3])
def test_id_with_rows_in_two_months_keeps_one_row(spark, buckets):
    # crash 1 has a row in January and, identical to its newest version, one in March
    ws = new_workspace(spark, "t_two_months")
    rows = [crash(1, date="01/10/2020"), crash(1, date="03/10/2020"), crash(2, date="01/11/2020")]
    table = partition_by_month(
        cleaning.clean_crashes(raw_rows(spark, rows)), ws.table("crashes"), "crash_timestamp", id_buckets=buckets
    )
    refresh_jobs.apply_refresh(spark, table, _refresh_rows(spark, [(T0, crash(1, date="03/10/2020"))]))
    got = sorted((r.collision_id, r.crash_date.month) for r in spark.table(table).collect())
    assert got == [(1, 3), (2, 1)]


def test_bucketed_table_merges_like_a_monthly_one(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    results = []
    for buckets in (None, 4):
        ws = new_workspace(spark, "t_buckets")
        cleaned = cleaning.clean_crashes(spark.read.parquet(f"{data_dir}/crash_records.parquet"))
        table = partition_by_month(cleaned, ws.table("crashes"), "crash_timestamp", id_buckets=buckets)
        months_table, touched, _ = refresh_jobs.apply_refresh(
            spark, table, spark.read.parquet(f"{data_dir}/crash_refresh.parquet")
        )
        results.append((sorted(spark.table(table).select(*CLEANED_COLUMNS).collect()),
                        sorted(spark.table(months_table).collect()), sorted(touched)))
    assert results[0] == results[1]


def test_version_history_keeps_spans_and_ignores_a_repeated_refresh(spark):
    later = [T0 + datetime.timedelta(days=d) for d in range(4)]
    start = cleaning.clean_crashes(raw_rows(spark, [
        crash(1, street="A"), crash(1, street="A"), crash(2, street="A"), crash(2, street="B"), crash(3, street="A"),
    ]))
    arrived = refresh.clean_refresh(_refresh_rows(spark, [
        (later[0], crash(1, street="A")), (later[1], crash(1, street="B")), (later[2], crash(1, street="B")), (later[3], crash(1, street="A")),
        (later[1], crash(2, street="A")), (later[2], crash(4, street="C")),
    ]))
    once = refresh.extend_history(refresh.start_history(start), arrived)
    spans = {(r.collision_id, r.street_name, r.valid_from, r.valid_to) for r in once.collect()}
    assert once.count() == len(spans)
    assert spans == {
        (1, "A", None, later[1]), (1, "B", later[1], later[3]), (1, "A", later[3], None),
        (2, "A", None, later[1]), (2, "B", None, later[1]), (2, "A", later[1], None),
        (3, "A", None, None), (4, "C", later[2], None),
    }
    again = refresh.extend_history(once, arrived)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
