"""Jobs that write replace their outputs: running them twice equals running them once."""

from __future__ import annotations

from crashlens.plans import daily, ingest
from crashlens.plans.workspace import new_workspace
from crashlens.session import create_database


def test_daily_rebuild_rerun_leaves_the_same_outputs(spark, data_root):
    raw = f"{data_root}/sf0.001/crash_records.parquet"
    ws = new_workspace(spark, "t_daily")
    database = create_database(spark, f"{ws.folder}/db")
    first = sorted(daily.daily_refresh_job(spark, raw, ws.folder, database).collect())
    tables = {t: sorted(spark.table(f"{database}.{t}").collect()) for t in ["accidents_fact", "riskiest_neighborhoods"]}
    second = sorted(daily.daily_refresh_job(spark, raw, ws.folder, database).collect())
    assert first == second
    assert {t: sorted(spark.table(f"{database}.{t}").collect()) for t in tables} == tables
    counts = dict((r.stage, r.row_count) for r in first)
    assert counts["cleaned"] == counts["warehouse"] == counts["staging_accidents"] == counts["vehicle_types_dim"]
    assert counts["riskiest_neighborhoods"] == 10
    assert spark.read.parquet(f"{ws.folder}/cleaned").count() == counts["cleaned"]


def test_cleaning_job_replaces_earlier_output(spark, data_root):
    raw = f"{data_root}/sf0.001/crash_records.parquet"
    ws = new_workspace(spark, "t_clean_twice")
    once = ingest.clean_feed_files(spark, raw, ws.path("cleaned")).count()
    twice = ingest.clean_feed_files(spark, raw, ws.path("cleaned")).count()
    assert once == twice > 0
