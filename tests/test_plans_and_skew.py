"""Physical plans (no shuffle in cleaning, no Python evaluation) and results with a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.operators import cleaning, models, quality, refresh, reports
from crashlens.plans import dashboard, ingest, refresh as refresh_jobs, star
from tests.fixtures import crash, raw_rows

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_kept_columns_and_does_not_shuffle(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/crash_records.parquet")
    plan = _plan(cleaning.clean_crashes(raw))
    assert "Exchange" not in plan
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "latitude" not in read_schema and "vehicle_type_code_2" not in read_schema


@pytest.mark.parametrize(
    "job",
    [dashboard.riskiest_neighborhoods, dashboard.contributing_factor_share, star.denormalized_crashes,
     star.check_unique_collision_ids, ingest.null_loss_by_column, refresh_jobs.late_reported_crashes],
)
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_reports_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(dashboard.riskiest_neighborhoods(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def _hot_feed(spark):
    # made-up feed: crash 7 holds a third of all rows, with two different contents
    rows = [crash(i, injured=i % 3) for i in range(1, 201)]
    rows += [crash(7, injured=1) for _ in range(70)] + [crash(7, injured=1, street="2 AVENUE") for _ in range(30)]
    return raw_rows(spark, rows)


def test_hot_id_results_stay_whole(spark):
    raw = _hot_feed(spark)
    staged = models.staging_accidents(cleaning.clean_crashes(raw))
    assert staged.count() == 300
    fact = models.accidents_fact(staged).where("collision_id = 7").first()
    assert fact.total_persons_injured == 101
    dup = {r.collision_id: r.row_count for r in quality.check_unique(models.vehicle_types_dim(staged), "collision_id").collect()}
    assert dup == {7: 101}
    versions = quality.conflicting_versions(raw).where("collision_id = 7").first()
    assert (versions.versions, versions.row_count) == (2, 101)
    top = reports.riskiest_streets(staged, 1).first()
    assert top.accidents >= 100


def test_hot_id_refresh_replaces_all_its_rows(spark):
    import datetime

    raw = _hot_feed(spark)
    table = cleaning.clean_crashes(raw)
    latest = refresh.latest_versions(refresh.clean_refresh(
        raw_rows(spark, [crash(7, injured=9)]).withColumn(
            "extracted_at", F.lit(datetime.datetime(2021, 1, 1)).cast("timestamp_ntz"))
    ))
    after = refresh.upsert_crashes(table, latest)
    assert after.count() == 200 and after.where("collision_id = 7").first().persons_injured == 9


def test_scale_settings():
    from crashlens.session import scale_settings

    big = scale_settings(100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert scale_settings(10 * 2**40)["spark.sql.shuffle.partitions"] == "40960"
    assert scale_settings(10)["spark.sql.shuffle.partitions"] == "200"
