"""Deliveries merged at read time, and the reports kept current with them."""

from __future__ import annotations

import os
from collections import Counter
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from crashlens.operators import models, reports
from crashlens.operators.cleaning import clean_crashes
from crashlens.plans import current_reports, deliveries
from crashlens.plans.workspace import new_workspace
from crashlens.schema import CLEANED_COLUMNS
from tests.fixtures import crash, raw_rows
from tests.oracle import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_table_against_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(deliveries.merge_on_read_refresh(spark, data_dir), data_dir, deliveries.MERGE_ON_READ_REFRESH_SQL)


def test_changed_figures_against_sql(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(current_reports.report_deltas(spark, data_dir), data_dir, current_reports.REPORT_DELTAS_SQL)


def _versions(spark, *rows):
    """Raw rows with their extract day, from (day, crash) pairs made up for the test."""
    days = spark.createDataFrame([(c["collision_id"], d) for d, c in rows], "id bigint, day string")
    raw = raw_rows(spark, [c for _, c in rows]).join(days, F.col("collision_id") == F.col("id"))
    return raw.withColumn("extracted_at", F.col("day").cast("timestamp_ntz")).drop("id", "day")


@pytest.fixture
def table(spark):
    start = clean_crashes(raw_rows(spark, [crash(1), crash(1), crash(2), crash(3, borough="QUEENS")]))
    return deliveries.create_delivered_table(start, new_workspace(spark, "delivery_test").table("crashes"))


def _found(spark, table):
    return Counter((r.collision_id, r.persons_injured) for r in spark.table(table).collect())


def _files(spark, *tables):
    paths = [unquote(urlparse(f).path) for t in tables for f in spark.table(t).inputFiles()]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_merge_withdraw_and_compact(spark, table):
    first = _versions(spark, ("2021-02-01", crash(1, injured=1)), ("2021-03-01", crash(4, injured=4)), ("2021-03-01", crash(5, time="noon")))
    second = _versions(spark, ("2021-01-01", crash(1, injured=7)), ("2021-06-01", crash(2, injured=2)), ("2021-03-01", crash(4, injured=4)))
    deliveries.merge_delivery(spark, table, "2021-04-01", first)
    assert _found(spark, table) == Counter([(1, 1), (2, 0), (3, 0), (4, 4)])
    stored = _files(spark, f"{table}__stored_0", f"{table}__deliveries")
    deliveries.merge_delivery(spark, table, "2022-04-01", second)
    after_both = Counter([(1, 1), (2, 2), (3, 0), (4, 4)])  # the older version of crash 1 came too late
    assert _found(spark, table) == after_both
    for day, rows in (("2021-04-01", first), ("2022-04-01", second)):  # a replay
        deliveries.merge_delivery(spark, table, day, rows)
    assert _found(spark, table) == after_both
    assert stored.items() <= _files(spark, f"{table}__stored_0", f"{table}__deliveries").items()

    deliveries.compact(spark, table, before="2022-01-01")
    assert _found(spark, table) == after_both
    with pytest.raises(ValueError, match="compacted"):
        deliveries.withdraw_delivery(spark, table, "2021-04-01")
    deliveries.withdraw_delivery(spark, table, "2022-04-01")
    assert _found(spark, table) == Counter([(1, 1), (2, 0), (3, 0), (4, 4)])
    deliveries.merge_delivery(spark, table, "2022-04-01", second)  # a withdrawn delivery doesn't come back by a replay
    assert _found(spark, table) == Counter([(1, 1), (2, 0), (3, 0), (4, 4)])


def test_withdrawn_delivery_gives_back_what_it_replaced(spark, table):
    rows = _versions(spark, ("2021-02-01", crash(1, injured=1)), ("2021-02-01", crash(9)))
    deliveries.merge_delivery(spark, table, "2021-04-01", rows)
    deliveries.withdraw_delivery(spark, table, "2021-04-01")
    deliveries.compact(spark, table)
    assert _found(spark, table) == Counter({(1, 0): 2, (2, 0): 1, (3, 0): 1})


def _assert_rebuilt(spark, table):
    staged = models.staging_accidents(spark.table(table).select(*CLEANED_COLUMNS))
    for report in ("accidents_by_borough", "accidents_by_hour", "contributing_factor_share", "riskiest_neighborhoods"):
        kept = spark.table(current_reports.report_table(table, report))
        rebuilt = getattr(reports, report)(staged)
        assert kept.columns == rebuilt.columns and spark_rows(kept) == spark_rows(rebuilt)


def test_reports_stay_equal_to_a_rebuild(spark, table, monkeypatch):
    """Also when a run stops before the reports are written, and after a replay."""
    current_reports.start_reports(spark, table)
    first = _versions(spark, ("2021-02-01", crash(1, injured=1, killed=1, factor="Glare")), ("2021-02-01", crash(3, borough="BRONX", time="0:10")))
    second = _versions(spark, ("2021-01-01", crash(1, injured=7)), ("2022-02-01", crash(3, borough="BRONX", time="1:10")))
    with monkeypatch.context() as stopped:
        stopped.setattr(current_reports, "_write_reports", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current_reports.report_delivery(spark, table, "2021-04-01", first)
    for day, rows in (("2021-04-01", first), ("2022-04-01", second), ("2021-04-01", first)):
        current_reports.report_delivery(spark, table, day, rows)

    _assert_rebuilt(spark, table)
    logged = [tuple(r)[1:] for r in spark.table(f"{table}__report_changes").select(*current_reports.CHANGE_COLUMNS).where("delivered_on = '2022-04-01'").collect()]
    assert sorted(logged) == [("accidents_by_hour", "0", "accidents", 1, None), ("accidents_by_hour", "1", "accidents", None, 1)]

    deliveries.withdraw_delivery(spark, table, "2022-04-01")
    current_reports.start_reports(spark, table)
    for day, rows in (("2021-04-01", first), ("2022-04-01", second)):
        current_reports.report_delivery(spark, table, day, rows)
    _assert_rebuilt(spark, table)
    assert spark.table(f"{table}__report_changes").where("delivered_on = '2022-04-01'").count() == 2
