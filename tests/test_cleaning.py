"""Cleaning rules on hand-built odd rows, in UTC and in a New York session."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from crashlens.functions import cast_time_strict, format_time, lenient_integer, parse_date, title_case
from crashlens.operators import cleaning
from crashlens.schema import CLEANED_COLUMNS
from tests.fixtures import crash, edge_feed, raw_rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_rows_clean_as_documented(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = cleaning.clean_crashes(edge_feed(spark)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(r.collision_id for r in rows) == [1, 1, 2, 3, 4, 4]
    by_id = {}
    for r in rows:
        by_id.setdefault(r.collision_id, []).append(r)
    gap = by_id[2][0]
    assert gap.crash_timestamp == datetime.datetime(2021, 3, 14, 2, 30)
    assert gap.street_name == "BAY STREET, NORTH"
    assert by_id[3][0].zip_code == 11208 and by_id[3][0].street_name == "1 AVENUE  "
    assert {r.zip_code for r in by_id[4]} == {7030, 11354}
    assert {r.crash_date for r in by_id[4]} == {datetime.date(2022, 1, 1), datetime.date(2022, 1, 2)}
    assert by_id[1][0].crash_time == "02:39:00"


def test_cleaned_columns_and_types(spark):
    df = cleaning.clean_crashes(edge_feed(spark))
    assert df.columns == CLEANED_COLUMNS
    types = dict(df.dtypes)
    assert types["zip_code"] == "int" and types["collision_id"] == "bigint"
    assert types["crash_timestamp"] == "timestamp_ntz" and types["crash_date"] == "date"


def test_no_nulls_after_cleaning(spark):
    df = cleaning.clean_crashes(edge_feed(spark))
    assert df.where(" OR ".join(f"{c} IS NULL" for c in df.columns)).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [("2:39", "02:39:00"), ("23:59", "23:59:00"), ("0:00", "00:00:00"), ("07:05:09", "07:05:09"),
     ("25:10", None), ("7:5", None), ("noon", None), ("", None), (" 2:39", None), ("12:60", None)],
)
def test_format_time(spark, text, expected):
    assert spark.range(1).select(format_time(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("09/11/2021", datetime.date(2021, 9, 11)), ("9/1/2021", datetime.date(2021, 9, 1)),
     ("2022-01-01", datetime.date(2022, 1, 1)), ("02/30/2021", None), ("13/01/2020", None),
     ("unknown", None), ("1/1/21", None)],
)
def test_parse_date(spark, text, expected):
    assert spark.range(1).select(parse_date(F.lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("11208", 11208), ("11208.0", 11208), ("07030", 7030), ("  11207 ", 11207), ("     ", None),
     ("N/A", None), ("-5", -5), ("99999999999", None), ("1e5", None)],
)
def test_lenient_integer(spark, text, expected):
    assert spark.range(1).select(lenient_integer(F.lit(text), "int")).first()[0] == expected


def test_title_case(spark):
    got = spark.createDataFrame([("STATEN ISLAND",), ("queens",), ("bRoNx",), (None,)], "b string").select(
        title_case("b")
    )
    assert [r[0] for r in got.collect()] == ["Staten Island", "Queens", "Bronx", None]


def test_strict_time_cast_fails_on_malformed_time(spark):
    ok = spark.createDataFrame([("02:39:00",), ("2:39",), (None,)], "t string").select(cast_time_strict("t"))
    assert [r[0] for r in ok.collect()] == ["02:39:00", "02:39:00", None]
    bad = spark.createDataFrame([("02:39:00",), ("noon",)], "t string").select(cast_time_strict("t"))
    with pytest.raises(Exception, match="malformed time of day"):
        bad.collect()


def test_rejected_rows_name_failed_columns(spark):
    rejected = {r.collision_id: r.failed_columns for r in cleaning.rejected_crash_rows(edge_feed(spark)).collect()}
    assert rejected == {
        5: ["borough"],
        6: ["zip_code"],
        7: ["crash_date", "crash_timestamp"],
        8: ["crash_time", "crash_timestamp"],
        9: ["persons_injured"],
        10: ["street_name"],
    }


def test_null_loss_counts_match_rejections(spark):
    loss = {r.column_name: r.null_rows for r in cleaning.null_loss_by_column(edge_feed(spark)).collect()}
    assert loss["_any_"] == 6 and loss["crash_timestamp"] == 2 and loss["collision_id"] == 0
    assert len(loss) == 18


def test_extract_keeps_every_row_and_raw_text(spark):
    raw = raw_rows(spark, [crash(1, zip_code="11208.0", street="  PADDED  "), crash(2, date="bad")])
    rows = {r.collision_id: r for r in cleaning.extract_crashes(raw).collect()}
    assert rows[1].zip_code == "11208.0" and rows[1].on_street_name == "  PADDED  "
    assert rows[1].crash_year == 2020 and rows[2].crash_date is None and rows[2].crash_year is None


def test_extract_cleans_like_the_feed(spark):
    raw = raw_rows(spark, [crash(1), crash(2, date="2021-07-04", time="13:05:00"), crash(3, borough=None)])
    from_feed = cleaning.clean_crashes(raw)
    from_extract = cleaning.clean_crashes(cleaning.extract_crashes(raw))
    assert sorted(from_feed.collect()) == sorted(from_extract.collect())


def test_cast_columns_is_lenient(spark):
    df = spark.createDataFrame([("11208.0", "2", "x", "9/1/2021", "7:05")], "z string, n string, s string, d string, t string")
    row = cleaning.cast_columns(df, {"z": "int", "n": "bigint", "s": "int", "d": "date", "t": "time"}).first()
    assert (row.z, row.n, row.s, row.d, row.t) == (11208, 2, None, datetime.date(2021, 9, 1), "07:05:00")


def test_csv_feed_jobs_match_parquet_jobs(spark, data_root):
    from crashlens.plans import ingest
    from crashlens.plans.workspace import new_workspace
    from crashlens.sources.csv import csv_sink

    data_dir = f"{data_root}/sf0.001"
    ws = new_workspace(spark, "t_feed_csv")
    raw = spark.read.parquet(f"{data_dir}/crash_records.parquet")
    csv_sink(raw, ws.path("raw_csv"))
    cleaned = ingest.clean_feed_csv(spark, ws.path("raw_csv"), ws.path("cleaned"))
    assert sorted(cleaned.collect()) == sorted(cleaning.clean_crashes(raw).collect())
    extract = ingest.extract_feed_csv(spark, ws.path("raw_csv"), ws.path("extract"))
    assert extract.count() == raw.count()


def test_strict_time_cast_fails_on_raw_feed_times(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/crash_records.parquet")
    with pytest.raises(Exception, match="malformed time of day"):
        raw.select(cast_time_strict("crash_time")).collect()
    cleaned = cleaning.clean_crashes(raw)
    assert cleaned.select(cast_time_strict("crash_time")).count() == cleaned.count()
