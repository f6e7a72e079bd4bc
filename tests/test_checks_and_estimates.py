"""Data tests on planted faults, and estimates checked against brute-force counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crashlens.operators import approx, models, quality
from crashlens.plans import star
from crashlens.plans.workspace import staged_crashes
from tests.fixtures import crash, raw_rows


def test_uniqueness_check_finds_planted_repeats(spark):
    from crashlens.operators.cleaning import clean_crashes

    staged = models.staging_accidents(clean_crashes(raw_rows(spark, [
        crash(1), crash(1), crash(2), crash(3, date="01/16/2020"), crash(3, date="01/17/2020"),
    ])))
    built = models.star_schema(staged)
    got = {(r.model, r.collision_id, r.row_count) for r in quality.check_unique_collision_ids(
        {m: built[m] for m in ["accidents_fact", "contributing_factors_dim", "vehicle_types_dim"]}
    ).collect()}
    assert got == {
        ("accidents_fact", 3, 2),
        ("contributing_factors_dim", 1, 2), ("contributing_factors_dim", 3, 2),
        ("vehicle_types_dim", 1, 2), ("vehicle_types_dim", 3, 2),
    }


def test_fact_adds_up_repeated_rows(spark):
    from crashlens.operators.cleaning import clean_crashes

    staged = models.staging_accidents(clean_crashes(raw_rows(spark, [crash(1, injured=2), crash(1, injured=2)])))
    row = models.accidents_fact(staged).first()
    assert row.total_persons_injured == 4


def test_column_type_check(spark, data_root):
    rows = {(r.model, r.column_name): r for r in star.check_column_types(spark, f"{data_root}/sf0.001").collect()}
    assert len(rows) == 39
    staged = staged_crashes(spark, f"{data_root}/sf0.001").count()
    key = rows[("staging_accidents", "collision_key")]
    assert key.present and key.declared_type == "integer" and key.invalid_rows == staged and key.null_rows == 0
    zip_code = rows[("staging_accidents", "zip_code")]
    assert zip_code.invalid_rows == 0
    dim_key = rows[("location_dim", "dim_location_key")]
    assert not dim_key.present and dim_key.null_rows is None and dim_key.invalid_rows is None
    fact_id = rows[("accidents_fact", "collision_id")]
    assert fact_id.present and fact_id.declared_type is None and fact_id.invalid_rows is None


def test_column_profile_flags_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("12", "2021-01-01"), ("1.5", "nope"), (None, None)], "a string, d string")
    p = {r.column_name: r for r in quality.column_profile("m", df).collect()}
    assert p["a"].null_rows == 1 and p["a"].invalid_integer == 1 and p["a"].invalid_string == 0
    assert p["d"].invalid_date == 1 and p["d"].invalid_integer == 2


def test_distinct_street_estimates_within_five_percent(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    exact = {r.borough: r.n for r in staged.groupBy("borough").agg(F.countDistinct("street_name").alias("n")).collect()}
    est = {r.borough: r.distinct_streets for r in approx.approx_distinct_streets_by_borough(staged).collect()}
    assert est.keys() == exact.keys()
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n


def test_time_quantiles_within_rank_error(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    minutes = staged.select("borough", (F.hour("crash_timestamp") * 60 + F.minute("crash_timestamp")).alias("m"))
    est = {r.borough: r for r in approx.approx_crash_time_quantiles(staged).collect()}
    by_borough = {}
    for r in minutes.collect():
        by_borough.setdefault(r.borough, []).append(r.m)
    for b, values in by_borough.items():
        n = len(values)
        for q, v in [(0.25, est[b].p25_minute), (0.5, est[b].p50_minute), (0.75, est[b].p75_minute)]:
            at_most = sum(x <= v for x in values) / n
            below = sum(x < v for x in values) / n
            assert below - 0.01 <= q <= at_most + 0.01


def test_frequent_streets_are_exact(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    n = staged.count()
    counts = staged.groupBy("borough", "street_name").count().collect()
    want = {(r.borough, r.street_name): r["count"] for r in counts if r["count"] >= 0.01 * n}
    got = {(r.borough, r.street_name): r.accidents for r in approx.frequent_streets(staged, 0.01).collect()}
    assert got == want


def test_sample_size_and_membership(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    n = staged.count()
    sample = approx.sample_crashes(staged, 0.01, seed=3)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.0099)
    assert sample.exceptAll(staged).count() == 0


def test_street_spelling_variants(spark):
    # made-up streets: padded, doubled inner space, lower case and a no-break space
    rows = [(11207, "Brooklyn", s) for s in ["1 AVENUE", "1 AVENUE   ", "1  AVENUE", "1 avenue", "1 AVENUE ", "2 AVENUE"]]
    rows.append((11208, "Brooklyn", " 1 AVENUE"))
    location = spark.createDataFrame(rows, "zip_code bigint, borough string, street_name string")
    got = quality.street_spelling_variants(location).collect()
    assert len(got) == 1 and got[0].zip_code == 11207 and got[0].spellings == 5


def test_key_collisions_report_shared_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c")], "k bigint, v string")
    got = quality.key_collisions(df, "dim", "k", ["v"]).collect()
    assert [(r.dimension, r.key, r.distinct_values) for r in got] == [("dim", 1, 2)]


def test_injury_total_mismatches(spark):
    from crashlens.operators.cleaning import clean_crashes

    rows = [crash(1, injured=2), crash(2, injured=3, number_of_motorist_injured=1)]
    staged = models.staging_accidents(clean_crashes(raw_rows(spark, rows)))
    got = quality.injury_total_mismatches(staged).collect()
    assert [(r.collision_id, r.persons_injured, r.group_injured) for r in got] == [(2, 3, 1)]
