"""Invariants of the star schema over the landed tables and over made-up unique ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.operators import cleaning, joins, models
from crashlens.plans.workspace import staged_crashes
from crashlens.schema import MEASURES
from tests.fixtures import crash, raw_rows


def test_fact_totals_equal_staged_totals(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    fact = models.accidents_fact(staged)
    staged_sums = staged.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    fact_sums = fact.agg(*[F.sum(f"total_{m}").alias(m) for m in MEASURES]).first()
    assert staged_sums == fact_sums


def test_per_crash_models_keep_the_staged_row_count(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.01")
    n = staged.count()
    assert models.contributing_factors_dim(staged).count() == n
    assert models.vehicle_types_dim(staged).count() == n


def test_joins_keep_the_fact_row_count_with_unique_ids(spark):
    rows = [crash(i, date=f"0{1 + i % 9}/1{i % 10}/2021", zip_code=str(11200 + i % 7), street=f"{i % 5} AVENUE")
            for i in range(1, 60)]
    staged = models.staging_accidents(cleaning.clean_crashes(raw_rows(spark, rows)))
    fact = models.accidents_fact(staged)
    n = fact.count()
    assert n == 59
    assert joins.join_contributing_factors(fact, models.contributing_factors_dim(staged)).count() == n
    assert joins.join_vehicle_types(fact, models.vehicle_types_dim(staged)).count() == n
    located = joins.join_location(fact, staged, models.location_dim(staged))
    assert located.count() == n
    both = joins.denormalized_crashes(located, models.contributing_factors_dim(staged), models.vehicle_types_dim(staged))
    assert both.count() == n
