"""Neighborhood alerts at their limits, and value shapes of odd texts."""

from __future__ import annotations

from crashlens.operators.quality import value_shapes
from crashlens.operators.reports import neighborhood_alerts


def _alerts(spark, areas: dict[str, list[int]]) -> set:
    """Alerts for areas with the given numbers of crashes in each month from January 2020 on."""
    days = [(b, 1, f"{2020 + m // 12}-{m % 12 + 1:02d}-15") for b, counts in areas.items() for m, n in enumerate(counts) for _ in range(n)]
    staged = spark.createDataFrame(days, "borough string, zip_code bigint, day string").selectExpr("borough", "zip_code", "date(day) AS crash_date")
    return {(r.borough, str(r.crash_month), r.accidents, r.usual_accidents) for r in neighborhood_alerts(staged).collect()}


def test_only_months_above_the_limit(spark):
    year = [0, 2] * 6  # mean 1, standard deviation 1: the limit is exactly 4
    assert _alerts(spark, {"Equal": [1] + year + [4], "Above": [1] + year + [5]}) == {("Above", "2021-02-01", 5, 1.0)}


def test_months_before_the_first_crash_count_as_none(spark):
    assert _alerts(spark, {"Old": [1] * 13, "New": [0] * 12 + [3], "Few": [0] * 12 + [2]}) == {("New", "2021-01-01", 3, 0.0)}
    assert _alerts(spark, {"Short": [1] * 11 + [9]}) == set()
    assert _alerts(spark, {}) == set()


def test_shapes_of_odd_texts(spark):
    values = ["03/14/2021", "11208.0", "Box Truck ", "Éé9 x", "٤", "𝒳y", "", None, "04/01/2021", None]
    df = spark.createDataFrame([(v, 1) for v in values], "made_up string, n int")
    assert {(r.shape, r.row_count, r.example) for r in value_shapes(df).collect()} == {
        ("99/99/9999", 2, "03/14/2021"), ("99999.9", 1, "11208.0"), ("A A ", 1, "Box Truck "), ("A9 A", 1, "Éé9 x"),
        ("٤", 1, "٤"), ("A", 1, "𝒳y"), ("", 1, ""), (None, 2, None),
    }
