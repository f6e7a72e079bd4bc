"""Distinct streets of month ranges against exact counts."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import duckdb
import pytest

from crashlens.plans import street_counts
from crashlens.plans.workspace import STAGED_CRASHES_SQL, new_workspace, staged_crashes

EXACT = f"""{STAGED_CRASHES_SQL}, names AS (SELECT DISTINCT borough, street_name, CAST(date_trunc('month', crash_date) AS DATE) AS month FROM staged),
months AS (SELECT DISTINCT month FROM names)
SELECT borough, a.month, b.month, count(DISTINCT street_name)
FROM months a JOIN months b ON a.month <= b.month JOIN names n ON n.month BETWEEN a.month AND b.month GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_range_within_five_percent(spark, data_root, folder):
    found = {tuple(r)[:3]: r.distinct_streets for r in street_counts.distinct_streets_in_any_range(spark, f"{data_root}/{folder}").collect()}
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW crash_records AS FROM '{data_root}/{folder}/crash_records.parquet'")
        exact = {r[:3]: r[3] for r in db.sql(EXACT).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_new_month_leaves_other_summaries(spark, data_root):
    staged = staged_crashes(spark, f"{data_root}/sf0.001")
    table = new_workspace(spark, "street_counts_test").table("summaries")

    def files():
        return {p: os.stat(p).st_mtime_ns for p in (unquote(urlparse(f).path) for f in spark.table(table).inputFiles())}

    street_counts.store_summaries(staged.where("crash_date BETWEEN '2020-01-01' AND '2020-04-30'"), table)
    before = files()
    street_counts.store_summaries(staged.where("crash_date BETWEEN '2020-05-01' AND '2020-05-31'"), table)
    assert before.items() < files().items()
    assert {str(r.crash_month) for r in spark.table(table).collect()} == {f"2020-0{m}-01" for m in range(1, 6)}
