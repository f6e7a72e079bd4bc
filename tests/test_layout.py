"""The layout for filters on several columns: rows unchanged, few files for each value, other files left closed."""

from __future__ import annotations

from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import pytest

from crashlens.plans.warehouse import FILTER_COLUMNS, multi_column_layout
from crashlens.plans.workspace import cleaned_crashes, new_workspace
from crashlens.sources.layout import files_by_value, rows_with_value, store_layout


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_few_files_for_each_value(spark, data_root, folder):
    found = multi_column_layout(spark, f"{data_root}/{folder}").collect()
    rows = cleaned_crashes(spark, f"{data_root}/{folder}").select(FILTER_COLUMNS).collect()
    assert {(r.column_name, r.value): r.row_count for r in found} == Counter((c, str(r[c])) for r in rows for c in FILTER_COLUMNS)
    excess = defaultdict(list)
    for r in found:
        assert r.files == min(64, len(rows)) and 1 <= r.files_read <= r.files
        excess[r.column_name].append(r.files_read / r.files - r.row_count / len(rows))
    assert all(sum(e) / len(e) <= 0.4 for e in excess.values())


def test_files_without_the_value_stay_closed(spark, data_root):
    ws = new_workspace(spark, "layout_test")
    cleaned_crashes(spark, f"{data_root}/sf0.001").write.parquet(ws.path("cleaned"))
    cleaned = spark.read.parquet(ws.path("cleaned"))
    table = store_layout(cleaned, ws.table("crashes"), FILTER_COLUMNS)
    stored = spark.table(table)
    assert Counter(stored.collect()) == Counter(cleaned.collect())

    files = {f.file: f for f in spark.table(f"{table}_files").collect()}
    paths = {p.rsplit("/", 1)[1]: p for p in (unquote(urlparse(f).path) for f in stored.inputFiles())}
    assert files.keys() == paths.keys()
    for column in FILTER_COLUMNS:
        value = cleaned.groupBy(column).count().orderBy("count", column).first()[0]
        counted = files_by_value(spark, table, [column]).where(f"value = '{value}'").first()
        assert counted.files_read == sum(f[f"{column}_low"] <= value <= f[f"{column}_high"] for f in files.values())
    # a file that cannot hold the value is damaged on purpose: reading it would fail
    closed = next(name for name, f in files.items() if not f[f"{column}_low"] <= value <= f[f"{column}_high"])
    with open(paths[closed], "r+b") as damaged:
        damaged.write(b"damaged for the test" * 50)
        damaged.truncate(1000)
    assert Counter(rows_with_value(spark, table, column, value).collect()) == Counter(r for r in cleaned.collect() if r[column] == value)


def test_no_rows_and_one_crowded_value(spark):
    ws = new_workspace(spark, "layout_test")
    spark.createDataFrame([], "borough string, n int").write.parquet(ws.path("none"))
    store_layout(spark.read.parquet(ws.path("none")), ws.table("none"), ["borough", "n"])
    assert files_by_value(spark, ws.table("none"), ["borough", "n"]).count() == 0

    spark.range(5000).selectExpr("'BRONX' AS borough", "CAST(NULL AS INT) AS n").write.parquet(ws.path("one"))
    store_layout(spark.read.parquet(ws.path("one")), ws.table("one"), ["borough", "n"])
    sizes = [f.rows for f in spark.table(ws.table("one") + "_files").collect()]
    assert sum(sizes) == 5000 and len(sizes) == 64 and max(sizes) < 400
    assert [tuple(r) for r in files_by_value(spark, ws.table("one"), ["borough", "n"]).collect()] == [("borough", "BRONX", 5000, 64, 64)]
