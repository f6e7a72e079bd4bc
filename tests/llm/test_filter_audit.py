"""The filter audit against SQL that takes every document through every order, on small made-up texts."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd
import pytest

from crashlens.llm import filter_audit

_SHORT, _LONG = "few words", " ".join(f"w{i}" for i in range(250))
TEXTS = [
    None, "", _SHORT, _SHORT, _LONG, _LONG, _LONG, _LONG + " #", "A" * 40, "same " * 300, "same " * 300 + "$", _LONG.upper(), _LONG.upper() + " *",
    " \t\x0b", "a\u00a0b \x1c c", _LONG + "\n", "É" * 300,
]
LANGS = ["x", None, "", "y"]
LABELS = pd.DataFrame({"doc_id": [0, 4, 5, 6, 9, 12, 99], "quality": [1, 1, None, 1, 0, 1, 1], "toxic": [0, 1, 1, None, 1, 1, 0]}).astype("Int64")


def _check(spark, rows):
    docs = pd.DataFrame(rows, columns=["doc_id", "text", "lang"]).astype({"doc_id": "Int64", "text": object, "lang": object})
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'clash' AS part", "'clash' AS failed", "0 AS n").repartition(3)
    labels = spark.createDataFrame([tuple(None if pd.isna(v) else int(v) for v in r) for r in LABELS.itertuples(index=False)], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_filters(frame, labels).collect()]
    with duckdb.connect() as db:
        db.register("documents", docs)
        db.register("labels", LABELS)
        assert Counter(found) == Counter(db.sql(filter_audit.FILTER_AUDIT_SQL).fetchall())
    return found


def test_audit_equals_all_documents_through_all_orders(spark):
    rows = [(i, t, LANGS[i % 4]) for i, t in enumerate(TEXTS)]
    found = _check(spark, [*rows, rows[4], rows[4], (None, _LONG, "y"), (None, "new", "y")])
    assert len(found) == 3 * 120 * 5


def test_many_parts_are_all_audited(spark):
    cells = spark.range(3_200).selectExpr("CAST(id AS STRING) AS part", "1 AS failed", "2L AS n", "0L AS good", "0L AS toxic")
    assert filter_audit.measure_prefixes(cells).count() == 3_200 * 325


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_tiny_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 600 * len(rows)
