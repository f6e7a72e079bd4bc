"""Similar street names against a comparison of all names of an area."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from crashlens.operators import street_names
from crashlens.plans import places
from crashlens.plans.workspace import staged_crashes


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(rows) -> set:
    counts = Counter((r.borough, r.zip_code, " ".join(r.street_name.lower().split())) for r in rows)
    areas, found = {}, set()
    for borough, zip_code, name in counts:
        if name:
            areas.setdefault((borough, zip_code), []).append(name)
    for area, names in areas.items():
        for a, b in combinations(sorted(names), 2):
            if abs(len(a) - len(b)) <= 2 and re.findall("[0-9]+", a) == re.findall("[0-9]+", b) and (d := _distance(a, b)) <= 2:
                found.add((*area, a, b, d, counts[(*area, a)], counts[(*area, b)]))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crash_tables(spark, data_root, folder):
    found = [tuple(r) for r in places.similar_street_names(spark, f"{data_root}/{folder}").collect()]
    expected = _all_pairs(staged_crashes(spark, f"{data_root}/{folder}").select("borough", "zip_code", "street_name").collect())
    assert len(found) == len(set(found)) and set(found) == expected


def test_short_accented_and_padded_names(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("aé1  𝄞B", k=rng.randint(0, 7))) for _ in range(250)] + ["41 Street", "42 Street", "41  Stret ", "main road", "mani road"]
    rows = spark.createDataFrame([("Bronx", 10451 + i % 2, n) for i, n in enumerate(names)], "borough string, zip_code bigint, street_name string")
    found = {tuple(r) for r in street_names.similar_names(street_names.area_names(rows)).collect()}
    assert found == _all_pairs(rows.collect()) and len(found) > 100


def test_parts_are_never_sent_whole_to_every_task(spark):
    """Each name has many parts, so a table of names that looks small enough to copy everywhere is not."""
    rows = spark.createDataFrame([("Bronx", 10451, "main road"), ("Bronx", 10451, "mani road")], "borough string, zip_code bigint, street_name string")
    pairs = street_names.similar_names(street_names.area_names(rows))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString() and pairs.count() == 1
