"""Crashes near a point, counted in blocks, against a comparison of all pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from crashlens.operators import hotspots
from crashlens.operators.near_counts import count_near
from crashlens.operators.near_repeats import chord_length
from crashlens.plans import places
from tests.fixtures import crash, raw_rows


@pytest.mark.parametrize("size", [3, 4_000])
def test_counts_of_all_pairs(size):
    """Some ids have several points, and many points are the same."""
    rng, chord = np.random.default_rng(size), chord_length(150)
    lat, lon = np.radians(40.7 + rng.uniform(0, 0.008, size).round(5)), np.radians(-74 + rng.normal(0, 0.003, size).round(5))
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    n, ids = rng.integers(1, 4, size), pd.Series(np.where(rng.random(size) < 0.1, rng.integers(0, 50, size), np.nan))
    asked = points[: size // 2 + 1]
    near = ((asked[:, None] - points[None]) ** 2).sum(axis=2) <= chord * chord
    single = ids.isna().to_numpy()
    expected = near[:, single] @ n[single] + [ids[row].nunique() for row in near]
    assert (count_near(asked, points, n, ids, chord) == expected).all()


def test_a_crowded_block_is_counted_in_lots(spark, tmp_path, monkeypatch):
    """A block with more crashes than a task compares at once gives the same hotspots; two hotspots lie just out of reach of each other."""
    monkeypatch.setattr(hotspots, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    spots = [(40.7, -74.0), (40.7033, -74.0), (40.71, -74.01)]
    rows = []
    for i in range(600):
        lat, lon = spots[i % 3]
        rows.append(crash(i if i % 7 else i % 20, latitude=f"{lat + rng.uniform(-9e-4, 9e-4):.7f}", longitude=f"{lon + rng.uniform(-9e-4, 9e-4):.7f}"))
    raw_rows(spark, rows).write.parquet(f"{tmp_path}/crash_records.parquet")
    found = sorted(map(tuple, places.crash_hotspots(spark, str(tmp_path)).collect()))
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW crash_records AS FROM '{tmp_path}/crash_records.parquet/*.parquet'")
        assert found and found == sorted(db.sql(places.CRASH_HOTSPOTS_SQL).fetchall())
