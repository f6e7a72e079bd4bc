"""Nearest places against a comparison of all pairs."""

from __future__ import annotations

import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from crashlens.operators import places as search
from crashlens.plans import places
from tests.fixtures import crash, raw_rows

_BOROUGHS, _ZIPS = ["BRONX", "QUEENS", "STATEN ISLAND", "", None], ["10451", "11207.0", "07030", "   ", None]


def _assert_all_pairs(data_dir: str, found: list) -> None:
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW crash_records AS FROM '{data_dir}/crash_records.parquet/*.parquet'")
        expected = sorted(db.sql(places.LOCATE_UNPLACED_CRASHES_SQL).fetchall())
    found = sorted(map(tuple, found))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-4 for a, b in zip(found, expected, strict=True))


def test_points_all_over_the_sphere(spark, tmp_path):
    """Dense spots, lone far points, poles, the date line, ties at one point and within a millimetre, and useless coordinates."""
    rng, rows = random.Random(4), []
    spots = [(40.7, -74.0), (90.0, 12.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (0.0, 5.0)]
    for i in range(900):
        lat, lon = spots[min(int(rng.expovariate(1)), 5)]
        spread = rng.choice([0, 1e-9, 1e-6, 1e-3, 1, 60])
        lat, lon = lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)
        rows.append(crash(i, borough=rng.choice(_BOROUGHS), zip_code=rng.choice(_ZIPS), latitude=f"{lat:.9f}", longitude=f"{lon:.9f}"))
    for i, (lat, lon) in enumerate([("0.0", "0"), (None, "1"), ("north", "1"), ("91", "0"), ("1", "-181"), ("NaN", "1"), ("", "")]):
        rows.append(crash(2_000 + i, borough=None, latitude=lat, longitude=lon))
    rows.append(crash(3_000, borough=None, zip_code="99999", latitude="1", longitude="1"))  # no placed crash has this ZIP code
    raw_rows(spark, rows + rows[:40]).repartition(3).write.parquet(f"{tmp_path}/crash_records.parquet")
    found = places.locate_unplaced_crashes(spark, str(tmp_path)).collect()
    assert len(found) > 300 and not {r.collision_id for r in found} & set(range(2_000, 3_001))
    _assert_all_pairs(str(tmp_path), found)


def test_searches_among_many_boxes(spark):
    """2,000 searches among 10,000 places in boxes of 16, against all distances."""
    points = spark.range(12_000).select("id", F.radians(40 + F.rand(1)).alias("lat"), F.radians(F.rand(2) - 74).alias("lon"))
    points = points.selectExpr("id", "cos(lat) * cos(lon) AS x", "cos(lat) * sin(lon) AS y", "sin(lat) AS z", "'' AS scope", "'Bronx' AS borough", "10451 AS zip_code").cache()
    known = search.neighbour_groups(points.where("id < 10000").drop("id", "scope"), "box", 4).cache()
    searches = search.neighbour_groups(points.where("id >= 10000").select("scope", "x", "y", "z"), "search_group", 4, "scope").cache()
    around = search.boxes_around(searches, search.place_boxes(known)).cache()
    groups, boxes = (df.select(c).distinct().count() for df, c in ((searches, "search_group"), (known, "box")))
    assert boxes >= 625 and around.count() < groups * boxes / 4
    found = search.nearest_areas(searches, around, known).select("x", "y", "z", "distance_m").toPandas().to_numpy()
    places_at = known.select("x", "y", "z").toPandas().to_numpy()
    nearest = [np.sqrt(((places_at - row[:3]) ** 2).sum(axis=1).min()) * search.EARTH_RADIUS_M for row in found]
    assert len(found) == 2_000 and np.allclose(nearest, found[:, 3], atol=1e-3)


def test_without_any_placed_crash(spark, tmp_path):
    raw_rows(spark, [crash(1, borough=None, latitude="1", longitude="1")]).write.parquet(f"{tmp_path}/crash_records.parquet")
    assert places.locate_unplaced_crashes(spark, str(tmp_path)).count() == 0


def test_near_repeats_in_a_dense_spot(spark, tmp_path):
    """Many crashes at one point, ids with several places and days, repeated rows, cell borders, unreadable dates and places."""
    rng, rows = random.Random(5), []
    for i in range(1_200):
        lat, lon = rng.choice([(40.7, -74.0), (40.7, -74.0), (0.0005, 180.0), (-0.0005, -180.0), (89.9999, 10.0)])
        spread = rng.choice([0, 0, 1e-3, 4e-3])
        place = {"latitude": f"{lat + rng.uniform(-spread, spread) * (lat < 89):.7f}", "longitude": f"{lon + rng.uniform(0, spread) * (abs(lon) < 180):.7f}"}
        rows.append(crash(i if i % 5 else i % 50, date=f"{rng.randint(1, 2):02d}/{rng.randint(1, 28):02d}/2020", **place))
    rows += [crash(5_000, date="02/30/2020", latitude="40.7", longitude="-74.0"), crash(5_001, latitude="0", longitude="0"), crash(5_002, latitude="-50", longitude="1")]
    raw_rows(spark, rows + rows[:60]).write.parquet(f"{tmp_path}/crash_records.parquet")
    found = {r.collision_id: r.near_repeats for r in places.near_repeat_crashes(spark, str(tmp_path)).collect()}
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW crash_records AS FROM '{tmp_path}/crash_records.parquet/*.parquet'")
        assert found == dict(db.sql(places.NEAR_REPEAT_CRASHES_SQL).fetchall())
    assert found[5_002] == 0 and max(found.values()) > 100 and sum(found.values()) % 2 == 0


def test_hotspots_along_a_chain(spark, tmp_path):
    """A long street of crashes is one hotspot; a far group, one repeated id, a group over the date line and lone crashes."""
    rows = [crash(i, killed=int(i % 50 == 0), latitude=f"{40 + (i % 70) * 0.0009:.6f}", longitude="-74") for i in range(100, 450)]
    rows += [crash(500 + i, latitude="41.5", longitude=f"{-74 + i * 1e-5:.6f}") for i in range(5)]
    rows += [crash(600, latitude="42", longitude="-74", injured=i) for i in range(9)]  # one id, so not dense
    rows += [crash(700 + i, latitude="10", longitude="179.9999" if i % 2 else "-179.9999") for i in range(6)]
    rows += [crash(800 + i, latitude=f"{-i}", longitude="20") for i in range(1, 5)]
    raw_rows(spark, rows + rows[:40]).write.parquet(f"{tmp_path}/crash_records.parquet")
    found = sorted(map(tuple, places.crash_hotspots(spark, str(tmp_path)).collect()))
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW crash_records AS FROM '{tmp_path}/crash_records.parquet/*.parquet'")
        assert found == sorted(db.sql(places.CRASH_HOTSPOTS_SQL).fetchall())
    assert [r[:3] for r in found] == [(100, 350, 7), (500, 5, 0), (700, 6, 0)]
