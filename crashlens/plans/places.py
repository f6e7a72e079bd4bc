"""Jobs over the coordinates and street names of crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.dates import parse_date
from crashlens.operators import hotspots, places, street_names
from crashlens.operators import near_repeats as repeats
from crashlens.plans.workspace import new_workspace, raw_crashes, staged_crashes
from crashlens.sources.tables import materialize_table


def locate_unplaced_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes without borough or ZIP code, with the area of the nearest crash that has both, and the distance to it.

    A crash that has one of the two only looks at crashes with the same value.
    """
    ws = new_workspace(spark, "unplaced")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.table(materialize_table(df, ws.table(name)))

    crashes = written(places.crash_places(raw_crashes(spark, data_dir)), "places")
    has_area = F.col("borough").isNotNull() & F.col("zip_code").isNotNull()
    placed = crashes.where(has_area).select("x", "y", "z", "borough", "zip_code").distinct()
    known = written(places.neighbour_groups(placed, "box", places.PLACE_BITS), "known_places")
    unplaced = crashes.where(~has_area).withColumn("scope", places.search_scope())
    searches = written(places.neighbour_groups(unplaced.select("scope", "x", "y", "z").distinct(), "search_group", places.SEARCH_BITS, "scope"), "searches")
    boxes = written(places.place_boxes(known), "boxes")
    areas = places.nearest_areas(searches, written(places.boxes_around(searches, boxes), "boxes_around"), known)
    return unplaced.drop("borough", "zip_code").join(areas, ["scope", "x", "y", "z"]).select("collision_id", "area.borough", "area.zip_code", "distance_m")


def near_repeat_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crash, how many others happened within 200 m and seven days of it, before or after."""
    ws = new_workspace(spark, "near_repeats")
    day = parse_date(F.col("crash_date").cast("string")).alias("crash_date")
    crashes = materialize_table(places.crash_places(raw_crashes(spark, data_dir), day).where("crash_date IS NOT NULL"), ws.table("places"))
    spots = materialize_table(repeats.crash_spots(spark.table(crashes)), ws.table("spots"))
    return repeats.near_repeats(spark.table(spots))


def crash_hotspots(spark: SparkSession, data_dir: str, metres: float = 150, at_least: int = 5, per_10_000: int = 3) -> DataFrame:
    """Places where crashes cluster: chains of points that each have many crashes within ``metres``."""
    ws = new_workspace(spark, "hotspots")

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.table(materialize_table(df, ws.table(name)))

    fatal = F.coalesce(F.col("number_of_persons_killed") > 0, F.lit(False)).alias("fatal")
    kept = [fatal, places.degrees("latitude").alias("latitude"), places.degrees("longitude").alias("longitude")]
    crashes = written(places.crash_places(raw_crashes(spark, data_dir), *kept), "places")
    dense = written(hotspots.dense_points(crashes, metres, at_least, per_10_000), "dense_points")
    links = written(hotspots.linked_cells(dense, metres), "links")
    groups = hotspots.smallest_linked(links, lambda df, step: written(df, f"links_{step}"))
    missed = written(hotspots.missed_links(dense, groups, metres), "missed_links")
    if not missed.isEmpty():
        groups = hotspots.smallest_linked(groups.union(missed), lambda df, step: written(df, f"all_links_{step}"))
    return hotspots.hotspots(crashes, dense, groups)


# DuckDB SQL that compares all rows and follows their links one by one.
CRASH_HOTSPOTS_SQL = r"""WITH RECURSIVE parsed AS (
  SELECT collision_id, number_of_persons_killed > 0 AS fatal, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM crash_records
), usable AS MATERIALIZED (
  SELECT * FROM parsed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
), points AS MATERIALIZED (
  SELECT row_number() OVER () AS p, lat, lon, list(DISTINCT collision_id) AS ids FROM usable GROUP BY lat, lon
), near AS MATERIALIZED (
  SELECT a.p, b.p AS q, b.ids FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
  WHERE 2 * 6371000 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)) <= 150
), dense AS MATERIALIZED (
  SELECT p FROM (SELECT p, unnest(ids) AS id FROM near) GROUP BY p
  HAVING count(DISTINCT id) >= 5 AND count(DISTINCT id) * 10000 >= 3 * (SELECT count(DISTINCT collision_id) FROM usable)
), links AS MATERIALIZED (
  SELECT p, q FROM near WHERE p IN (FROM dense) AND q IN (FROM dense)
), reached AS (
  SELECT p, p AS q FROM dense UNION SELECT r.p, l.q FROM reached r JOIN links l ON l.p = r.q
), grouped AS (SELECT p, min(q) AS hotspot FROM reached GROUP BY p)
SELECT min(collision_id) AS first_collision_id, count(DISTINCT collision_id) AS crashes, count(DISTINCT collision_id) FILTER (WHERE fatal) AS fatal_crashes,
  min(lat) AS south, max(lat) AS north, min(lon) AS west, max(lon) AS east
FROM grouped JOIN points USING (p) JOIN usable USING (lat, lon) GROUP BY hotspot"""


# DuckDB SQL that compares all crashes of neighbouring days.
NEAR_REPEAT_CRASHES_SQL = r"""WITH parsed AS (
  SELECT DISTINCT collision_id, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon,
    CASE WHEN regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(crash_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(crash_date, '%Y-%m-%d')::DATE END AS day
  FROM crash_records
), usable AS (
  SELECT * FROM parsed WHERE day IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
), pairs AS (
  SELECT DISTINCT a.collision_id, b.collision_id AS other
  FROM (SELECT *, unnest(range(-7, 8)) AS gap FROM usable) a JOIN usable b ON b.day = a.day + CAST(gap AS INTEGER) AND a.collision_id <> b.collision_id
  WHERE 2 * 6371000 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)) <= 200
)
SELECT collision_id, count(other) AS near_repeats FROM (SELECT DISTINCT collision_id FROM usable) LEFT JOIN pairs USING (collision_id) GROUP BY 1"""


# DuckDB SQL that compares every crash without an area with every crash that has one.
LOCATE_UNPLACED_CRASHES_SQL = r"""WITH parsed AS (
  SELECT collision_id,
    array_to_string(list_transform(string_split(lower(nullif(borough, '')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS borough,
    TRY_CAST(nullif(regexp_extract(trim(zip_code, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS zip_code,
    TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM crash_records
), usable AS (
  SELECT * FROM parsed WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
), unplaced AS (
  SELECT *, row_number() OVER () AS n FROM usable WHERE borough IS NULL OR zip_code IS NULL
), pairs AS (
  SELECT u.n, u.collision_id, p.borough, p.zip_code,
    2 * 6371000 * asin(sqrt(sin(radians(p.lat - u.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(u.lat)) * sin(radians(p.lon - u.lon) / 2) ** 2)) AS distance_m
  FROM unplaced u JOIN usable p ON p.borough IS NOT NULL AND p.zip_code IS NOT NULL
    AND coalesce(u.borough = p.borough, true) AND coalesce(u.zip_code = p.zip_code, true)
), near AS (
  SELECT *, min(distance_m) OVER (PARTITION BY n) AS nearest_m FROM pairs
)
SELECT any_value(collision_id) AS collision_id, arg_min(borough, (zip_code, borough)) AS borough, min(zip_code) AS zip_code, min(nearest_m) AS distance_m
FROM near WHERE distance_m <= nearest_m + 0.001 GROUP BY n"""


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of street names in one borough and ZIP code that differ by one or two letters, with the crashes of each."""
    names = materialize_table(street_names.area_names(staged_crashes(spark, data_dir)), new_workspace(spark, "street_names").table("names"))
    return street_names.similar_names(spark.table(names))
