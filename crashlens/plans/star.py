"""Star-schema jobs: staging view, fact and dimension tables, keys, joins and data tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import joins, models, quality, reports
from crashlens.plans.workspace import STAGED_CRASHES_SQL, cleaned_crashes, new_workspace, staged_crashes
from crashlens.schema import FACT, FACTOR_DIM, LOCATION_DIM, MODELS, STAGING, UNIQUE_ID_MODELS, VEHICLE_DIM
from crashlens.sources.raw import read_table
from crashlens.sources.tables import materialize_table, materialize_view


def build_models(spark: SparkSession, cleaned: DataFrame, database: str, view_name: str = STAGING) -> dict[str, str]:
    """Publish staging as a view over ``cleaned`` and write the four models as tables of ``database``.

    Returns the table (or view) name of each model.
    """
    view = materialize_view(models.staging_accidents(cleaned), view_name)
    staged = spark.table(view)
    names = {STAGING: view}
    for name, df in models.star_schema(staged).items():
        names[name] = materialize_table(df, f"{database}.{name}")
    return names


def build_star_schema_job(spark: SparkSession, cleaned: DataFrame, database: str) -> DataFrame:
    """Build staging and the four models, then run the collision-id uniqueness tests.

    Returns ``(model, row_count, duplicate_keys)``; a nonzero ``duplicate_keys`` is a
    failed test that is reported, not raised.
    """
    names = build_models(spark, cleaned, database)
    parts = []
    for model in MODELS:
        df = spark.table(names[model])
        count = df.select(F.count(F.lit(1))).scalar()
        if model in UNIQUE_ID_MODELS:
            dup = quality.check_unique(df, "collision_id").select(F.count(F.lit(1))).scalar()
        else:
            dup = F.lit(None).cast("bigint")
        parts.append(
            spark.range(1).select(F.lit(model).alias("model"), count.alias("row_count"), dup.alias("duplicate_keys"))
        )
    checks = spark.table(materialize_table(reduce(DataFrame.unionByName, parts), f"{database}.star_schema_checks"))
    return checks.orderBy(F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model")))


def _model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ws = new_workspace(spark, name)
    built = models.star_schema(staged_crashes(spark, data_dir))[name]
    return spark.table(materialize_table(built, ws.table(name)))


def _written_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows over a written cleaned table, for jobs that read them several times: the feed is parsed once."""
    ws = new_workspace(spark, "staging")
    return models.staging_accidents(spark.table(materialize_table(cleaned_crashes(spark, data_dir), ws.table("cleaned"))))


def staging_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view of the cleaned feed, published under the name ``staging_accidents``."""
    return spark.table(materialize_view(staged_crashes(spark, data_dir), STAGING))


def accidents_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash fact table, written as a table."""
    return _model(spark, data_dir, FACT)


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension, written as a table."""
    return _model(spark, data_dir, LOCATION_DIM)


def contributing_factors_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contributing-factor dimension, written as a table."""
    return _model(spark, data_dir, FACTOR_DIM)


def vehicle_types_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle-type dimension, written as a table."""
    return _model(spark, data_dir, VEHICLE_DIM)


def location_dim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension rows with their integer key."""
    return models.location_dim_keys(models.location_dim(staged_crashes(spark, data_dir)))


def factor_dim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributing-factor dimension rows with their integer key."""
    return models.factor_dim_keys(models.contributing_factors_dim(staged_crashes(spark, data_dir)))


def vehicle_dim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-type dimension rows with their integer key."""
    return models.vehicle_dim_keys(models.vehicle_types_dim(staged_crashes(spark, data_dir)))


def join_contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their contributing factor."""
    staged = _written_staging(spark, data_dir)
    return joins.join_contributing_factors(models.accidents_fact(staged), models.contributing_factors_dim(staged))


def join_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their first vehicle's type."""
    staged = _written_staging(spark, data_dir)
    return joins.join_vehicle_types(models.accidents_fact(staged), models.vehicle_types_dim(staged))


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with their staged locations."""
    staged = _written_staging(spark, data_dir)
    return joins.join_location(models.accidents_fact(staged), staged, models.location_dim(staged))


def denormalized_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with location, contributing factor and vehicle type attached."""
    staged = _written_staging(spark, data_dir)
    located = joins.join_location(models.accidents_fact(staged), staged, models.location_dim(staged))
    return joins.denormalized_crashes(
        located, models.contributing_factors_dim(staged), models.vehicle_types_dim(staged)
    )


def fatal_crashes_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadly fact rows and deaths per contributing factor."""
    return reports.fatal_crashes_by_factor(join_contributing_factors(spark, data_dir))


def injuries_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, injuries and deaths per first-vehicle type."""
    return reports.injuries_by_vehicle_type(join_vehicle_types(spark, data_dir))


def zip_codes_in_several_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes the location dimension places in more than one borough."""
    return reports.zip_codes_in_several_boroughs(models.location_dim(staged_crashes(spark, data_dir)))


def check_unique_collision_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated collision ids in the fact and the two per-crash dimensions."""
    built = models.star_schema(_written_staging(spark, data_dir))
    return quality.check_unique_collision_ids({m: built[m] for m in UNIQUE_ID_MODELS})


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the four model tables from the warehouse table, then test them."""
    from crashlens.plans.warehouse import load_warehouse_job

    ws = new_workspace(spark, "star_schema")
    warehouse = load_warehouse_job(spark, read_table(spark, data_dir, "crash_records"), ws)
    return build_star_schema_job(spark, spark.table(warehouse), ws.database)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every documented model column against the built models."""
    ws = new_workspace(spark, "column_types")
    cleaned = materialize_table(cleaned_crashes(spark, data_dir), ws.table("cleaned"))
    names = build_models(spark, spark.table(cleaned), ws.database)
    documented = read_table(spark, data_dir, "model_columns")
    return quality.check_column_types(documented, {m: spark.table(t) for m, t in names.items()})


# DuckDB SQL stating each model's and join's result over crash_records, used to test the jobs above.
_FACT_SQL = """SELECT collision_id, crash_date, crash_time, crash_timestamp,
    sum(persons_injured) AS total_persons_injured, sum(persons_killed) AS total_persons_killed,
    sum(pedestrians_injured) AS total_pedestrians_injured, sum(pedestrians_killed) AS total_pedestrians_killed,
    sum(cyclists_injured) AS total_cyclists_injured, sum(cyclists_killed) AS total_cyclists_killed,
    sum(motorists_injured) AS total_motorists_injured, sum(motorists_killed) AS total_motorists_killed
  FROM staged GROUP BY 1, 2, 3, 4"""
_FACT_COLS_SQL = """f.collision_id, f.crash_date, f.crash_time, f.crash_timestamp, f.total_persons_injured,
    f.total_persons_killed, f.total_pedestrians_injured, f.total_pedestrians_killed, f.total_cyclists_injured,
    f.total_cyclists_killed, f.total_motorists_injured, f.total_motorists_killed"""
_STAR_SQL = f"""{STAGED_CRASHES_SQL}, fact AS (
  {_FACT_SQL}
), location AS (
  SELECT DISTINCT zip_code, borough, street_name FROM staged
), bridge AS (
  SELECT DISTINCT collision_id, crash_timestamp, zip_code, borough, street_name FROM staged
), located AS (
  SELECT {_FACT_COLS_SQL}, l.zip_code, l.borough, l.street_name
  FROM fact f JOIN bridge b ON f.collision_id = b.collision_id AND f.crash_timestamp = b.crash_timestamp
  JOIN location l ON l.zip_code = b.zip_code AND l.borough = b.borough AND l.street_name = b.street_name
)"""
_KEY_SQL = "CAST(('0x' || substr(md5({}), 1, 15)) AS BIGINT)"

STAGING_ACCIDENTS_SQL = f"{STAGED_CRASHES_SQL} SELECT * FROM staged"
ACCIDENTS_FACT_SQL = f"{STAGED_CRASHES_SQL} {_FACT_SQL}"
LOCATION_DIM_SQL = f"{STAGED_CRASHES_SQL} SELECT DISTINCT zip_code, borough, street_name FROM staged"
CONTRIBUTING_FACTORS_DIM_SQL = f"{STAGED_CRASHES_SQL} SELECT collision_id, contributing_factor FROM staged"
VEHICLE_TYPES_DIM_SQL = f"{STAGED_CRASHES_SQL} SELECT collision_id, vehicle_type FROM staged"
LOCATION_DIM_KEYS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT zip_code, borough, street_name, "
    + _KEY_SQL.format("CAST(zip_code AS VARCHAR) || '-' || borough || '-' || street_name")
    + " AS dim_location_key FROM (SELECT DISTINCT zip_code, borough, street_name FROM staged)"
)
FACTOR_DIM_KEYS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT collision_id, contributing_factor, "
    + _KEY_SQL.format("contributing_factor")
    + " AS dim_contributing_factors_key FROM staged"
)
VEHICLE_DIM_KEYS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT collision_id, vehicle_type, "
    + _KEY_SQL.format("vehicle_type")
    + " AS dim_vehicle_types_key FROM staged"
)
JOIN_CONTRIBUTING_FACTORS_SQL = (
    f"{_STAR_SQL} SELECT {_FACT_COLS_SQL}, s.contributing_factor FROM fact f JOIN staged s USING (collision_id)"
)
JOIN_VEHICLE_TYPES_SQL = f"{_STAR_SQL} SELECT {_FACT_COLS_SQL}, s.vehicle_type FROM fact f JOIN staged s USING (collision_id)"
JOIN_LOCATION_SQL = f"{_STAR_SQL} SELECT * FROM located"
DENORMALIZED_CRASHES_SQL = f"""{_STAR_SQL}
SELECT l.*, c.contributing_factor, v.vehicle_type
FROM located l JOIN (SELECT collision_id, contributing_factor FROM staged) c USING (collision_id)
JOIN (SELECT collision_id, vehicle_type FROM staged) v USING (collision_id)"""
FATAL_CRASHES_BY_FACTOR_SQL = f"""{_STAR_SQL}
SELECT s.contributing_factor, count(*) FILTER (WHERE f.total_persons_killed > 0) AS fatal_crashes,
       sum(f.total_persons_killed) AS persons_killed
FROM fact f JOIN staged s USING (collision_id) GROUP BY 1"""
INJURIES_BY_VEHICLE_TYPE_SQL = f"""{_STAR_SQL}
SELECT s.vehicle_type, count(*) AS crashes, sum(f.total_persons_injured) AS persons_injured,
       sum(f.total_persons_killed) AS persons_killed
FROM fact f JOIN staged s USING (collision_id) GROUP BY 1"""
ZIP_CODES_IN_SEVERAL_BOROUGHS_SQL = f"""{_STAR_SQL}
SELECT zip_code, count(DISTINCT borough) AS boroughs, list_sort(list(DISTINCT borough)) AS borough_list
FROM location GROUP BY 1 HAVING count(DISTINCT borough) > 1"""
CHECK_UNIQUE_COLLISION_IDS_SQL = f"""{_STAR_SQL}
SELECT 'accidents_fact' AS model, collision_id, count(*) AS row_count FROM fact GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'contributing_factors_dim', collision_id, count(*) FROM staged GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'vehicle_types_dim', collision_id, count(*) FROM staged GROUP BY 2 HAVING count(*) > 1"""
BUILD_STAR_SCHEMA_SQL = f"""{_STAR_SQL}
SELECT 'staging_accidents' AS model, (SELECT count(*) FROM staged) AS row_count, CAST(NULL AS BIGINT) AS duplicate_keys
UNION ALL SELECT 'accidents_fact', (SELECT count(*) FROM fact),
  (SELECT count(*) FROM (SELECT collision_id FROM fact GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'location_dim', (SELECT count(*) FROM location), NULL
UNION ALL SELECT 'contributing_factors_dim', (SELECT count(*) FROM staged),
  (SELECT count(*) FROM (SELECT collision_id FROM staged GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'vehicle_types_dim', (SELECT count(*) FROM staged),
  (SELECT count(*) FROM (SELECT collision_id FROM staged GROUP BY 1 HAVING count(*) > 1))"""


def injury_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged crashes whose persons totals disagree with the sum of the three road-user groups."""
    return quality.injury_total_mismatches(staged_crashes(spark, data_dir))


def street_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-dimension streets stored in several spellings within one borough and ZIP code."""
    return quality.street_spelling_variants(models.location_dim(staged_crashes(spark, data_dir)))


def dimension_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys shared by different descriptive values; empty unless the 60-bit hash collides."""
    staged = staged_crashes(spark, data_dir)
    location = models.location_dim_keys(models.location_dim(staged))
    factors = models.factor_dim_keys(models.contributing_factors_dim(staged))
    vehicles = models.vehicle_dim_keys(models.vehicle_types_dim(staged))
    return (
        quality.key_collisions(location, LOCATION_DIM, "dim_location_key", ["zip_code", "borough", "street_name"])
        .unionByName(
            quality.key_collisions(factors, FACTOR_DIM, "dim_contributing_factors_key", ["contributing_factor"])
        )
        .unionByName(quality.key_collisions(vehicles, VEHICLE_DIM, "dim_vehicle_types_key", ["vehicle_type"]))
    )


INJURY_TOTAL_MISMATCHES_SQL = f"""{STAGED_CRASHES_SQL}
SELECT collision_id, crash_date, persons_injured,
  pedestrians_injured + cyclists_injured + motorists_injured AS group_injured, persons_killed,
  pedestrians_killed + cyclists_killed + motorists_killed AS group_killed
FROM staged
WHERE persons_injured IS DISTINCT FROM pedestrians_injured + cyclists_injured + motorists_injured
   OR persons_killed IS DISTINCT FROM pedestrians_killed + cyclists_killed + motorists_killed"""
_SPACE_SQL = "[ \t\r\n\u00a0]"
STREET_SPELLING_VARIANTS_SQL = f"""{STAGED_CRASHES_SQL}, keyed AS (
  SELECT zip_code, borough, street_name,
    lower(regexp_replace(regexp_replace(street_name, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'),
      '{_SPACE_SQL}+', ' ', 'g')) AS street_key
  FROM (SELECT DISTINCT zip_code, borough, street_name FROM staged)
)
SELECT zip_code, borough, street_key, count(DISTINCT street_name) AS spellings,
  list_sort(list(DISTINCT street_name)) AS variants
FROM keyed GROUP BY 1, 2, 3 HAVING count(DISTINCT street_name) > 1"""
DIMENSION_KEY_COLLISIONS_SQL = f"""{STAGED_CRASHES_SQL}, loc AS (
  SELECT DISTINCT {_KEY_SQL.format("CAST(zip_code AS VARCHAR) || '-' || borough || '-' || street_name")} AS k,
    zip_code, borough, street_name FROM staged
), fac AS (
  SELECT DISTINCT {_KEY_SQL.format("contributing_factor")} AS k, contributing_factor FROM staged
), veh AS (
  SELECT DISTINCT {_KEY_SQL.format("vehicle_type")} AS k, vehicle_type FROM staged
)
SELECT 'location_dim' AS dimension, k AS key, count(*) AS distinct_values FROM loc GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'contributing_factors_dim', k, count(*) FROM fac GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'vehicle_types_dim', k, count(*) FROM veh GROUP BY k HAVING count(*) > 1"""
