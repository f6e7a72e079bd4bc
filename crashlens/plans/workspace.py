"""Inputs and a fresh workspace (folder and database) for one run of a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.cleaning import clean_crashes
from crashlens.operators.models import staging_accidents
from crashlens.session import create_database, new_run_folder
from crashlens.sources.raw import read_table


@dataclass(frozen=True)
class Workspace:
    """Where one run writes: ``folder`` for files, ``database`` for tables (stored under the folder)."""

    folder: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, name: str) -> Workspace:
    """A fresh folder under the cluster's shared folder, and a database stored inside it."""
    folder = new_run_folder(spark, name)
    return Workspace(folder, create_database(spark, f"{folder}/tables"))


def raw_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw crash feed, ``crash_records``."""
    return read_table(spark, data_dir, "crash_records")


def cleaned_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the raw feed."""
    return clean_crashes(raw_crashes(spark, data_dir))


def staged_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of the raw feed."""
    return staging_accidents(cleaned_crashes(spark, data_dir))


# DuckDB statements of the cleaning and staging rules, used as shared CTEs by the SQL that
# states each query's result over the landed tables (registered as views under their names).
_TIME_RE = "^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$"
_INT_RE = "^([+-]?[0-9]+)([.][0-9]*)?$"
_MEASURE_SOURCES = {
    "persons_injured": "number_of_persons_injured",
    "persons_killed": "number_of_persons_killed",
    "pedestrians_injured": "number_of_pedestrians_injured",
    "pedestrians_killed": "number_of_pedestrians_killed",
    "cyclists_injured": "number_of_cyclist_injured",
    "cyclists_killed": "number_of_cyclist_killed",
    "motorists_injured": "number_of_motorist_injured",
    "motorists_killed": "number_of_motorist_killed",
}


def _parse_sql(source: str, extra: str = "") -> str:
    measures = ",\n    ".join(f"TRY_CAST({raw} AS INTEGER) AS {name}" for name, raw in _MEASURE_SOURCES.items())
    return f"""SELECT
    CASE WHEN regexp_full_match(crash_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
           THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(crash_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN try_strptime(crash_date, '%Y-%m-%d')::DATE END AS crash_date,
    CASE WHEN regexp_matches(crash_time, '{_TIME_RE}')
         THEN lpad(regexp_extract(crash_time, '{_TIME_RE}', 1), 2, '0') || ':'
              || regexp_extract(crash_time, '{_TIME_RE}', 2) || ':'
              || coalesce(nullif(regexp_extract(crash_time, '{_TIME_RE}', 4), ''), '00') END AS crash_time,
    nullif(borough, '') AS borough,
    TRY_CAST(nullif(regexp_extract(trim(zip_code, ' '), '{_INT_RE}', 1), '') AS INTEGER) AS zip_code,
    nullif(on_street_name, '') AS street_name,
    {measures},
    nullif(contributing_factor_vehicle_1, '') AS contributing_factor,
    collision_id,
    nullif(vehicle_type_code_1, '') AS vehicle_type{extra}
  FROM {source}"""


_CLEANED_NOT_NULL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ["crash_date", "crash_time", "borough", "zip_code", "street_name", *_MEASURE_SOURCES,
              "contributing_factor", "collision_id", "vehicle_type"]
)

STAGED_SELECT = """SELECT md5(CAST(collision_id AS VARCHAR) || '-' || CAST(zip_code AS VARCHAR)) AS collision_key,
    CAST(collision_id AS BIGINT) AS collision_id, CAST(zip_code AS BIGINT) AS zip_code,
    array_to_string(list_transform(string_split(lower(borough), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS borough,
    street_name, crash_timestamp, crash_date, crash_time,
    CAST(persons_injured AS BIGINT) AS persons_injured, CAST(persons_killed AS BIGINT) AS persons_killed,
    CAST(pedestrians_injured AS BIGINT) AS pedestrians_injured, CAST(pedestrians_killed AS BIGINT) AS pedestrians_killed,
    CAST(cyclists_injured AS BIGINT) AS cyclists_injured, CAST(cyclists_killed AS BIGINT) AS cyclists_killed,
    CAST(motorists_injured AS BIGINT) AS motorists_injured, CAST(motorists_killed AS BIGINT) AS motorists_killed,
    contributing_factor, vehicle_type
  FROM cleaned"""

# CTEs ``parsed`` (every raw row, 17 columns) and ``cleaned`` (complete rows) of crash_records.
CLEANED_CRASHES_SQL = f"""WITH parsed0 AS (
  {_parse_sql('crash_records')}
), parsed AS (
  SELECT * EXCLUDE (crash_date, crash_time, borough, zip_code, street_name),
         crash_date, crash_time, borough, zip_code, street_name,
         CAST(CAST(crash_date AS VARCHAR) || ' ' || crash_time AS TIMESTAMP) AS crash_timestamp
  FROM parsed0
), cleaned AS (
  SELECT crash_date, crash_time, borough, zip_code, street_name, persons_injured, persons_killed,
         pedestrians_injured, pedestrians_killed, cyclists_injured, cyclists_killed, motorists_injured,
         motorists_killed, contributing_factor, collision_id, vehicle_type, crash_timestamp
  FROM parsed WHERE {_CLEANED_NOT_NULL} AND crash_timestamp IS NOT NULL
)"""

# The cleaning CTEs plus ``staged``, the staging rows of crash_records.
STAGED_CRASHES_SQL = f"""{CLEANED_CRASHES_SQL}, staged AS (
  {STAGED_SELECT}
)"""


def cleaned_rows_sql(source: str, name: str, extra: str = "") -> str:
    """A CTE ``name`` of the cleaned rows of ``source`` (``extra`` adds pass-through columns)."""
    extra_cols = ", " + extra if extra else ""
    return f"""{name}_p AS (
  {_parse_sql(source, (',' + chr(10) + '    ' + extra) if extra else '')}
), {name} AS (
  SELECT crash_date, crash_time, borough, zip_code, street_name, persons_injured, persons_killed,
         pedestrians_injured, pedestrians_killed, cyclists_injured, cyclists_killed, motorists_injured,
         motorists_killed, contributing_factor, collision_id, vehicle_type,
         CAST(CAST(crash_date AS VARCHAR) || ' ' || crash_time AS TIMESTAMP) AS crash_timestamp{extra_cols}
  FROM {name}_p WHERE {_CLEANED_NOT_NULL}
)"""
