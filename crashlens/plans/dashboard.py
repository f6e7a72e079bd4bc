"""Dashboard jobs: reports over the staged crash feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import approx, reports
from crashlens.plans.workspace import STAGED_CRASHES_SQL, staged_crashes
from crashlens.sources.raw import read_table


def accidents_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, people injured and people killed per borough."""
    return reports.accidents_by_borough(staged_crashes(spark, data_dir))


def accidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per wall-clock hour of the day."""
    return reports.accidents_by_hour(staged_crashes(spark, data_dir))


def contributing_factor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per contributing factor and each factor's share of all crashes."""
    return reports.contributing_factor_share(staged_crashes(spark, data_dir))


def riskiest_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten borough and ZIP code areas with the most crashes."""
    return reports.riskiest_neighborhoods(staged_crashes(spark, data_dir))


def riskiest_neighborhoods_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest borough and ZIP code areas of each year."""
    return reports.riskiest_neighborhoods_by_year(staged_crashes(spark, data_dir))


def riskiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten borough and street combinations with the most crashes."""
    return reports.riskiest_streets(staged_crashes(spark, data_dir))


def vulnerable_road_users_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pedestrians, cyclists and motorists injured and killed per borough."""
    return reports.vulnerable_road_users_by_borough(staged_crashes(spark, data_dir))


def vehicle_pairs_in_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of vehicles crash with each other, and how often someone dies."""
    return reports.vehicle_pairs(read_table(spark, data_dir, "crash_records"))


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, injuries and deaths per month and borough."""
    return reports.monthly_crash_trend(staged_crashes(spark, data_dir))


def neighborhood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a neighborhood had far more crashes than in the year before."""
    return reports.neighborhood_alerts(staged_crashes(spark, data_dir))


def borough_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per borough and hour of day."""
    return reports.borough_hour_heatmap(staged_crashes(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per borough, weekday and hour of day."""
    return reports.weekday_hour_heatmap(staged_crashes(spark, data_dir))


def factor_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contributing factor's share of the crashes of its borough."""
    return reports.factor_share_by_borough(staged_crashes(spark, data_dir))


def approx_distinct_streets_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct street names per borough."""
    return approx.approx_distinct_streets_by_borough(staged_crashes(spark, data_dir))


def approx_crash_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of crash minute of day per borough."""
    return approx.approx_crash_time_quantiles(staged_crashes(spark, data_dir))


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough and street combinations holding at least 1% of all crashes."""
    return approx.frequent_streets(staged_crashes(spark, data_dir), 0.01)


def sample_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of staged crashes."""
    return approx.sample_crashes(staged_crashes(spark, data_dir), 0.01)


# DuckDB SQL stating each report's result over crash_records, used to test the jobs above.
_HARM_SQL = "count(*) AS accidents, sum(persons_injured) AS persons_injured, sum(persons_killed) AS persons_killed"
_RISK_ORDER_SQL = "accidents DESC, persons_killed DESC, persons_injured DESC"

ACCIDENTS_BY_BOROUGH_SQL = f"{STAGED_CRASHES_SQL} SELECT borough, {_HARM_SQL} FROM staged GROUP BY borough"
ACCIDENTS_BY_HOUR_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT CAST(hour(crash_timestamp) AS INTEGER) AS crash_hour, count(*) AS accidents "
    "FROM staged GROUP BY 1"
)
BOROUGH_HOUR_HEATMAP_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, CAST(hour(crash_timestamp) AS INTEGER) AS crash_hour, "
    "count(*) AS accidents FROM staged GROUP BY 1, 2"
)
WEEKDAY_HOUR_HEATMAP_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, CAST(isodow(crash_date) AS INTEGER) AS crash_weekday, "
    "CAST(hour(crash_timestamp) AS INTEGER) AS crash_hour, count(*) AS accidents FROM staged GROUP BY 1, 2, 3"
)
CONTRIBUTING_FACTOR_SHARE_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT contributing_factor, count(*) AS accidents, "
    "count(*) / (SELECT count(*) FROM staged)::DOUBLE AS share FROM staged GROUP BY 1"
)
FACTOR_SHARE_BY_BOROUGH_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, contributing_factor, count(*) AS accidents, "
    "count(*) / (sum(count(*)) OVER (PARTITION BY borough))::DOUBLE AS share FROM staged GROUP BY 1, 2"
)
RISKIEST_NEIGHBORHOODS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, zip_code, {_HARM_SQL} FROM staged GROUP BY 1, 2 "
    f"ORDER BY {_RISK_ORDER_SQL}, zip_code, borough LIMIT 10"
)
RISKIEST_NEIGHBORHOODS_BY_YEAR_SQL = f"""{STAGED_CRASHES_SQL}, per_year AS (
  SELECT CAST(year(crash_date) AS INTEGER) AS crash_year, borough, zip_code, {_HARM_SQL}
  FROM staged GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY crash_year ORDER BY {_RISK_ORDER_SQL}, zip_code, borough)
         AS INTEGER) AS rank FROM per_year
)
SELECT crash_year, rank, borough, zip_code, accidents, persons_injured, persons_killed FROM ranked WHERE rank <= 10"""
RISKIEST_STREETS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, street_name, {_HARM_SQL} FROM staged GROUP BY 1, 2 "
    f"ORDER BY {_RISK_ORDER_SQL}, borough, street_name LIMIT 10"
)
VULNERABLE_ROAD_USERS_BY_BOROUGH_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, sum(pedestrians_injured) AS pedestrians_injured, "
    "sum(pedestrians_killed) AS pedestrians_killed, sum(cyclists_injured) AS cyclists_injured, "
    "sum(cyclists_killed) AS cyclists_killed, sum(motorists_injured) AS motorists_injured, "
    "sum(motorists_killed) AS motorists_killed FROM staged GROUP BY 1"
)
MONTHLY_CRASH_TREND_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT CAST(date_trunc('month', crash_date) AS DATE) AS crash_month, borough, "
    f"{_HARM_SQL} FROM staged GROUP BY 1, 2"
)
APPROX_TOP_STREETS_SQL = (
    f"{STAGED_CRASHES_SQL} SELECT borough, street_name, count(*) AS accidents FROM staged GROUP BY 1, 2 "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM staged)"
)


_VEHICLES = ", ".join(f"lower(trim(vehicle_type_code_{i}, ' '))" for i in range(1, 6))
VEHICLE_PAIRS_IN_CRASHES_SQL = f"""WITH vehicles AS (
  SELECT collision_id, coalesce(number_of_persons_killed > 0, false) AS fatal, list_filter([{_VEHICLES}], lambda v: v <> '') AS types
  FROM crash_records),
pairs AS (
  SELECT DISTINCT collision_id, fatal, least(types[i], types[j]) AS vehicle_a, greatest(types[i], types[j]) AS vehicle_b
  FROM vehicles, range(1, 5) AS a(i), range(2, 6) AS b(j) WHERE i < j AND j <= len(types))
SELECT vehicle_a, vehicle_b, count(DISTINCT collision_id) AS crashes, count(DISTINCT collision_id) FILTER (WHERE fatal) AS fatal_crashes
FROM pairs GROUP BY ALL"""

# Every month of every neighborhood is written out here, with the 12 months before it.
NEIGHBORHOOD_ALERTS_SQL = f"""{STAGED_CRASHES_SQL}, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(crash_date)), date_trunc('month', max(crash_date)), INTERVAL 1 MONTH)) AS DATE) AS crash_month
  FROM staged
), counts AS (
  SELECT a.borough, a.zip_code, m.crash_month, count(s.collision_id) AS accidents
  FROM (SELECT DISTINCT borough, zip_code FROM staged) a CROSS JOIN months m
  LEFT JOIN staged s ON s.borough = a.borough AND s.zip_code = a.zip_code AND date_trunc('month', s.crash_date) = m.crash_month
  GROUP BY ALL
), years AS (
  SELECT *, list(accidents) OVER (PARTITION BY borough, zip_code ORDER BY crash_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS before FROM counts
)
SELECT borough, zip_code, crash_month, accidents, list_sum(before) / 12.0 AS usual_accidents FROM years
WHERE len(before) = 12 AND accidents >= 3 AND 12 * accidents > list_sum(before)
  AND (12 * accidents - list_sum(before)) ** 2 > 9 * (12 * list_sum(list_transform(before, lambda n: n * n)) - list_sum(before) ** 2)"""
