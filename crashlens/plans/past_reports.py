"""Dashboard reports as they looked on past dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.text import title_case
from crashlens.operators.reports import riskiest_as_of_months
from crashlens.plans.refresh import CRASH_VERSION_HISTORY_SQL, crash_version_history

FIRST_REPORT, LAST_REPORT = "2016-02-01", "2026-04-01"


def reports_as_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest neighborhoods as the dashboard showed them on the first day of each month."""
    history = crash_version_history(spark, data_dir).withColumn("borough", title_case(F.col("borough")))
    return riskiest_as_of_months(history, FIRST_REPORT, LAST_REPORT)


# DuckDB SQL that applies the report to every version that counts at each date.
REPORTS_AS_OF_DATES_SQL = f"""WITH history AS ({CRASH_VERSION_HISTORY_SQL}), dates AS (
  SELECT CAST(unnest(generate_series(DATE '{FIRST_REPORT}', DATE '{LAST_REPORT}', INTERVAL 1 MONTH)) AS DATE) AS report_date
), areas AS (
  SELECT report_date, array_to_string(list_transform(string_split(lower(borough), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS borough,
    CAST(zip_code AS BIGINT) AS zip_code, count(*) AS accidents, sum(persons_injured) AS persons_injured, sum(persons_killed) AS persons_killed
  FROM dates JOIN history ON crash_date < report_date AND (valid_from IS NULL OR valid_from <= report_date) AND (valid_to IS NULL OR valid_to > report_date)
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY accidents DESC, persons_killed DESC, persons_injured DESC, zip_code, borough) AS rank FROM areas
)
SELECT report_date, rank, borough, zip_code, accidents, persons_injured, persons_killed FROM ranked WHERE rank <= 10"""
