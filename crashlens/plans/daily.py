"""The daily rebuild: raw feed to cleaned files, warehouse table, star schema and dashboard tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import cleaning, models, reports
from crashlens.operators.refresh import row_changes
from crashlens.plans.refresh import AFTER_REFRESH_SQL, merge_latest, pending_months, set_pending, write_latest_versions
from crashlens.plans.warehouse import LANDING_TABLE, WAREHOUSE_TABLE, load_warehouse_from_files
from crashlens.plans.workspace import STAGED_CRASHES_SQL, STAGED_SELECT, new_workspace
from crashlens.operators.quality import check_unique
from crashlens.schema import LOCATION_DIM, MEASURES, MODELS, STAGING, UNIQUE_ID_MODELS
from crashlens.session import use_database
from crashlens.sources.csv import KEPT_TYPES, csv_scan_directory, csv_scan_kept
from crashlens.sources.parquet import parquet_sink
from crashlens.sources.raw import read_raw_feed
from crashlens.sources.tables import materialize_table, materialize_view, publish_view

#: Database of the daily tables; every run replaces them under the same names.
DATABASE = "crash_warehouse"

REPORTS = {
    "accidents_by_borough": reports.accidents_by_borough,
    "accidents_by_hour": reports.accidents_by_hour,
    "contributing_factor_share": reports.contributing_factor_share,
    "riskiest_neighborhoods": reports.riskiest_neighborhoods,
}


def publish_from_warehouse(spark: SparkSession, warehouse: str, database: str) -> dict[str, str]:
    """Replace the models, the uniqueness test results and the dashboard tables; returns the table or view of each model and report."""
    view = materialize_view(models.staging_accidents(spark.table(warehouse)), STAGING)
    return {STAGING: view} | publish_models(spark, spark.table(view), database)


def publish_models(spark: SparkSession, staged: DataFrame, database: str) -> dict[str, str]:
    """Replace the four models, the uniqueness test results and the dashboard tables built on ``staged``."""
    names = {name: materialize_table(df, f"{database}.{name}") for name, df in models.star_schema(staged).items()}
    checks = [
        check_unique(spark.table(names[m]), "collision_id").select(F.lit(m).alias("model"), "collision_id", "row_count")
        for m in UNIQUE_ID_MODELS
    ]
    materialize_table(checks[0].unionByName(checks[1]).unionByName(checks[2]), f"{database}.uniqueness_failures")
    return names | {name: materialize_table(build(staged), f"{database}.{name}") for name, build in REPORTS.items()}


def merge_into_warehouse(spark: SparkSession, refresh_rows: DataFrame, database: str = DATABASE) -> DataFrame:
    """Merge a later extract into the warehouse table of ``database``; returns the latest version of each id in it.

    What the change report needs of the state before is kept beside the tables until all of them are up to date: the
    warehouse rows that the merge replaces, the location dimension and the dashboard tables.
    """
    warehouse = f"{database}.{WAREHOUSE_TABLE}"
    latest = write_latest_versions(spark, warehouse, refresh_rows)
    if not pending_months(spark, warehouse):  # else a lost run has kept it already
        table = spark.table(warehouse)
        replaced = table.join(latest.select("collision_id"), "collision_id", "left_semi")
        materialize_table(replaced.select(*table.columns), f"{warehouse}__before")
        for name in [LOCATION_DIM, *REPORTS]:
            materialize_table(spark.table(f"{database}.{name}"), f"{database}.{name}__before")
    merge_latest(spark, warehouse, latest)
    return latest


def refresh_warehouse_job(spark: SparkSession, refresh_rows: DataFrame, database: str = DATABASE) -> DataFrame:
    """Merge a later extract into the warehouse of the daily rebuild and bring everything built on it up to date.

    Returns for each relation its rows and how many of them the extract added and removed. A run that was lost is finished
    by running it again with the same extract; changes are then still counted from before the lost run.
    Changes of tables with a crash id are found among the refreshed ids alone.
    """
    warehouse = f"{database}.{WAREHOUSE_TABLE}"
    latest = merge_into_warehouse(spark, refresh_rows, database)
    names = {"warehouse": warehouse} | publish_from_warehouse(spark, warehouse, database)
    table, replaced = spark.table(warehouse), spark.table(f"{warehouse}__before")
    arrived = table.join(latest.select("collision_id"), "collision_id", "left_semi").select(*table.columns)
    arrived = spark.table(materialize_table(arrived, f"{warehouse}__after"))

    def by_id(rows: DataFrame) -> dict[str, DataFrame]:
        staged = models.staging_accidents(rows)
        return {"warehouse": rows, STAGING: staged, **models.star_schema(staged)}

    before, after = by_id(replaced), by_id(arrived)
    for name in [LOCATION_DIM, *REPORTS]:
        before[name], after[name] = spark.table(f"{database}.{name}__before"), spark.table(names[name])
    parts = []
    for name in ["warehouse", *MODELS, *REPORTS]:
        rows = spark.table(names[name]).select(F.count(F.lit(1))).scalar()
        changes = row_changes(before[name], after[name])
        parts.append(changes.select(F.lit(name).alias("relation"), rows.alias("row_count"), "rows_added", "rows_removed"))
    report = materialize_table(reduce(DataFrame.unionByName, parts), f"{database}.refresh_changes")
    set_pending(spark, warehouse, [])
    return spark.table(report)


def daily_refresh_job(spark: SparkSession, raw_path: str, output: str, database: str = DATABASE, csv: bool = False) -> DataFrame:
    """Rebuild everything from the raw files at ``raw_path`` into ``output`` and report each stage's row count.

    Writes ``<output>/cleaned`` (Parquet), the landing and month-partitioned warehouse
    tables, the staging view and four model tables, the uniqueness test results and
    the four dashboard tables, all in ``database``.  ``csv`` reads CSV files instead of Parquet.  Every output is replaced, so a rerun on the same input
    leaves the same outputs.  Returns ``(stage, row_count)``.
    """
    database = use_database(spark, database, f"{output}/tables")
    raw = csv_scan_kept(spark, raw_path) if csv else read_raw_feed(spark, raw_path)
    raw_rows, kept_rows = Observation("raw"), Observation("cleaned")
    counted = cleaning.clean_crashes(raw.observe(raw_rows, F.count(F.lit(1)).alias("n")))
    parquet_sink(counted.observe(kept_rows, F.count(F.lit(1)).alias("n")), f"{output}/cleaned")
    warehouse = load_warehouse_from_files(
        spark, f"{output}/cleaned", f"{database}.{LANDING_TABLE}", f"{database}.{WAREHOUSE_TABLE}"
    )
    names = publish_from_warehouse(spark, warehouse, database)

    def count(table: str) -> DataFrame:
        return spark.table(table).select(F.count(F.lit(1)).alias("row_count"))

    def fixed(value: int) -> DataFrame:
        return spark.range(1).select(F.lit(value).cast("bigint").alias("row_count"))

    stages = {
        "raw": fixed(raw_rows.get["n"]),
        "cleaned": fixed(kept_rows.get["n"]),
        "warehouse": count(warehouse),
        **{name: count(names[name]) for name in [*MODELS, *REPORTS]},
    }
    parts = [df.select(F.lit(stage).alias("stage"), "row_count") for stage, df in stages.items()]
    result = reduce(DataFrame.unionByName, parts)
    order = F.array_position(F.array(*[F.lit(stage) for stage in stages]), F.col("stage"))
    return spark.table(materialize_table(result, f"{database}.stage_row_counts")).orderBy(order)


#: The published name of each relation of :func:`rebuild_from_csv_job` that is not a model or report.
CLEANED_RELATION, PARTITIONED_RELATION = "pre_processed", "pre_processed_partitioned"


def rebuild_from_csv_job(spark: SparkSession, folder: str, output: str, database: str = DATABASE) -> dict[str, str]:
    """Rebuild everything from the CSV files that have landed in ``folder``, as relations of ``database`` for any later session.

    Each file's columns are bound by its own header. Every run replaces all relations under the same names: the
    cleaned crashes, these partitioned by month, the staging view, the models, the uniqueness test
    results and the dashboard tables. Returns the name of each relation and whether it is a table or a view.
    """
    database = use_database(spark, database, f"{output}/tables")
    cleaned = f"{output}/cleaned"
    parquet_sink(cleaning.clean_crashes(csv_scan_directory(spark, folder, KEPT_TYPES, strict=False)), cleaned)
    warehouse = load_warehouse_from_files(spark, cleaned, f"{database}.{CLEANED_RELATION}", f"{database}.{PARTITIONED_RELATION}")
    view = publish_view(spark, f"{database}.{STAGING}", models.staging_select(warehouse))
    publish_models(spark, spark.table(view), database)
    return dict.fromkeys([CLEANED_RELATION, PARTITIONED_RELATION, *MODELS, *REPORTS], "table") | {STAGING: "view"}


def relation_counts(spark: SparkSession, database: str, kinds: dict[str, str]) -> DataFrame:
    """``(name, kind, row_count)`` of relations, as ``spark`` finds them in the catalog; one of another kind is an error."""
    parts = []
    for name, kind in kinds.items():
        found = "view" if spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW" else "table"
        if found != kind:
            raise ValueError(f"{database}.{name} is a {found}, not a {kind}")
        parts.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rebuild over ``crash_records``, into a fresh workspace; returns each stage's row count."""
    ws = new_workspace(spark, "daily")
    return daily_refresh_job(spark, f"{data_dir.rstrip('/')}/crash_records.parquet", ws.folder, ws.database)


# DuckDB SQL stating the stage row counts of the daily rebuild over crash_records.
DAILY_REFRESH_SQL = f"""{STAGED_CRASHES_SQL}
SELECT 'raw' AS stage, (SELECT count(*) FROM crash_records) AS row_count
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'warehouse', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'staging_accidents', (SELECT count(*) FROM staged)
UNION ALL SELECT 'accidents_fact',
  (SELECT count(*) FROM (SELECT DISTINCT collision_id, crash_date, crash_time, crash_timestamp FROM staged))
UNION ALL SELECT 'location_dim', (SELECT count(*) FROM (SELECT DISTINCT zip_code, borough, street_name FROM staged))
UNION ALL SELECT 'contributing_factors_dim', (SELECT count(*) FROM staged)
UNION ALL SELECT 'vehicle_types_dim', (SELECT count(*) FROM staged)
UNION ALL SELECT 'accidents_by_borough', (SELECT count(DISTINCT borough) FROM staged)
UNION ALL SELECT 'accidents_by_hour', (SELECT count(DISTINCT hour(crash_timestamp)) FROM staged)
UNION ALL SELECT 'contributing_factor_share', (SELECT count(DISTINCT contributing_factor) FROM staged)
UNION ALL SELECT 'riskiest_neighborhoods',
  (SELECT least(10, count(*)) FROM (SELECT DISTINCT borough, zip_code FROM staged))"""


# DuckDB SQL stating the rows of each relation after crash_refresh is merged, and those added and removed.
_FACT_TOTALS = ", ".join(f"sum({m})" for m in MEASURES)
_RELATIONS = {
    "warehouse": "SELECT * FROM {rows}",
    "staging_accidents": "SELECT * FROM {staged}",
    "accidents_fact": f"SELECT collision_id, crash_date, crash_time, crash_timestamp, {_FACT_TOTALS} FROM {{staged}} GROUP BY 1, 2, 3, 4",
    "location_dim": "SELECT DISTINCT zip_code, borough, street_name FROM {staged}",
    "contributing_factors_dim": "SELECT collision_id, contributing_factor FROM {staged}",
    "vehicle_types_dim": "SELECT collision_id, vehicle_type FROM {staged}",
    "accidents_by_borough": "SELECT borough, count(*), sum(persons_injured), sum(persons_killed) FROM {staged} GROUP BY 1",
    "accidents_by_hour": "SELECT hour(crash_timestamp), count(*) FROM {staged} GROUP BY 1",
    "contributing_factor_share": (
        "SELECT contributing_factor, count(*), count(*) / (SELECT count(*) FROM {staged}) FROM {staged} GROUP BY 1"),
    "riskiest_neighborhoods": (
        "SELECT borough, zip_code, count(*), sum(persons_injured), sum(persons_killed) FROM {staged} GROUP BY 1, 2"
        " ORDER BY 3 DESC, 5 DESC, 4 DESC, 1, 2 LIMIT 10"),
}


def _changes_sql(name: str, relation: str) -> str:
    before, after = (f"({relation.format(rows=r, staged=s)})" for r, s in [("cleaned", "staged"), ("after", "staged_after")])
    return (
        f"SELECT '{name}' AS relation, (SELECT count(*) FROM {after}) AS row_count,"
        f" (SELECT count(*) FROM ({after} EXCEPT ALL {before})) AS rows_added,"
        f" (SELECT count(*) FROM ({before} EXCEPT ALL {after})) AS rows_removed"
    )


REFRESH_WAREHOUSE_SQL = f"""{AFTER_REFRESH_SQL}, staged AS ({STAGED_SELECT}),
staged_after AS ({STAGED_SELECT.replace("FROM cleaned", "FROM after")})
{" UNION ALL ".join(_changes_sql(n, r) for n, r in _RELATIONS.items())}"""

# The rows of each relation after a rebuild from CSV files that hold crash_records.
REBUILD_FROM_CSV_SQL = f"""WITH stages AS ({DAILY_REFRESH_SQL})
SELECT 'pre_processed' AS name, 'table' AS kind, row_count FROM stages WHERE stage = 'cleaned'
UNION ALL SELECT CASE stage WHEN 'warehouse' THEN 'pre_processed_partitioned' ELSE stage END,
  CASE stage WHEN 'staging_accidents' THEN 'view' ELSE 'table' END, row_count
FROM stages WHERE stage NOT IN ('raw', 'cleaned')"""
