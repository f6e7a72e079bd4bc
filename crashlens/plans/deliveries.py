"""A crash table that takes deliveries without being rewritten.

The table ``name`` is a catalog view over two tables: ``<name>__stored_<n>`` with the rows of the last compaction,
and ``<name>__deliveries`` with one partition for each delivery.  A merge adds a partition, a withdrawal leaves one
out, and a compaction writes the merged rows to a new table.  Replacing the view makes each of them
visible at once, so a job that stops halfway can be run again and readers never see half a change.
Superseded tables and partitions stay until their owner drops them: a running query may still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.deliveries import DELIVERY_COLUMN, VERSION_COLUMNS, delivered_versions, merged_select
from crashlens.plans.workspace import CLEANED_CRASHES_SQL, cleaned_crashes, cleaned_rows_sql, new_workspace
from crashlens.schema import CLEANED_COLUMNS
from crashlens.sources.raw import read_table
from crashlens.sources.tables import materialize_table

FAULTY_DELIVERY = "2021-04-01"


def _days(spark: SparkSession, name: str, key: str) -> set[str]:
    """Days that the view ``name`` records under ``key``: ``compacted`` or ``withdrawn``."""
    return {d for r in spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == key).collect() for d in r["value"].split(",") if d}


def stored_table(spark: SparkSession, name: str) -> str:
    """The table with the rows of the last compaction."""
    return spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'stored'").first()["value"]


def delivery_days(spark: SparkSession, name: str) -> set[str]:
    """Days of all deliveries that the table has taken, withdrawn and compacted ones included."""
    return {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}__deliveries").collect()}


def _all_but(days: set[str]) -> str:
    return f"{DELIVERY_COLUMN} NOT IN ({_dates(days)})" if days else "true"


def _dates(days: set[str]) -> str:
    return ", ".join(f"DATE'{d}'" for d in sorted(days))


def readers_condition(spark: SparkSession, name: str) -> str:
    """SQL condition for the deliveries that readers merge: neither compacted nor withdrawn."""
    return _all_but(_days(spark, name, "compacted") | _days(spark, name, "withdrawn"))


def _publish(spark: SparkSession, name: str, stored: str, compacted: set[str], withdrawn: set[str]) -> None:
    condition = _all_but(compacted | withdrawn)
    properties = {"stored": stored, "compacted": ",".join(sorted(compacted)), "withdrawn": ",".join(sorted(withdrawn))}
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS {merged_select(stored, f'{name}__deliveries', condition)}")


def create_delivered_table(cleaned: DataFrame, name: str) -> str:
    """Start the table ``name`` with cleaned crashes, repeats included, and no delivery."""
    spark = cleaned.sparkSession
    unknown = [F.lit(None).cast("timestamp_ntz").alias("extracted_at"), F.lit(None).cast("date").alias(DELIVERY_COLUMN)]
    stored = materialize_table(cleaned.select(*CLEANED_COLUMNS, *unknown), f"{name}__stored_0")
    materialize_table(spark.table(stored).where("false"), f"{name}__deliveries", [DELIVERY_COLUMN], rebalance=False)
    _publish(spark, name, stored, set(), set())
    return name


def merge_delivery(spark: SparkSession, name: str, day: str, rows: DataFrame) -> None:
    """Add the raw ``rows`` delivered on ``day``. A day that the table has taken before, even if withdrawn since, changes nothing."""
    if day not in delivery_days(spark, name):
        delivered_versions(rows, day).select(*VERSION_COLUMNS).write.mode("overwrite").insertInto(f"{name}__deliveries")


def withdraw_delivery(spark: SparkSession, name: str, day: str) -> None:
    """Let readers find the table as if the delivery of ``day`` had never arrived. Compacted deliveries can't be withdrawn."""
    compacted, withdrawn = _days(spark, name, "compacted"), _days(spark, name, "withdrawn")
    if day in compacted:
        raise ValueError(f"the delivery of {day} is part of the compacted rows of {name}")
    _publish(spark, name, stored_table(spark, name), compacted, withdrawn | {day})


def compact(spark: SparkSession, name: str, before: str | None = None) -> None:
    """Write the table merged with its deliveries (those before the day ``before``, if given) as its new stored rows.

    Later deliveries stay apart and can still be withdrawn. Readers find the same rows before and after.
    """
    compacted, withdrawn = _days(spark, name, "compacted"), _days(spark, name, "withdrawn")
    merged = {d for d in delivery_days(spark, name) - compacted - withdrawn if before is None or d < before}
    if not merged:
        return
    stored = stored_table(spark, name)
    rows = spark.sql(merged_select(stored, f"{name}__deliveries", f"{DELIVERY_COLUMN} IN ({_dates(merged)})"))
    base, _, generation = stored.rpartition("_")
    _publish(spark, name, materialize_table(rows.hint("rebalance"), f"{base}_{int(generation) + 1}"), compacted | merged, withdrawn)


def arrivals(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    """The days of ``crash_deliveries`` in order, each with its raw rows."""
    rows = read_table(spark, data_dir, "crash_deliveries")
    days = [r[0] for r in rows.select(DELIVERY_COLUMN).distinct().orderBy(DELIVERY_COLUMN).collect()]
    return [(str(day), rows.where(F.col(DELIVERY_COLUMN) == F.lit(day))) for day in days]


def merge_on_read_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash table after all deliveries, with the faulty one withdrawn and the rest compacted."""
    table = create_delivered_table(cleaned_crashes(spark, data_dir), new_workspace(spark, "deliveries").table("crashes"))
    for day, rows in arrivals(spark, data_dir):
        merge_delivery(spark, table, day, rows)
    withdraw_delivery(spark, table, FAULTY_DELIVERY)
    compact(spark, table)
    return spark.table(table).select(*CLEANED_COLUMNS)


# DuckDB SQL of the table after all deliveries but the faulty one.
MERGE_ON_READ_REFRESH_SQL = f"""{CLEANED_CRASHES_SQL}, {cleaned_rows_sql('crash_deliveries', 'arrived', 'extracted_at, delivered_on')},
newest AS (
  SELECT * FROM arrived WHERE delivered_on <> DATE '{FAULTY_DELIVERY}'
  QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY extracted_at DESC, delivered_on) = 1
)
SELECT * FROM cleaned WHERE collision_id NOT IN (SELECT collision_id FROM newest)
UNION ALL SELECT * EXCLUDE (extracted_at, delivered_on) FROM newest"""
