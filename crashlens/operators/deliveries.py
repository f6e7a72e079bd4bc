"""Crash versions that arrive in deliveries, merged when they are read.

A delivery is stored as it came, its newest version of each crash once.  Readers put the deliveries
over the stored table: per crash id the latest ``extracted_at`` replaces all its rows, and at equal times
the version delivered first stays.  Deliveries are small beside the table, so Spark can broadcast them when
they are, and the table itself is never rewritten for a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.refresh import clean_refresh
from crashlens.schema import CLEANED_COLUMNS

DELIVERY_COLUMN = "delivered_on"
VERSION_COLUMNS = [*CLEANED_COLUMNS, "extracted_at", DELIVERY_COLUMN]


def delivered_versions(rows: DataFrame, day: str) -> DataFrame:
    """Raw rows of the delivery of ``day`` as the newest cleaned version of each crash id, combined before the shuffle."""
    newest = F.max_by(F.struct(*CLEANED_COLUMNS, "extracted_at"), "extracted_at").alias("newest")
    versions = clean_refresh(rows).groupBy("collision_id").agg(newest).select("newest.*")
    return versions.withColumn(DELIVERY_COLUMN, F.lit(day).cast("date"))


def merged_select(stored: str, deliveries: str, condition: str = "true", ids: str | None = None) -> str:
    """SQL for the rows that a reader finds: the table ``stored`` under the ``deliveries`` that meet ``condition``.

    Stored rows without ``extracted_at`` are older than any version.  With ``ids``, a query for crash ids, only
    those crashes are merged and returned.
    """
    within = f" AND collision_id IN ({ids})" if ids else ""
    version, columns = ", ".join(VERSION_COLUMNS), ", ".join(f"r.{c}" for c in VERSION_COLUMNS)
    return f"""WITH arrived AS (
      SELECT newest.* FROM (
        SELECT max_by(struct({version}), struct(extracted_at, -unix_date({DELIVERY_COLUMN}))) AS newest
        FROM {deliveries} WHERE {condition}{within} GROUP BY collision_id)
    ), kept AS (SELECT {version} FROM {stored} WHERE true{within})
    SELECT {columns} FROM kept r LEFT ANTI JOIN arrived a ON a.collision_id = r.collision_id
      AND (r.extracted_at IS NULL OR a.extracted_at > r.extracted_at
        OR (a.extracted_at = r.extracted_at AND a.{DELIVERY_COLUMN} < r.{DELIVERY_COLUMN}))
    UNION ALL
    SELECT {columns} FROM arrived r LEFT ANTI JOIN (SELECT * FROM kept WHERE extracted_at IS NOT NULL) s ON s.collision_id = r.collision_id
      AND (s.extracted_at > r.extracted_at OR (s.extracted_at = r.extracted_at AND s.{DELIVERY_COLUMN} <= r.{DELIVERY_COLUMN}))"""
