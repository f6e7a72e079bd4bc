"""Merging a later extract of the feed into the cleaned crash table.

A refresh row revises a crash by ``collision_id``.  The newest cleaned version of an
id (largest ``extracted_at``) replaces every earlier row of that id; ids the refresh
does not mention keep their rows.  All steps are aggregations or joins keyed so that
a crash id with very many rows is combined map-side or split by adaptive execution,
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import parse_date, truncate_month
from crashlens.operators.cleaning import drop_incomplete_rows, parse_crashes
from crashlens.schema import CLEANED_COLUMNS, MONTH_COLUMN


def clean_refresh(refresh: DataFrame) -> DataFrame:
    """Refresh rows cleaned by the feed's rules, each keeping its ``extracted_at``."""
    parsed = parse_crashes(refresh, keep={"extracted_at": F.col("extracted_at").cast("timestamp_ntz")})
    return drop_incomplete_rows(parsed, CLEANED_COLUMNS)


def latest_versions(cleaned_refresh: DataFrame) -> DataFrame:
    """One row per collision id: its cleaned refresh row with the latest ``extracted_at``.

    Rows equal in id and ``extracted_at`` are identical, so copies are removed first
    (combined map-side); the newest time per id is a partial aggregation, and a semi
    join on (id, time) keeps the newest row.
    """
    versions = cleaned_refresh.select(*CLEANED_COLUMNS, "extracted_at").distinct()
    newest = versions.groupBy("collision_id").agg(F.max("extracted_at").alias("extracted_at"))
    return versions.join(newest, ["collision_id", "extracted_at"], "left_semi").select(
        *CLEANED_COLUMNS, "extracted_at"
    )


def refreshed_ids(latest: DataFrame) -> DataFrame:
    """The ids of ``latest``. When it is a written table, Spark knows its size and picks the join."""
    return latest.select("collision_id")


def upsert_crashes(
    table: DataFrame, latest: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """The table after the merge: rows of refreshed ids replaced by their latest version."""
    cols = columns or CLEANED_COLUMNS
    kept = table.join(refreshed_ids(latest), "collision_id", "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, truncate_month("crash_date"))


def changed_rows(
    table: DataFrame, latest: DataFrame, columns: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The rows a merge removes from the table and the rows it adds (see :func:`upsert_crashes`)."""
    cols = columns or CLEANED_COLUMNS
    removed = table.join(refreshed_ids(latest), "collision_id", "left_semi").select(*cols)
    return removed, latest.select(*cols)


def partition_changes(
    removed: DataFrame, added: DataFrame, partitions: list[str], columns: list[str] | None = None
) -> DataFrame:
    """Partitions whose rows differ as a multiset after a merge: ``net`` rows gained (negative if lost).

    Both inputs carry the partition columns.  Only changed rows are compared: a partition
    changes exactly when the rows removed from it and the rows added to it differ.
    """
    delta = (
        removed.withColumn("d", F.lit(-1))
        .unionByName(added.withColumn("d", F.lit(1)))
        .groupBy(*partitions, *(columns or CLEANED_COLUMNS))
        .agg(F.sum("d").alias("d"))
    )
    return (
        delta.groupBy(*partitions)
        .agg(F.count_if(F.col("d") != 0).alias("changed"), F.sum("d").alias("net"))
        .where(F.col("changed") > 0)
        .select(*partitions, "net")
    )


def months_report(changes: DataFrame, month_counts: DataFrame) -> DataFrame:
    """``(crash_month, rows_before, rows_after)`` from partition changes and each month's row count."""
    per_month = changes.groupBy(MONTH_COLUMN).agg(F.sum("net").alias("net"))
    before = F.coalesce(F.col("rows_before"), F.lit(0))
    return per_month.join(month_counts, MONTH_COLUMN, "left").select(
        MONTH_COLUMN, before.alias("rows_before"), (before + F.col("net")).alias("rows_after")
    )


def months_touched(
    before: DataFrame, removed: DataFrame, added: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Months whose rows differ as a multiset after the merge, with row counts before and after."""
    changes = partition_changes(_with_month(removed), _with_month(added), [MONTH_COLUMN], columns)
    counts = _with_month(before).groupBy(MONTH_COLUMN).agg(F.count(F.lit(1)).alias("rows_before"))
    return months_report(changes, counts)


def _stored_rows(table: DataFrame, latest: DataFrame, *more: Column) -> DataFrame:
    """Per refreshed id that ``table`` holds: its rows there, those equal to the latest version, and ``more`` aggregates."""
    l = latest.select(*[F.col(c).alias(f"new_{c}") for c in CLEANED_COLUMNS])
    same = F.lit(True)
    for c in CLEANED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    return (
        table.join(l, F.col("collision_id") == F.col("new_collision_id"), "inner")
        .groupBy("collision_id")
        .agg(F.count(F.lit(1)).alias("table_rows"), F.count_if(same).alias("equal_rows"), *more)
    )


def refresh_change_summary(table: DataFrame, latest: DataFrame) -> DataFrame:
    """Status of each refreshed id against the table: ``insert``, ``unchanged`` or ``update``.

    ``unchanged`` needs exactly one table row for the id, equal to the latest version in
    all 17 columns.
    """
    per_id = _stored_rows(table, latest)
    status = (
        F.when(F.col("table_rows").isNull(), F.lit("insert"))
        .when((F.col("table_rows") == 1) & (F.col("equal_rows") == 1), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return latest.select("collision_id").join(per_id, "collision_id", "left").select("collision_id", status.alias("status"))


def newest_of_stored_and_latest(table: DataFrame, latest: DataFrame, version: str = "extracted_at") -> DataFrame:
    """For each id of ``latest`` its newest version, stored in ``table`` or arriving; at equal times the stored one stays.

    Rows without a version are older than any other. A stored newest version is returned too: merging
    it again changes nothing, or finishes a merge that was cut off halfway.
    """
    stored = table.where(F.col(version).isNotNull()).join(refreshed_ids(latest), "collision_id", "left_semi")
    both = latest.withColumn("stored", F.lit(0)).unionByName(stored.select(*latest.columns, F.lit(1).alias("stored")))
    newest = F.max_by(F.struct(*latest.columns), F.struct(version, "stored"))
    return both.groupBy("collision_id").agg(newest.alias("newest")).select("newest.*")


def merge_outcomes(table: DataFrame, latest: DataFrame, version: str = "extracted_at") -> DataFrame:
    """How many ids of ``latest`` a merge into the versioned ``table`` inserts, updates, skips as older and leaves unchanged.

    ``unchanged`` ids have the same version stored, or one row that equals the arriving one. One row, zeros without any id.
    """
    stored = _stored_rows(table, latest, F.max(version).alias("stored_version"))
    arriving = latest.select("collision_id", version).join(stored, "collision_id", "left")
    same = (F.col(version) == F.col("stored_version")) | ((F.col("table_rows") == 1) & (F.col("equal_rows") == 1))
    outcome = (
        F.when(F.col("table_rows").isNull(), "inserted")
        .when(F.col("stored_version") > F.col(version), "skipped_older")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    return arriving.select(outcome.alias("outcome")).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ["inserted", "updated", "skipped_older", "unchanged"]]
    )


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows are found only in ``after`` (``rows_added``) and only in ``before`` (``rows_removed``), repeats counted."""
    gained = (
        after.withColumn("gained", F.lit(1))
        .unionByName(before.withColumn("gained", F.lit(-1)))
        .groupBy(*after.columns)
        .agg(F.sum("gained").alias("gained"))
    )
    return gained.agg(
        F.coalesce(F.sum(F.greatest("gained", F.lit(0))), F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-F.col("gained"), F.lit(0))), F.lit(0)).alias("rows_removed"),
    )


def start_history(cleaned: DataFrame) -> DataFrame:
    """The distinct rows of a cleaned table as versions without a known start or end."""
    unknown = F.lit(None).cast("timestamp_ntz")
    return cleaned.select(*CLEANED_COLUMNS).distinct().select("*", unknown.alias("valid_from"), unknown.alias("valid_to"))


def extend_history(history: DataFrame, cleaned_refresh: DataFrame) -> DataFrame:
    """The version history after a refresh: each version with the time span in which it was current.

    A refresh row opens a version at its ``extracted_at`` and closes all that are open, unless it equals the only open
    one.  The history and the refresh are put in order together, so applying a refresh again
    changes nothing and a late one finds its place.
    """
    arrived = cleaned_refresh.select(*CLEANED_COLUMNS, F.col("extracted_at").alias("valid_from"))
    versions = history.select(*CLEANED_COLUMNS, "valid_from").unionByName(arrived).distinct()
    in_time = Window.partitionBy("collision_id").orderBy(F.col("valid_from").asc_nulls_first())
    content = F.struct(*CLEANED_COLUMNS)
    several_open = F.lag("valid_from").over(in_time).isNull() & (F.row_number().over(in_time) > 2)
    repeats = content.eqNullSafe(F.lag(content).over(in_time)) & ~several_open
    opened = versions.withColumn("opens", F.col("valid_from").isNull() | ~repeats).where("opens").drop("opens")
    later = Window.partitionBy("collision_id").orderBy(F.col("valid_from").desc_nulls_last())
    closed = F.min("valid_from").over(later.rowsBetween(Window.unboundedPreceding, -1))
    return opened.withColumn("valid_to", closed)


def late_reported_crashes(refresh: DataFrame, min_delay_days: int = 30) -> DataFrame:
    """Refresh rows extracted at least ``min_delay_days`` calendar days after the crash date, once each."""
    rows = refresh.select(
        "collision_id",
        parse_date(F.col("crash_date").cast("string")).alias("crash_date"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    ).where(F.col("crash_date").isNotNull())
    delay = F.datediff(F.col("extracted_at").cast("date"), F.col("crash_date"))
    return (
        rows.withColumn("delay_days", delay)
        .where(F.col("delay_days") >= min_delay_days)
        .dropDuplicates(["collision_id", "extracted_at"])
        .select("collision_id", "crash_date", "extracted_at", "delay_days")
    )


def refresh_audit(refresh_rows: DataFrame, cleaned_refresh: DataFrame, summary: DataFrame) -> DataFrame:
    """What a refresh brings, as ``(measure, value)``: rows, rows failing cleaning, refreshed ids by status.

    Row counts are scalar subqueries; the status counts are one aggregation of the summary.
    """
    raw = refresh_rows.select(F.count(F.lit(1))).scalar()
    kept = cleaned_refresh.select(F.count(F.lit(1))).scalar()
    by_status = summary.agg(
        F.count(F.lit(1)).alias("refreshed_ids"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_ids") for s in ["insert", "update", "unchanged"]],
    )
    measures = ["refresh_rows", "rejected_rows", "refreshed_ids", "insert_ids", "update_ids", "unchanged_ids"]
    return by_status.select(
        raw.alias("refresh_rows"), (raw - kept).alias("rejected_rows"), *measures[2:]
    ).unpivot([], measures, "measure", "value")
