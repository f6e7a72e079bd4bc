"""Streams of later extracts: merge each micro-batch into the crash table, or drop repeated rows.

Merging keeps each row's ``extracted_at`` in the table, so a version older than the
stored one never replaces it, and a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators import refresh
from crashlens.plans.refresh import merge_latest, rows_in_buckets_of
from crashlens.schema import CLEANED_COLUMNS
from crashlens.sources.tables import materialize_table, partition_by_month

VERSION_COLUMN = "extracted_at"
DELIVERY_COLUMN = "delivered_on"


def create_versioned_table(
    spark: SparkSession, cleaned: DataFrame, table: str, id_buckets: int | None = None
) -> str:
    """Write cleaned crashes as a month-partitioned table with an (empty) ``extracted_at`` version column.

    ``id_buckets`` splits each month by a hash bucket of the id (see ``partition_by_month``).
    """
    rows = cleaned.select(*CLEANED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(VERSION_COLUMN))
    return partition_by_month(rows, table, "crash_date", id_buckets=id_buckets)


def merge_refresh_batch(
    spark: SparkSession, table: str, batch: DataFrame, audit: Callable[[DataFrame, DataFrame], None] | None = None
) -> list:
    """Merge one batch of raw refresh rows into ``table``; returns the months rewritten.

    ``audit`` is called before the merge with the table's rows and the latest version of each id in the batch.
    """
    cleaned = materialize_table(refresh.clean_refresh(batch), f"{table}__batch_clean")
    latest = refresh.latest_versions(spark.table(cleaned))
    stored = rows_in_buckets_of(spark, table, spark.table(cleaned))
    if audit:
        audit(stored, latest)
    newest = refresh.newest_of_stored_and_latest(stored, latest, VERSION_COLUMN)
    staged = materialize_table(newest, f"{table}__batch")
    _, touched, _ = merge_latest(spark, table, spark.table(staged), report=False)
    return touched


def stream_refresh_into(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging a stream of raw refresh rows into the versioned ``table``, batch by batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_refresh_batch(batch.sparkSession, table, batch)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_delivery(spark: SparkSession, table: str, audit_table: str, delivery: DataFrame, batch_id: int, day: date) -> None:
    """Merge the raw refresh rows of one delivery into ``table`` and add a row of its outcomes to ``audit_table``.

    The row is written before the table changes. A batch replayed after a restart finds it and only finishes the merge.
    """
    label = [F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(day).alias(DELIVERY_COLUMN)]
    known = spark.catalog.tableExists(audit_table) and not spark.table(audit_table).where(
        (F.col("batch_id") == batch_id) & (F.col(DELIVERY_COLUMN) == F.lit(day))
    ).isEmpty()

    def audit(stored: DataFrame, latest: DataFrame) -> None:
        outcomes = refresh.merge_outcomes(stored, latest, VERSION_COLUMN)
        outcomes.select(*label, *outcomes.columns).write.mode("append").format("parquet").saveAsTable(audit_table)

    merge_refresh_batch(spark, table, delivery, None if known else audit)


def stream_deliveries_into(
    spark: SparkSession, stream: DataFrame, table: str, audit_table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging a stream of deliveries (raw refresh rows with ``delivered_on``) into the versioned ``table``.

    Deliveries that land together are merged one after another, by day. ``audit_table`` gets a row for each of them.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(DELIVERY_COLUMN).distinct().collect()]  # one value per delivery
        for day in sorted(days):
            merge_delivery(batch.sparkSession, table, audit_table, batch.where(F.col(DELIVERY_COLUMN) == F.lit(day)), batch_id, day)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dedupe_stream(stream: DataFrame, keys: list[str] | None = None, watermark: str | None = None) -> DataFrame:
    """Drop rows that repeat an earlier row's ``keys`` (default: collision_id and extracted_at).

    Seen keys live in the checkpointed state store, partitioned by key over the cluster.
    With ``watermark`` the state older than the watermark is purged; this suits streams
    that arrive in ``extracted_at`` order apart from repeats.
    """
    keys = keys or ["collision_id", VERSION_COLUMN]
    if watermark:
        stream = stream.withWatermark(VERSION_COLUMN, watermark)
    return stream.dropDuplicates(keys)


def write_deduped(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending the rows of ``stream`` (already deduplicated) to Parquet at ``output``."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)
