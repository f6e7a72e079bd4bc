"""Running counts over crash streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.dates import truncate_month
from crashlens.operators.cleaning import clean_crashes
from crashlens.operators.models import staging_accidents
from crashlens.operators.refresh import clean_refresh
from crashlens.sources.tables import materialize_table


def borough_month_counts(raw_stream: DataFrame) -> DataFrame:
    """Running crashes per (month, borough) of a raw crash stream; late rows update old months."""
    staged = staging_accidents(clean_crashes(raw_stream))
    return staged.groupBy(truncate_month("crash_date").alias("crash_month"), "borough").agg(
        F.count(F.lit(1)).alias("accidents")
    )


def keep_counts_in_table(
    spark: SparkSession, counts: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining ``table`` as the complete current result of the aggregating stream ``counts``.

    The aggregation state is checkpointed, so a restart resumes the counts; each batch
    replaces the table with the full, small result.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        materialize_table(batch, table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts_with_late_rows(
    spark: SparkSession,
    refresh_stream: DataFrame,
    database: str,
    checkpoint: str,
    delay: str = "30 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting cleaned crashes per crash day, routing rows behind the event-time watermark aside.

    The watermark follows Spark's rule: the largest crash time seen in earlier batches
    minus ``delay``.  Rows older than it go to ``<database>.late_crash_rows``; the others
    are counted in ``<database>.daily_crash_counts``.  Both tables and the watermark log
    are partitioned by batch id and overwritten per batch, so a replayed batch leaves
    the same result.
    """
    marks, late, counts = f"{database}.watermark_log", f"{database}.late_crash_rows", f"{database}.daily_crash_counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        rows = clean_refresh(batch)
        if s.catalog.tableExists(marks):
            seen = s.table(marks).where(F.col("batch_id") < batch_id).select(F.max("max_event_time")).scalar()
            watermark = seen - F.expr(f"INTERVAL {delay}")
        else:
            watermark = F.lit(None).cast("timestamp_ntz")
        flagged = rows.withColumn("is_late", F.coalesce(F.col("crash_timestamp") < watermark, F.lit(False)))
        stored = materialize_table(flagged.withColumn("batch_id", F.lit(batch_id)), f"{database}.batch_rows")
        flagged = s.table(stored)
        _append_batch(s, flagged.where("is_late").drop("is_late"), late, batch_id)
        _append_batch(
            s,
            flagged.where(~F.col("is_late")).groupBy("crash_date").agg(F.count(F.lit(1)).alias("crashes")),
            counts,
            batch_id,
        )
        _append_batch(s, flagged.agg(F.max("crash_timestamp").alias("max_event_time")), marks, batch_id)

    writer = refresh_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_batch(spark: SparkSession, df: DataFrame, table: str, batch_id: int) -> None:
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not spark.catalog.tableExists(table):
        materialize_table(rows, table, ["batch_id"])
    else:
        rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)


def daily_counts(spark: SparkSession, database: str) -> DataFrame:
    """Per crash day: crashes counted on time and rows routed aside as late."""
    on_time = spark.table(f"{database}.daily_crash_counts").groupBy("crash_date").agg(F.sum("crashes").alias("crashes"))
    late = spark.table(f"{database}.late_crash_rows").groupBy("crash_date").agg(F.count(F.lit(1)).alias("late_crashes"))
    return on_time.join(late, "crash_date", "full").select(
        "crash_date",
        F.coalesce("crashes", F.lit(0)).alias("crashes"),
        F.coalesce("late_crashes", F.lit(0)).alias("late_crashes"),
    )
