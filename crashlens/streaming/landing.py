"""Cleaning crash files as they land, exactly once, with restart after a stop.

The file source records which files each micro-batch read, and the Parquet file sink
commits each batch's files in its own log, both under the checkpoint folder.  A stopped
load therefore resumes with the files it had not finished, never reloads a finished
file, and readers of the output see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.operators.cleaning import clean_crashes
from crashlens.schema import RAW_COLUMNS
from crashlens.sources.csv import CSV_READ_OPTIONS

# Landed CSV files carry the feed's 29 columns as text, under a header row.
RAW_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])


def landing_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType = RAW_TEXT_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of ``*.csv`` files landing in ``landing``.

    The header of every file is checked against ``schema`` by name; a file with other
    columns fails the stream instead of being bound by position.
    """
    reader = (
        spark.readStream.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing)


def clean_landing_files(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start cleaning the files in ``landing`` into Parquet at ``output``, appending each file's rows once.

    With ``available_now`` the query processes every file present and stops (a restartable
    batch load); otherwise it keeps watching the folder every ``processing_time``.
    """
    cleaned = clean_crashes(landing_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output)
