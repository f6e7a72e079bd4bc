"""Parquet sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.session import new_run_folder


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``; tasks write in parallel, ``rows_per_file`` at most to a file (0: any number)."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def compact_output(df: DataFrame, files: int = 1) -> DataFrame:
    """``df`` in ``files`` partitions, so that a sink writes that many data files.

    All tasks compute their rows and write them as compressed columns to a fresh folder in the cluster's shared
    storage. Only those columns, a fraction of the size of shuffled rows, are read by the ``files`` last tasks.
    """
    folder = new_run_folder(df.sparkSession, "parts")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).coalesce(files)
