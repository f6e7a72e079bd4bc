"""Catalog tables: landing loads, the month-partitioned warehouse table, views and model tables.

Tables are managed tables of a database whose location the caller chooses, so the
catalog deletes and replaces their files; this library never deletes paths itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.dates import truncate_month
from crashlens.schema import ID_BUCKET_COLUMN, MONTH_COLUMN


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view."""
    return spark.table(name)


def materialize_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` as a session view, evaluated again on every read."""
    df.createOrReplaceTempView(name)
    return name


def publish_view(spark: SparkSession, name: str, select: str) -> str:
    """Publish the SQL statement ``select`` as a catalog view, which later sessions find too."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select}")
    return name


def materialize_table(
    df: DataFrame, name: str, partition_by: list[str] | None = None, rebalance: bool = True
) -> str:
    """Rebuild the table ``name`` in full from ``df`` (overwrite, never append).

    A partitioned table records dynamic partition overwrite as its own option, so a
    later overwrite of some partitions (:func:`replace_partitions`) leaves the others.
    With ``rebalance``, rows are first shuffled by the partition columns and adaptive
    execution sizes the write tasks: a large partition is split over several tasks and
    small ones share one, so each partition gets a few well-sized files.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.saveAsTable(name)
    return name


def load_table_truncate(spark: SparkSession, source: str | list[str], table: str) -> str:
    """Replace the contents of ``table`` with the rows of the Parquet files at ``source``."""
    return materialize_table(spark.read.parquet(*([source] if isinstance(source, str) else source)), table)


def with_month(df: DataFrame, ts: str = "crash_timestamp") -> DataFrame:
    """Add ``crash_month``, the first day of the month of ``ts``."""
    return df.withColumn(MONTH_COLUMN, truncate_month(ts))


def cluster_by(df: DataFrame, partition: str, cols: list[str]) -> DataFrame:
    """Lay rows out so that each written file holds one part of a partition, sorted by ``cols``.

    Adaptive execution splits a large partition over several tasks, whatever its keys, and merges small ones.
    """
    return df.hint("rebalance", partition).sortWithinPartitions(partition, *cols)


def id_bucket(c: Column | str, buckets: int) -> Column:
    """Hash bucket 0..buckets-1 of a key (xxHash64), the same in every run."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, buckets: int | None, ts: str = "crash_date") -> DataFrame:
    """Add ``crash_month`` and, with ``buckets``, the ``id_bucket`` of ``collision_id``."""
    df = with_month(df, ts)
    return df.withColumn(ID_BUCKET_COLUMN, id_bucket("collision_id", buckets)) if buckets else df


def partition_by_month(
    df: DataFrame,
    table: str,
    ts: str = "crash_timestamp",
    cluster: list[str] | None = None,
    id_buckets: int | None = None,
) -> str:
    """Create or replace ``table`` partitioned by calendar month, rows grouped by ``cluster`` columns within a month.

    With ``id_buckets``, each month is further split by a hash bucket of ``collision_id``,
    so that a merge of few ids reads and rewrites only the buckets holding them.  Pick it
    so that a (month, bucket) partition holds about a gigabyte.
    """
    staged = with_partitions(df, id_buckets, ts)
    partitions = [MONTH_COLUMN] + ([ID_BUCKET_COLUMN] if id_buckets else [])
    if cluster:
        staged = cluster_by(staged, MONTH_COLUMN, cluster)
    materialize_table(staged, table, partitions, rebalance=not cluster)
    if id_buckets:
        df.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('id_buckets' = '{int(id_buckets)}')")
    return table


def table_id_buckets(spark: SparkSession, table: str) -> int | None:
    """The id-bucket count a table was partitioned with, or None."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").where("key = 'id_buckets'").collect()
    return int(rows[0]["value"]) if rows else None


def _literal(value) -> str:
    return f"DATE'{value}'" if hasattr(value, "isoformat") else str(int(value))


def replace_partitions(
    spark: SparkSession, df: DataFrame, table: str, partition: str | list[str], emptied: list
) -> None:
    """Overwrite only the partitions of ``table`` that ``df`` has rows for, and drop the ``emptied`` ones.

    ``partition`` names the partition column (or columns); each ``emptied`` entry is a
    value (or a tuple of values in that order).

    The new contents are first written to ``<table>__staged``, so the overwrite never
    reads the table it replaces and a failed run can simply be repeated.
    """
    target = spark.table(table)
    if "partitionOverwriteMode" not in _table_options(spark, table):
        raise ValueError(f"{table} was not created for partition-wise overwrite; build it with materialize_table")
    staged = materialize_table(df.select(*target.columns), f"{table}__staged")
    columns = [partition] if isinstance(partition, str) else list(partition)
    spark.table(staged).hint("rebalance", *columns).write.mode("overwrite").insertInto(table)
    for value in emptied:
        values = value if isinstance(value, (tuple, list)) else (value,)
        spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(columns, values))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")


def _table_options(spark: SparkSession, table: str) -> str:
    return spark.sql(f"SHOW CREATE TABLE {table}").first()[0]


def month_range_filter(start: str, end: str) -> Column:
    """Rows whose ``crash_date`` lies in [start, end], with the matching ``crash_month`` filter that prunes partitions."""
    start_month = F.trunc(F.lit(start).cast("date"), "month")
    return (
        (F.col(MONTH_COLUMN) >= start_month)
        & (F.col(MONTH_COLUMN) <= F.lit(end).cast("date"))
        & (F.col("crash_date") >= F.lit(start).cast("date"))
        & (F.col("crash_date") <= F.lit(end).cast("date"))
    )
