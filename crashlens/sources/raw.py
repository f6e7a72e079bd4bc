"""Reading the Parquet tables the crash feed lands in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import DROPPED_COLUMNS, RAW_COLUMNS, RAW_TYPES, normalized_name


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder, file or wildcard."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed raw crash files, binding the declared columns by name with their declared types.

    Integers are 64-bit, dates and times stay text (cleaning parses them); columns are
    matched by name, so a file with another column order reads the same. Columns that cleaning
    drops may be absent.
    """
    df = spark.read.parquet(path)
    df = df.toDF(*[normalized_name(c) for c in df.columns])
    missing = [c for c in RAW_COLUMNS if c not in df.columns and c not in DROPPED_COLUMNS]
    if missing:
        raise ValueError(f"raw crash files lack declared columns {missing}")
    return df.select(
        *[F.col(c).try_cast("bigint" if RAW_TYPES[c] == "bigint" else "string").alias(c) for c in RAW_COLUMNS if c in df.columns]
    )
