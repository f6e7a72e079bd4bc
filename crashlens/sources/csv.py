"""CSV sources and sink for the crash feed.

CSV has no types, so the typed scan reads every field as text, binds columns by
header name (never by position) and converts them with the cleaning rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.functions.dates import datetime_part, format_time, parse_date
from crashlens.schema import DROPPED_COLUMNS, RAW_TYPES, normalized_name
from crashlens.session import new_run_folder

# A header row, doubled quotes inside quoted text, and line breaks there. A file with line breaks in
# its text can't be split, so the sink limits the rows of each file.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE", "multiLine": "true"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    # keep padding: the writer trims text unless told not to
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
#: Rows that a written CSV file holds at most. One task reads a file, so small files keep all cores busy.
ROWS_PER_FILE = 100_000


def _typed(column: str, kind: str) -> Column:
    c = F.col(f"`{column}`")
    if kind == "bigint":
        return c.try_cast("bigint")
    if kind == "int":
        return c.try_cast("int")
    if kind == "date":
        return parse_date(c)
    if kind == "time":
        return format_time(c)
    if kind == "timestamp_ntz":
        return c.try_cast("timestamp_ntz")
    return c


def bind_by_name(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Select the declared columns by (normalized) header name and convert them to their types.

    With ``strict``, a header that does not name exactly the declared columns is an error.
    """
    by_name = {normalized_name(c): c for c in df.columns}
    if strict and sorted(by_name) != sorted(types):
        missing = sorted(set(types) - set(by_name))
        extra = sorted(set(by_name) - set(types))
        raise ValueError(f"CSV header does not match the declared columns: missing {missing}, unexpected {extra}")
    missing = [n for n in types if n not in by_name]
    if missing:
        raise ValueError(f"CSV header lacks declared columns {missing}")
    return df.select(*[_typed(by_name[n], t).alias(n) for n, t in types.items()])


def csv_text_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV with a header, every field as text; empty fields read as null.

    Spark names the columns from the first file's header and reads later files by
    position.  The header is therefore passed back as the schema with ``enforceSchema``
    off, so every file's header is checked and a file with another column order fails
    instead of being read into the wrong columns.
    """
    names = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path).columns
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def csv_scan_typed(spark: SparkSession, path: str | list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Read raw crash CSV files with the feed's declared types, binding columns by header name."""
    return bind_by_name(csv_text_scan(spark, path), types or RAW_TYPES)


#: The columns that cleaning keeps; in CSV files the others may be absent.
KEPT_TYPES = {name: kind for name, kind in RAW_TYPES.items() if name not in DROPPED_COLUMNS}


def csv_scan_kept(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the columns that cleaning keeps from raw crash CSV files; the others may be absent."""
    return bind_by_name(csv_text_scan(spark, path), KEPT_TYPES, strict=False)


def csv_scan_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a CSV with a header and let the reader infer the column types.

    Inference reads ``2:39`` as a timestamp on today's date, so a time-of-day column
    inferred as a timestamp is reduced back to its ``HH:mm:ss`` text.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    fixes = {
        f.name: datetime_part(F.col(f"`{f.name}`"), "time")
        for f in df.schema.fields
        if normalized_name(f.name) == "crash_time" and f.dataType.typeName().startswith("timestamp")
    }
    return df.withColumns(fixes) if fixes else df


def landed_csv_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Every file directly inside ``folder`` whose name ends in ``.csv``, grouped by its header row.

    Spark never lists files whose name starts with ``_`` or ``.``. Such a file is copied to a fresh folder under another
    name, a few kilobytes at a time. Of the others only the first line is read here. Files without one are left out.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs, copies, groups = path.getFileSystem(conf), None, {}
    for status in fs.listStatus(path):
        file = status.getPath()
        if not status.isFile() or not file.getName().endswith(".csv"):
            continue
        stream = fs.open(file)
        try:
            header = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        if not header:
            continue
        if file.getName()[0] in "_.":
            copies = copies or new_run_folder(spark, "hidden-csv")
            copy = jvm.org.apache.hadoop.fs.Path(f"{copies}/hidden{file.getName()}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, file, copy.getFileSystem(conf), copy, False, conf)
            file = copy
        groups.setdefault(header, []).append(file.toString())
    return groups


def csv_scan_directory(spark: SparkSession, folder: str, types: dict[str, str] | None = None, strict: bool = True) -> DataFrame:
    """Read every ``*.csv`` file directly inside ``folder`` as one typed table, columns bound by each file's own header.

    Other files (markers, ``.txt``, ``.csv.tmp``) and files in sub-folders are not read. With ``strict``, a header that
    does not name exactly the declared columns is an error; else only missing ones are. A folder without CSV files is an error.
    """
    groups = landed_csv_files(spark, folder)
    if not groups:
        raise ValueError(f"{folder} has no CSV file with a header")
    return reduce(DataFrame.unionByName, (bind_by_name(csv_text_scan(spark, files), types or RAW_TYPES, strict) for files in groups.values()))


def csv_sink(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the CSV dataset at ``path``: a header row, no index column, text kept exactly."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)
