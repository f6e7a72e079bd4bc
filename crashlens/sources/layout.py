"""Tables laid out so that a filter on any one of several columns opens few of their files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import materialize_table

#: A column is cut into 2^6 ranges of about equal row counts; three columns tell 262,144 cells apart.
RANGE_BITS = 6
#: Rows of a file in a large table. Small tables have LEAST_FILES files, or one for each row.
ROWS_PER_FILE, LEAST_FILES = 4_000_000, 64


def _order_number(df: DataFrame, column: str) -> Column:
    """A bigint that orders as the column does. Texts count by their first seven bytes, which is order enough for a layout."""
    kind, c = df.schema[column].dataType.typeName(), F.col(column)
    if kind == "date":
        return F.unix_date(c).cast("bigint")
    if kind == "string":
        return F.conv(F.rpad(F.substring(F.hex(c), 1, 14), 14, "0"), 16, 10).cast("bigint")
    return c.cast("bigint")


def _range_number(number: Column, bounds: list[int]) -> Column:
    """How many of ``bounds`` a number has reached; nulls have reached none."""
    return F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= number))


def _interleaved(ranges: list[Column]) -> Column:
    """The bits of several range numbers in turn, highest first, so that each column has a say in every stretch of the order."""
    bits = [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint"), bit * len(ranges) + place)
        for bit in range(RANGE_BITS)
        for place, number in enumerate(ranges)
    ]
    return reduce(Column.bitwiseOR, bits)


def store_layout(df: DataFrame, table: str, columns: list[str]) -> str:
    """Replace ``table`` by the rows of ``df``, ordered by the interleaved ranges of ``columns`` and cut into files of equal size.

    ``<table>_files`` holds the rows and each column's smallest and largest value for every file.  ``df`` should be a stored
    table, as it is read twice.  Rows of one cell are split by their place in it, so no value can make a file too large.
    """
    shares = [k / 2**RANGE_BITS for k in range(1, 2**RANGE_BITS)]
    numbers = {c: _order_number(df, c) for c in columns}
    found = df.agg(F.count(F.lit(1)).alias("#rows"), *[F.percentile_approx(n, shares, 10_000).alias(c) for c, n in numbers.items()]).first()
    files = max(min(LEAST_FILES, found["#rows"]), found["#rows"] // ROWS_PER_FILE, 1)
    ranges = [_range_number(n, found[c] or []) for c, n in numbers.items()]
    placed = df.withColumns({"#cell": _interleaved(ranges), "#place": F.monotonically_increasing_id()})
    materialize_table(placed.repartitionByRange(files, "#cell", *columns, "#place").drop("#cell", "#place"), table)
    materialize_table(_file_ranges(df.sparkSession.table(table), columns), f"{table}_files")
    return table


def _file_ranges(stored: DataFrame, columns: list[str]) -> DataFrame:
    """Each file's rows and ranges. Texts are grouped first, since only numbers and dates can be compared without sorting the rows."""
    texts = [c for c in columns if stored.schema[c].dataType.typeName() == "string"]
    others = [c for c in columns if c not in texts]
    ends = [f(c).alias(f"{c}_{end}") for c in others for f, end in ((F.min, "low"), (F.max, "high"))]
    by_text = stored.groupBy(F.col("_metadata.file_name").alias("file"), *texts).agg(F.count(F.lit(1)).alias("rows"), *ends)
    lows = [F.min(c if c in texts else f"{c}_low").alias(f"{c}_low") for c in columns]
    highs = [F.max(c if c in texts else f"{c}_high").alias(f"{c}_high") for c in columns]
    return by_text.groupBy("file").agg(F.sum("rows").alias("rows"), *lows, *highs)


def rows_with_value(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """The rows of a laid-out ``table`` whose ``column`` equals ``value``; files that cannot hold it are not opened."""
    files = spark.table(f"{table}_files").where(F.lit(value).between(F.col(f"{column}_low"), F.col(f"{column}_high")))
    names = [r.file for r in files.select("file").collect()]
    return spark.table(table).where(F.col("_metadata.file_name").isin(names) & (F.col(column) == F.lit(value)))


def files_by_value(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """For each distinct non-null value of each of ``columns``: its rows, the table's files, and the files that can hold it.

    File ranges open and close along the ordered values, so values and files are never paired.  One task orders a column's
    distinct values and the file ranges, not its rows.
    """
    stored, ranges = spark.table(table), spark.table(f"{table}_files")
    steps = []
    for c in columns:
        name = F.lit(c).alias("column_name")
        values = stored.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("row_count"))
        steps += [
            ranges.select(name, F.col(f"{c}_low").alias(c), F.lit(0).alias("turn"), F.lit(1).alias("opened")),
            values.select(name, c, F.lit(1).alias("turn"), F.lit(0).alias("opened"), "row_count"),
            ranges.select(name, F.col(f"{c}_high").alias(c), F.lit(2).alias("turn"), F.lit(-1).alias("opened")),
        ]
    along = Window.partitionBy("column_name").orderBy(*columns, "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_files = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps).withColumn("files_read", F.sum("opened").over(along))
    value = F.coalesce(*[F.col(c).cast("string") for c in columns]).alias("value")
    return open_files.where("turn = 1").select("column_name", value, "row_count", F.lit(ranges.count()).cast("bigint").alias("files"), "files_read")
