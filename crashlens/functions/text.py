"""Text column functions and the SQL-callable ``title_case`` function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def title_case(c: Column | str) -> Column:
    """Lower-case the text, then upper-case the first letter of each space-separated word."""
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(c)


def empty_to_null(c: Column | str) -> Column:
    """Treat an empty string as null; all other text is kept exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a scalar SQL expression under ``name`` so that SQL text can call it."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
    )


def register_title_case(spark: SparkSession) -> None:
    """Make ``title_case(x)`` callable from SQL, with the semantics of :func:`title_case`."""
    sql_function(spark, "title_case", "x STRING", "STRING", "initcap(x)")
