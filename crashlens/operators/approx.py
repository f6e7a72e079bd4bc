"""Estimates and samples for quick dashboard work.

Sketches merge map-side (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so each group ships one small buffer per task whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.dates import minute_of_day


def approx_distinct_streets_by_borough(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct exact street names per borough (relative standard deviation ``rsd``)."""
    return staged.groupBy("borough").agg(F.approx_count_distinct("street_name", rsd).alias("distinct_streets"))


def approx_crash_time_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated quartiles of the minute of day of crashes per borough (rank error about 1/accuracy)."""
    q = F.percentile_approx(minute_of_day("crash_timestamp"), [0.25, 0.5, 0.75], accuracy)
    return staged.groupBy("borough").agg(q.alias("q")).select(
        "borough",
        F.col("q")[0].cast("int").alias("p25_minute"),
        F.col("q")[1].cast("int").alias("p50_minute"),
        F.col("q")[2].cast("int").alias("p75_minute"),
    )


def frequent_streets(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(borough, street_name) combinations holding at least ``min_share`` of all crashes, with counts.

    Counts are exact: a grouped count combines map-side, and the share threshold is a
    scalar subquery over the same counts.
    """
    counts = staged.groupBy("borough", "street_name").agg(F.count(F.lit(1)).alias("accidents"))
    total = counts.select(F.sum("accidents")).scalar()
    return counts.where(F.col("accidents") >= F.lit(min_share) * total)


def sample_crashes(staged: DataFrame, fraction: float = 0.01, seed: int | None = 17) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``; no shuffle."""
    return staged.sample(withReplacement=False, fraction=fraction, seed=seed)
