"""Mixing sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import materialize

#: Most times that a source, and so each of its documents, may be repeated.
MOST_REPEATS = 3
#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share all words over the sources by weight, no source getting more than ``most_repeats`` times its size.

    ``sizes`` has one row a source (source, source_size). Sharing the excess again and again ends
    where every source gets the same multiple of its weight or its limit, whichever is less.
    Sources reach their limits in the order of limit / weight, so running sums give that
    multiple without repeating anything. One row a source passes the single window task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    most = F.col("source_size") * most_repeats
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        weighed.withColumn("left_words", F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("multiple", F.col("left_words") / F.col("left_weight"))
    )
    level = F.max(F.when(F.col("multiple") * F.col("weight") <= most, F.col("multiple"))).over(everything)
    return filled.withColumn("target", F.coalesce(F.least(most.cast("double"), level * F.col("weight")), most.cast("double"))).select(
        "source", "source_size", "target"
    )


def running_sum(rows: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Exclusive running sum of ``value`` over each group in a global order, with no group in one task.

    Rows are dealt to tasks by ranges of (group, order); each task sums its own rows and adds
    what the group's earlier ranges hold. ``order`` must tell all rows of a group apart but equal ones.
    """
    dealt = materialize(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "running-sum")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(group, "range").agg(F.sum(value).alias("held")).select(
        F.col(group).alias("held_group"), F.col("range").alias("held_range"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("held")
    )
    within = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(held, (F.col("range") == F.col("held_range")) & F.col(group).eqNullSafe(F.col("held_group")), "left").select(
        *rows.columns, (F.col(out) + F.col("held")).alias(out)
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, size): adds source_size, target and ``copies``.

    Every document of a source is expected target / source_size times. The expectations are
    summed in order of size from one random offset a source; a document is taken once for each
    whole number that its stretch crosses. As sizes rise slowly along the sum, the words taken
    come close to the target. Equal inputs give equal mixes. Documents without words count with size
    0. A null source is a source; null ids are allowed; repeated rows are separate documents.
    """
    docs = materialize(docs.select("doc_id", "source", "size"), "sizes")  # texts are read once
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    tied = docs.withColumn("tie", F.xxhash64("doc_id", F.lit(seed))).withColumn("one", F.lit(1).cast("long"))
    placed = running_sum(tied, "source", ["size", "tie", "doc_id"], "one", "place").drop("tie", "one")
    targets = targets.withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.least(crossed, F.lit(most_repeats)).cast("long").alias("copies")
    )
