"""Groups of linked items from shared buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import materialize

#: Nodes of a bucket that one task compares with as many others.
BLOCK_NODES = 2048
#: Bytes of details that a block of nodes holds at most, in the mean.
BLOCK_BYTES = 32 << 20


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) edges: (node, root), root being the smallest node of the component.

    Alternates two steps until nothing changes: every larger neighbour of a node, then every smaller one,
    is linked to the smallest neighbour instead. The edges become stars in a number of rounds
    that grows with the logarithm of the longest chain. Smallest neighbours are aggregated
    before the shuffle, so a node with very many neighbours is no hot spot.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        edges = materialize(smaller, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = now


def _compare(least: float, prepare: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]):
    """Links that join different groups, among nodes whose sketches agree in ``least`` of their bytes.

    Groups that a link has joined count as one from then on, so no more links leave a task than it has nodes.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, groups = rows["node"].to_numpy(), rows["root"].to_numpy().copy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        asking, linked = rows["asking"].to_numpy(), prepare(rows)
        a, b = [nodes[:0]], [nodes[:0]]
        for i in np.flatnonzero(asking):
            near = np.flatnonzero(~asking & (groups != groups[i]))
            near = near[(sketches[near] == sketches[i]).mean(axis=1) >= least]
            if len(near):
                near = near[linked(i, near)]
                joined, first = np.unique(groups[near], return_index=True)
                a.append(np.full(len(joined), nodes[i]))
                b.append(nodes[near[first]])
                groups[np.isin(groups, joined)] = groups[i]
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return run


def link_groups(
    members: DataFrame,
    sketches: DataFrame,
    least: float,
    confirm: Callable[[DataFrame], DataFrame],
    describe: Callable[[DataFrame], DataFrame],
    prepare: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]],
) -> DataFrame:
    """Groups among the nodes of (bucket, node, n): (node, root) for every node linked to another.

    Nodes of one bucket may be alike; ``n`` is how many it holds, two at least. ``sketches`` has a short (node, sketch) of
    equal length for each, and linked nodes agree in ``least`` of its bytes. Links are found in two steps:

    1. Every bucket's hub is compared with the rest of it: ``confirm`` gets pairs (a, b) and returns those that are linked. The hub
       is the node that shares most buckets with others: in a large group of near copies a copy close to the original,
       which links most of the group at once.
    2. In buckets that still hold several groups, the nodes outside the largest one are compared with all others, in blocks
       of BLOCK_NODES or BLOCK_BYTES. ``describe`` gets pairs (node, hub) and adds ``detail``, bytes that tell the node from its hub;
       ``prepare`` gets the rows of a block and returns a function of a row and an array of rows
       that tells which of them it is linked to. Pairs are compared inside the task, and only links that join groups leave it.
    """
    of_node, of_bucket = Window.partitionBy("node"), Window.partitionBy("bucket")
    members = members.select("bucket", "node", F.sum("n").over(of_node).alias("popular"))
    members = members.select("bucket", "node", F.max(F.struct("popular", "node")).over(of_bucket)["node"].alias("hub"))
    members = materialize(members, "hubs")
    pairs = members.where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = materialize(confirm(pairs.distinct()).select("a", "b"), "links")
    roots = connected(links)

    grouped = members.join(roots, "node", "left").select("bucket", "node", "hub", F.coalesce("root", "node").alias("root"))
    grouped = grouped.withColumn("held", F.count("*").over(Window.partitionBy("bucket", "root")))
    groups = [F.max(F.struct("held", "root")).over(of_bucket)["root"].alias("largest"), (F.min("root").over(of_bucket) < F.max("root").over(of_bucket)).alias("several")]
    split = materialize(grouped.select("bucket", "node", "hub", "root", *groups).where("several").drop("several"), "several")
    details = describe(split.select("node", "hub").distinct())
    split = materialize(split.join(details, ["node", "hub"]).join(sketches, "node"), "split")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum(F.length("detail")) / BLOCK_BYTES))
    split = split.join(split.groupBy("bucket").agg(blocks.alias("blocks")), "bucket")
    split = split.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    columns = ["bucket", "from", "to", "node", "root", "sketch", "detail", "asking"]
    asked = split.withColumn("from", F.explode(every)).withColumn("to", F.col("own")).withColumn("asking", F.lit(False))
    asking = split.where("root <> largest").withColumn("from", F.col("own")).withColumn("to", F.explode(every)).withColumn("asking", F.lit(True))
    rows = asked.select(columns).union(asking.select(columns))
    more = materialize(rows.groupBy("bucket", "from", "to").applyInPandas(_compare(least, prepare), "a long, b long"), "links")
    return roots if more.isEmpty() else connected(links.union(more))
