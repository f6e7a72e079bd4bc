"""Approximate nearest neighbours by inner product with a forest of hash prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import materialize

#: Trees, and bits of a hash string.
TREES, BITS = 64, 32
#: The search goes up the trees until, added up, they hold this share of a block's vectors, and LEAST_HELD at least.
HELD_SHARE, LEAST_HELD = 0.4, 6000
#: Vectors longer than this many times a block's median length are compared with every query.
LONG = 1.1
#: Vectors of a block and queries of a chunk: what one task holds.
BLOCK_VECTORS, CHUNK_QUERIES = 16_384, 4_096


class PrefixForest:
    """Sorted arrays of hash strings, one a tree; each bit tells on which side of a random plane a vector lies."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.long = lengths > LONG * np.median(lengths)
        self.planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1], BITS))
        strings = self.hashes(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors @ planes) > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """For each query, the vectors that share its longest prefixes, and all long ones.

        Every tree starts from the whole hash string. All trees shorten the prefix by one bit at a
        time, together, until added up they hold ``wanted`` vectors or the prefix is empty.
        Hash strings tell directions only, while a long vector has a large inner product at a wide
        angle too; so the long ones, at most half of all, do not depend on them.
        """
        strings = self.hashes(queries)
        low, high = np.zeros((2, TREES, len(queries)), np.int64)
        climbing = np.arange(len(queries))
        for dropped in range(BITS + 1):
            for t in range(TREES):
                prefix = strings[t, climbing] >> dropped << dropped
                low[t, climbing] = np.searchsorted(self.sorted[t], prefix)
                high[t, climbing] = np.searchsorted(self.sorted[t], prefix + (1 << dropped))
            climbing = climbing[(high[:, climbing] - low[:, climbing]).sum(axis=0) < wanted]
        for q in range(len(queries)):
            near = self.long.copy()
            for order, a, b in zip(self.order, low[:, q], high[:, q], strict=True):
                near[order[a:b]] = True
            yield np.flatnonzero(near)


def _search(count: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids, held = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(np.float64)
            asked = np.stack(queries["embedding"]).astype(np.float64)
            forest = PrefixForest(held)
            near = forest.candidates(asked, max(HELD_SHARE * len(ids), LEAST_HELD))
            for own, query, rows in zip(queries["query_id"], asked, near, strict=True):
                rows = rows[ids[rows] != own]
                score = held[rows] @ query
                if len(rows) > count:
                    close = score >= np.partition(score, -count)[-count] - 1e-9 * np.abs(score).max()
                    rows = rows[close]
                score = (held[rows] * query).sum(axis=1)  # summed alike for every row, so that equal vectors tie
                best = np.lexsort((ids[rows], -score))[:count]
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(ids[rows][best])
                found["score"].append(score[best])
        return pd.DataFrame({k: np.concatenate(v) if v else [] for k, v in found.items()})

    return run


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have (vec_id, embedding). Nearness is the inner product in double precision; ties go to the
    smaller vec_id; a query's own id is no candidate. Vectors that are null, zero or hold null or non-finite
    components take no part; those of another length than the query's are no candidates. Repeated rows
    count once. Of equal vectors only the count + 1 smallest ids can be found, so no more enter the forests.
    The vectors are split at random into blocks, each with a forest of its own that a chunk of queries
    searches; a block's best finds are merged.
    """

    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        wanted = F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
        return df.select("vec_id", "embedding").where(wanted).distinct()

    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= count + 1).drop("place")
    vectors = materialize(vectors, "vectors")
    queries = materialize(usable(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    chunks = max(1, -(-queries.count() // CHUNK_QUERIES))
    length = F.size("embedding").alias("length")
    held = vectors.select("*", length, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    asked = queries.select("*", length, F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["length", "block", "chunk"]
    found = held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(_search(count), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
