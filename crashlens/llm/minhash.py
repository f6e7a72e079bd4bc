"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from crashlens.llm.common import SPACE_BYTES, add_columns, compress_text, decompress_text, materialize, mix, text_bytes, word_hashes, word_table
from crashlens.llm.linking import link_groups

SHINGLE_WORDS = 5
#: Documents are linked from this share, in percent, of common shingles in all their shingles.
LEAST_PERCENT = 80
#: Bands of signature coordinates. Documents that share 85 % of their shingles miss all common bands once in 25,000 times.
BANDS, ROWS = 32, 8

_IN_WORD = word_table(SPACE_BYTES)
_BLOCK = 1 << 14  # shingles permuted together, so that they stay in cache


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of one text's word hashes; a shorter text has its whole sequence as one."""
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out + words[i : len(words) - width + 1 + i])
    return np.unique(out)


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of 32-bit words, in place (the finalizer of MurmurHash3)."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(items: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """MinHash signatures of sets that lie end to end; each set has one item at least.

    The first permutation is the hash of a shingle itself. The second one is shifted by one place
    more for each coordinate, around the circle of all 32-bit numbers.
    """
    low = (items >> np.uint64(32)).astype(np.uint32)
    ends = np.r_[starts[1:], len(items)]
    out = np.full((len(starts), size), 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(low), _BLOCK):
        part = low[begin : begin + _BLOCK]
        sets = slice(np.searchsorted(ends, begin, "right"), np.searchsorted(starts, begin + len(part)))
        cuts = np.maximum(starts[sets] - begin, 0)
        for k in range(size):
            least = np.minimum.reduceat(_permute(part + np.uint32(k)), cuts)
            out[sets, k] = np.minimum(out[sets, k], least)
    return out


def _sets(texts: pa.Array) -> list[np.ndarray]:
    flat, offsets = text_bytes(texts)
    words, first = word_hashes(flat, offsets, _IN_WORD)
    return [shingles(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.array([np.add.reduce(s) for s in sets], np.uint64)
    return mix(sums + mix(np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64))).view(np.int64)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    sets = _sets(texts)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    bands = np.zeros((len(full), BANDS), np.uint64)
    if len(full):
        signed = signatures(np.concatenate([sets[i] for i in full]), np.r_[0, np.cumsum(sizes[full])[:-1]], BANDS * ROWS)
        rows = signed.reshape(len(full), BANDS, ROWS).astype(np.uint64)
        bands += np.arange(BANDS, dtype=np.uint64)
        for r in range(ROWS):
            bands = mix(bands + rows[:, :, r])
    counts = np.zeros(len(sets) + 1, np.int32)
    counts[full + 1] = BANDS
    short = [b""] * len(sets)
    for i, row in zip(full.tolist(), signed.astype(np.uint8) if len(full) else (), strict=True):
        short[i] = row.tobytes()
    listed = pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), bands.ravel().view(np.int64))
    return [pa.array(sizes), pa.array(_keys(sets)), listed, pa.array(short, pa.binary())]


def _alike(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                same.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return run


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sets: the size of the first one, then the items that only one of both has."""
    for batch in batches:
        details = []
        for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
            x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            details.append(np.r_[np.uint64(len(x)), np.setxor1d(x, y, assume_unique=True)].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(details, pa.binary())], names=["node", "hub", "detail"])


def _by_differences(percent: int):
    """Exact comparison of sets that are known by their differences from the same hub.

    What two sets do not share is what their differences do not share.
    """

    def prepare(rows: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        details = [np.frombuffer(d, np.uint64) for d in rows["detail"]]
        sizes = np.array([int(d[0]) for d in details])
        items = [d[1:] for d in details]
        lengths = np.array([len(d) for d in items])

        def linked(i: int, near: np.ndarray) -> np.ndarray:
            own, others = items[i], np.concatenate([items[j] for j in near])
            same = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others if len(own) else np.zeros(len(others), bool)
            ends, upto = np.cumsum(lengths[near]), np.r_[0, np.cumsum(same)]
            apart = lengths[i] + lengths[near] - 2 * (upto[ends] - upto[ends - lengths[near]])
            both = sizes[i] + sizes[near]  # both - apart is twice the common items, both + apart twice all items
            return 100 * (both - apart) >= percent * (both + apart)

        return linked

    return prepare


def near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of near-duplicate documents of (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked if their common shingles are ``percent`` of all their shingles or more; every link found by
    banding is confirmed on the full sets. ``component_id`` is the smallest doc_id that links lead to. Texts with
    equal sets are one item until the end, so exact copies cost nothing. Null and empty texts have no shingles and stand alone.
    Repeated rows are returned as often as they come; a null id yields to any other of its group,
    and a group of null ids alone has a null component and is kept.
    """
    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())]
    sketched = materialize(add_columns(docs.select("doc_id", "text"), fields, _sketch, keep=["doc_id"]), "sketches")
    items = sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = items.select("doc_id", "node", F.explode("bands").alias("bucket"))
    in_bucket = F.count("*").over(Window.partitionBy("bucket"))
    members = materialize(members.withColumn("n", in_bucket).where("n > 1"), "members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(decompress_text(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(_keys(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "items"])

    wanted = members.select(F.col("doc_id").alias("wanted")).distinct()
    chosen = compress_text(docs.select("doc_id", "text")).join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = materialize(chosen.select("text").mapInArrow(full_sets, "node long, items binary").dropDuplicates(["node"]), "sets")

    def with_sets(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("node").alias("a"), F.col("items").alias("one"))
        other = sets.select(F.col("node").alias("b"), F.col("items").alias("other"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")

    def confirm(pairs: DataFrame) -> DataFrame:
        return with_sets(pairs).mapInArrow(_alike(percent), "a long, b long")

    def describe(pairs: DataFrame) -> DataFrame:
        return with_sets(pairs.toDF("a", "b")).mapInArrow(_differences, "node long, hub long, detail binary")

    # coordinates agree in a share of places close to that of common shingles, standard deviation 0.02 to 0.03
    short = sketched.select("node", "sketch").dropDuplicates(["node"])
    roots = link_groups(members.select("bucket", "node", "n"), short, percent / 100 - 0.1, confirm, describe, _by_differences(percent))
    grouped = sketched.drop("bands", "sketch").join(roots, "node", "left")
    grouped = grouped.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
