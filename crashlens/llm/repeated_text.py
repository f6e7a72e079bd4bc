"""Removal of long strings that occurred before, found by prefix doubling over sampled positions."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import BYTE_VALUES, CHUNK_BYTES, compress_text, decompress_text, materialize, mix, text_bytes

#: Bytes of a repeated string, and of the names by which positions are first told apart.
LENGTH, SHORT = 100, 32

_BASE = 0x9E3779B97F4A7C15
_LAST_ID = 2**63 - 1


def _doubled(values: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Names of all strings of 1, 2, 4, ... bytes: that of 2k bytes is made of the two names of k bytes."""
    names = {1: values}
    while 2 * (k := max(names)) <= length:
        names[2 * k] = _joined(names[k], names[k], k, k)
    return names


def _joined(left: np.ndarray, right: np.ndarray, offset: int, width: int) -> np.ndarray:
    """Names of strings whose first ``offset`` bytes have the left names and whose next ``width`` bytes have the right ones."""
    return left[: len(right) - offset] * np.uint64(pow(_BASE, width, 1 << 64)) + right[offset:]


def string_names(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of SHORT and of LENGTH bytes that start at each position."""
    names = _doubled(BYTE_VALUES[part], LENGTH)
    name, done = names[64], 64
    for k in (32, 4):
        name, done = _joined(name, names[k], done, k), done + k
    return mix(names[SHORT]), mix(name)


def _least_at(names: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest (leftmost among equal) name among ``width`` of them, from each position on."""
    least = (names & ~np.uint64(0xFFFFFF)) | np.arange(len(names), dtype=np.uint64)
    k = 1
    while 2 * k <= width:
        least, k = np.minimum(least[:-k], least[k:]), 2 * k
    rest = width - k
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & np.uint64(0xFFFFFF)).astype(np.int64)


def _stretches(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of neighbouring starts whose strings share their smallest short name.

    Yields (text, first start, number of further starts, short name, name of the whole stretch).
    """
    for begin in range(0, len(flat), CHUNK_BYTES):
        part = flat[begin : begin + CHUNK_BYTES + LENGTH - 1]
        if len(part) < LENGTH:
            break
        short, long = string_names(part)
        least = _least_at(short, LENGTH - SHORT + 1)
        starts = np.arange(len(least)) + begin
        text = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + LENGTH <= offsets[text + 1]
        change = np.r_[True, (np.diff(least) != 0) | (np.diff(text) != 0) | (inside[1:] != inside[:-1])]
        first = np.flatnonzero(change)
        last = np.r_[first[1:], len(least)] - 1
        first, last = first[inside[first]], last[inside[first]]
        shape = ((last - first) * 256 + least[first] - first).astype(np.uint64)
        yield text[first], first + begin - offsets[text[first]], last - first, short[least[first]], mix(long[first] + mix(long[last] + shape))


def _tags(texts: pa.Array) -> np.ndarray:
    """24 bits that tell texts of the same id apart, above the position in the text."""
    return np.array([int.from_bytes(hashlib.blake2b(t.as_buffer(), digest_size=3).digest()) << 39 for t in texts.cast(pa.large_binary())], np.int64)


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(names.view(np.int64))


def _first_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat, offsets = text_bytes(batch.column("text"))
        tags = _tags(batch.column("text"))
        for text, start, more, short, whole in _stretches(flat, offsets):
            columns = [_signed(short), _signed(whole), batch.column("doc").take(pa.array(text)), pa.array(tags[text] + start), pa.array(more.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["short", "whole", "doc", "at", "more"])


def _own(batch: pa.RecordBatch, row: int, column: str, tag: int) -> np.ndarray:
    """(start, further starts) of the stretches listed for one text, without those of other texts of its id."""
    listed = batch.column(column)[row].values
    if listed is None or not len(listed):
        return np.empty((0, 2), np.int64)
    at, more = (listed.field(k).to_numpy(zero_copy_only=False) for k in ("at", "more"))
    mine = at >> 39 << 39 == tag
    return np.stack([at[mine] - tag, more[mine]], axis=1).astype(np.int64)


def _long_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all strings of LENGTH bytes in the listed stretches."""
    for batch in batches:
        texts = decompress_text(batch.column("text"))
        tags = _tags(texts)
        for row, text in enumerate(texts):
            flat = np.frombuffer(text.as_buffer(), np.uint8)
            stretches = _own(batch, row, "stretches", tags[row])
            stretches = stretches[np.argsort(stretches[:, 0])]
            for begin in range(0, len(flat), CHUNK_BYTES):
                own = stretches[(stretches[:, 0] >= begin) & (stretches[:, 0] < begin + CHUNK_BYTES)]
                if len(own):
                    part = flat[own[0, 0] : own[-1].sum() + LENGTH]
                    starts = np.repeat(own[:, 0], own[:, 1] + 1)
                    starts += np.arange(len(starts)) - np.repeat(np.cumsum(own[:, 1] + 1) - own[:, 1] - 1, own[:, 1] + 1)
                    names = string_names(part)[1][starts - own[0, 0]]
                    doc = pa.array(np.full(len(starts), batch.column("doc")[row].as_py()))
                    yield pa.RecordBatch.from_arrays([_signed(names), doc, pa.array(starts + tags[row])], names=["name", "doc", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, rows = decompress_text(batch.column("text")), []
        tags = _tags(texts)
        for row, text in enumerate(texts):
            flat, stretches = np.frombuffer(text.as_buffer(), np.uint8), _own(batch, row, "stretches", tags[row])
            edges = np.zeros(len(flat) + 1, np.int64)
            np.add.at(edges, stretches[:, 0], 1)
            np.add.at(edges, stretches.sum(axis=1) + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((len(flat), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(flat) else 0, flat[~gone].tobytes()))
        if rows:
            size, removed, spans, kept = zip(*rows, strict=True)
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (size, removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte that a 100-byte string covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one. Returns doc_id, n_bytes, n_removed,
    n_spans and ``kept``, the bytes left. Strings never cross documents and are judged on the input.

    Positions are named by the strings that start there; names of longer strings come from pairs
    of names at growing offsets, and Spark sorts them to find equal ones. Of all starts, only
    stretches are sorted first, by the smallest 32-byte name inside their strings: equal strings
    have it at the same place. Stretches whose name is unique drop out. Those that occurred
    before as a whole are removed. Only where different stretches share a name are their strings
    ranked one by one at the full length.

    A null text counts as empty, a null id as the largest. Rows of one id are separate documents, in an order set
    by their texts; exact repeats of a row are one document, returned as often as they come.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    positions = keyed.select("doc", "text").mapInArrow(_first_names, "short long, whole long, doc long, at long, more int")
    # sorted once by short name, whole name and position; both windows use that order
    equal = Window.partitionBy("short", "whole").orderBy("doc", "at")
    alike = Window.partitionBy("short")
    ranked = (
        positions.repartition("short")
        .withColumn("earliest", F.struct(F.first("doc").over(equal), F.first("at").over(equal)) == F.struct("doc", "at"))
        .withColumn("mixed", F.min("whole").over(alike) != F.max("whole").over(alike))
        .where("mixed or not earliest")
    )
    ranked = materialize(ranked.select("doc", "at", "more", "earliest"), "stretches")

    def listed(stretches: DataFrame) -> DataFrame:
        return stretches.groupBy("doc").agg(F.collect_list(F.struct("at", "more")).alias("stretches"))

    packed = compress_text(keyed)
    unclear = packed.join(listed(ranked.where("earliest")), "doc").select("doc", "text", "stretches")
    names = unclear.mapInArrow(_long_names, "name long, doc long, at long")
    equal = Window.partitionBy("name").orderBy("doc", "at")
    again = names.withColumn("earliest", F.struct(F.first("doc").over(equal), F.first("at").over(equal)) == F.struct("doc", "at"))
    removed = ranked.where("not earliest").select("doc", "at", "more").union(again.where("not earliest").select("doc", "at", F.lit(0)))
    cut = packed.join(listed(removed), "doc", "left").select("doc_id", "text", "stretches")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
