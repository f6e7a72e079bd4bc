"""Harmonic packing of tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.common import byte_characters, materialize, ranges, text_bytes, text_slices

CAPACITY = 4096
END_ID = 2
#: Classes of pieces, by how many fill a sequence: a piece of class k has at most capacity / k tokens.
CLASSES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128, 256, 512, 1024, 2048, 4096)
#: A piece may leave this share of its slot empty before its document is cut again instead.
SLACK = 0.04
#: Shorter pieces are never cut.
LEAST_CUT = 64
#: Pieces of a class are split into groups of about this many pieces or filled sequences, each packed on its own.
GROUP_PIECES, GROUP_SEQUENCES = 20_000, 1000
#: Strings whose ids a task remembers. Beyond that it keeps those of the texts at hand, most of which are common.
MEMO_STRINGS = 300_000


# A word of Latin letters and the sign after it. Such words the tokenizer only lower-cases.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_WRITTEN = {b: c for b, c in byte_characters().items() if ord(c) != b}


class _Ids(dict):
    """Token ids, as little-endian 32-bit words, of strings without spaces or line feeds between them.

    The tokenizer drops white space and never joins characters across it, so the ids of a text
    are those of its strings, one after the other.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.model = self.tokenizer.model

    def _word(self, word: str) -> bytes:
        known = self.get(word)
        if known is None:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(_WRITTEN)
            ids = [t.id for t in self.model.tokenize(written)]
            self[word] = known = struct.pack(f"<{len(ids)}I", *ids)
        return known

    def _add(self, strings: list[str]) -> None:
        others = []
        for s in strings:
            if s.isascii() and s.isalpha():
                self[s] = self._word(s.lower())
            elif plain := _PLAIN.fullmatch(s):
                self[s] = self._word(plain[1].lower()) + (self._word(plain[2]) if plain[2] else b"")
            else:
                others.append(s)
        for i in range(0, len(others), 1000):
            part = others[i : i + 1000]
            for s, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self[s] = np.array(e.ids, "<u4").tobytes()

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the n + 1 places where they start.

        Texts are cut at white space, and before a full stop or comma that ends a string after an ASCII letter, which the
        tokenizer never joins to the word. Equal strings are looked up once.
        """
        flat, offsets = text_bytes(texts)
        if not len(flat):
            return np.full(len(texts), END_ID, "<u4"), np.arange(len(texts) + 1)
        space = (flat == 0x20) | (flat == 0x0A)
        cut, last = np.ones(len(flat), bool), np.ones(len(flat), bool)
        cut[1:] = space[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        last[:-1] = cut[1:] | space[1:]
        letter = ((flat | 0x20) >= 0x61) & ((flat | 0x20) <= 0x7A)
        cut[1:] |= last[1:] & letter[:-1] & ~cut[1:] & ((flat[1:] == 0x2E) | (flat[1:] == 0x2C))
        cut &= ~space
        starts = np.flatnonzero(cut)
        dense = flat[~space]
        places = np.r_[np.flatnonzero(cut[~space]), len(dense)].astype(np.int64)
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(dense)).dictionary_encode()
        strings = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self) > MEMO_STRINGS:
            kept = {s: self[s] for s in strings if s in self}
            self.clear()
            self.update(kept)
        self._add([s for s in strings if s not in self])
        known = [self[s] for s in strings]
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.array([len(k) // 4 for k in known], np.int64)
        own = coded.indices.to_numpy()
        counts = sizes[own]
        # the end id goes behind the last string of its text
        upto = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, offsets)] + np.arange(len(offsets))
        out = np.full(upto[-1], END_ID, "<u4")
        inside = np.ones(len(out), bool)
        inside[upto[1:] - 1] = False
        out[inside] = ids[ranges((np.cumsum(sizes) - sizes)[own], counts)]
        return out, upto


@lru_cache(maxsize=2)
def _ids(tokenizer: bytes) -> _Ids:
    return _Ids(tokenizer)


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Cut n tokens into (length, slots) pieces; ``slots`` pieces of that class fill a sequence.

    Whole sequences are cut off first. What is left takes the smallest slot that holds it if it
    fills that slot but for SLACK; otherwise it gives a full slot of the next smaller class, and goes on.
    """
    pieces = [(capacity, 1)] * (n // capacity)
    n %= capacity
    while n:
        fits = max((k for k in CLASSES if capacity // k >= n), default=1)
        if n < LEAST_CUT or n >= (1 - SLACK) * (capacity // fits):
            pieces.append((n, fits))
            break
        smaller = next(k for k in CLASSES if capacity // k < n)
        pieces.append((capacity // smaller, smaller))
        n -= capacity // smaller
    return pieces


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Token ids of (doc_id, text), with an end id after each document, cut into pieces for packing.

    A null or empty text has the end id alone. Returns doc_id, start, length, slots, ids_crc32, doc_tokens and,
    if asked for, ``ids``: the piece's token ids as little-endian 32-bit words.
    """
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary
    names = ["doc_id", "start", "length", "slots", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _ids(shared.value).of
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            rows = []
            ids, upto = ids_of(batch.column(1).fill_null(""))
            for i, (begin, total) in enumerate(zip(upto[:-1].tolist(), np.diff(upto).tolist(), strict=True)):
                start = 0
                for length, slots in cut_lengths(total, capacity):
                    piece = ids[begin + start : begin + start + length]
                    rows.append((i, start, length, slots, zlib.crc32(piece), total) + (piece.tobytes(),) * with_ids)
                    start += length
            if rows:
                first, *rest = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first)), *(pa.array(c, pa.int64()) for c in rest[:5]), *(pa.array(c, pa.binary()) for c in rest[5:])],
                    names=names,
                )

    source = docs.select("doc_id", F.col("text").cast("string"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, slots long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return source.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    Pieces of a class are split at random into groups of bounded size, so that a common length
    never gathers in one task. Each group fills sequences with a fixed number of pieces, in any order;
    only its last one can stay short. Repeated rows are packed as often as they come.
    """
    pieces = materialize(pieces, "pieces")
    # A group of long pieces has fewer of them, so that the ids it brings together take some 16 MB.
    most = F.least(F.lit(GROUP_PIECES), GROUP_SEQUENCES * F.col("slots"))
    groups = pieces.groupBy("slots").agg(F.count("*").alias("n")).select("slots", F.ceil(F.col("n") / most).alias("groups"))
    tie = F.xxhash64("doc_id", "start", "ids_crc32")
    dealt = pieces.join(F.broadcast(groups), "slots").withColumn("tie", tie)  # one row a class, at most the capacity
    dealt = dealt.withColumn("group", F.pmod("tie", "groups"))
    group = Window.partitionBy("slots", "group").orderBy("tie", "doc_id", "start")
    numbered = dealt.withColumn("bin", F.floor((F.row_number().over(group) - 1) / F.col("slots")))
    within = Window.partitionBy("slots", "group", "bin").orderBy("tie", "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    sequence = F.shiftleft(F.col("slots"), 50) + F.shiftleft(F.col("group"), 20) + F.col("bin")
    return (
        numbered.withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)).cast("long"))
        .withColumn("sequence_id", sequence.cast("long"))
        .drop("slots", "groups", "tie", "group", "bin")
    )
