"""Shared parts of the corpus operators: columns computed from text in Arrow batches, word hashes, written tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from crashlens.session import new_run_folder

#: Bytes of text that array code works on at a time, so that its temporary arrays stay in a few tens of MB.
CHUNK_BYTES = 1 << 20
#: Bytes of text in the part of an Arrow batch that is worked on at a time; a longer text is a part of its own.
SLICE_BYTES = 2 << 20
#: White space of the corpus word rules: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

_MULTIPLIER = 0x9E3779B97F4A7C15  # 2^64 divided by the golden ratio, odd


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared storage and read it back: lineage is cut, lost executors cost nothing."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, *texts: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``limit`` bytes in its text columns, or with one row."""
    sizes = sum(pc.binary_length(batch.column(i)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for i in texts)
    upto, begin = np.r_[0, np.cumsum(sizes)], 0
    while begin < batch.num_rows:
        end = max(int(np.searchsorted(upto, upto[begin] + limit, "right")) - 1, begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def add_columns(
    df: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns computed from a text column, batch by batch.

    ``compute`` gets the texts of a batch, null as empty, and returns one array for each of
    ``fields``. ``keep`` names the columns to pass on, all by default; a column with the name
    of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("__text")) if text not in kept else df.select(*(F.col(f"`{c}`") for c in kept))
    at = kept.index(text) if text in kept else len(kept)
    names = kept + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, at):
                columns = batch.columns[: len(kept)]
                yield pa.RecordBatch.from_arrays([*columns, *compute(batch.column(at).fill_null(""))], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *fields]))


def compress_text(df: DataFrame, text: str = "text") -> DataFrame:
    """The same table with its texts, null as empty, as compressed bytes: they take less room in a shuffle than Spark's own codec leaves."""
    others = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            small = [compress(t.as_buffer()) for t in batch.column(text).fill_null("").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(small, pa.binary())], names=[*others, text])

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in others), StructField(text, BinaryType())]))


def decompress_text(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of texts compressed by :func:`compress_text`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([decompress(t.as_buffer()) for t in texts], pa.large_binary())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the n + 1 offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.empty(0, np.uint8)
    return flat, ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words that spreads every bit (the finalizer of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random 64-bit value for each byte, upper-case letters as their lower-case forms.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: printable ones as they are, the others from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_LOW = _powers(_MULTIPLIER, 1 << 16)
_HIGH = _powers(pow(_MULTIPLIER, 1 << 16, 1 << 64), 1 << 16)


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word, given the bytes that separate words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def word_hashes(flat: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters in lower case, and for each text the index of its first word (n + 1 values).

    A word is a maximal run of bytes for which ``in_word`` holds, inside one text. The bytes are
    worked through in chunks that end between words.
    """
    hashes, starts_at, begin, n = [], [], 0, len(flat)
    while begin < n:
        end = min(begin + CHUNK_BYTES, n)
        while end < n and in_word[flat[end]] and in_word[flat[end - 1]]:  # finish the word at the cut
            gaps = np.flatnonzero(~in_word[flat[end : end + CHUNK_BYTES]])
            end = end + int(gaps[0]) if len(gaps) else min(end + CHUNK_BYTES, n)
        part = flat[begin:end]
        word = in_word[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[inner] = word[inner]  # a text's first byte starts a word whatever stood before it
        starts = np.flatnonzero(first)
        if len(starts):
            at = np.arange(len(part), dtype=np.int64)
            at -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(part)]))
            values = FOLDED_VALUES[part] * _LOW[at & 0xFFFF]
            if at.max() > 0xFFFF:
                values *= _HIGH[(at >> 16) & 0xFFFF]
            values[~word] = 0
            hashes.append(mix(np.add.reduceat(values, starts)))
            starts_at.append(starts + begin)
        begin = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def hash_word(word: bytes) -> np.uint64:
    """The hash that :func:`word_hashes` gives one word."""
    flat = np.frombuffer(word, np.uint8)
    return word_hashes(flat, np.array([0, len(flat)]), np.ones(256, bool))[0][0]
