"""Document fingerprints that keep edit distance: random walks over characters, sampled."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from crashlens.llm.common import SLICE_BYTES, materialize, mix, text_bytes, text_slices
from crashlens.llm.linking import link_groups

#: Places of the walk that a fingerprint samples, 8 bits each.
SAMPLES = 128
#: Characters that a sample covers from the walk's place on.
GRAM = 6
#: Bands, and samples in each. Fingerprints alike in 80 % of their samples miss all common bands once in 3,000 times.
BANDS, BAND_SAMPLES = 20, 5
LEAST_LIKENESS = 0.8

_BLOCK = 256  # steps of all walks taken between two clean-ups
_FEW = 16  # so many walks or fewer are quicker one by one than together
_SEED = 0xA24BAED4963EE407


@lru_cache(maxsize=2048)
def _packed_moves(block: int) -> np.ndarray:
    at = np.arange(_BLOCK * 256, dtype=np.uint64) + np.uint64(block * _BLOCK * 256 + 1)
    bits = (mix(at * np.uint64(_SEED)) >> np.uint64(63)).astype(np.uint8)
    bits[::256] = 0
    return np.packbits(bits)


def _moves(block: int) -> np.ndarray:
    """For each step of a block and each character value, whether the walk moves on. Value 0, the end, holds it."""
    return np.unpackbits(_packed_moves(block)).view(np.int8).reshape(_BLOCK, 256)


def _walk_alone(values: bytes, pointer: int, moves: bytes) -> list[int]:
    """Where one walk stands before each step of a block, and after the last one."""
    track = [pointer]
    for step in range(0, _BLOCK * 256, 256):
        pointer += moves[step + values[pointer]]
        track.append(pointer)
    return track


@lru_cache(maxsize=1)
def _records() -> list[np.ndarray]:
    """For each sample, its possible steps in rising order.

    A sample stands for the step with the smallest of independent random numbers, one a step. A
    longer walk changes it only if a later step has a smaller one; the chance that the next such
    step comes after step j is (last step) / j. Walks of similar length so share most of their samples.
    """
    records = []
    for k in range(SAMPLES):
        steps, i = [1], 0
        while steps[-1] < 1 << 40:
            i += 1
            u = (int(mix(np.array([k * 4096 + i], np.uint64) * np.uint64(_SEED))[0] >> np.uint64(11)) + 1) / 2**53
            steps.append(int(steps[-1] / u) + 1)
        records.append(np.array(steps) - 1)
    return records


def walk_fingerprints(texts: list[str]) -> np.ndarray:
    """Fingerprints (rows of SAMPLES bytes) of texts.

    All texts take the same random walk: at each step the character under the pointer decides by a
    shared random bit whether the pointer moves on. After an edit two walks soon fall into step
    again, so the share of differing steps follows the edit distance. A fingerprint keeps the
    characters at sampled steps only, drawn from all steps up to the end of the text. The walks of a batch advance together.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(f"{t}\0" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    values = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    values |= values == 0
    ends = np.cumsum(lengths + 1) - 1
    values[ends] = 0
    values = np.r_[values, np.zeros(GRAM, np.uint8)]
    # A walk moves on at half of its steps. With so many steps it ends before the text does less than once in ten million times.
    steps = (2 * lengths + 8 * np.sqrt(lengths)).astype(np.int64) + 32
    # Each sample has three steps to choose from, as the last ones can lie behind the end of the text.
    records = _records()
    last = np.stack([np.searchsorted(r, steps - 1, "right") - 1 for r in records], axis=1)
    samples = np.stack([[r[np.maximum(at - back, 0)] for back in range(3)] for r, at in zip(records, last.T, strict=True)], axis=0)
    samples = samples.transpose(2, 0, 1).reshape(len(texts), -1)
    order = np.argsort(-steps, kind="stable")
    sampled = samples[order].ravel()
    by_step = np.argsort(sampled, kind="stable")
    cuts = np.searchsorted(sampled[by_step], np.arange(0, steps.max(initial=1) + _BLOCK, _BLOCK))
    places = np.zeros(sampled.size, np.int64)
    pointers, left, stops = (ends - lengths)[order], steps[order], ends[order]
    walked = np.zeros(len(order), np.int64)  # steps before the end of the text
    plain = b""
    for block in range(len(cuts) - 1):
        active = int(np.searchsorted(-left, -block * _BLOCK, "left"))
        pointers = pointers[:active]
        if active <= _FEW:
            plain, moves = plain or values.tobytes(), _moves(block).tobytes()
            track = np.array([_walk_alone(plain, p, moves) for p in pointers.tolist()], np.int64).reshape(active, -1).T
            track, pointers = track[:-1], track[-1]
        else:
            moves = _moves(block)
            track = np.empty((_BLOCK, active), np.int64)
            for s in range(_BLOCK):
                track[s] = pointers
                pointers = pointers + moves[s].take(values.take(pointers))
        walked[:active] += (track < stops[:active]).sum(axis=0)
        own = by_step[cuts[block] : cuts[block + 1]]
        places[own] = track[sampled[own] - block * _BLOCK, own // samples.shape[1]]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    places, samples = (x.reshape(-1, SAMPLES, 3) for x in (places.reshape(samples.shape)[back], samples))
    chosen = (samples < walked[back][:, None, None]).argmax(axis=2)[:, :, None]
    places, samples = (np.take_along_axis(x, chosen, axis=2)[:, :, 0] for x in (places, samples))
    grams = samples.astype(np.uint64)
    stop = ends[:, None]
    for i in range(GRAM):
        grams = mix(grams * np.uint64(31) + values[np.minimum(places + i, stop)])
    return (grams & np.uint64(0xFF)).astype(np.uint8)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal samples in pairs of fingerprints, less what chance gives, from 0 to 1."""
    return np.clip(((one == other).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def add_fingerprints(
    df: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Add fingerprints of text columns, as bytes, and the likeness of pairs of them.

    ``texts`` maps text columns to the new columns; ``alike`` maps a new column to two of those.
    Null counts as empty. Equal texts have equal fingerprints; repeated rows are treated alike.
    ``keep`` names the columns to pass on; a column with the name of a new one is replaced.
    """
    alike = alike or {}
    kept = [c for c in (df.columns if keep is None else keep) if c not in texts.values() and c not in alike]
    source = df.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{t}`").cast("string").alias(f"__text{i}") for i, t in enumerate(texts)))
    names = [*kept, *texts.values(), *alike]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, *range(len(kept), len(kept) + len(texts)), limit=2 * SLICE_BYTES):
                columns = [c.fill_null("").to_pylist() for c in batch.columns[len(kept) :]]
                at = {t: i for i, t in enumerate(dict.fromkeys(t for c in columns for t in c))}  # a text walks once, wherever it stands
                walked = walk_fingerprints(list(at))
                prints = [walked[[at[t] for t in c]] for c in columns]
                made = dict(zip(texts.values(), prints, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[: len(kept)],
                        *(pa.array([row.tobytes() for row in p], pa.binary()) for p in prints),
                        *(pa.array(likeness(made[a], made[b])) for a, b in alike.values()),
                    ],
                    names=names,
                )

    fields = [StructField(n, BinaryType()) for n in texts.values()] + [StructField(n, DoubleType()) for n in alike]
    return source.mapInArrow(run, StructType([*source.schema.fields[: len(kept)], *fields]))


def _bytes(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].reshape(-1, SAMPLES)


def group_by_fingerprint(df: DataFrame, fingerprint: str = "fingerprint", least: float = LEAST_LIKENESS) -> DataFrame:
    """Add ``group_id``: the smallest doc_id among documents linked by fingerprints alike in ``least`` of their samples.

    Fingerprints that agree in all sampled bits of a band are candidates; their likeness over all
    samples decides. Equal fingerprints are one item, so exact copies cost nothing. A document linked to nothing has its own id.
    """
    df = df.withColumn("node", F.xxhash64(fingerprint)).drop("group_id")
    prints = materialize(df.groupBy("node").agg(F.first(fingerprint).alias("print")), "fingerprints")
    sampled = np.stack([np.random.default_rng(band).choice(SAMPLES, BAND_SAMPLES, replace=False) for band in range(BANDS)])

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _bytes(batch.column("print"))[:, sampled].astype(np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
                for i in range(BAND_SAMPLES):
                    keys = mix(keys * np.uint64(257) + values[:, :, i])
                offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))], names=["node", "bands"])

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["a", "b"]).filter(pa.array(likeness(_bytes(batch.column("one")), _bytes(batch.column("other"))) >= least))

    def confirm(pairs: DataFrame) -> DataFrame:
        one = prints.select(F.col("node").alias("a"), F.col("print").alias("one"))
        other = prints.select(F.col("node").alias("b"), F.col("print").alias("other"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(confirmed, "a long, b long")

    def describe(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("detail", F.lit(b""))  # the sketch is the whole fingerprint

    def prepare(rows: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        whole = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        return lambda i, near: likeness(whole[near], whole[i]) >= least

    schema = StructType([StructField("node", LongType()), StructField("bands", ArrayType(LongType()))])
    members = prints.mapInArrow(bands, schema).select("node", F.explode("bands").alias("bucket"))
    in_bucket = F.count("*").over(Window.partitionBy("bucket"))
    members = materialize(members.withColumn("n", in_bucket).where("n > 1"), "members")
    roots = link_groups(members, prints.withColumnRenamed("print", "sketch"), least, confirm, describe, prepare)
    nodes = df.groupBy("node").agg(F.min("doc_id").alias("first")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("group_id"))
    return df.join(nodes.join(smallest, "root").select("node", "group_id"), "node").drop("node")
