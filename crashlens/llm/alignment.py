"""How the tokens of two vocabularies line up, counted with an inverted index of token pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import byte_characters, materialize, ranges, text_bytes, text_slices

#: Bytes of text whose documents share a block of the index. A longer text has a block of its own.
BLOCK_BYTES = 6 << 20
_SPACE = "▁"  # how the piece vocabulary writes a space


def _table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(pa.array(tokens, pa.large_binary()))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``counts`` values."""
    upto = np.r_[0, np.cumsum(values)]
    ends = np.cumsum(counts)
    return upto[ends] - upto[ends - counts]


@dataclass
class _Strings:
    """What both vocabularies make of some strings: counts for each, the links of all end to end, and their groups as text."""

    fits: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: pa.Array


class _Vocabularies:
    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        bytes_of = {c: b for b, c in byte_characters().items()}
        a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a[i] = bytes(bytes_of.get(c, 0) for c in token)
        b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in b):
            raise ValueError("The piece vocabulary has pieces that go on after a space; texts can't be split before spaces.")
        self.lone_space = self.b.piece_to_id(_SPACE)
        self.tables = _table(a), _table([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(b)])
        # each id as text, followed by the sign that separates it from the next one
        self.numbers = pa.array([f"{i}{sign}".encode() for i in range(max(len(a), len(b))) for sign in ",|;"], pa.large_binary())

    def _encode(self, strings: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all strings, end to end, and how many each has. Every string starts with a space."""
        a = []
        for i in range(0, len(strings), 2_000):  # encodings hold much more than ids
            a += [e.ids for e in self.a.encode_batch_fast(strings[i : i + 2_000], add_special_tokens=False)]
        b = self.b.encode([s[1:] for s in strings], num_threads=1)
        b = [ids if s != " " else [self.lone_space] for ids, s in zip(b, strings, strict=True)]
        return [(np.array([i for ids in lists for i in ids], np.int64), np.array([len(ids) for ids in lists], np.int64)) for lists in (a, b)]

    @staticmethod
    def _spells(ids: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray], flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens of each string are its bytes."""
        token_bytes, at = table
        lengths = at[ids + 1] - at[ids]
        fits = _sums(lengths, counts) == sizes
        own = np.repeat(fits, counts)
        written = token_bytes[ranges(at[ids[own]], lengths[own])]
        wrong = written != flat[np.repeat(fits, sizes)]
        fits[fits] = _sums(wrong, sizes[fits]) == 0
        return fits

    def compare(self, strings: pa.Array) -> _Strings:
        flat, offsets = text_bytes(strings)
        sizes = np.diff(offsets)
        encoded = self._encode(strings.cast(pa.large_string()).to_pylist())
        fits = np.logical_and(*(self._spells(*e, t, flat, sizes) for e, t in zip(encoded, self.tables, strict=True)))
        ids, counts = zip(*((i[np.repeat(fits, n)], np.where(fits, n, 0)) for i, n in encoded), strict=True)
        # both sides cover the same bytes now, so places in them can be compared
        lengths = [t[1][i + 1] - t[1][i] for i, t in zip(ids, self.tables, strict=True)]
        ends = [np.cumsum(n) for n in lengths]
        cuts = np.intersect1d(*ends, assume_unique=True)
        first = np.searchsorted(ends[1], ends[0] - lengths[0], "right")
        overlaps = np.searchsorted(ends[1] - lengths[1], ends[0], "left") - first
        links = (np.repeat(ids[0], overlaps) << 32) | ids[1][ranges(first, overlaps)]
        group_a, group_b = (np.searchsorted(cuts, e) for e in ends)
        closed_a, closed_b = cuts[group_a] == ends[0], cuts[group_b] == ends[1]
        listed = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        listed[np.arange(len(ids[0])) + np.searchsorted(group_b, group_a, "left")] = 3 * ids[0] + closed_a
        listed[np.arange(len(ids[1])) + np.searchsorted(group_a, group_b, "right")] = 3 * ids[1] + 2 * closed_b
        text, at = text_bytes(self.numbers.take(pa.array(listed)))
        string_ends = at[np.r_[0, np.cumsum(counts[0] + counts[1])]]
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(strings), [None, pa.py_buffer(string_ends), pa.py_buffer(text)])
        return _Strings(fits, *counts, _sums(closed_a, counts[0]), _sums(overlaps, counts[0]), links, groups)


@lru_cache(maxsize=2)
def _vocabularies(byte_level: bytes, pieces: bytes) -> _Vocabularies:
    return _Vocabularies(byte_level, pieces)


def _split(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the strings of texts start: at spaces after a character that is surely no white space.

    Neither vocabulary has tokens across such a place, and what follows it is split as if the text began there.
    """
    before = np.r_[np.uint8(0), flat[:-1]]
    lead = np.r_[np.zeros(2, np.uint8), flat[:-2]][: len(flat)]
    solid = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
    starts = (flat == 0x20) & solid
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts)


def _bitmaps(pair: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Compressed bitmaps of (pair, place) sorted by both: the pairs, the bitmap of each, and its number of bits.

    A bitmap lists its words that are not zero as 32-bit numbers: the number of the word, then its 16 bits.
    """
    word = (pair << 16) | (place >> 4)
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    bits = np.bitwise_or.reduceat(np.left_shift(1, place & 15), starts)
    words = (((word[starts] & 0xFFFF) << 16) | bits).astype("<u4")
    owner = pair[starts]
    rows = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    at = np.r_[rows, len(words)].astype(np.int32) * np.int32(4)
    maps = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(at), pa.py_buffer(words)])
    return owner[rows], maps, np.add.reduceat(np.bitwise_count(bits).astype(np.int64), rows)


def _planes(pairs: np.ndarray, number: np.ndarray, place: np.ndarray) -> Iterator[dict[str, pa.Array]]:
    """The index of one block, from the number of each link's pair and its document's place. Plane 0 of a pair holds the documents with it; plane k those that have bit k - 1 in their number of further links."""
    found, times = np.unique((number << 20) | place, return_counts=True)
    pair, place, more = found >> 20, found & 0xFFFFF, times - 1
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        here = slice(None) if plane == 0 else (more >> (plane - 1)) & 1 == 1
        if len(pair[here]):
            own, maps, bits = _bitmaps(pair[here], place[here])
            yield {"pair": pa.array(pairs[own]), "plane": pa.array(np.full(len(own), plane, np.int32)), "bits": pa.array(bits), "documents": maps}


def _block(texts: pa.Array, vocabularies: _Vocabularies) -> tuple[dict[str, pa.Array], Iterator[dict[str, pa.Array]]]:
    """Counts of each text of a block, and the block's index."""
    some = np.flatnonzero(pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    spaced = pc.binary_join_element_wise("", texts.take(pa.array(some)).cast(pa.string()), " ")
    flat, offsets = text_bytes(spaced)
    starts = _split(flat, offsets) if len(flat) else np.empty(0, np.int64)
    cuts = pa.py_buffer(np.r_[starts, len(flat)].astype(np.int64))
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, cuts, pa.py_buffer(flat)]).dictionary_encode()
    own, made = strings.indices.to_numpy().astype(np.int64), vocabularies.compare(strings.dictionary)
    held = np.diff(np.searchsorted(starts, offsets))  # strings of each text
    fits = _sums(~made.fits[own], held) == 0
    own, place, held = own[np.repeat(fits, held)], np.repeat(some[fits], held[fits]), held[fits]
    counts = {}
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        counts[name] = np.zeros(len(texts), np.int64)
        counts[name][some[fits]] = _sums(getattr(made, name)[own], held)
    digests = [""] * len(texts)
    groups, at = text_bytes(made.groups.take(pa.array(own)))
    ends = at[np.r_[0, np.cumsum(held)]]
    for i, begin, end in zip(some[fits], ends[:-1], ends[1:], strict=True):
        digests[i] = hashlib.sha256(groups[begin : end - 1]).hexdigest()
    linked = made.n_links[own]
    pairs, number = np.unique(made.links, return_inverse=True)
    number = number[ranges((np.cumsum(made.n_links) - made.n_links)[own], linked)]
    return {k: pa.array(v) for k, v in counts.items()} | {"groups_sha256": pa.array(digests, pa.string())}, _planes(pairs, number, np.repeat(place, linked))


_DOCUMENT = "place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_POSTING = "pair long, plane int, bits long, documents binary"


def index_alignments(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The inverted index: rows with a ``place`` are documents, rows with a ``pair`` are bitmaps of the places in their block that have it."""
    models = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            models.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(models)  # as large as the vocabularies
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = f"block long, doc_id {source.schema['doc_id'].dataType.simpleString()}, {_DOCUMENT}, {_POSTING}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies, block, kinds = _vocabularies(*shared.value), TaskContext.get().partitionId() << 32, None

        def row(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
            columns = {"block": pa.array(np.full(n, block))} | columns
            return pa.RecordBatch.from_arrays([columns[k].cast(t) if k in columns else pa.nulls(n, t) for k, t in kinds.items()], names=list(kinds))

        for batch in batches:
            kinds = kinds or {
                "block": pa.int64(), "doc_id": batch.column(0).type, "place": pa.int32(), **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), pa.int64()),
                "groups_sha256": pa.string(), "pair": pa.int64(), "plane": pa.int32(), "bits": pa.int64(), "documents": pa.binary(),
            }
            for part in text_slices(batch, 1, limit=BLOCK_BYTES):
                counts, planes = _block(part.column(1), vocabularies)
                yield row({"doc_id": part.column(0), "place": pa.array(np.arange(part.num_rows)), **counts}, part.num_rows)
                for plane in planes:
                    yield row(plane, len(plane["pair"]))
                block += 1

    return source.mapInArrow(run, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """For each linked pair of token ids: ``n_docs`` documents with it, ``count`` links, and whether no other pair of its second id has more.

    Blocks share no document, so the set bits of a pair's bitmaps add up over all blocks.
    """
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counted = index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("bits"))).alias("n_docs"), F.sum(F.col("bits") * weight).alias("count")
    )
    counted = materialize(counted.withColumn("b", F.expr("pair & 4294967295")), "pair-counts")
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    joined = counted.join(F.broadcast(highest), "b")  # one row for each id of the second vocabulary at most
    return joined.select("pair", "n_docs", "count", (F.col("count") == F.col("highest")).alias("best"))


def _return_scores(key: tuple, postings: pa.Table) -> pa.Table:
    """Give the scores of a block's pairs back to the documents in their bitmaps."""
    postings = postings.combine_chunks()
    flat, at = text_bytes(postings.column("documents").combine_chunks())
    words = flat.view("<u4") if flat.flags.c_contiguous and flat.ctypes.data % 4 == 0 else np.frombuffer(flat.tobytes(), "<u4")
    row = np.repeat(np.arange(len(postings)), np.diff(at) // 4)
    plane = postings.column("plane").to_numpy().astype(np.int64)
    times = np.left_shift(1, np.maximum(plane - 1, 0))
    values = [times * postings.column(c).to_numpy().astype(np.int64) for c in ("best", "count", "lone")]
    totals = np.zeros((3, (int(words.max(initial=0)) >> 16) * 16 + 16), np.int64)
    for bit in range(16):
        here = np.flatnonzero((words >> np.uint32(bit)) & np.uint32(1))
        place = (words[here] >> np.uint32(16)).astype(np.int64) * 16 + bit
        for total, value in zip(totals, values, strict=True):
            np.add.at(total, place, value[row[here]])
    found = np.flatnonzero(totals[1])
    return pa.table([pa.array(np.full(len(found), key[0].as_py())), pa.array(found.astype(np.int32)), *(pa.array(t[found]) for t in totals)], names=["block", "place", "n_best", "count_sum", "n_lone"])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Compare the tokens A of a byte-level vocabulary with the tokens B of a piece vocabulary in every (doc_id, text).

    A space is put before each text. Places where tokens of both sides end cut them into groups. Every A and B token that
    share a byte are linked. Returns doc_id, n_a, n_b, n_groups, n_links and groups_sha256, the digest of the groups'
    ids; from all documents together: ``n_best`` links whose pair is the most frequent one of its B id, ``count_sum``, the
    frequencies of all its links' pairs, and ``n_lone`` links whose pair no other document has.

    Null and empty texts, and those that a vocabulary can't write, have zeros and no digest. Repeated rows
    are separate documents. Documents are indexed in blocks: only bitmaps of pairs and their counts are shuffled.
    """
    index = materialize(index_alignments(docs, byte_level_file, piece_file), "alignments")
    scores = pair_counts(index).select("pair", "count", "best", (F.col("n_docs") == 1).alias("lone"))
    postings = index.where("pair is not null").select("block", "pair", "plane", "documents")
    postings = postings.join(scores.hint("merge"), "pair").drop("pair")  # both sides grow with the corpus
    schema = "block long, place int, n_best long, count_sum long, n_lone long"
    scored = postings.groupBy("block").applyInArrow(_return_scores, schema)
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum", "n_lone")]
    documents = index.where("place is not null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return documents.join(scored, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *totals[:2], "groups_sha256", totals[2]
    )
