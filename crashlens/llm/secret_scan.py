"""Secrets in texts: assigned passwords and keys, key formats, and random strings that tokenize badly."""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from crashlens.llm.common import add_columns

#: Split pattern of the vocabulary's tokenizer.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
#: Strings with fewer characters a token than this look random; prose has three and more.
MOST_CHARS_PER_TOKEN = 2.0

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
# Strings that are random by design and no secrets: UUIDs, and digests of the usual lengths.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_PUBLIC = re.compile("|".join([r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", *(f"[0-9a-fA-F]{{{n}}}" for n in DIGEST_LENGTHS)]))
_NAME = re.compile(r"([A-Za-z]+)[0-9]{0,4}|[0-9]{1,8}")
_WORD = re.compile(r"[a-z]{3}|^[A-Z]{3,}$")
_PARTS = re.compile(r"[+/_=-]+")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    from tiktoken import Encoding

    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})


def _is_identifier(string: str) -> bool:
    """Words, numbers and version marks joined by signs, as names, paths and dates are."""
    for part in filter(None, _PARTS.split(string)):
        name = _NAME.fullmatch(part)
        if not name or name[1] and not _WORD.search(name[1]) and not (len(part) < 3 and part.isalpha() and part.islower()):
            return False
    return True


def find_secrets(text: str, encoding) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) of one text in order of start; positions are code points."""
    spans = []
    lowered = text.lower()  # a quick test only; the patterns judge the text itself
    if any(name in lowered for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted(spans)
    starts, ends = [s for s, _, _ in known], [0, *accumulate((e for _, _, e in known), max)]
    for m in _CANDIDATE.finditer(text):
        string = m.group()
        if ends[bisect_left(starts, m.end())] > m.start() or _PUBLIC.fullmatch(string) or _is_identifier(string):
            continue
        if len(string) < MOST_CHARS_PER_TOKEN * len(encoding.encode_ordinary(string)):
            spans.append((m.start(), 3, m.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def scan_secrets(docs: DataFrame, ranks_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the secrets found in each text: n_assign, n_access, n_hex, n_random, base_sha256 and ``spans``.

    ``spans`` lists kind:start:end, comma-joined. The first three kinds follow fixed patterns.
    ``random`` marks other strings of 20 and more characters, with a digit, that the vocabulary of
    ``ranks_file`` splits into tokens of fewer than two characters on average; UUIDs, digests of
    usual lengths and identifiers made of words are left out. ``base_sha256`` is the SHA-256 of the list without
    ``random`` spans. Null and empty texts have no spans; repeated rows are scanned alike.
    """
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding, counts, digests, listed = _encoding(shared.value), [[], [], [], []], [], []
        for value in texts:
            spans = find_secrets(value.as_py(), encoding)
            for kind, column in zip(KINDS, counts, strict=True):
                column.append(sum(k == kind for _, k, _ in spans))
            digests.append(hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, k, e in spans if k != "random").encode()).hexdigest())
            listed.append(",".join(f"{k}:{s}:{e}" for s, k, e in spans))
        return [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string())]

    fields = [StructField(f"n_{k}", LongType()) for k in KINDS] + [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    return add_columns(docs, fields, compute, text, keep)
