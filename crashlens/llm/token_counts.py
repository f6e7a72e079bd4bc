"""Word-piece token counts by a longest-match automaton that reads each character once."""

from __future__ import annotations

import re
from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from crashlens.llm.common import add_columns

_WORDS = re.compile(r"[^\W_]+|[^\w\s]|_")
_START, _INSIDE = 0, 1
#: Distinct strings whose counts a worker remembers before it starts afresh.
MEMO_STRINGS = 1_000_000
#: Characters of a text split into words at a time.
SLICE_CHARS = 1 << 20


def word_pieces(model_file: str) -> list[str]:
    """Pieces of a sentencepiece model as word pieces: those inside a word carry the prefix ``##``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or "▁" in piece[1:] or piece == "▁":
            continue
        pieces.append(piece[1:] if piece[0] == "▁" else "##" + piece)
    return pieces


class PieceAutomaton:
    """A trie of pieces with failure links.

    When no child takes the next character, the failure link leads to the node that greedy
    longest match would be in after emitting the pieces matched so far; ``popped`` holds how
    many pieces that is. ``left`` holds the pieces still to emit where a word ends. -1 marks a
    dead end: the word can't be built from the pieces and counts as one unknown token.
    """

    def __init__(self, pieces: tuple[str, ...]):
        self.children: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for piece in pieces:
            node, text = (_INSIDE, piece[2:]) if piece.startswith("##") and len(piece) > 2 else (_START, piece)
            for c in text:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][c]
            whole[node] = bool(text)
        size = len(self.children)
        self.fail, self.popped, self.left = [-1] * size, [0] * size, [-1] * size
        self.left[_INSIDE] = 0
        queue = deque([_START, _INSIDE])
        while queue:
            node = queue.popleft()
            for c, child in self.children[node].items():
                queue.append(child)
                if whole[child]:
                    self.fail[child], self.popped[child] = _INSIDE, 1
                else:
                    count, back = self.popped[node], self.fail[node]
                    while back >= 0 and c not in self.children[back]:
                        count, back = count + self.popped[back], self.fail[back]
                    if back >= 0:
                        self.fail[child], self.popped[child] = self.children[back][c], count
                after = self.fail[child]
                if after >= 0 and self.left[after] >= 0:
                    self.left[child] = self.popped[child] + self.left[after]

    def count(self, word: str) -> int:
        children, fail, popped, node, pieces = self.children, self.fail, self.popped, _START, 0
        for c in word:
            while (child := children[node].get(c)) is None:
                if fail[node] < 0:
                    return 1
                pieces += popped[node]
                node = fail[node]
            node = child
        return pieces + self.left[node] if self.left[node] >= 0 else 1


class _Counts(dict):
    """Token counts of white-space separated strings, each worked out once."""

    def __init__(self, pieces: tuple[str, ...]):
        self.count = PieceAutomaton(pieces).count

    def __missing__(self, string: str) -> int:
        self[string] = n = sum(map(self.count, _WORDS.findall(string)))
        return n

    def of(self, text: str) -> int:
        total, begin = 0, 0
        while begin < len(text):
            end = begin + SLICE_CHARS
            while end < len(text) and not text[end].isspace():
                end += 1
            if len(self) > MEMO_STRINGS:
                self.clear()
            total += sum(map(self.__getitem__, text[begin:end].split()))
            begin = end
        return total


@lru_cache(maxsize=2)
def _counts(pieces: tuple[str, ...]) -> _Counts:
    return _Counts(pieces)


def count_tokens(docs: DataFrame, pieces: list[str], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of each text under greedy longest-match word pieces.

    Words are runs of letters and digits; every other visible character is a word of its own.
    A word with characters outside the vocabulary counts as one token. Null and empty texts
    have 0 tokens; repeated rows are counted alike. ``keep`` names the columns to pass on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))  # as large as the vocabulary

    def compute(texts: pa.Array) -> list[pa.Array]:
        counts = _counts(shared.value)
        return [pa.array([counts.of(t) for t in texts.to_pylist()], pa.int64())]

    return add_columns(docs, [StructField("n_tokens", LongType())], compute, text, keep)
