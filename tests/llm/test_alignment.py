"""Token alignment against whole texts and all pairs of tokens, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from crashlens.llm import alignment
from crashlens.llm.common import byte_characters
from tests.llm import plain

SCHEMA = "doc_id long, text string, place string, pair string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéñstrTHE") for _ in range(rng.randint(1, 9))) for _ in range(words))


def _odd(seed: int) -> str:
    rng = random.Random(seed)
    signs = ["a", "the", " ", "  ", "\n", "\t", " ", "　", " ", "é", "ß", "中文", "😀", "'s", "12", "!?", "\r", "\x1c", "\x85", "\x7f", "́", "\0", "<s>", "."]
    return "".join(rng.choice(signs) for _ in range(60))


TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  ", "the ▁ sign", "<|endoftext|> and <s> </s> <0x41>", _prose(1, 200), _prose(1, 200), _prose(2, 200),
    "x" * 3_000, "the " * 500, "\n\n a\n  b   c", *(_odd(i) for i in range(60)),
]


def _files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 700])
def test_alignment_equals_all_pairs(spark, monkeypatch, block_bytes):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    byte_level, pieces = Tokenizer.from_file(_files()[0]), SentencePieceProcessor(model_file=_files()[1])
    byte_level.encode_special_tokens = True
    expected = plain.aligned_tokens(TEXTS, byte_level, pieces, {c: b for b, c in byte_characters().items()})
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    rows = alignment.align_tokens(docs, *_files()).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        *counts, groups = expected[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == counts, TEXTS[r.doc_id]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_counts_of_pairs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word word word"), (1, "word"), (None, "other")], "doc_id long, text string")
    index = alignment.index_alignments(docs, *_files())
    assert sorted((r.n_docs, r["count"], r.best) for r in alignment.pair_counts(index).collect()) == [(1, 1, True), (2, 4, True)]
    rows = alignment.align_tokens(docs, *_files()).collect()
    assert sorted((r.n_links, r.count_sum, r.n_lone) for r in rows) == [(1, 1, 1), (1, 4, 0), (3, 12, 0)]
    assert alignment.align_tokens(docs.limit(0), *_files()).count() == 0


def test_a_long_text_without_spaces_and_one_with_many(spark):
    docs = spark.createDataFrame([(1, "ab" * 60_000), (2, _prose(3, 60_000))], "doc_id long, text string")
    rows = alignment.align_tokens(docs, *_files()).collect()
    assert all(r.n_links >= max(r.n_a, r.n_b) > 10_000 for r in rows)
