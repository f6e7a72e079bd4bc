"""The quality cascade against plain counts, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm import quality
from tests.llm import plain

SCHEMA = "doc_id long, text string, kept string, words string"


def _prose(seed: int, words: int, letters: str = "abcdeéñstr") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(words))


CLEAN = _prose(1, 400)
TEXTS = [
    CLEAN, CLEAN.upper(), CLEAN.replace(" ", " # "), "\n".join([CLEAN[:300]] * 2 + [_prose(2, 70)]), "\n".join(["same line of words"] * 30),
    None, "", " \n\t\x0b", "one two", "a b a b a b", "x y z x y z", "  lead and trail \x1c\u00a0 odd  ", "a a a a", "x" * 5000, _prose(3, 60, "12345"),
    "...\n".join(_prose(i, 20) for i in range(9)) + "...", "𝔸𝔹 ok𝔸 " * 40, _prose(4, 30_000, "ab"), "\n \n a\n a\n\na", _prose(5, 49), _prose(5, 50),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[0], (None, CLEAN, None, None)], SCHEMA).repartition(3)
    return quality.judge_quality(docs).collect()


def test_counts_equal_plain_ones(judged):
    for r in judged:
        text = CLEAN if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.quality_counts(text), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_clean_texts_stay_and_each_rule_rejects(judged):
    assert sorted({r.doc_id for r in judged if r.kept and r.doc_id is not None}) == [0, 17, 20]
    assert len(judged) == len(TEXTS) + 2 and sum(r.kept for r in judged) == 5


def test_order_of_rules_does_not_change_the_verdict(spark):
    counted = quality.add_counts(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    rules = quality.quality_rules()
    names = counted.select(quality.first_failure(rules).alias("a"), quality.first_failure(rules[::-1]).alias("b")).collect()
    assert all((r.a is None) == (r.b is None) for r in names)
    assert {r.name for r in rules} == ({r.a for r in names} | {r.b for r in names}) - {None}


def test_rules_that_reject_more_for_their_time_come_first(spark):
    docs = spark.createDataFrame([(_prose(i, 300),) for i in range(60)], "text string")
    slow = quality.Rule("slow", F.length(F.regexp_replace("text", "(a|b|c|d|e)+?x?", "")) < 0)
    fast = quality.Rule("fast", F.col("n_words") > 0)
    assert [r.name for r in quality.order_rules(docs, [slow, fast])] == ["fast", "slow"]


def test_empty_table(spark):
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
