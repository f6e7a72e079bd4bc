"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"
# Made-up words of three made-up languages.
WORDS = {"a": "ab cab bac", "b": "xyz zy yxx", "c": "mno onn mmo"}


def _text(lang: str, seed: int, words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=words))


def test_language_stage_drops_texts_of_no_single_language(spark):
    clean = [(i, _text("abc"[i % 3], i), "abc"[i % 3], "s") for i in range(90)]
    mixed = " ".join(_text(lang, 1, 2_000) for lang in "abc")
    odd = [(100, mixed, None, "s"), (101, "12 34", None, "s"), (102, None, None, "s"), (103, "ab zy", None, "s")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(clean + odd, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {*range(90), 103}


def test_language_stage_keeps_texts_without_any_label(spark):
    docs = spark.createDataFrame([(1, "ab cab", None, "s"), (2, "12 34", None, "s"), (3, None, None, "s"), (4, "é", None, "s")], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_one_of_each_group_with_shared_and_missing_ids(spark):
    long = " ".join(f"word{i}" for i in range(300))
    other, third = long.replace("word", "term"), long.replace("word", "name")
    rows = [(1, long), (1, other), (2, long + " more"), (None, long + " end"), (None, third), (None, third + " end"), (3, other), (4, "alone"), (4, "alone")]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "term0"), (1, "word0"), (4, "alone"), (None, "name0")]


def test_mix_counts_texts_with_one_id_apart(spark):
    docs = spark.createDataFrame([(None if i % 2 else 7, f"text {i}", None, "ab"[i % 3 == 0]) for i in range(60)], SCHEMA)
    single = docs.withColumn("doc_id", F.monotonically_increasing_id()).cache()
    mixed, expected = (corpus_pipeline.mixed_sources(spark, d, "").groupBy("source").count().collect() for d in (docs, single))
    assert all(abs(dict(mixed)[s] - n) <= 1 for s, n in expected)


def test_packing_stage_returns_token_ids(spark):
    docs = spark.createDataFrame([(1, "one two three", None, "s"), (2, "four", None, "s")], SCHEMA)
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert len(rows) == 2 and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_secrets_go_and_cited_digests_stay(spark):
    digest = "0123456789abcdef0123456789abcdef01234567"  # made up, as are the secrets
    texts = ["plain text", f"fixed in commit {digest}.", f'token = "{digest}"', f"key {digest}89", "password: hunter2x", None, ""]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.without_secrets(spark, docs, "").collect()} == {0, 1, 5, 6}


def test_whole_pipeline(spark, tmp_path):
    """Every stage takes part: copies, a secret and a text without letters are not packed, all other texts are."""
    clean = [(i, _text("abc"[i % 3], i, 120), "abc"[i % 3], "a") for i in range(60)]
    odd = [(100, clean[0][1] + " abc", "a", "a"), (101, clean[1][1], "b", "a"), (102, _text("a", 900) + " password: hunter2x", "a", "a"), (103, "12 34", None, "a")]
    spark.createDataFrame(clean + odd, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(60))
    assert all(len(r.ids) == 4 * r.length for r in packed)
