"""Prepare a training corpus: five stages, each written as Parquet and read again by the next.

Every stage takes (spark, docs, data_dir) and returns the documents that go on; the last one
returns their token ids, packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import materialize, tokenizer_file
from crashlens.llm.language import UNKNOWN, identify_language, learn_languages
from crashlens.llm.minhash import near_duplicates
from crashlens.llm.mixing import mix_sources, word_count
from crashlens.llm.packing import pack_pieces, tokenize_pieces
from crashlens.llm.secret_scan import DIGEST_LENGTHS, scan_secrets

#: Least share of the way from a guess among the languages (score 1 / n) to certainty (score 1). Whole texts in one of
#: four learned languages go 0.12 of it or more; texts of a few words can stay below and are too short to be judged.
LEAST_CERTAINTY, LEAST_JUDGED = 0.06, 40


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language the network can tell; those without any letter go.

    A text of LEAST_JUDGED characters or more needs LEAST_CERTAINTY. Where no document has a
    label there is no network to judge them, and all documents with letters stay.
    """
    network = learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_language(docs, network, keep=docs.columns)
    guess = 1 / len(network.languages)
    told = (F.col("score") >= guess + LEAST_CERTAINTY * (1 - guess)) | (F.length("text") < LEAST_JUDGED)
    return judged.where((F.col("lang_pred") != UNKNOWN) & told).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, which tells apart different texts that share an id or have none; rows with an id come first."""
    text = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text.alias("text_hash")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whether ids are shared or missing."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a secret. A hexadecimal string of a digest's length, as commits and files are cited by, is none by itself."""
    scanned = scan_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep=docs.columns)

    def is_digest(span: Column) -> Column:
        kind, start, end = (F.split(span, ":")[i] for i in range(3))
        return (kind == "hex") & (end.cast("int") - start.cast("int")).isin(*DIGEST_LENGTHS)

    secret = F.exists(F.split("spans", ","), lambda span: (span != "") & ~is_digest(span))
    return scanned.where(~secret).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it, once for each copy."""
    keyed = with_row_key(docs)
    copies = mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))).where("copies > 0")
    taken = materialize(copies.select(F.col("doc_id").alias("row_key"), "copies"), "mix").groupBy("row_key").agg(F.max("copies").alias("copies"))
    return keyed.join(taken, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, with their places in sequences of 4,096."""
    return pack_pieces(tokenize_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return docs
