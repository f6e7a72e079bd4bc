"""Jobs over landed tables: each ``f(spark, data_dir)`` applies one corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.alignment import align_tokens
from crashlens.llm.common import read_table, tokenizer_file
from crashlens.llm.filter_audit import audit_filters
from crashlens.llm.language import identify_language, learn_languages
from crashlens.llm.license_scan import scan_licenses
from crashlens.llm.minhash import near_duplicates
from crashlens.llm.mixing import mix_sources, word_count
from crashlens.llm.neighbors import nearest_neighbors
from crashlens.llm.packing import pack_pieces, tokenize_pieces
from crashlens.llm.quality import judge_quality
from crashlens.llm.repeated_text import remove_repeats
from crashlens.llm.secret_scan import scan_secrets
from crashlens.llm.token_counts import count_tokens, word_pieces


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece tokens of every document, for budgeting: doc_id, n_tokens."""
    pieces = word_pieces(tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(read_table(spark, data_dir, "documents"), pieces, keep=["doc_id"])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document, with their places."""
    docs = read_table(spark, data_dir, "documents")
    found = scan_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep=["doc_id"])
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all pieces of the tokenized documents in training sequences of 4,096 tokens."""
    pieces = tokenize_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one kept of each."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that never saw the held-out quarter of them."""
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents")
    network = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out, "text"), network, keep=["doc_id", "held_out"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order in which they could run, for each language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs of tokens are."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
