"""Corpus jobs: each reads the tables of a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.llm import (alignment, decontamination, language_id, licences, line_dedup, packing, quality_model,
                         quality_rules, simhash, token_counts, token_store, toxicity)
from ironlog.llm.inputs import fold, read, tokenizer_path, written


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality_model.fit_quality(docs, read(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of every document and the verdict of the current policy."""
    entries = quality_rules.ledger(read(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes().alias("kept"),
        "failed")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs, held_out = read(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = read(spark, data_dir, "documents").select("doc_id", licences.licences(F.col("text")).alias("f"))
    return found.select("doc_id", *[f"f.{c}" for c in (
        "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")])


def packed(docs: DataFrame) -> DataFrame:
    """Where every piece of ``docs`` lies in the training sequences, and a checksum of its ids."""
    pieces = packing.pieces(docs, tokenizer_path("byte_bpe_50k.json"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(written(slim, "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token store, and what reading it back gives."""
    docs = read(spark, data_dir, "documents")
    store = token_store.encode(docs, tokenizer_path("word_bpe_49k.json"))
    return token_store.documents(written(store, "tokens"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.passages(docs, read(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stood in it or another one before."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("row.*", "n_lines", "n_dropped")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    docs = read(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text"), tokenizer_path("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return alignment.aligned(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                             tokenizer_path("piece_bpe_32k.model"))
