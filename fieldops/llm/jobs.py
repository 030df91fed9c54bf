"""Ready-made jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm import (decontaminate, language, packing, perplexity, personal_data, pieces, quality, repeated_text,
                          simhash, warc, wordpiece)
from fieldops.llm.texts import held_out, read_table

# A document of at least this score counts as good text.
GOOD = 0.7


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document, with a digest of the spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans"), 256).alias("base_sha256"), "spans")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.filter(~held_out()))
    return language.predict_language(docs.withColumn("held_out", held_out()), model, keep=("doc_id", "held_out"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads once, and list what is read back."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the perplexity verdict of every document."""
    return perplexity.apply_quality_rules(read_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside benchmark passages, and the items found."""
    found = decontaminate.find_benchmark(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the labels of a quarter are held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs.filter(~held_out()), read_table(spark, folder, "labels").filter(~held_out()))
    return quality.score_quality(docs.withColumn("held_out", held_out()), model, keep=("doc_id", "held_out")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces placed in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document of its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 200 bytes from elsewhere, and a digest of the rest."""
    found = repeated_text.remove_repeated_text(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return wordpiece.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the pieces of every document, and digests of them and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read_table(spark, folder, "documents"), model)
    return pieces.decode_pieces(encoded, model, keep=("doc_id", "ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
