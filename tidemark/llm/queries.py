"""Corpus jobs over a folder of tables: each reads all ``documents`` and returns a row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment,
    byte_bpe,
    chat_format,
    exact_dedup,
    filter_audit,
    fingerprints,
    language_model,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the id's checksum falls in the fold; a null id falls in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, by sets of four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, data_dir), words=4, percent=80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit_quality(docs, labels, ~in_fold("id", 4, 2))
    return quality.score_quality(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a model of six sevenths of the corpus."""
    return language_model.score_texts(documents(spark, data_dir), in_fold("doc_id", 7, 2))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in each document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = secret_scan.with_spans(docs, secret_scan.fit_model(docs))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
        secret_scan.listed("spans").alias("spans"),
    )


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of those with the same text."""
    return exact_dedup.mark_copies(documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_documents(documents(spark, data_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(documents(spark, data_dir), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, up to a fifth of its words."""
    return line_dedup.repeated_lines(documents(spark, data_dir))


def licenses_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes. The score is 1 for an accepted text, 0.5 for a phrase alone."""
    found = license_scan.scan_licenses(documents(spark, data_dir))
    labels = lambda *spans: F.array_join(
        F.array_sort(F.array_distinct(F.transform(F.concat(*spans), lambda span: span["label"]))), ","
    )
    starts = F.transform("phrases", lambda span: span["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "licenses").alias("labels"),
        F.when(F.size("licenses") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text that a model learns to write."""
    digest = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (
        chat_format.format_conversations(turns)
        .select("conv_id", chat_format.formatted().alias("text"), chat_format.learned_text().alias("learned"))
        .select("conv_id", "text", "learned", chat_format.read_turns(F.col("text")).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(digest, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("text").cast("long").alias("formatted_chars"),
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order in which they can run."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document."""
    return alignment.align_tokenizers(documents(spark, data_dir))
