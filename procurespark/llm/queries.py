"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``documents.parquet`` and ``pages.parquet``. Vocabulary files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurespark.llm import (exact_duplicates, language, near_duplicates, packing, passages, personal_data, quality,
                              sharding, subword_spans, training_order)
from procurespark.session import run_folder
from procurespark.sources.raw import table_path

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans as text, and a digest of the pattern spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, ["email", "ip", "card", "phone"]), F.sha2(as_text(base).cast("binary"), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"), count("term"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible random order over 24 shards of equal row count."""
    text = F.col("text")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(rows, SHARDS, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; returns the places of every document."""
    return training_order.write_in_training_order(
        _table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), run_folder(spark, "training-shards"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """A quarter of the documents, chosen by their id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_subwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's subword ids, the digest of the decoded text, and a digest of the byte spans."""
    coded = subword_spans.encode(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    digest = lambda c: F.sha2(F.array_join(F.col(c).cast("array<string>"), ",").cast("binary"), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), digest("starts").alias("starts_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest document id that links of 90 per cent shared word triples lead to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), n=3, percent=90)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 4,096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, whether it fails the two basic rules, and whether it passes all rules."""
    rows = quality.judged(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
                       (F.col("kept") & ~base_failed).alias("kept"), "failed")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat a passage of an earlier document, and a digest of the others."""
    return passages.remove_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
