"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (archives, byte_strings, collocations, decontamination, exact_copies,
                          near_duplicates, packing, page_text, quality_rules,
                          site_quality, substrings, tokens)
from staylens.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier
    document has, and the SHA-256 digest of the words that stay."""
    kept = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    counted = tokens.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > 1024).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return packed.withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; the first of a group stays."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def site_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of each document from its text and its source, and whether it stays."""
    scored = site_quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.withColumnRenamed("id", "doc_id").drop("digest")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and the verdict of the certified quality rules."""
    ruled = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return ruled.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that are read back."""
    folder = run_folder(spark, "archives")
    archives.write_archives(_table(spark, data_dir, "pages"), folder, date="2016-01-01T00:00:00Z")
    return archives.read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least three fifths of a benchmark text, with the text."""
    found = decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").drop("digest")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings of 100 bytes that start earlier
    in the corpus, and the SHA-256 digest of the bytes that stay."""
    kept = byte_strings.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page."""
    found = page_text.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def exact_copies_of_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document each one is a copy of, white space aside; the first of a group stays."""
    found = exact_copies.exact_copies(spark, f"{data_dir}/documents.parquet")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most, of those seen 100 times."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=100, top=2000)
