"""From raw documents to packed training sequences.

Stages run in order.  Each takes the documents that the one before kept and
returns those that stay, with the same columns; the last returns the pieces of the
packed sequences.

Defined results: a document without an id is never rejected; a null text packs as
an empty text; repeated rows are kept or rejected together; further columns
pass through, and ``n_chars`` follows the text where the table has it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontamination, near_duplicates, packing, site_quality, substrings
from staylens.session import run_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id and text are not among the rejected ones."""
    found = rejected.select("id", "digest").distinct()
    return docs.join(found, (docs["doc_id"] == found["id"]) & (F.hash(docs["text"]) == found["digest"]), "left_anti")


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the site-aware classifier accepts."""
    scored = site_quality.score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scored.where("not kept"))


def near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies (similarity of 0.8 or more)."""
    return _without(docs, near_duplicates.near_duplicates(docs, percent=80).where("id > component_id"))


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that an earlier one has."""
    cut = substrings.remove_repeated_passages(docs)
    columns = {c: F.col(f"rest.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return _without(docs, decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicate),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
