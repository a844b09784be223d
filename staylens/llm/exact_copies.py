"""Exact copies of documents, found by a stream that remembers every text.

Documents arrive as a stream of files.  Its keyed state lies in RocksDB on disk and
never expires.  For each digest it holds the smallest document id, where that
document's content lies (file and row) and how many documents had the digest, so
copies merge before the shuffle and a group of any size is one state entry.  Later
deliveries resume from the same folder.

A digest that occurs twice is a hit, not yet a copy: every later document of a hit
is compared with the whole text of the first.  Hot groups are salted for this, with
one copy of the first text for each ``SALTED`` documents.  If different texts ever
share a digest, their documents are grouped by the texts themselves.

Defined results: a null text is an empty text; rows without an id are left out; of
rows with the same id and text one stays, the first by file and row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import run_folder

#: Documents of one group that meet one copy of its first text in a task.
SALTED = 10_000
#: Bytes that one micro-batch takes in; a failure repeats at most one batch.
BATCH_BYTES = 500_000_000_000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One bound for all state partitions of an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each state partition sets aside several MB of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(table: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    """(``id``, ``place``, ``text``, ``digest``) of each row; ``place`` is its file and row."""
    text = normalised(F.col(text_col))
    # Batch and streaming readers write the same local path with one or three slashes.
    file = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    return table.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
        text.alias("text"), digest(text).alias("digest"))


def remember(spark: SparkSession, path: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
             digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Take all new files of the Parquet table at ``path`` into the state under ``folder``.

    Returns the state: ``digest``, ``first`` (its ``id`` and ``place``) and ``size``.
    """
    session = spark.newSession()  # the state settings stay out of the caller's session
    for key, value in (STATE_SETTINGS | {PARTITIONS: spark.conf.get(PARTITIONS)}).items():
        session.conf.set(key, value)
    # A stream accepts a single file only as a pattern.
    arrivals = session.readStream.schema(spark.read.parquet(path).schema) \
        .option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{path[:-1]}[{path[-1]}]")
    state = _rows(arrivals, id_col, text_col, digest).groupBy("digest").agg(
        F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("size"))
    state.writeStream.outputMode("update").format("noop").option("checkpointLocation", folder) \
        .trigger(availableNow=True).start().awaitTermination()
    stored = session.read.format("statestore").load(folder)
    first, size = stored.schema["value"].dataType.names
    return stored.select("key.digest", F.col(f"value.{first}").alias("first"), F.col(f"value.{size}").alias("size"))


def exact_copies(spark: SparkSession, path: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``) of each row of the table at ``path``.

    ``folder`` keeps the stream's state from one delivery to the next.
    """
    work = run_folder(spark, "exact-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    known = stored(remember(spark, path, folder or f"{work}/state", id_col, text_col, digest), "known")
    rows = _rows(spark.read.parquet(path), id_col, text_col, digest)
    # Only the texts of hits are stored.
    found = stored(rows.join(known, "digest").select(
        "id", "place", "digest", "first", "size", (F.col("place") == F.col("first.place")).alias("head"),
        F.when(F.col("size") > 1, F.col("text")).alias("text")), "found")

    hits = found.where("size > 1")
    salts = F.ceil(F.col("size") / SALTED).cast("int")
    heads = hits.where("head").select("digest", F.col("text").alias("first_text"),
                                      F.explode(F.sequence(F.lit(0), salts - 1)).alias("salt"))
    unlike = hits.where("not head").withColumn("salt", F.pmod(F.xxhash64("place"), salts).cast("int")) \
        .join(heads, ["digest", "salt"]).where("text <> first_text")
    clashing = stored(unlike.select("digest").distinct(), "clashing")

    same = found.join(clashing, "digest", "left_anti").select(
        "id", F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"), F.col("head").alias("kept"), "digest")
    parted = hits.join(clashing, "digest")
    groups = parted.groupBy("digest", "text").agg(F.min(F.struct("id", "place")).alias("own"), F.count("*").alias("n"))
    return same.unionByName(parted.join(groups, ["digest", "text"]).select(
        "id", F.col("own.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("place") == F.col("own.place")).alias("kept"), "digest"))
