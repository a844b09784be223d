"""Web pages to WARC archives and back, with shards that do not depend on the run.

Records are ordered by id and a new file begins whenever the compressed
records before it have filled another ``shard_bytes``.  The running size is
exact over all partitions, so the same pages give the same files however Spark
splits the work.  A task writes a file under a temporary name that holds its
attempt and then renames it; a repeated attempt renames equal content.  The
manifest is written last and readers open only the files that it names.

Of records with equal payloads, that with the smallest id is a ``response`` and the
others are ``revisit`` records that refer to it.

Defined results: a null page is an empty payload; a missing address has no
``WARC-Target-URI``; rows that share id and payload are responses both; a
row without an id is a response whose record id is empty.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_BYTES = 64 << 20
#: Tasks that read archives, at most; with fewer files each has a task of its own.
READING_TASKS = 10_000
MEMBERS = "id bigint, digest string, kind int, size bigint, member binary"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(id_: int | None, url: str | None, date: str, digest: str, size: int,
            payload: bytes | None, refers_to: int | None = None) -> bytes:
    """One record, with fresh headers and digests, as a gzip member of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:record:{'' if id_ is None else id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if payload is None else None,
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _responses(date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            payloads = [(p or "").encode() for p in batch.column("page").to_pylist()]
            digests = [base32_sha1(p) for p in payloads]
            found = [_member(i, u, date, d, len(p), p) for i, u, d, p in zip(
                batch.column("id").to_pylist(), batch.column("url").to_pylist(), digests, payloads)]
            yield pa.record_batch({
                "id": batch.column("id"), "url": batch.column("url"), "digest": digests,
                "payload_bytes": pa.array([len(p) for p in payloads], pa.int64()),
                "size": pa.array([len(m) for m in found], pa.int64()), "member": pa.array(found, pa.binary())})
    return rows


def _revisits(date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_member(r["id"], r["url"], date, r["digest"], r["payload_bytes"], None, r["first"])
                     for r in batch.to_pylist()]
            yield pa.record_batch({
                "id": batch.column("id"), "digest": batch.column("digest"),
                "kind": pa.array([0] * len(found), pa.int32()),
                "size": pa.array([len(m) for m in found], pa.int64()), "member": pa.array(found, pa.binary())})
    return rows


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The compressed size before each record of the partition."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        before = total + sizes.cumsum() - sizes
        total += int(sizes.sum())
        yield pa.record_batch({"part": pa.array([part] * len(sizes), pa.int32()), "id": batch.column("id"),
                               "size": batch.column("size"), "before": before})


def _shard_starts(sizes: DataFrame, shard_bytes: int, path: str) -> list[int]:
    """The smallest id of every file but the first; a file has ids from one of these to the next."""
    spark = sizes.sparkSession
    sizes.repartitionByRange("id").sortWithinPartitions("id", "size").mapInArrow(
        _running, "part int, id bigint, size bigint, before bigint").write.parquet(path)
    sized = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    bases = sized.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    shards = sized.join(bases, "part").groupBy(F.expr(f"(base + before) div {shard_bytes}").alias("shard")) \
        .agg(F.min("id").alias("start"))
    return sorted({r.start for r in shards.collect() if r.start is not None})[1:]


def _shard_of(starts: list[int]):
    """The file that an id belongs to, found for a whole batch of ids at a time."""
    edges = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), side="right"))
    return shard


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _written(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        attempt = TaskContext.get().taskAttemptId()
        shard, out, count, size, replaced = None, None, 0, 0, None

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:08d}.warc.gz"
            files.move(f"{root}/{name}.{attempt}.tmp", f"{root}/{name}")
            return pa.record_batch({"file": [name], "records": pa.array([count], pa.int64()),
                                    "bytes": pa.array([size], pa.int64())})

        for batch in batches:
            for at, id_, digest, kind, member in zip(
                    *(batch.column(c).to_pylist() for c in ("shard", "id", "digest", "kind", "member"))):
                if at != shard:
                    if out:
                        yield close()
                    shard, count, size = at, 0, 0
                    out = files.open_output_stream(f"{root}/pages-{shard:08d}.warc.gz.{attempt}.tmp")
                if kind == 0:  # the revisit record comes first and stands for the response
                    replaced = (id_, digest)
                elif replaced == (id_, digest):
                    continue
                out.write(member)
                count, size = count + 1, size + len(member)
        if out:
            yield close()
    return rows


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   page_col: str = "html", min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write ``pages`` as WARC files to a new ``folder`` that all executors share.

    Returns the manifest (``file``, ``records``, ``bytes``), which is also stored there.
    Payloads under ``min_revisit_bytes`` are always stored in full.  ``date`` is the
    capture time of the records, such as ``2016-01-01T00:00:00Z``.
    """
    spark = pages.sparkSession
    own = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.col(page_col).alias("page"))
    own.mapInArrow(_responses(date), "id bigint, url string, digest string, payload_bytes bigint, size bigint, member binary") \
        .write.option("compression", "none").parquet(f"{folder}/_work/responses")
    stored = spark.read.parquet(f"{folder}/_work/responses")
    narrow = stored.drop("member")
    # Grouping by a column and joining by a struct gives both sides of the join an
    # exchange, which adaptive execution splits where many pages are equal.
    firsts = narrow.where(f"payload_bytes >= {min_revisit_bytes}").groupBy("digest") \
        .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    narrow.withColumn("k", F.struct("digest")).join(firsts.select(F.struct("digest").alias("k"), "first"), "k") \
        .where("id > first").drop("k").mapInArrow(_revisits(date), MEMBERS) \
        .write.parquet(f"{folder}/_work/revisits")
    revisits = spark.read.parquet(f"{folder}/_work/revisits")
    sizes = narrow.select("id", "digest", "size").join(
        revisits.groupBy("id", "digest").agg(F.max("size").alias("own")), ["id", "digest"], "left") \
        .select("id", F.coalesce("own", "size").alias("size"))
    starts = _shard_starts(sizes, shard_bytes, f"{folder}/_work/sizes")
    members = stored.select("id", "digest", F.lit(1).alias("kind"), "size", "member").unionByName(revisits) \
        .withColumn("shard", _shard_of(starts)(F.coalesce("id", F.lit(-1 << 63))))
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    members.repartition("shard").sortWithinPartitions("shard", "id", "digest", "kind") \
        .mapInArrow(_written(folder), "file string, records bigint, bytes bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _parsed(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                held = []
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        continue
                    fields = {}
                    while (line := stream.readline().strip()):
                        key, _, value = line.decode().partition(": ")
                        fields[key] = value
                    http, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
                    refers = fields.get("WARC-Refers-To", "<urn:record:>")[12:-1]
                    own = fields["WARC-Record-ID"][12:-1]
                    held.append({
                        "id": int(own) if own else None, "record_type": fields["WARC-Type"],
                        "payload_bytes": int(http.rpartition(b": ")[2]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "refers_to": int(refers) if refers else None, "payload": payload if not refers else None})
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, SCHEMA)
                        held = []
                yield pa.RecordBatch.from_pylist(held, SCHEMA)
    return rows


SCHEMA = pa.schema({"id": pa.int64(), "record_type": pa.string(), "payload_bytes": pa.int64(),
                    "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(``id``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``)
    of every record; a revisit has no payload of its own."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    tasks = max(1, min(manifest.count(), READING_TASKS))  # a set number, so that Spark doesn't merge these tiny partitions
    return manifest.repartitionByRange(tasks, "file").mapInArrow(
        _parsed(folder), "id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")
