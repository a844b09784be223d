"""Hard negatives by a branch-and-bound scan over the columns of vectors.

An anchor's positives are the rows of its label with the highest inner products.
Hard negatives of a positive are the best rows of other labels that score between a
lower and an upper share of the positive's own score.

Vectors are scanned a batch at a time, dimension by dimension (vertically), in the
order of the anchor's largest components.  The smallest and largest values of the
dimensions still to come bound what each row can yet gain.  Rows that can no longer
reach the best few, or the window of any positive, leave the candidate bitmap; the
rows that are left have exact scores in the end.

Anchors travel to the scan in blocks of about half of ``ANCHORS``, and every block meets
all rows where they lie.  A block keeps a few rows of each batch
for each anchor, which are merged by anchor.

Components are scaled by 256 and rounded down, so scores are exact integers.  Defined
results: rows without an id or label, and vectors that are null or hold a null or
non-finite component, take no part; a missing dimension counts as zero; of rows that
repeat an id, the one with the smallest label and vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import run_folder

SCALE = 256
#: What one scan compares with all rows and a task holds, besides a batch of rows.
ANCHORS = 20_000
#: Dimensions added between two looks at the bounds.
STRIDE = 8
#: Rows compared at a time.
ROWS = 8192
MINED = "anchor bigint, positive bigint, positive_score bigint, negative bigint, negative_score bigint"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as the columns of a (dimension, row) matrix, padded with zeros to
    ``width`` at least."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((max(width, int(lengths.max(initial=0))), len(column)), np.int64)
    out[at, row] = flat
    return out


class Columns:
    """A batch of vectors by dimension, with the range of each."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low, self.high = values.min(axis=1), values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, useful) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) that are left when ``useful(least, most)`` has judged the
        bounds of the remaining rows after each stride."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[:np.count_nonzero(anchor)]
        a = anchor[order]
        ends = np.stack([a * self.low[order], a * self.high[order]])
        # What the dimensions from each one on can still add.
        least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), STRIDE):
            stop = min(start + STRIDE, len(order))
            for i in range(start, stop):
                scores += a[i] * self.values[order[i]][rows]
            keep = useful(scores + least[stop], scores + most[stop])
            rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        return rows, scores


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest scores are, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


def _nth(values: np.ndarray, n: int) -> int | None:
    """The ``n``-th largest value, if there are so many."""
    return int(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else None


def _batches(batches: Iterator[pa.RecordBatch], width: int):
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
        if batch.num_rows:
            yield batch.column("id").to_numpy(), batch.column("label").to_numpy(), Columns(_matrix(batch.column("vector"), width))


def _widened(anchor: np.ndarray, columns: Columns) -> np.ndarray:
    return np.pad(anchor, (0, len(columns.low) - len(anchor)))


def _positives(anchors: Broadcast, n: int):
    """The best ``n`` rows of each anchor's label in each batch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, vectors = anchors.value[:3]
        for ids, label, columns in _batches(batches, vectors.shape[1]):
            members = {k: np.flatnonzero(label == k) for k in np.unique(label).tolist()}

            def useful(least, most):
                reach = _nth(least, n)
                return np.ones(len(most), bool) if reach is None else most >= reach

            found = []
            for anchor, of, vector in zip(own.tolist(), labels.tolist(), vectors):
                among = members.get(of)
                if among is None:
                    continue
                at, scores = columns.scan(_widened(vector, columns), among[ids[among] != anchor], useful)
                best = _best(scores, ids[at], n)
                found.append((np.full(len(best), anchor), ids[at[best]], scores[best]))
            if found:
                yield pa.record_batch(dict(zip(("anchor", "positive", "score"), map(np.concatenate, zip(*found)))))
    return rows


def _negatives(anchors: Broadcast, n: int, low: int, high: int):
    """The best ``n`` rows of other labels in the window of each of an anchor's positives."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, vectors, positives = anchors.value
        for ids, label, columns in _batches(batches, vectors.shape[1]):
            others = {k: np.flatnonzero(label != k) for k in np.unique(labels).tolist()}
            found = []
            for anchor, of, vector, matches in zip(own.tolist(), labels.tolist(), vectors, positives):
                # Whole scores between both shares of the positive's score.
                windows = [(p, s, -(-low * s // 100), high * s // 100) for p, s in matches if low * s <= high * s]
                windows = [w for w in windows if w[2] <= w[3]]
                if not windows:
                    continue

                def useful(least, most):
                    keep = np.zeros(len(least), bool)
                    for _, _, start, end in windows:
                        # Rows that are surely inside set how far others must reach.
                        reach = _nth(least[(least >= start) & (most <= end)], n)
                        keep |= (most >= (start if reach is None else max(start, reach))) & (least <= end)
                    return keep

                at, scores = columns.scan(_widened(vector, columns), others[of], useful)
                for positive, score, start, end in windows:
                    inside = np.flatnonzero((scores >= start) & (scores <= end))
                    inside = inside[ids[at[inside]] != anchor]
                    best = inside[_best(scores[inside], ids[at[inside]], n)]
                    k = len(best)
                    found.append((np.full(k, anchor), np.full(k, positive), np.full(k, score), ids[at[best]], scores[best]))
            if found:
                yield pa.record_batch(dict(zip(("anchor", "positive", "positive_score", "negative", "negative_score"),
                                               map(np.concatenate, zip(*found)))))
    return rows


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    """The first ``n`` rows of each group, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of one block of anchors."""
    vector = rows.column("vector").combine_chunks()
    return rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(vector, 0).T.copy()


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """(``anchor``, ``positive``, ``rank``, ``negative``, ``positive_score``, ``negative_score``).

    ``vectors`` holds ``id``, ``label`` and ``vector``; ``anchors`` says which rows are
    anchors.  A negative scores ``low`` to ``high`` per cent of its positive.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where("id is not null and label is not null and vector is not null").where(sound).select(
        F.col("id").cast("long").alias("id"), anchors.alias("anchor"),
        F.struct(F.col("label").cast("long").alias("label"),
                 F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")).alias("own"))
        .groupBy("id", "anchor").agg(F.min("own").alias("own")).select("id", "anchor", "own.*"), "rows")

    chosen = rows.where("anchor")
    blocks = -(-chosen.count() * 2 // ANCHORS)  # half full on average
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    columns = ["anchor", "positive", "rank", "negative", "positive_score", "negative_score"]
    found = spark.createDataFrame([], f"{MINED}, rank int").select(columns)
    for i in range(blocks):
        known = _block(chosen.where(block == i).select("id", "label", "vector").toArrow())
        best = rows.mapInArrow(_positives(spark.sparkContext.broadcast(known), positives), "anchor bigint, positive bigint, score bigint")
        matches = {}
        for r in _first(best, ["anchor"], "score", "positive", positives).collect():
            matches.setdefault(r.anchor, []).append((r.positive, r.score))
        ready = spark.sparkContext.broadcast((*known, [matches.get(anchor, []) for anchor in known[0].tolist()]))
        mined = rows.mapInArrow(_negatives(ready, negatives, low, high), MINED)
        best = _first(mined, ["anchor", "positive"], "negative_score", "negative", negatives)
        found = found.unionByName(stored(best.select(columns), f"negatives-{i}"))
    return found
