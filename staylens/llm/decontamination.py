"""Documents that hold benchmark texts, also when the passages are reordered.

1. Rolling (Karp-Rabin) fingerprints of every five words of the benchmark fill a
   bit table of fixed size.  Documents send only the places whose fingerprint
   the table knows, and an exact join pairs them with benchmark texts.
2. For each pair, greedy string tiling: the longest run of words common to both
   that touches no marked word is marked, again and again, until no run of
   five words is left.  Order does not matter, so a shuffled text is found.
3. The marked share of the benchmark text's words is its coverage.

Defined results: case (A-Z) is ignored; a benchmark text of fewer than five words
matches nothing; null texts and rows without an id match nothing; rows that
share an id are judged by their text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import sketch
from staylens.llm.text import LOWER, gram_hashes, groups, span_hashes, starts_within, words

SEED_WORDS = 5
COVERAGE = 0.6


def _seeds(column, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, texts, places, fingerprints) of all runs of ``size`` words."""
    for row, data, offsets in groups(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        where, text = starts_within(first, size, len(starts))
        yield row, text, where - first[text], gram_hashes(span_hashes(data, starts, ends), size)[where]


def _twice(size: int):
    """Every seed is counted twice, which sets its bit."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, _, _, seeds in _seeds(batch.column("text"), size):
                yield np.repeat(seeds, 2)
    return keys


def _places(size: int, known=None):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, place, seeds in _seeds(batch.column("text"), size):
                keep = slice(None) if known is None else np.flatnonzero(sketch.maybe_repeated(known.value, seeds))
                at = pa.array(row + text[keep])
                yield pa.record_batch({"seed": seeds[keep].view(np.int64), "id": batch.column("id").take(at),
                                       "digest": batch.column("digest").take(at), "place": place[keep]})
    return rows


def tiles(own: list[tuple[int, int]], item: dict[int, list[int]], size: int) -> list[tuple[int, int, int]]:
    """(place in the document, place in the item, words) of the greedy tiling.

    ``own`` has (place, seed) of the document's seeds, ``item`` the places of each
    seed in the item.
    """
    diagonals: dict[int, list[int]] = {}
    for place, seed in sorted(own):
        for other in item.get(seed, ()):
            diagonals.setdefault(place - other, []).append(place)
    heap = []
    for shift, places in diagonals.items():
        start = last = places[0]
        for p in [*places[1:], None]:
            if p != last + 1:
                heap.append((-(last - start + size), start, start - shift))
                start = p
            last = p
    heapq.heapify(heap)
    marked, marked_item, found = set(), set(), []
    while heap:
        length, a, b = heapq.heappop(heap)
        free = [i for i in range(-length) if a + i not in marked and b + i not in marked_item]
        if len(free) == -length:
            marked.update(range(a, a - length))
            marked_item.update(range(b, b - length))
            found.append((a, b, -length))
            continue
        begin = 0
        for i in range(1, len(free) + 1):  # what is left of the run waits for its turn
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - begin >= size:
                    heapq.heappush(heap, (begin - i, a + free[begin], b + free[begin]))
                begin = i
    return found


def _tiled(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, count = [], []
            for own, item in zip(batch.column("own").to_pylist(), batch.column("seeds").to_pylist()):
                index: dict[int, list[int]] = {}
                for s in item:
                    index.setdefault(s["seed"], []).append(s["place"])
                found = tiles([(s["place"], s["seed"]) for s in own], index, size)
                covered.append(sum(t[2] for t in found))
                count.append(len(found))
            yield pa.record_batch({
                "id": batch.column("id"), "digest": batch.column("digest"), "item_id": batch.column("item_id"),
                "item_words": batch.column("item_words"), "covered_words": pa.array(covered, pa.int64()),
                "n_tiles": pa.array(count, pa.int64())})
    return rows


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", coverage: float = COVERAGE,
                 size: int = SEED_WORDS) -> DataFrame:
    """(``id``, ``digest``, ``item_id``, ``item_words``, ``covered_words``, ``n_tiles``, ``coverage``)
    for each document and benchmark text of which it holds at least ``coverage``.

    ``digest`` is Spark's ``hash`` of the document's text.
    """
    def own(df: DataFrame, id_name: str, text_name: str) -> DataFrame:
        return df.select(F.col(id_name).alias("id"), F.hash(F.col(text_name)).alias("digest"),
                         F.col(text_name).alias("text")).where("id is not null and text is not null")

    texts, items = own(docs, id_col, text_col), own(benchmark, item_col, item_text_col).dropDuplicates(["id", "digest"])
    kind, item_kind = (d.schema["id"].dataType.simpleString() for d in (texts, items))
    known = sketch.repeated_cells(items, _twice(size))
    seeds = items.mapInArrow(_places(size), f"seed bigint, id {item_kind}, digest int, place bigint") \
        .withColumnRenamed("id", "item_id").withColumnRenamed("digest", "item")
    listed = seeds.groupBy("item_id", "item").agg(
        F.collect_list(F.struct("seed", "place")).alias("seeds"), (F.max("place") + size).alias("item_words"))
    found = texts.mapInArrow(_places(size, known), f"seed bigint, id {kind}, digest int, place bigint")
    pairs = found.join(seeds.select("seed", "item_id", "item").distinct(), "seed") \
        .groupBy("id", "digest", "item_id", "item").agg(F.collect_set(F.struct("place", "seed")).alias("own"))
    judged = pairs.join(listed, ["item_id", "item"]).where(f"{size} * size(own) >= {coverage} * item_words").mapInArrow(
        _tiled(size), f"id {kind}, digest int, item_id {item_kind}, item_words bigint, covered_words bigint, n_tiles bigint")
    return judged.withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= coverage)
