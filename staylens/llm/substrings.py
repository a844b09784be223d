"""Removal of word passages that an earlier document already has.

A window is a run of consecutive words of one document.  Every word covered by
a window that also starts in a document with a smaller id is removed.

1. Each window is represented by its *anchor*: the smallest fingerprint among
   the shorter word runs inside it.  Equal windows have equal anchors, and
   neighbouring windows mostly share one, so there are far fewer anchors than
   windows.  Every partition sketches the distinct anchors of its documents;
   the merged count-min sketch never underestimates in how many documents an
   anchor, and so any of its windows, occurs.
2. A second pass keeps the windows whose anchor may occur in two documents and
   groups them exactly by a 96-bit fingerprint of the whole window.

Defined results: a null text has no words and stays null; a row without an id is returned
unchanged and removes nothing elsewhere; rows that share an id count as one
document and don't remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import sketch
from staylens.llm.text import (ROWS, compressed, decompressed, gram_hashes, groups, span_hashes,
                               starts_within, window_minima, words)

WINDOW_WORDS = 50


def _windows(column, size: int) -> Iterator[tuple]:
    """(first row, texts, starts in the text, anchors, word fingerprints, positions) for groups of texts."""
    short = max(1, 2 * size // 5)
    for row, data, offsets in groups(column):
        starts, ends, first = words(data, offsets)
        values = span_hashes(data, starts, ends)
        where, text = starts_within(first, size, len(starts))
        anchors = window_minima(gram_hashes(values, short), size - short + 1)[where]
        yield row, text, where - first[text], anchors, values, where


def _anchors(size: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, text, _, anchors, _, _ in _windows(batch.column(1), size):
                if len(text):
                    order = np.lexsort((anchors, text))
                    text, anchors = text[order], anchors[order]
                    yield anchors[np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]]
    return keys


def _candidates(size: int, shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, start, anchors, values, where in _windows(batch.column(1), size):
                keep = np.flatnonzero(sketch.maybe_repeated(shared.value, anchors))
                if not len(keep):
                    continue
                at = where[keep]
                yield pa.record_batch({
                    "k1": gram_hashes(values, size)[at].view(np.int64),
                    "k2": (gram_hashes(values, size, 1)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "id": batch.column(0).take(pa.array(row + text[keep])),
                    "digest": batch.column(2).take(pa.array(row + text[keep])),
                    "start": start[keep].astype(np.int32)})
    return rows


def _without(text: bytes, windows: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """(text, words, removed words): the text without the words that the windows cover.

    White space after a removed word goes with it; all else stays as it is.
    """
    data = np.frombuffer(text, np.uint8)
    starts, _, _ = words(data, np.array([0, len(data)]))
    cover = np.zeros(len(starts) + 1, np.int32)
    np.add.at(cover, windows, 1)
    np.add.at(cover, windows + size, -1)
    gone = np.flatnonzero(np.diff(np.r_[False, np.cumsum(cover)[:-1] > 0, False]))
    cuts = np.r_[starts, len(text)][gone].reshape(-1, 2).tolist()
    parts = [text[a:b] for a, b in zip([0, *(c[1] for c in cuts)], [*(c[0] for c in cuts), len(text)])]
    return b"".join(parts), len(starts), int((gone[1::2] - gone[::2]).sum())


def _kept(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            texts, counts, removed = [], [], []
            for text, length, starts in zip(batch.column("text").to_pylist(),
                                            batch.column("size").to_pylist(), batch.column("starts")):
                own = None if text is None else decompressed(text, length)
                count, gone = len((own or b"").split()), 0
                if starts.is_valid:
                    own, count, gone = _without(own, np.unique(starts.values.to_numpy()), size)
                texts.append(None if own is None else own.decode())
                counts.append(count)
                removed.append(gone)
            yield pa.record_batch({
                "id": batch.column("id"), "text": pa.array(texts, pa.string()),
                "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "rest": batch.column("rest")})
    return rows


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """(``id``, ``text``, ``n_words``, ``n_removed``, ``rest``): one row for each row of ``docs``.

    ``text`` has the words that stay, with the white space after each.  ``rest`` is a
    struct of all other columns of ``docs``.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("rest"))
    # Rows that share an id may differ in text, so windows are returned to (id, text digest).
    narrow = own.where("id is not null and text is not null").select(
        "id", "text", F.hash("text").alias("digest"))
    kind = own.schema["id"].dataType.simpleString()
    shared = sketch.repeated_cells(narrow, _anchors(window))
    found = narrow.mapInArrow(_candidates(window, shared),
                              f"k1 bigint, k2 int, id {kind}, digest int, start int")
    firsts = found.groupBy("k1", "k2").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .where("first < last")
    # Joining on a struct gives both sides an exchange of their own, which
    # adaptive execution can split where a passage is in very many documents.
    repeats = found.select(F.struct("k1", "k2").alias("k"), "id", "digest", "start").join(
        firsts.select(F.struct("k1", "k2").alias("k"), "first"), "k").where("id > first")
    starts = repeats.groupBy("id", "digest").agg(F.collect_list("start").alias("starts"))
    rest = own.schema["rest"].dataType.simpleString()
    texts = own.select("id", F.hash("text").alias("digest"), "text", "rest").mapInArrow(
        compressed, f"id {kind}, digest int, text binary, rest {rest}, size bigint")
    joined = texts.join(starts, ["id", "digest"], "left").select("id", "text", "size", "starts", "rest")
    return joined.mapInArrow(_kept(window), f"id {kind}, text string, n_words bigint, n_removed bigint, rest {rest}")
