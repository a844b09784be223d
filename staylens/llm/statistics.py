"""Word, symbol and repetition counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import gram_hashes, groups, span_hashes, starts_within, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
MARKS = np.zeros(256, bool)
MARKS[[ord(c) for c in "!?"]] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
#: Ratios of which a high value speaks against a text.
RATIOS = ("symbols", "dup_lines", "repeats", "upper", "marks", "long_words", "short_words")


def _per_text(where: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of the sorted positions fall into each text."""
    return np.diff(np.searchsorted(where, first))


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of :data:`COUNTS` for each text."""
    starts, ends, first = words(data, offsets)
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    letters = np.r_[0, np.cumsum(chars[ends] - chars[starts])]
    values = span_hashes(data, starts, ends)

    where, text = starts_within(first, 3, len(starts))
    grams = gram_hashes(values, 3)[where]
    order = np.lexsort((grams, text))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = where[order[np.r_[False, same] | np.r_[same, False]]] if len(order) else where
    repeated = np.zeros(len(starts) + 2, bool)
    for shift in range(3):
        repeated[again + shift] = True

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1])
    breaks = breaks[breaks < len(data)]
    stops = np.r_[breaks[1:], len(data)] if len(breaks) else breaks
    stops = stops - (data[stops - 1] == 0x0A) if len(breaks) else stops
    full = np.searchsorted(starts, stops) > np.searchsorted(starts, breaks)
    breaks, stops = breaks[full], stops[full]
    lines = span_hashes(data, breaks, stops)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    order = np.lexsort((breaks, lines, owner))
    later = (lines[order][1:] == lines[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    dup = np.sort(breaks[order[1:][later]]) if len(order) else breaks

    return np.stack([
        np.diff(first), np.diff(letters[first]), _per_text(np.flatnonzero(SYMBOLS[data]), offsets),
        _per_text(dup, offsets), _per_text(np.flatnonzero(repeated), first), _per_text(breaks, offsets),
        _per_text(np.flatnonzero((data >= 65) & (data <= 90)), offsets),
        _per_text(np.flatnonzero(MARKS[data]), offsets)], axis=1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_counts(data, offsets) for _, data, offsets in groups(batch.column("text"))]
        if found:
            table = np.concatenate(found).astype(np.int64)
            kept = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.record_batch(kept | {c: table[:, i].copy() for i, c in enumerate(COUNTS)})


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with :data:`COUNTS` in place of the text column; a null text counts nothing.

    - ``word_chars``: characters in words; ``n_upper``: those from A to Z
    - ``n_symbols``: characters ``#*$%&|<>``; ``n_marks``: characters ``!?``
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier one
    - ``n_repeat_words``: words in 3-word windows that the text has more than once
    """
    own = docs.withColumnRenamed(text, "text")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in own.schema if f.name != "text"]
    return own.mapInArrow(_rows, ", ".join(kept + [f"{c} bigint" for c in COUNTS]))


def ratio_columns() -> dict[str, Column]:
    """:data:`RATIOS` from :data:`COUNTS`."""
    n, chars = (F.greatest(F.col(c), F.lit(1)).cast("double") for c in ("n_words", "word_chars"))
    return {
        "symbols": F.col("n_symbols") / n,
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / n,
        "upper": F.col("n_upper") / chars,
        "marks": F.col("n_marks") / n,
        "long_words": chars / n,
        "short_words": n / chars,
    }
