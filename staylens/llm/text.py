"""Vectorised word and n-gram fingerprints over the buffers of Arrow text columns.

A word is a maximal run of characters other than ASCII white space (space and
``\\x09``-``\\x0D``).  Those bytes never occur inside a multi-byte UTF-8
character, so words are found in the encoded bytes.  Fingerprints are
polynomials modulo 2**64 over random byte codes.  Every sum wraps on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20160101)
_CODES = _RANDOM.integers(1, 2**64, size=(2, 256), dtype=np.uint64, endpoint=False)
#: Odd multipliers (3 modulo 8) and their inverses modulo 2**64.
_BASES = [0x9E3779B97F4A7C13, 0xD1342543DE82EF93]
_INVERSES = [pow(b, -1, 2**64) for b in _BASES]


def groups(column: pa.ChunkedArray | pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of texts of about ``most`` bytes; a null is an empty text."""
    arrays = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for array in arrays:
        array = array.cast(pa.large_string())
        if array.null_count:
            array = array.fill_null("")
        n = len(array)
        if not n:
            continue
        _, where, data = array.buffers()
        offsets = np.frombuffer(where, np.int64)[array.offset:array.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < n:
            stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
            stop = min(n, max(start + 1, stop))
            own = offsets[start:stop + 1]
            yield row + start, data[own[0]:own[-1]], own - own[0]
            start = stop
        row += n


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words, and each text's first word index."""
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    inside = ~SPACE[data]
    edge[:-1] += inside
    edge[1:] -= inside
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    joined = cut[inside[cut - 1] & inside[cut]]  # two texts that touch without white space
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(joined):
        starts, ends = np.sort(np.r_[starts, joined]), np.sort(np.r_[ends, joined])
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=8)
def _powers(kind: int, inverse: bool, bits: int) -> np.ndarray:
    base = np.uint64((_INVERSES if inverse else _BASES)[kind])
    out = np.ones(1, np.uint64)
    with np.errstate(over="ignore"):
        for _ in range(bits):
            out = np.concatenate([out, out * (out[-1] * base)])
    return out


def powers(kind: int, n: int, inverse: bool = False) -> np.ndarray:
    """``base ** i`` (or its inverse) modulo 2**64 for ``i < n``."""
    return _powers(kind, inverse, max(16, int(n).bit_length()))[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit depending on every other."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sums(values: np.ndarray, kind: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(kind, len(values)), out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of each byte span."""
    total = _sums(_CODES[kind][data], kind)
    return mixed((total[ends] - total[starts]) * powers(kind, len(data) + 1, True)[starts])


def gram_hashes(values: np.ndarray, n: int, kind: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of the ``n`` values that start at each position."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    total = _sums(values, kind)
    return mixed((total[n:] - total[:-n]) * powers(kind, len(values) + 1, True)[:len(values) - n + 1])


def window_minima(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the ``n`` values that start at each position."""
    if len(values) < n:
        return values[:0]
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = n - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def starts_within(first: np.ndarray, n: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, texts) of the ``n``-grams that lie within one text, given each
    text's first element and the number of elements."""
    ends = np.append(first[1:], total)[:len(first) - 1]
    counts = np.maximum(ends - first[:-1] - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text], text


_CODEC = "zstd"
#: Rows compressed at a time.
ROWS = 500


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with column ``text`` compressed text by text, for a shuffle that
    moves whole texts.  ``size`` is the text's length in bytes; a null stays null."""
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
        texts = [None if t is None else t.encode() for t in batch.column("text").to_pylist()]
        at = batch.schema.get_field_index("text")
        packed = pa.array([None if t is None else pa.compress(t, _CODEC, asbytes=True) for t in texts], pa.binary())
        yield batch.set_column(at, "text", packed).append_column(
            "size", pa.array([None if t is None else len(t) for t in texts], pa.int64()))


def decompressed(text: bytes | None, size: int | None) -> bytes:
    """The UTF-8 bytes that :func:`compressed` packed; a null is empty."""
    return pa.decompress(text, size, _CODEC, asbytes=True) if size else b""


def byte_grams(data: np.ndarray, n: int, kind: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of the ``n`` bytes that start at each byte."""
    return gram_hashes(_CODES[kind][data], n, kind)
