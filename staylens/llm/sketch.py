"""A count-min sketch that is filled, merged and read by Spark tasks.

Every partition counts its own keys and sends only the cells that it touched.
The cells are merged block by block on the executors.  What comes back is one
bit per cell, set where the merged count reaches 2, so the size of the
broadcast is fixed by :data:`CELL_BITS` and does not grow with the data.  The
bits travel compressed and are only unpacked where tasks read them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Rows of the sketch, and the binary logarithm of the cells in each of them:
#: 2 x 2**27 bits are 32 MB.  More keys than cells only weaken the filter.
ROWS = 2
CELL_BITS = 27
BLOCK_BITS = 22
MERGE_TASKS = ROWS << (CELL_BITS - BLOCK_BITS)

CELLS = "slot int, once binary, more binary, counts binary"


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (keys >> np.uint64(row * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)


def partial_sketch(keys: Iterator[np.ndarray], exact: bool = False) -> Iterator[pa.RecordBatch]:
    """The touched cells of one partition's sketch: those counted once, and those counted more
    often, the latter with their counts if these are wanted."""
    held = [k for k in keys if len(k)]
    if not held:
        return
    held = np.concatenate(held)
    for row in range(ROWS):
        cells, counts = np.unique(_cells(held, row), return_counts=True)
        blocks = cells >> np.uint64(BLOCK_BITS)
        inner = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
        edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
        slots, once, more, often = [], [], [], []
        for a, b in zip(edges[:-1], edges[1:]):
            slots.append((row << (CELL_BITS - BLOCK_BITS)) + int(blocks[a]))
            once.append(inner[a:b][counts[a:b] == 1].tobytes())
            more.append(inner[a:b][counts[a:b] > 1].tobytes())
            often.append(counts[a:b][counts[a:b] > 1].astype(np.uint32).tobytes() if exact else b"")
        yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "once": once, "more": more, "counts": often})


def _merge(most: int | None):
    """Adds the cells of all partitions, and also lists those that count more than ``most``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, once, more, often in zip(*(c.to_pylist() for c in batch.columns)):
                counts = merged.setdefault(slot, np.zeros(1 << BLOCK_BITS, np.uint8 if most is None else np.uint32))
                once, more = np.frombuffer(once, np.uint32), np.frombuffer(more, np.uint32)
                if most is None:
                    counts[once] = np.minimum(counts[once] + 1, 2)
                    counts[more] = 2
                else:
                    counts[once] += 1
                    counts[more] += np.minimum(np.frombuffer(often, np.uint32), np.uint32(0xFFFFFFFF) - counts[more])
        for slot, counts in merged.items():
            full = np.flatnonzero(counts > most) if most is not None else np.zeros(0, np.int64)
            yield pa.record_batch({"slot": pa.array([slot], pa.int32()), "full": [full.astype(np.int64).tobytes()],
                                   "bits": [zlib.compress(np.packbits(counts > 1, bitorder="little").tobytes(), 1)]})
    return rows


def _unpacked(blocks: dict[int, bytes]) -> np.ndarray:
    """The bits of all cells; a block that no key touched is empty."""
    size = (1 << BLOCK_BITS) // 8
    bits = np.zeros((ROWS << CELL_BITS) // 8, np.uint8)
    for slot, block in blocks.items():
        bits[slot * size:(slot + 1) * size] = np.frombuffer(zlib.decompress(block), np.uint8)
    return bits


class _Packed:
    """Compressed blocks that unpickle as the array of their bits."""

    def __init__(self, blocks: dict[int, bytes]):
        self.blocks = blocks

    def __reduce__(self):
        return _unpacked, (self.blocks,)


def _gathered(df: DataFrame, keys: Callable, most: int | None) -> tuple[Broadcast, np.ndarray]:
    parts = df.mapInArrow(lambda batches: partial_sketch(keys(batches), most is not None), CELLS)
    merged = parts.repartition(MERGE_TASKS, "slot").mapInArrow(_merge(most), "slot int, full binary, bits binary").collect()
    full = [np.frombuffer(r.full, np.int64) + (r.slot << BLOCK_BITS) for r in merged]
    bits = df.sparkSession.sparkContext.broadcast(_Packed({r.slot: bytes(r.bits) for r in merged}))
    return bits, np.sort(np.concatenate(full)) if full else np.zeros(0, np.int64)


def repeated_cells(df: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> Broadcast:
    """Broadcast the bits of all cells whose merged count is at least 2.

    ``keys`` turns a partition's Arrow batches into arrays of 64-bit keys.
    """
    return _gathered(df, keys, None)[0]


def repeated_and_crowded(df: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                         most: int) -> tuple[Broadcast, Broadcast]:
    """Also broadcast the cells that count more than ``most`` keys: one for every ``most`` keys at the utmost."""
    bits, full = _gathered(df, keys, most)
    return bits, df.sparkSession.sparkContext.broadcast(full)


def maybe_crowded(full: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been counted more than ``most`` times; never wrong about one that was."""
    found = np.full(len(keys), len(full) > 0)
    for row in range(ROWS if len(full) else 0):
        found &= np.isin(_cells(keys, row).astype(np.int64) + (row << CELL_BITS), full)
    return found


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been counted twice; never wrong about one that was."""
    found = np.ones(len(keys), bool)
    for row in range(ROWS):
        cells = _cells(keys, row) + np.uint64(row << CELL_BITS)
        found &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
