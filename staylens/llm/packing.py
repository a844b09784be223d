"""Packing of tokenised documents into fixed-length windows with a set mixture.

The documents of each source wait in a queue.  In every round each source is
credited its share of one window and sends that many tokens; what a share
leaves as a fraction stays to its credit.  The credit after ``r`` rounds
is therefore a formula, and so is the place of every token.  No
scheduler walks the queues: each task works out the pieces of its own
documents, and deficits carry over windows and partitions exactly.

A source that has run dry sends nothing, and the others fill its place in
their proportions.  The windows are cut from the gapless line of all rounds,
so only the last one can hold padding.

Defined results: a null text is an empty document, which still has its end
token; rows without a source share a queue; documents may repeat.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import run_folder

WINDOW_TOKENS = 4096
#: Shares are whole parts of this number.
SHARES = 1 << 16
#: Words whose ids a task keeps; the table is emptied when full.
KEPT_WORDS = 500_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters, then ASCII punctuation: most words of western languages.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")
_SAMPLES = ["and", "The", "Été,", "SEÑOR", "größe!!", "end.&&&", "dogs'", "Überzeugung..."]


class WordIds(dict):
    """Token ids by word as bytes, asked of the tokenizer once per word.

    Only for encodings whose tokens never cross a space or a line break.  Where an encoding
    lower-cases and parts letters from punctuation, plain words go straight to its merges:
    the tokenizer's general way through normalising and splitting costs more than they do.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: split.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.plain = True
        self.plain = all(self[w] == self._bytes(self._encoded(w)) for w in _SAMPLES)
        self.clear()

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.type.char}", *ids)

    def _encoded(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        parts = _PLAIN.fullmatch(word) if self.plain else None
        if parts is None:
            ids = self._bytes(self._encoded(word))
        elif parts[2] or not word.islower():
            ids = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        else:
            ids = self._bytes([t.id for t in self.merges.tokenize(word if word.isascii() else word.translate(self.letters))])
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _tokenised(tokenizer_path: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sent = word_ids(tokenizer_path), {}
        end, part = np.array([end_id], ids.type).tobytes(), TaskContext.get().partitionId()
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = [ids.of_text(t or "") + end for t in batch.column("text").to_pylist()]
            before = []
            for source, own in zip(batch.column("source").to_pylist(), found):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(own) // ids.type.itemsize
            yield pa.record_batch({
                "part": pa.array([part] * len(found), pa.int32()), "id": batch.column("id"),
                "source": batch.column("source"), "before": pa.array(before, pa.int64()),
                "n": pa.array([len(x) // ids.type.itemsize for x in found], pa.int64()),
                "ids": pa.array(found, pa.binary())})
    return rows


class Mixture:
    """Where each source's tokens lie on the line of all rounds."""

    def __init__(self, totals: Mapping[str | None, int], targets: Mapping[str | None, float] | None, window: int):
        self.sources = sorted(totals, key=lambda s: (s is None, s))
        self.totals = np.array([totals[s] for s in self.sources], np.int64)
        wanted = np.array([(targets or totals).get(s, 0) for s in self.sources], float)
        self.shares = np.maximum(1, np.round(SHARES * wanted / max(wanted.sum(), 1e-300))).astype(np.int64)
        self.window = window

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens of each source that are sent before each round (a row per round)."""
        return np.minimum(rounds[:, None] * (self.window * self.shares) // SHARES, self.totals)

    def pieces(self, source: int, first: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, lengths, places) of the pieces of a document whose tokens are
        ``first`` to ``first + n`` in its source's queue."""
        credit = self.window * int(self.shares[source])
        rounds = np.arange(((first + 1) * SHARES - 1) // credit, ((first + n) * SHARES - 1) // credit + 1)
        sent, after = self.sent(rounds), self.sent(rounds + 1)
        begins = np.maximum(sent[:, source], first)
        places = sent.sum(1) + (after - sent)[:, :source].sum(1) + begins - sent[:, source]
        ends = np.minimum(after[:, source], first + n)
        cuts = (places // self.window + 1) * self.window - places  # to the end of the sequence
        crossing = cuts < ends - begins
        begins = np.r_[begins, begins[crossing] + cuts[crossing]]
        places = np.r_[places, places[crossing] + cuts[crossing]]
        order = np.argsort(begins)
        begins, places = begins[order], places[order]
        new = np.r_[True, (np.diff(begins) != np.diff(places)) | (places[1:] % self.window == 0)]
        begins, places = begins[new], places[new]
        return begins - first, np.diff(np.r_[begins, first + n]), places


def _cut(mixture: Mixture, type_: np.dtype):
    index = {s: i for i, s in enumerate(mixture.sources)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found, sums = [], []
            for source, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("source", "first", "n", "ids"))):
                pieces = mixture.pieces(index[source], first, n)
                found.append(pieces)
                ids = np.frombuffer(ids, type_).astype("<u4")
                sums += [zlib.crc32(ids[a:a + k]) for a, k in zip(*pieces[:2])]
            if not found:
                continue
            starts, lengths, places = map(np.concatenate, zip(*found))
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            yield pa.record_batch({
                "id": batch.column("id").take(rows), "start": starts, "length": lengths,
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": batch.column("n").take(rows),
                "sequence_id": places // mixture.window, "offset": places % mixture.window})
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", window: int = WINDOW_TOKENS,
                   targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """One row per piece: (``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``).

    ``targets`` gives each source's proportion of a window, by default its share
    of all tokens.  Sources are components of a mixture: one number for each of
    them is gathered.  The token ids are stored in the shared folder.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.col(source_col).cast("string").alias("source"))
    kind = own.schema["id"].dataType.simpleString()
    path = run_folder(spark, "tokens")
    own.mapInArrow(_tokenised(tokenizer_path, end_id),
                   f"part int, id {kind}, source string, before bigint, n bigint, ids binary") \
        .write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    parts = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    totals = {r.source: r.n for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(F.col("part").alias("p"), F.col("source").alias("s"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(bases, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s"))) \
        .select("id", "source", (F.col("base") + F.col("before")).alias("first"), "n", "ids")
    return placed.mapInArrow(
        _cut(Mixture(totals, targets, window), word_ids(tokenizer_path).type),
        f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")
