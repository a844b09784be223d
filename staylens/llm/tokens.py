"""Token counts of byte-level byte-pair encodings, without making the tokens.

A text is split as the encoding's own pattern splits it.  Each distinct piece
is merged once per task: the pairs of neighbouring symbols wait in a heap by
merge rank, the symbols form a linked list, and the lowest-ranked pair that
still exists is joined until none is left.  The piece's count is its number of
bytes minus the merges.  Counts are kept in a bounded table.

Defined results: a null text is empty and has no tokens.  A special token's
string inside a text counts as one token, as the tokenizer's default has it.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces whose counts a task keeps; the table is emptied when full.
KEPT_PIECES = 500_000

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Coarse pieces: none of the encoding's own pieces crosses their borders.
_RUNS = regex.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: The split pattern that byte-level encodings of this family publish.
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable
    Latin-1 characters for themselves, the others numbered from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PieceCounts(dict):
    """Token counts by piece of text, worked out when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.letters = _byte_letters()
        special = [t["content"] for t in described["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None

    def __missing__(self, run: str) -> int:
        if len(self) >= KEPT_PIECES:
            self.clear()
        count = sum(map(self.merged, _PIECES.findall(run)))
        self[run] = count
        return count

    def merged(self, piece: str) -> int:
        """The number of tokens of one piece."""
        symbols = [self.letters[b] for b in piece.encode()]
        n = count = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = left + right, ""
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[pair], h, pair))
        return count

    def of_text(self, text: str) -> int:
        if self.special is not None and self.special.search(text):
            return len(self.special.findall(text)) + sum(
                self.of_text(part) for part in self.special.split(text) if part)
        return sum(map(self.__getitem__, _RUNS.findall(text)))


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id``, ``n_bytes``, ``n_tokens``) for each row of ``docs``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(tokenizer_path)
        for batch in batches:
            found = [counts.of_text(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": batch.column("n_bytes"),
                                   "n_tokens": pa.array(found, pa.int64())})

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("bigint").alias("n_bytes"))
    return own.mapInArrow(rows, f"id {own.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
