"""Phrases whose words occur together more often than apart, by FM-indexes of shards.

Texts are split into pieces at punctuation and line ends; no phrase crosses a piece.

1. A task turns the texts of one language into shards of numbered words.  Word counts
   are summed over all shards, and frequent words get numbers that hold everywhere.
   A phrase cannot be frequent if one of its words is rare, so rare words become gaps.
2. Each shard is indexed by the Burrows-Wheeler transform of its words.  Extending the
   interval of every word to the left gives all pairs with their counts, which are
   summed over the shards.  The frequent pairs go back to the shards that hold them.
3. The shards drop what lies in no frequent pair and index the rest in both directions.
   Intervals grow by one word to the right and to the left in turn, up to ``LONGEST``
   words, and the counts are summed again.

Counts travel as compressed arrays, dealt out by phrase, so a common phrase is one
entry of each shard.  All counts are exact.

Suffixes are sorted by their first ``LONGEST`` words only, which is all that intervals
of such phrases need.  Defined results: a null text is empty, a null language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text import LOWER, mixed, span_hashes, words
from staylens.session import run_folder

LONGEST = 5
#: Text bytes in a shard; its words are numbered with 21 bits.
SHARD_BYTES = 4_000_000
#: Text bytes whose words are found and hashed at a time.
HASHED_BYTES = 400_000
#: Buckets in which frequent words are numbered side by side, 131,072 at most in each.
BUCKETS = 16_384

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Lower-case letters, with every break as a space.
PLAIN = np.where(BREAK, np.uint8(0x20), LOWER)


def packed(values: np.ndarray) -> bytes:
    """An integer array, compressed byte by byte of its values: the high ones are mostly 0."""
    raw = values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _slices(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Parts of about ``size`` bytes that end with a break."""
    ends = np.flatnonzero(BREAK[data]) + 1
    start = 0
    while start < len(data):
        at = min(max(np.searchsorted(ends, start + size), np.searchsorted(ends, start, "right") + 1), len(ends)) - 1
        yield data[start:ends[at]]
        start = int(ends[at])


def numbered_words(data: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(words, counts, text): the distinct words, the most frequent first, and the text
    as their numbers from 1, with a 0 between pieces and at the end."""
    hashes, spans, pieces = [], [], []
    at = piece = 0
    for part in _slices(data, HASHED_BYTES):
        plain = PLAIN[part]
        starts, ends, _ = words(plain, np.array([0, len(part)]))
        hashes.append(span_hashes(plain, starts, ends))
        spans.append(np.stack([starts, ends]) + at)
        breaks = np.cumsum(BREAK[part], dtype=np.int32)
        pieces.append(breaks[starts] + piece)
        at, piece = at + len(part), piece + int(breaks[-1])
    _, first, number, counts = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    gaps = np.cumsum(np.diff(np.concatenate(pieces), prepend=0) > 0)  # before each word
    text = np.zeros(len(number) + 1 + (gaps[-1] if len(gaps) else 0), np.int32)
    text[np.arange(len(number)) + gaps] = rank[number]
    flat = PLAIN[data].tobytes()
    return [flat[s:e].decode() for s, e in np.concatenate(spans, axis=1)[:, first[order]].T.tolist()], counts[order], text


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            texts = batch.column("text").filter(pa.array(langs == lang)).drop_null().to_pylist()
            for part in _slices(np.frombuffer("".join(t + "\n" for t in texts).encode(), np.uint8), SHARD_BYTES):
                known, counts, text = numbered_words(part)
                if known:
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "words": known, "counts": counts.tolist(), "text": packed(text)}],
                                                     schema=SHARDS)


SHARDS = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("text", pa.binary())])


class Index:
    """The Burrows-Wheeler transform of a text of word numbers, for phrases up to ``LONGEST``.

    A phrase is an interval of the sorted suffixes.  ``text`` must end with 0, a gap.
    """

    def __init__(self, text: np.ndarray):
        self.size, self.words = len(text), int(text.max()) + 1
        ahead = np.concatenate([text, np.zeros(4, np.int32)]).astype(np.int64)
        three = np.unique((ahead[:-2] << 42) | (ahead[1:-1] << 21) | ahead[2:], return_inverse=True)[1]
        order = np.argsort((three[:self.size] << 32) | three[2:], kind="stable")
        self.before = text[order - 1].astype(np.int64)
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def word_intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, starts, counts) of all words but gaps."""
        counts = np.bincount(self.before, minlength=self.words)
        known = np.flatnonzero(counts)
        known = known[known > 0]
        return known, (np.cumsum(counts) - counts)[known], counts[known]

    def extend(self, starts: np.ndarray, mirrored: np.ndarray, counts: np.ndarray):
        """(phrase, word, starts, mirrored, counts): every word that stands before each
        phrase.  ``mirrored`` are the starts in the index of the reversed text."""
        phrase = np.repeat(np.arange(len(starts)), counts)
        rows = np.arange(len(phrase)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        found, size = np.unique(phrase * self.words + self.before[rows], return_counts=True)
        phrase, word = found // self.words, found % self.words
        smaller = np.cumsum(size) - size
        smaller -= smaller[np.searchsorted(phrase, phrase)]
        keep = word > 0
        phrase, word, size = phrase[keep], word[keep], size[keep]
        return (phrase, word, np.searchsorted(self.steps, word * self.size + starts[phrase]),
                mirrored[phrase] + smaller[keep], size)


def phrases(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases, counts) for each length from 2 on; a phrase is a row of word numbers."""
    if len(text) < 3:
        return
    ahead = Index(text)
    known, starts, counts = ahead.word_intervals()
    found, mirrored = known[:, None], starts
    back = Index(np.append(text[-2::-1], 0).astype(text.dtype)) if longest > 2 else None
    for length in range(2, longest + 1):
        if length % 2 == 0:
            phrase, word, starts, mirrored, counts = ahead.extend(starts, mirrored, counts)
            found = np.column_stack([word, found[phrase]])
        else:
            phrase, word, mirrored, starts, counts = back.extend(mirrored, starts, counts)
            found = np.column_stack([found[phrase], word])
        if not len(found):
            return
        yield found, counts


def _dealt(shard: int, found: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[dict]:
    """Phrase counts of a shard, dealt out by phrase."""
    mark = np.zeros(len(found), np.uint64)
    with np.errstate(over="ignore"):
        for column in found.T:
            mark = mixed(mark + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    part = (mark % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[i]:edges[i + 1]]
        yield {"shard": shard, "part": i, "length": found.shape[1], "data": packed(np.append(found[own].T.ravel(), counts[own]))}


COUNTS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("length", pa.int32()), ("data", pa.binary())])
DEALT = "shard bigint, part bigint, length int, data binary"


def _local(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, text) with the text's words numbered by their place in ``numbers``."""
    numbers, local = np.unique(np.append(text, 0), return_inverse=True)
    return numbers, local[:-1].astype(np.int32)


def _pairs(parts: int):
    """Of each shard, its text of frequent words (part -1) and the counts of its pairs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, data, known = (batch.column(c)[i] for c in ("shard", "text", "known"))
                text = unpacked(data.as_py())
                number = np.zeros(int(text.max()) + 1, np.int32)
                number[known.values.field("place").to_numpy() + 1] = known.values.field("number").to_numpy()
                text = np.where(number[text] > 0, text, 0)
                text = text[(text > 0) | np.append(True, text[:-1] > 0)]  # one gap is enough
                # The shard's own numbers take less room; ``number`` tells what they are elsewhere.
                whole = packed(np.concatenate([[len(number)], number, text]))
                out = [{"shard": shard.as_py(), "part": -1, "length": 0, "data": whole}]
                for found, counts in phrases(text, 2):
                    out.extend(_dealt(shard.as_py(), number[found], counts, parts))
                yield pa.RecordBatch.from_pylist(out, schema=COUNTS)
    return rows


def _longer(parts: int):
    """Counts of the longer phrases of a shard, from its text and its frequent pairs."""
    def rows(group: pa.Table) -> pa.Table:
        text, pairs = np.zeros(0, np.int32), [np.zeros(0, np.int64)]
        for row in group.to_pylist():
            if row["part"] == -1:
                whole = unpacked(row["data"])
                text = whole[1:whole[0] + 1][whole[whole[0] + 1:]]
            else:
                first, second = unpacked(row["data"]).reshape(2, -1).astype(np.int64)
                pairs.append((first << 32) | second)
        joined = np.isin((text[:-1].astype(np.int64) << 32) | text[1:], np.concatenate(pairs))
        inside = np.append(joined, False) | np.append(False, joined)
        # A gap after each word that forms no frequent pair with the next.
        text = np.column_stack([text, np.where(np.append(joined, False), -1, 0)])[inside].ravel()
        numbers, text = _local(text[text >= 0])
        out = []
        for found, counts in phrases(text, LONGEST):
            if found.shape[1] > 2:
                out.extend(_dealt(group.column("shard")[0].as_py(), numbers[found], counts, parts))
        return pa.Table.from_pylist(out, schema=COUNTS)
    return rows


SUMS = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("data", pa.binary()), ("phrase", pa.list_(pa.int32())), ("a", pa.int64())])
SUMMED = "shard bigint, part bigint, data binary, phrase array<int>, a bigint"


def _sums(least: int):
    """The frequent phrases of one part, and for each shard the pairs of them that it holds."""
    def rows(group: pa.Table) -> pa.Table:
        length = group.column("length")[0].as_py()
        blobs = [unpacked(d).reshape(length + 1, -1) for d in group.column("data").to_pylist()]
        both = np.concatenate(blobs, axis=1)
        order = np.lexsort(both[length - 1::-1])
        ranked = both[:length, order]
        fresh = np.append(True, (ranked[:, 1:] != ranked[:, :-1]).any(axis=0))
        starts = np.flatnonzero(fresh)
        total = np.add.reduceat(both[length, order].astype(np.int64), starts)
        frequent = total >= least
        out = [{"phrase": p, "a": n} for p, n in zip(ranked[:, starts[frequent]].T.tolist(), total[frequent].tolist())]
        if length == 2:
            keep = np.empty(len(order), bool)
            keep[order] = frequent[np.cumsum(fresh) - 1]
            edge = 0
            for shard, blob in zip(group.column("shard").to_pylist(), blobs):
                own = keep[edge:edge + blob.shape[1]]
                edge += blob.shape[1]
                if own.any():
                    out.append({"shard": shard, "part": 0, "data": packed(blob[:2, own].ravel())})
        return pa.Table.from_pylist(out, schema=SUMS)
    return rows


def _frequent(entries: DataFrame, least: int) -> DataFrame:
    """The entries of frequent words, with the word's count ``n`` and its ``number``.

    No word has more than one entry in a shard, so no group of the windows is large.
    """
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(BUCKETS))
    rows = entries.withColumn("bucket", bucket).withColumn("n", F.sum("n").over(Window.partitionBy("bucket", "lang", "word")))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return rows.where(F.col("n") >= least).withColumn("number", (rank * BUCKETS + F.col("bucket")).cast("int")).drop("bucket")


def frequent_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(phrases, words, totals).

    ``phrases`` holds ``phrase``, an array of 2 to ``LONGEST`` word numbers, and its
    count ``a`` of at least ``least``; ``words`` the frequent words by ``number`` with
    their ``lang`` and count ``n``; ``totals`` all word occurrences by ``lang``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = stored(texts.mapInArrow(_shards, "lang string, words array<string>, counts array<bigint>, text binary")
                    .withColumn("shard", F.monotonically_increasing_id()), "shards")
    parts = max(1, shards.count())
    entries = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")) \
        .select("shard", "lang", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    ranked = stored(_frequent(entries, least), "words")
    known = ranked.groupBy("shard").agg(F.collect_list(F.struct("place", "number")).alias("known"))
    pairs = stored(shards.select("shard", "text").join(known, "shard").mapInArrow(_pairs(parts), DEALT), "pairs")

    def summed(counts: DataFrame, name: str) -> DataFrame:
        return stored(counts.groupBy("part", "length").applyInArrow(_sums(least), SUMMED), name)

    short = summed(pairs.where("part >= 0"), "short")
    returned = short.where("shard is not null").select("shard", "part", "data")
    longer = pairs.where("part = -1").select("shard", "part", "data").unionByName(returned) \
        .groupBy("shard").applyInArrow(_longer(parts), DEALT)
    found = short.unionByName(summed(longer, "long")).where("phrase is not null").select("phrase", "a")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)
    return (found, stored(ranked.select("number", "lang", "word", "n").distinct(), "vocabulary"),
            shards.groupBy("lang").agg(F.sum(total).alias("n")))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``): the ``top`` phrases of each language.

    A phrase that occurs ``a`` times among ``n`` words is cut in two parts that occur
    ``l`` and ``r`` times; its score is ``1000 * a * n / (l * r)``, rounded down, of the
    cut that gives the least.  A phrase that only occurs inside a longer one is left out.
    """
    found, vocabulary, totals = frequent_phrases(docs, least, text_col, lang_col)
    size = F.size("phrase")
    # A phrase is no more frequent than its parts, so one word more tells.
    inner = found.where(size > 2).select("a", F.explode(F.array(
        F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    own = found.join(inner, ["phrase", "a"], "left_anti")

    known = found.unionByName(vocabulary.select(F.array("number").alias("phrase"), F.col("n").alias("a")))
    cuts = own.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("phrase", F.lit(1), F.col("cut")).alias("first"),
        F.slice("phrase", F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    cuts = cuts.join(known.select(F.col("phrase").alias("first"), F.col("a").alias("l")), "first") \
        .join(known.select(F.col("phrase").alias("rest"), F.col("a").alias("r")), "rest")

    spelt = own.select("phrase", F.posexplode("phrase").alias("place", "number")) \
        .join(vocabulary.select("number", "lang", "word"), "number").groupBy("phrase").agg(
            F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    scored = cuts.join(spelt, "phrase").join(totals, "lang").withColumn("score", score) \
        .groupBy("phrase", "lang", "a", "n", "words").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.select("lang", F.concat_ws(" ", "words.word").alias("phrase"), "a", "best.l", "best.r", "n", "best.score") \
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
