"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its word shingles.  Documents with equal sets form a
class, and only one member of a class goes on.

1. A class keeps the ``k`` smallest shingle fingerprints.  For two sets of
   similarity ``s``, each of the smallest values of their union is in both sets
   with probability ``s``.  Runs of four neighbours among the first 48 values key
   the inverted lists: two sets have no run in common with a probability below
   2e-6 at a similarity of 0.85, while a line or passage that many unlike
   documents share brings few of them into the same list.  Small sets, which one
   difference can part, are also listed by runs of two.
2. In each list every class is compared with the list's smallest id.  The sketch
   of the union estimates the similarity; pairs far below the threshold go.
   The others are confirmed on the full sets.
3. Links found so far give components.  Lists that still hold several components
   are compared in blocks of bounded size, sketch against sketch, and give only
   the pairs that may join two components, so no link is lost and a group never
   becomes a table of its pairs.  These pairs are confirmed like the others.

Defined results: a null or wordless text has an empty set and no links; rows
without an id are left out; rows that share an id are one document's versions,
of which the largest set counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import sketch
from staylens.llm.text import (LOWER, ROWS, compressed, decompressed, gram_hashes, groups, mixed,
                               span_hashes, starts_within, words)
from staylens.operators.episodes import connected_components
from staylens.session import run_folder

SHINGLE_WORDS = 5
SKETCH_SIZE = 256
#: How far below the threshold an estimate may fall before a pair is dropped, in
#: standard deviations of the estimate.
MARGIN = 5.0
#: How many of the retained values key the inverted lists.
KEYED = 48
#: Neighbouring retained values in a key, and the set size up to which pairs are keys too.
RUN = 4
SMALL_SET = 20
#: Classes of a list in one block, and fingerprints compared at a time.
BLOCK = 1000
COLUMNS = 4096


def shingle_sets(column, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle fingerprints); a text with fewer words than a
    shingle has its whole sequence as one, a wordless text none."""
    for row, data, offsets in groups(column):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        values = span_hashes(data, starts, ends)
        where, text = starts_within(first, size, len(starts))
        grams = gram_hashes(values, size)[where]
        edges = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own = grams[edges[i]:edges[i + 1]]
            if not len(own) and first[i + 1] > first[i]:
                short = values[first[i]:first[i + 1]]
                own = gram_hashes(short, len(short))
            yield row + i, np.unique(own)


def _sets(size: int, k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            found = [own for _, own in shingle_sets(batch.column("text"), size)]
            with np.errstate(over="ignore"):
                digests = [(int(s.sum()) ^ len(s), int(mixed(s + np.uint64(0x51ED270B)).sum())) if len(s) else (0, 0)
                           for s in found]
            halves = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({
                "id": batch.column("id"), "digest": batch.column("digest"),
                "n": pa.array([len(s) for s in found], pa.int64()),
                "c1": halves[:, 0].copy(), "c2": halves[:, 1].copy(),
                "sketch": pa.array([(s[:k] >> np.uint64(32)).astype(np.uint32).tobytes() for s in found], pa.binary())})
    return rows


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of the inverted lists that each class is in."""
    for batch in batches:
        keys, rows = [], []
        for row, values in enumerate(batch.column("sketch").to_pylist()):
            kept = np.frombuffer(values, np.uint32)[:KEYED].astype(np.uint64)
            for run in {min(RUN, len(kept)), *([min(2, len(kept))] if len(kept) <= SMALL_SET else [])}:
                keys.append(gram_hashes(kept, run))
                rows.append(np.full(len(keys[-1]), row))
        if keys:
            at = pa.array(np.concatenate(rows))
            yield pa.record_batch({"key": np.concatenate(keys).view(np.int64), "id": batch.column("id").take(at)})


def possible_links(sketches: list[np.ndarray], sizes: np.ndarray, percent: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(possible, whole): which pairs of sets the sketches of their unions allow to be
    linked, and for which pairs the sketches are the whole sets."""
    values, column = np.unique(np.concatenate(sketches), return_inverse=True)
    row = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    shared = np.bincount(column, minlength=len(values)) > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sketches), len(sketches)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        member = np.zeros((len(sketches), min(COLUMNS, int(shared.sum()) - start)), np.float32)
        member[row[own], column[own] - start] = 1
        common += member @ member.T
    # Both sketches are complete up to the smaller of their largest values.
    whole = sizes <= k
    reach = np.where(whole, np.uint64(2**32), np.array([s[-1] if len(s) else 0 for s in sketches], np.uint64))
    within = np.stack([np.searchsorted(s, reach, side="right") for s in sketches])
    union = np.maximum(within + within.T - common, 1)
    whole = whole[:, None] & whole[None, :]
    threshold = percent / 100
    slack = np.where(whole, 1e-6, MARGIN * np.sqrt(threshold * (1 - threshold) / union))
    alike = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    return alike & (common >= (threshold - slack) * union), whole


def _likely(percent: int, k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs whose union sketch allows the threshold."""
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b, n, m) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("sa", "sb", "na", "nb")))):
                pair = [np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]
                keep[i] = possible_links(pair, np.array([n, m]), percent, k)[0][0, 1]
            yield batch.filter(pa.array(keep)).select(["a", "b"])
    return rows


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all that ``linked`` connects, at most one for each row."""
    fresh = linked.any(axis=1)
    while fresh.any():
        queue = [int(np.argmax(fresh))]
        fresh[queue[0]] = False
        while queue:
            at = queue.pop()
            found = np.flatnonzero(linked[at] & fresh)
            fresh[found] = False
            queue.extend(found.tolist())
            yield from ((at, int(i)) for i in found)


def _block_links(percent: int, k: int):
    """Pairs of different components that may be linked, from rows sorted by block."""
    def compare(block: pa.Table) -> pa.RecordBatch:
        sketches = [np.frombuffer(s, np.uint32) for s in block.column("sketch").to_pylist()]
        component = np.unique(block.column("c").to_numpy(), return_inverse=True)[1]
        possible, whole = possible_links(sketches, block.column("n").to_numpy(), percent, k)
        possible &= component[:, None] != component[None, :]
        pairs = [*_forest(possible & whole), *np.argwhere(np.triu(possible & ~whole)).tolist()]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.record_batch({"a": block.column("id").take(pa.array(a)).combine_chunks(),
                                "b": block.column("id").take(pa.array(b)).combine_chunks()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            marks = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, stop in zip(cuts, cuts[1:]):
                yield compare(table.slice(start, stop - start))
            rest = table.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield compare(rest)
    return rows


def _confirmed(percent: int, shingle: int):
    def full(texts: list, sizes: list) -> list[np.ndarray]:
        texts = pa.array([decompressed(t, n).decode() for t, n in zip(texts, sizes)], pa.string())
        return [own for _, own in shingle_sets(texts, shingle)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ta, sa, tb, sb = (batch.column(c).to_pylist() for c in ("ta", "sa", "tb", "sb"))
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(full(ta, sa), full(tb, sb))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.filter(pa.array(keep)).select(["a", "b"])
    return rows


def _twice(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Every key counted as repeated, which makes the sketch a set of keys."""
    for batch in batches:
        yield np.repeat(batch.column("key").to_numpy().view(np.uint64), 2)


def _texts_of(known: Broadcast):
    """The compressed texts of the rows whose key may be known."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            own = batch.filter(pa.array(sketch.maybe_repeated(known.value, keys)))
            yield from compressed([own.select(["id", "digest", "text"])])
    return rows


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> DataFrame:
    """(``id``, ``digest``, ``n_shingles``, ``component_id``) for each id of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    documents whose sets share at least ``percent`` per cent of their union.  Where texts
    share an id, that with the most shingles is judged; ``digest`` is its hash.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("digest"),
                      F.col(text_col).alias("text")).where("id is not null")
    kind = own.schema["id"].dataType.simpleString()
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(own.mapInArrow(_sets(shingle, k), f"id {kind}, digest int, n bigint, c1 bigint, c2 bigint, sketch binary"), "sets")
    members = sets.groupBy("id").agg(F.max(F.struct("n", "c1", "c2", "digest")).alias("s")).select("id", "s.*")
    heads = members.where("n > 0").groupBy("c1", "c2").agg(F.min("id").alias("id"))
    classes = stored(sets.join(members.join(heads, ["id", "c1", "c2"]).select("id", "digest"), ["id", "digest"])
                     .dropDuplicates(["id"]).select("id", "digest", "n", "sketch"), "classes")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (``a``, ``b``) of classes that are similar enough on their full sets."""
        def side(i: str) -> DataFrame:
            return classes.select(F.col("id").alias(i), F.col("n").alias(f"n{i}"), F.col("sketch").alias(f"s{i}"))

        ids = f"a {kind}, b {kind}"
        sized = pairs.join(side("a"), "a").join(side("b"), "b") \
            .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        likely = stored(sized.mapInArrow(_likely(percent, k), ids), f"{name}-likely")
        wanted = stored(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct().join(
            classes.select("id", "digest"), "id"), f"{name}-wanted")
        # Only texts that a pair needs are shuffled.
        key = F.xxhash64("id", "digest").alias("key")
        known = sketch.repeated_cells(wanted.select(key), _twice)
        texts = own.select("*", key).mapInArrow(_texts_of(known), f"id {kind}, digest int, text binary, size bigint") \
            .join(wanted, ["id", "digest"]).dropDuplicates(["id"])
        texts = stored(texts, f"{name}-texts")
        ta, tb = (texts.select(F.col("id").alias(i), F.col("text").alias(f"t{i}"), F.col("size").alias(f"s{i}")) for i in "ab")
        return stored(likely.join(ta, "a").join(tb, "b").mapInArrow(_confirmed(percent, shingle), ids), name)

    lists = stored(classes.mapInArrow(_keys, f"key bigint, id {kind}"), "lists")
    smallest = lists.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    stars = lists.join(smallest.select("key", "a"), "key").where("a < id") \
        .select("a", F.col("id").alias("b")).distinct()
    links = confirmed(stars, "stars")
    found = connected_components(links, "a", "b")

    grouped = lists.join(found.withColumnRenamed("node", "id"), "id", "left") \
        .select("key", "id", F.coalesce("component", "id").alias("c"))
    # Lists with the same members are compared once.
    mixed_lists = grouped.groupBy("key").agg(
        F.min("c").alias("c0"), F.max("c").alias("c1"), F.count("*").alias("members"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("all")) \
        .where("c0 < c1").groupBy("members", "all").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    open_lists = grouped.join(mixed_lists.select("key", blocks.alias("blocks")), "key") \
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .where("blocks = 1 or own <> other") \
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "c")
    across = open_lists.join(classes.select("id", "n", "sketch"), "id") \
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high") \
        .mapInArrow(_block_links(percent, k), f"a {kind}, b {kind}") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = confirmed(across, "across")
    # Components of the first step are joined by the links of the second.
    merged = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), "a", "b")

    out = members.join(heads.withColumnRenamed("id", "head"), ["c1", "c2"], "left") \
        .join(merged.withColumnRenamed("node", "head"), "head", "left")
    return out.select("id", "digest", F.col("n").alias("n_shingles"),
                      F.coalesce("component", "head", "id").alias("component_id"))
