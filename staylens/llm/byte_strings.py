"""Removal of byte strings that start earlier in the corpus, by sorted suffixes.

Every byte covered by a string of ``size`` bytes that also starts earlier (in a
document with a smaller id, or before in the same one) is removed.

1. *Sparse suffixes.*  Each string is represented by the place of its smallest
   inner fingerprint, so that equal strings are aligned at equal places.  A
   merged count-min sketch drops the places whose fingerprint occurs once.
2. *Neighbourhoods.*  A place is sent with the bytes around it that its strings
   can cover.  Of equal neighbourhoods in one batch only the first is sent; the
   others are known to be repeats.
3. *Deep-shallow sorting.*  The texts to the right of the places, and the
   reversed texts to their left, are sorted.  A multikey quicksort over
   eight-byte characters orders them to a shallow depth, and blind tries order
   the groups that are still equal there.  Common prefixes of sorted
   neighbours then tell exactly which strings are equal.
4. *Crowded places.*  Where very many places share a fingerprint, as around a
   common line, sorting them together would not fit one task.  Their strings
   are grouped one by one instead, by a fingerprint of 128 bits of the whole string.

Texts are read twice, once for the sketch and once to send rows, in slices of
bounded size, however long a text is.

Defined results: a null text is empty; a row without an id is returned unchanged
and removes nothing; rows that share id and text don't remove each other's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm import sketch
from staylens.llm.text import (GROUP_BYTES, ROWS, byte_grams, compressed, decompressed, groups, mixed, powers,
                                window_minima)

STRING_BYTES = 100
#: Depth, in bytes, to which the quicksort orders before the tries take over.
SHALLOW = 24
#: Neighbourhoods that are sorted together.
SORTED_TOGETHER = 100_000
#: Neighbourhoods whose bytes are in memory together before they are sent.
SENT_TOGETHER = 20_000
#: Places with one fingerprint above which their strings are grouped one by one.
CROWDED = 20_000


def _inner(size: int) -> int:
    return max(1, 2 * size // 5)


def _places(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple]:
    """(first byte, lowest, places, fingerprints) for slices of the texts' bytes: the places
    that stand for strings, and the smallest inner fingerprint of the string at each byte."""
    inner = _inner(size)
    span = size - inner + 1
    for start in range(0, len(data), GROUP_BYTES):
        base = max(0, start - span + 1)
        own = data[base:start + GROUP_BYTES + size - 1]
        if len(own) < size:
            continue
        grams = byte_grams(own, inner)
        lowest = window_minima(grams, span)
        ends = offsets[np.searchsorted(offsets, base, "right"):np.searchsorted(offsets, base + len(own))] - base
        edge = np.zeros(len(lowest) + 1, np.int64)
        np.add.at(edge, np.clip(ends - size + 1, 0, len(lowest)), 1)
        np.add.at(edge, np.clip(ends, 0, len(lowest)), -1)
        lowest[np.cumsum(edge[:-1]) > 0] = 0  # crosses into the next text
        around = np.concatenate([np.zeros(span - 1, np.uint64), lowest, np.zeros(span - 1, np.uint64)])
        highest = ~window_minima(~around, span)
        places = np.flatnonzero((highest == grams) & (highest != 0))
        places = places[(places >= start - base) & (places < start - base + GROUP_BYTES)]
        yield base, lowest, places, grams[places]


def _bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch, and where each begins."""
    for _, data, offsets in groups(batch.column("text"), batch.column("text").nbytes + 1):
        return data, offsets
    return np.zeros(0, np.uint8), np.zeros(1, np.int64)


def _fingerprints(size: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for *_, found in _places(*_bytes(batch), size):
                yield found
    return keys


#: Three kinds of rows.  A neighbourhood has its bytes in ``near``, and ``lead`` and ``tail`` of
#: them belong to its text.  A single string has the other half of its fingerprint in
#: ``lead`` and a ``tail`` of -1.  A span that is known to repeat has its length in ``tail``.
SENT = "anchor bigint, id {kind}, digest int, place bigint, lead bigint, tail int, near binary"
SPANS = "id {kind}, digest int, start bigint, stop bigint"
STRING = -1


def _reach(size: int, lead: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest distance from a string's start to its place."""
    return np.maximum(0, size - tail), np.minimum(size - _inner(size), lead)


def _in_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch by id and digest, with one of several equal rows."""
    batch = batch.take(pa.compute.sort_indices(batch, [("id", "ascending"), ("digest", "ascending")]))
    same = pa.compute.and_(*(pa.compute.equal(batch.column(c)[1:], batch.column(c)[:-1]) for c in ("id", "digest")))
    return batch.filter(pa.concat_arrays([pa.array([True]), pa.compute.invert(same)]))


def _row(batch: pa.RecordBatch, text: np.ndarray, **columns) -> pa.RecordBatch:
    """Rows to send about the given texts of a batch."""
    rows = {"id": batch.column("id").take(pa.array(text)), "digest": batch.column("digest").take(pa.array(text))} | columns
    return pa.record_batch({
        "anchor": rows["anchor"].view(np.int64), "id": rows["id"], "digest": rows["digest"], "place": rows["place"],
        "lead": rows["lead"].astype(np.int64), "tail": rows["tail"].astype(np.int32),
        "near": rows.get("near", pa.nulls(len(text), pa.binary()))})


def _known(batch: pa.RecordBatch, offsets: np.ndarray, text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Spans that repeat, in order; those that touch become one.  They may go to any task."""
    edge = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] > stop[:-1])]) if len(text) else text
    last = np.r_[edge[1:], len(text)][:len(edge)] - 1
    text, start, stop = text[edge], start[edge], stop[last]
    digests = batch.column("digest").to_numpy()[text].astype(np.uint64)
    return _row(batch, text, anchor=mixed(digests + start.astype(np.uint64)), place=start - offsets[text],
                lead=np.zeros(len(text)), tail=stop - start)


def _strings(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, size: int, base: int, lowest: np.ndarray,
             places: np.ndarray, anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The strings at the given places of a slice: each once, and the spans of its repeats."""
    at = places[:, None] - np.arange(size - _inner(size) + 1)
    inside = (at >= 0) & (at < len(lowest))
    at = np.unique(at[inside & (lowest[np.clip(at, 0, len(lowest) - 1)] == anchors[:, None])])
    own = data[base:base + len(lowest) + size - 1]
    high, low = (byte_grams(own, size, kind)[at] for kind in (0, 1))
    order = np.lexsort((low, high))
    first = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])]
    at = at + base
    text = np.searchsorted(offsets, at, side="right") - 1
    keep, again = np.sort(order[first]), np.sort(order[~first])
    yield _row(batch, text[keep], anchor=high[keep], place=(at - offsets[text])[keep], lead=low[keep].view(np.int64),
               tail=np.full(len(keep), STRING))
    yield _known(batch, offsets, text[again], at[again], at[again] + size)


def _near(data: np.ndarray, size: int, place: np.ndarray, lead: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The bytes around each place, with zeros outside its text."""
    at = np.arange(-(size - _inner(size)), size)
    inside = (at >= -lead[:, None]) & (at < tail[:, None])
    return np.where(inside, data[np.clip(place[:, None] + at, 0, len(data) - 1)], 0).astype(np.uint8)


def _sent(size: int, shared, crowded):
    """What each batch of texts tells the others.  Of equal neighbourhoods only the first is sent."""
    left = size - _inner(size)
    codes = powers(0, left + size + 3)[1:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = _in_corpus_order(batch)
            data, offsets = _bytes(batch)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
            for base, lowest, places, anchors in _places(data, offsets, size):
                keep = sketch.maybe_repeated(shared.value, anchors)
                places, anchors = places[keep], anchors[keep]
                often = sketch.maybe_crowded(crowded.value, anchors)
                if often.any():
                    yield from _strings(batch, data, offsets, size, base, lowest, places[often], anchors[often])
                place, anchors = places[~often] + base, anchors[~often]
                lead, tail = _sides(offsets, place, left, size)
                near = _near(data, size, place, lead, tail)
                whole = near @ codes[:near.shape[1]] + lead.astype(np.uint64) * codes[-1] + tail.astype(np.uint64) * codes[-2]
                found.append((place, anchors, mixed(whole)))
            place, anchors, whole = map(np.concatenate, zip(*found))
            order = np.argsort(whole, kind="stable")
            begins = np.r_[True, whole[order][1:] != whole[order][:-1]][:len(order)]
            first = np.empty(len(order), np.int64)
            first[order] = order[begins][np.cumsum(begins) - 1]
            for i in range(0, len(place), SENT_TOGETHER):
                own, model = place[i:i + SENT_TOGETHER], place[first[i:i + SENT_TOGETHER]]
                lead, tail = _sides(offsets, own, left, size)
                near = _near(data, size, own, lead, tail)
                repeat = np.flatnonzero(own != model)
                sides = _sides(offsets, model[repeat], left, size)
                equal = (near[repeat] == _near(data, size, model[repeat], *sides)).all(1)
                repeat = repeat[equal & (lead[repeat] == sides[0]) & (tail[repeat] == sides[1])]
                text = np.searchsorted(offsets, own, side="right") - 1
                least, most = _reach(size, lead[repeat], tail[repeat])
                yield _known(batch, offsets, text[repeat], own[repeat] - most, own[repeat] - least + size)
                keep = np.delete(np.arange(len(own)), repeat)
                cuts = pa.array(np.arange(len(keep) + 1, dtype=np.int32) * near.shape[1]).buffers()[1]
                yield _row(batch, text[keep], anchor=anchors[i:i + SENT_TOGETHER][keep], place=(own - offsets[text])[keep],
                           lead=lead[keep], tail=tail[keep],
                           near=pa.BinaryArray.from_buffers(pa.binary(), len(keep), [None, cuts, pa.py_buffer(near[keep])]))
    return rows


def _sides(offsets: np.ndarray, place: np.ndarray, left: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and after each place belong to its neighbourhood."""
    text = np.searchsorted(offsets, place, side="right") - 1
    return np.minimum(left, place - offsets[text]), np.minimum(size, offsets[text + 1] - place)


def blind_trie_order(texts: list[bytes]) -> list[int]:
    """The sorted order of texts of equal length.

    An inner node holds only the depth at which its texts part.  A search reads
    just those bytes, and one comparison with the leaf it ends at finds
    where the new text belongs.
    """
    length = len(texts[0])
    numbers = [int.from_bytes(t, "big") for t in texts]
    root: list = [length, [0]]  # [depth, children by byte], or [length, indices] for a leaf
    for i in range(1, len(texts)):
        text, node = texts[i], root
        while node[0] < length:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        apart = numbers[i] ^ numbers[node[1][0]]
        common = length - (apart.bit_length() + 7) // 8
        if common == length:
            node[1].append(i)
            continue
        node = root
        while node[0] < common:
            node = node[1][text[node[0]]]
        if node[0] == common and node[0] < length:
            node[1][text[common]] = [length, [i]]
            continue
        below = node
        while below[0] < length:
            below = next(iter(below[1].values()))
        node[:] = [common, {texts[below[1][0]][common]: node[:], text[common]: [length, [i]]}]
    order, waiting = [], [root]
    while waiting:
        depth, held = waiting.pop()
        if depth == length:
            order += held
        else:
            waiting += [held[c] for c in sorted(held, reverse=True)]
    return order


def deep_shallow_order(group: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The order of fixed-length texts (rows of bytes) by group and content."""
    width = -texts.shape[1] % 8
    padded = np.ascontiguousarray(np.pad(texts, ((0, 0), (0, width))))
    characters = padded.view(">u8")
    order = np.argsort(group, kind="stable")
    keys = group[order]
    classes = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
    for depth in range(min(characters.shape[1], SHALLOW // 8)):
        sizes = np.bincount(classes)
        open_ = np.flatnonzero(sizes[classes] > 1)  # the equal part goes on to the next character
        if not len(open_):
            return order
        column = characters[order[open_], depth].astype(np.uint64)
        again = np.lexsort((column, classes[open_]))
        order[open_] = order[open_][again]
        parted = np.zeros(len(order), bool)
        parted[open_[1:]] = column[again][1:] != column[again][:-1]
        classes = np.cumsum(parted | np.r_[False, classes[1:] != classes[:-1]])
    sizes = np.bincount(classes)
    starts = np.cumsum(sizes) - sizes
    for start, n in zip(starts[sizes > 1], sizes[sizes > 1]):
        own = order[start:start + n]
        rest = texts[own, SHALLOW:]
        if rest.shape[1] and (rest[1:] != rest[0]).any():
            order[start:start + n] = own[blind_trie_order([r.tobytes() for r in rest])]
    return order


def _common(order: np.ndarray, group: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The common prefix of each sorted text with the one before; -1 where a group begins."""
    own = texts[order]
    apart = own[1:] != own[:-1]
    common = np.where(apart.any(1), apart.argmax(1), texts.shape[1])
    return np.r_[-1, np.where(group[order][1:] == group[order][:-1], common, -1)]


def _earlier(size: int, anchor: np.ndarray, near: np.ndarray, lead: np.ndarray, tail: np.ndarray) -> tuple:
    """(rows, starts, stops), relative to the place, of the bytes of each neighbourhood that
    an earlier row has too.  Rows come in corpus order."""
    left = size - _inner(size)
    sides = []
    for texts in (near[:, :left][:, ::-1], near[:, left:]):
        order = deep_shallow_order(anchor, texts)
        sides.append((order, _common(order, anchor, texts)))
    least, most = np.full(len(anchor), size), np.full(len(anchor), -1)
    for distance in range(left + 1):
        valid = np.flatnonzero((lead >= distance) & (tail >= size - distance))
        key = np.zeros(len(anchor), np.int64)
        for (order, common), depth in zip(sides, (distance, size - distance)):
            classes = np.empty(len(order), np.int64)
            classes[order] = np.cumsum(common < depth)
            key = key * (len(order) + 1) + classes
        _, first, inverse = np.unique(key[valid], return_index=True, return_inverse=True)
        again = valid[first[inverse] < np.arange(len(valid))]
        least[again] = np.minimum(least[again], distance)
        most[again] = distance
    rows = np.flatnonzero(most >= 0)
    return rows, -most[rows], size - least[rows]


def _later(strings: pa.RecordBatch, before: pa.RecordBatch | None, size: int) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The spans of sorted strings other than the first of each group, and the first of the last
    group, which the next batch may go on with."""
    if before is not None:
        strings = pa.Table.from_batches([before, strings]).combine_chunks().to_batches()[0]
    high, low = (strings.column(c).to_numpy() for c in ("anchor", "lead"))
    begins = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
    first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    again = np.zeros(len(first), bool)
    for column in ("id", "digest", "place"):
        own = strings.column(column)
        again |= pa.compute.not_equal(own, own.take(pa.array(first))).to_numpy(zero_copy_only=False)
    found = strings.filter(pa.array(again))
    start = found.column("place").to_numpy()
    return pa.record_batch({"id": found.column("id"), "digest": found.column("digest"), "start": start,
                            "stop": start + size}), strings.slice(int(first[-1]), 1)


def _compared(size: int):
    def solved(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("id").combine_chunks()
        rank = np.asarray(pa.compute.rank(ids, tiebreaker="dense")).astype(np.int64)
        place, digest = table.column("place").to_numpy(), table.column("digest").to_numpy()
        anchor = table.column("anchor").to_numpy()
        order = np.lexsort((place, digest, rank, anchor))
        same = np.ones(len(order) - 1, bool)
        for c in (anchor, rank, digest, place):
            same &= c[order][1:] == c[order][:-1]
        order = order[np.r_[True, ~same]]  # repeated rows of one document
        table = table.take(pa.array(order))
        near = np.frombuffer(b"".join(table.column("near").to_pylist()), np.uint8).reshape(len(order), -1)
        rows, start, stop = _earlier(size, anchor[order], near, table.column("lead").to_numpy(), table.column("tail").to_numpy())
        picked = table.select(["id", "digest"]).take(pa.array(rows)).combine_chunks()
        place = place[order][rows]
        return pa.record_batch({"id": pa.concat_arrays(picked.column("id").chunks or [ids[:0]]),
                                "digest": pa.concat_arrays(picked.column("digest").chunks or [pa.array([], pa.int32())]),
                                "start": place + start, "stop": place + stop})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by all columns but the last two; a group of neighbourhoods is never cut."""
        held, count, string = [], 0, None
        for batch in batches:
            tail = batch.column("tail").to_numpy()
            whole = batch.column("near").is_valid()
            spans = batch.filter(pa.compute.and_(pa.compute.invert(whole), pa.array(tail != STRING)))
            start = spans.column("place").to_numpy()
            yield pa.record_batch({"id": spans.column("id"), "digest": spans.column("digest"), "start": start,
                                   "stop": start + spans.column("tail").to_numpy()})
            strings = batch.filter(pa.array(tail == STRING))
            if strings.num_rows:
                found, string = _later(strings, string, size)
                yield found
            batch = batch.filter(whole)
            if not batch.num_rows:
                continue
            held.append(batch)
            count += batch.num_rows
            if count >= SORTED_TOGETHER:
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))
                if cut:
                    yield solved(table.slice(0, cut))
                held, count = table.slice(cut).to_batches(), len(anchor) - cut
        if count:
            yield solved(pa.Table.from_batches(held))
    return rows


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
        kept, sizes, removed, runs = [], [], [], []
        for text, size, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "size", "spans"))):
            text, parts, at, n = decompressed(text, size), [], 0, 0
            reach = None
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if reach is None or start > reach:
                    parts.append(text[at:start])
                    n, reach = n + 1, stop
                reach = at = max(reach, stop)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.record_batch({"id": batch.column("id"), "kept": pa.array(kept, pa.binary()),
                               "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(runs, pa.int64())})


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            size: int = STRING_BYTES) -> DataFrame:
    """(``id``, ``kept``, ``n_bytes``, ``n_removed``, ``n_spans``) for each row of ``docs``.

    ``kept`` has the bytes that stay.  Cuts may fall inside a character.
    """
    own = docs.select(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("digest"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    texts = own.where("id is not null and text is not null")
    shared, crowded = sketch.repeated_and_crowded(texts, _fingerprints(size), CROWDED)
    sent = texts.mapInArrow(_sent(size, shared, crowded), SENT.format(kind=kind))
    found = sent.repartition("anchor").sortWithinPartitions("anchor", "lead", "id", "digest", "place") \
        .mapInArrow(_compared(size), SPANS.format(kind=kind))
    spans = found.groupBy("id", "digest").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    packed = own.mapInArrow(compressed, f"id {kind}, digest int, text binary, size bigint")
    return packed.join(spans, ["id", "digest"], "left").select("id", "text", "size", "spans").mapInArrow(
        _kept, f"id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
