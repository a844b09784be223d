"""Exact copies, collocations and hard negatives against brute force, with odd rows.

All texts, languages and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import collocations, exact_copies, hard_negatives

SCHEMA = "doc_id long, text string, lang string, id string, digest string, word int, n int"


def _texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 3))) for _ in range(30)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts = [re.sub("a ", rng.choice(["a, ", "A  ", "a\t", "a\n"]), t) for t in texts]
    texts += [texts[0].replace(" ", " \t"), texts[0], texts[1] + " ", None, "", " ", "\n\n", None, "na " * 3000, "!?", "na na. na na"]
    texts += ["the same text"] * 40
    rng.shuffle(texts)
    return [(i * 3, t, ("en", "de", None)[i % 3], "x", "y", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda t: F.substring(exact_copies.sha256(t), 1, 1)],
                         ids=["digest", "clashing digest"])
def test_exact_copies(spark, rows, tmp_path, digest):
    repeated = rows + [rows[4], (None, "no id", *rows[0][2:])]
    spark.createDataFrame(repeated, SCHEMA).repartition(4).write.parquet(str(tmp_path / "docs"))
    groups = defaultdict(list)
    for i, text, *_ in rows + [rows[4]]:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    got = exact_copies.exact_copies(spark, str(tmp_path / "docs"), digest=digest).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in got) == want
    assert sorted(r.id for r in got if r.kept) == sorted(min(ids) for ids in groups.values())


def test_later_deliveries_meet_remembered_texts(spark, rows, tmp_path):
    table, state = str(tmp_path / "docs"), str(tmp_path / "state")
    spark.createDataFrame(rows[100:], SCHEMA).write.parquet(table)
    exact_copies.exact_copies(spark, table, state).count()
    spark.createDataFrame(rows[:100], SCHEMA).write.mode("append").parquet(table)
    got = {(r.id, r.keep_id, r.group_size, r.digest) for r in exact_copies.exact_copies(spark, table, state).collect()}
    assert got == {(r.id, r.keep_id, r.group_size, r.digest) for r in exact_copies.exact_copies(spark, table).collect()}
    assert {r[3] for r in got if r[0] == rows[0][0]} == {
        hashlib.sha256(re.sub("[\x20\x09-\x0D]+", " ", rows[0][1] or "").encode()).hexdigest()}


def test_exact_copies_of_nothing(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert exact_copies.exact_copies(spark, str(tmp_path / "docs")).count() == 0


def _collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and f[p[i:j]] <= a}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("partitions", [1, 20])
def test_collocations(spark, rows, partitions):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = {tuple(r) for r in collocations.collocations(docs, least=6, top=50).collect()}
    want = set(_collocations(rows, 6, 50))
    assert got == want and len(want) > 60


def test_phrases_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(1, None, None, "", "", 1, 1), (2, " , ", "en", "", "", 1, 1)], SCHEMA)
    assert collocations.collocations(odd, least=1).count() == 0


def test_shards_end_with_a_piece():
    text = "a b c.\nddddddddddddddddddddddd e, f\ng\n".encode()
    parts = [bytes(p) for p in collocations._slices(np.frombuffer(text, np.uint8), 10)]
    assert b"".join(parts) == text and len(parts) > 2
    assert all(collocations.BREAK[p[-1]] for p in parts)


VECTORS = "id long, label int, vector array<float>, anchor string, score int"


def _vectors():
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(4, 12))
    rows = [(i, int(rng.integers(4)), None) for i in range(400)]
    rows = [(i, k, (middle[k] + rng.normal(size=12) * rng.choice([0.1, 1.5])).astype(np.float32).tolist()) for i, k, _ in rows]
    rows[3] = (3, 1, rows[10][2])  # ties
    rows[20] = (20, rows[10][1], rows[10][2])
    rows[30] = (30, 2, [0.0] * 12)
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [math.nan] * 12), (403, 1, [math.inf] + [0.0] * 11),
             (404, 1, [None] * 12), (410, 9, rows[1][2]), (411, 1, [1.0, 2.0]), rows[40]]
    return [(*r, "x", 1) for r in rows]


def test_words_are_numbered_alike_in_parts(monkeypatch):
    text = np.frombuffer("b a\n\n. b\nc b, a\n".encode(), np.uint8)
    for size in (1, 400):
        monkeypatch.setattr(collocations, "HASHED_BYTES", size)
        known, counts, numbers = collocations.numbered_words(text)
        assert dict(zip(known, counts.tolist())) == {"a": 2, "b": 3, "c": 1}
        assert [known[i - 1] if i else "" for i in numbers] == ["b", "a", "", "b", "", "c", "b", "", "a", ""]


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    rows = _vectors()
    got = {tuple(r) for r in hard_negatives.hard_negatives(
        spark.createDataFrame(rows, VECTORS).repartition(3), F.col("id") % 10 == 0).collect()}
    usable = {}
    for i, label, vector, *_ in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = label, np.array([math.floor(256 * x) for x in vector] + [0] * (12 - len(vector)))
    want = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        ranked = sorted((-int(own @ v), i, k) for i, (k, v) in usable.items() if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [(i, -n) for n, i, k in ranked if k != label and 50 * -s <= 100 * -n <= 95 * -s]
            want |= {(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(inside[:3], 1)}
    assert got == want and len(want) > 300


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") % 10 == 0).count() == 0
