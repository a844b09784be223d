"""Corpus operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from staylens.llm import (archives, byte_strings, decontamination, near_duplicates, packing, page_text,
                          quality_rules, site_quality, statistics, substrings, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, id string, rest int"
WORD = "[^\x20\x09-\x0D]+"


def _documents():
    """Random texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    for i in range(0, 60, 4):
        texts[i] += "\n" + passage + " \t" + texts[i + 1]
    near = texts[8].split(" ")
    near[len(near) // 2] = "CHANGED"
    texts += [texts[5], texts[6].upper(), " ".join(near), None, "", " \n\t ", "one", "One", "tie " * 400, "tie " * 400,
              "x" * 5000, texts[9] + " <|endoftext|> 'll    　z 12 日本"]
    rng.shuffle(texts)
    return [(i * 3, t, ("en", None)[i % 7 == 0], ("a", "b", None)[i % 3], 1, "x", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages(docs, rows, none):
    got = {r.id: r for r in substrings.remove_repeated_passages(docs).collect()}
    first = {}
    split = {i: re.findall(WORD, t or "") for i, t, *_ in rows}
    for i in sorted(split):
        for s in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][s:s + 50]), i)
    assert len(got) == len(rows)
    for i, own in split.items():
        gone = set()
        for s in range(len(own) - 49):
            if first[tuple(own[s:s + 50])] < i:
                gone.update(range(s, s + 50))
        kept = [w for k, w in enumerate(own) if k not in gone]
        assert (re.findall(WORD, got[i].text or ""), got[i].n_words, got[i].n_removed) == (kept, len(own), len(gone))
    assert any(r.n_removed for r in got.values())
    assert substrings.remove_repeated_passages(none).count() == 0


@pytest.mark.parametrize("most", [20_000, 3])
def test_byte_strings(docs, rows, none, monkeypatch, most):
    """Also with groups of at most three neighbourhoods in a task."""
    monkeypatch.setattr(byte_strings, "CROWDED", most)
    compared = byte_strings._compared

    def limited(size):
        def checked(batches):
            for batch in batches:
                near = batch.filter(batch.column("near").is_valid())
                assert max(Counter(near.column("anchor").to_pylist()).values(), default=0) <= most
                yield batch
        return lambda batches: compared(size)(checked(batches))
    monkeypatch.setattr(byte_strings, "_compared", limited)
    got = {r.id: r for r in byte_strings.remove_repeated_strings(docs).collect()}
    seen = set()
    for i, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - 99):
            if text[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(text[s:s + 100])
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if text else 0
        assert (got[i].kept, got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(text), gone.sum(), runs)
    assert byte_strings.remove_repeated_strings(none).count() == 0


def test_byte_strings_of_texts_longer_than_a_slice(docs, rows, none, monkeypatch):
    monkeypatch.setattr(byte_strings, "GROUP_BYTES", 150)
    monkeypatch.setattr(byte_strings, "SENT_TOGETHER", 7)
    test_byte_strings(docs, rows, none, monkeypatch, 20_000)
    test_byte_strings(docs, rows, none, monkeypatch, 3)


@pytest.mark.parametrize("parts", [1, 2])
def test_repeated_rows_keep_their_bytes(spark, parts):
    text = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(parts)
    got = sorted((r.id, bytes(r.kept)) for r in byte_strings.remove_repeated_strings(rows).collect())
    assert got == [(1, text.encode()), (1, text.encode()), (2, b"")]


def test_blind_trie_sorts():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"\0ab", k=9)) for _ in range(500)]
    order = byte_strings.blind_trie_order(texts)
    assert sorted(order) == list(range(500)) and [texts[i] for i in order] == sorted(texts)


def test_token_counts(docs, rows, none):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    assert {r.id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, path).collect()} == want
    assert tokens.count_tokens(none, path).count() == 0


@pytest.mark.parametrize("targets", [None, {"a": 0.7, "b": 0.2, None: 0.1}])
def test_packing(docs, rows, none, targets):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t, *_ in rows}
    pieces, windows, mixture = defaultdict(list), defaultdict(list), defaultdict(Counter)
    source = {r[0]: r[3] for r in rows}
    for r in packing.pack_documents(docs, path, 2, window=512, targets=targets).collect():
        assert zlib.crc32(ids[r.id][r.start:r.start + r.length]) == r.ids_crc32
        pieces[r.id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
        mixture[r.sequence_id][source[r.id]] += r.length
    for lists, sizes in ((pieces, {i: len(x) for i, x in ids.items()}), (windows, dict.fromkeys(range(max(windows)), 512))):
        for key, size in sizes.items():
            end = 0
            for start, length in sorted(lists[key]):
                assert start == end
                end += length
            assert end == size
    if targets:
        assert all(abs(mixture[0][s] - 512 * share) <= 2 for s, share in targets.items())
    assert packing.pack_documents(none, path, 2).count() == 0


def test_plain_words_go_straight_to_the_merges():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), packing.WordIds(path)
    asked = []
    ids._encoded = lambda word: asked.append(word) or tokenizer.encode(word, add_special_tokens=False).ids
    plain = ["hospital", "Hospital,", "ÉTÉ", "größe...", "end&&&", "dogs'", "x" * 300]
    odd = ["", "don't", "we'LL", "a1b22", "İstanbul", "e\u0301t", "ª", "µm", "日本", "a-b", "<|endoftext|>", "a<|endoftext|>", "x\ty", "ŉ"]
    for word in plain + odd:
        assert np.frombuffer(ids[word], ids.type).tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
    assert not {w for w in asked if w[:1].isalpha()} & set(plain)


def _check_near_duplicates(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        own = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(own[s:s + 5]) for s in range(len(own) - 4)} or ({tuple(own)} if own else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    return len(set(group.values()))


def test_near_duplicates(docs, rows, none):
    _check_near_duplicates(docs, rows)
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("length", [150, 600])
def test_near_duplicates_around_the_threshold(spark, monkeypatch, length):
    """Variants of one text, linked to few others or none, in several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(length)
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    rows = []
    for i in range(90):
        own = list(base)
        for _ in range(rng.randrange(length // 30 + 1)):
            own[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    groups = _check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert 1 < groups < 90


def test_statistics(docs, rows):
    got = {r.doc_id: r for r in statistics.text_statistics(docs.select("doc_id", "text")).collect()}
    for i, t, *_ in rows:
        t = t or ""
        own = re.findall(WORD, t)
        grams = Counter(zip(own, own[1:], own[2:]))
        again = {s + k for s in range(len(own) - 2) if grams[tuple(own[s:s + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t))


def test_binomial_tail():
    want = sum(math.comb(300, i) * 0.02 ** i * 0.98 ** (300 - i) for i in range(3))
    assert quality_rules.binomial_tail(2, 300, 0.02) == pytest.approx(want)


def test_rules_keep_good_documents(spark, data_root, docs, none):
    docs_, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    hidden = labels.where("doc_id % 2 = 0")
    ruled = quality_rules.apply_quality_rules(docs_, labels.where("doc_id % 2 = 1"))
    counts = {r.quality: r for r in ruled.where("not base_failed").join(hidden, ruled["id"] == hidden["doc_id"]).groupBy("quality")
              .agg({"*": "count", "id": "sum"}).collect()}
    kept = {r.quality: r["count"] for r in ruled.where("kept").join(hidden, ruled["id"] == hidden["doc_id"]).groupBy("quality").count().collect()}
    assert kept[1] >= 0.96 * counts[1]["count(1)"] and kept[0] < 0.5 * counts[0]["count(1)"]
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.apply_quality_rules(docs, unlabelled).where("kept = base_failed").count() == 0
    assert quality_rules.apply_quality_rules(none, unlabelled).count() == 0


def test_site_quality_on_hidden_labels(spark, data_root, docs, none):
    docs_, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    scored = site_quality.score_quality(docs_, labels.where("doc_id % 2 = 1"))
    hidden = labels.where("doc_id % 2 = 0").withColumnRenamed("doc_id", "id")
    right = scored.join(hidden, "id").selectExpr("avg(cast(kept = (quality = 1) as double))").first()[0]
    assert right > 0.97
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    assert site_quality.score_quality(docs, unlabelled).where("kept").count() == docs.count()
    assert site_quality.score_quality(none, unlabelled).count() == 0


def test_small_sites_are_shrunk(spark):
    rows = [("big", p) for p in [0.9] * 500] + [("other", p) for p in [0.5] * 500] + [("small", 0.1)]
    scored = spark.createDataFrame(rows, "site string, p double")
    general = scored.selectExpr("avg(p) as level")
    levels = {r.site: r.level for r in site_quality.shrunk_levels(scored, ["site"], general, []).collect()}
    assert abs(levels["big"] - 0.9) < 0.01 and 0.1 < levels["small"] < 0.7


def test_archives_keep_repeated_rows_and_are_read_in_parallel(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"page {i % 9}") for i in (*range(30), 20, 20, 5)] + [(None, None, "page 1")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = archives.write_archives(df, f"file://{tmp_path}/a", "2016-01-01T00:00:00Z", shard_bytes=1500).count()
    read = archives.read_archives(spark, f"file://{tmp_path}/a")
    assert Counter(r.id for r in read.collect()) == Counter(r[0] for r in rows)
    assert read.select(F.spark_partition_id()).distinct().count() == files > 3


def test_archives(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}" if i % 3 else None, "<p>é</p>" * (i % 7) if i % 5 else None) for i in range(40)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    manifest = archives.write_archives(df, f"file://{tmp_path}/a", "2016-01-01T00:00:00Z", shard_bytes=2000).collect()
    assert len(manifest) > 3 and sum(r.records for r in manifest) == 40
    again = archives.write_archives(df.repartition(2), f"file://{tmp_path}/b", "2016-01-01T00:00:00Z", shard_bytes=2000).collect()
    for r in manifest:
        assert (tmp_path / "a" / r.file).read_bytes() == (tmp_path / "b" / r.file).read_bytes()
    assert {tuple(r) for r in manifest} == {tuple(r) for r in again}
    first = {}
    for r in sorted(archives.read_archives(spark, f"file://{tmp_path}/a").collect(), key=lambda r: r.id):
        page = (pages[r.id][2] or "").encode()
        head = first.setdefault(page, r.id)
        assert (r.payload_bytes, r.payload_digest) == (len(page), base64.b32encode(hashlib.sha1(page).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (
            ("response", None, page) if head == r.id else ("revisit", head, None))
    archives.write_archives(df.limit(0), f"file://{tmp_path}/c", "2016-01-01T00:00:00Z")
    assert archives.read_archives(spark, f"file://{tmp_path}/c").count() == 0


def test_reordered_benchmark_texts(spark, docs):
    item = [f"w{i}" for i in range(40)]
    text = " ".join(item)
    swapped = " ".join(["so"] * 9 + item[20:] + ["and"] + item[:20] + ["end"])
    rows = [(1, f"x {text.upper()} y"), (2, swapped), (3, " ".join(item[:15])), (4, None), (5, ""), (6, " ".join(item[::-1]))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(9, text), (10, "too short"), (11, None)], "item_id long, text string")).collect()
    assert {(r.id, r.item_id, r.covered_words, r.n_tiles) for r in found} == {(1, 9, 40, 1), (2, 9, 40, 2)}


def test_main_text(spark):
    frame = "<body><div class='top'>Welcome to the site</div><div class='story'><p>Story {} &amp; more<p>of   it</div></body>"
    rows = [(i, f"http://a.example/{i}", frame.format(i)) for i in range(40)] + [
        (50, "http://b.example/", "<nav>menu</nav><article><h1>T&eacute;</h1><p>a <b>b<br>c</p><script>'</p>'</script>"
                                  "<div class='comments'>nice</div><form>x</form></article><footer>f</footer>"),
        (51, None, None), (52, "", ""), (53, "not an address", "<p>alone")]
    got = {r.id: r.text for r in page_text.extract_main_text(spark.createDataFrame(
        rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more\nof it" for i in range(40)} | {50: "Té\na b c", 51: "", 52: "", 53: "alone"}


@pytest.mark.parametrize("page, text", [
    ("<form id='page'><div>Log in</div><article><p>Story</article></form>", "Story"),
    ("<div class='layout has-sidebar'><article><p>Story</article><div class='sidebar'><article>Teaser</article></div></div>", "Story"),
    ("<div class='sidebar-layout'><main><p>Story</main></div>", "Story"),
    ("<article><p>Story<div id='comments'><article>Nice</article></div><article class='comment'>Yes</article></article><aside><article>Teaser</article></aside>", "Story"),
])
def test_articles_in_wrappers(spark, page, text):
    pages = spark.createDataFrame([(1, "http://a.example/", page)], "page_id int, url string, html string")
    assert page_text.extract_main_text(pages).first().text == text


def test_roles_are_only_a_prior(spark):
    """A story outside the article stays, a notice of the site inside it goes, and a form
    around nearly all text keeps it."""
    teaser = "<body><nav>Menu {0}</nav><div class='story'><p>Story {0}, long enough to read</div><article>Teaser {0}</article>"
    notice = "<body><article><div class='legal'>All rights reserved</div><p>Story {0}</article>"
    form = "<body><form><div class='top'>Log in</div><div class='text'><p>Story {0} is much longer than what is around</div></form>"
    want = {"a": "Story {0}, long enough to read\nTeaser {0}", "b": "Story {0}",
            "c": "Story {0} is much longer than what is around"}
    rows = [(f"{site}{i}", f"http://{site}.example/{i}", page.format(i))
            for site, page in zip("abc", (teaser, notice, form)) for i in range(40)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert {r.id: r.text for r in got} == {f"{site}{i}": text.format(i) for site, text in want.items() for i in range(40)}
