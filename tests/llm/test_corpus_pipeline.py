"""Each stage of the corpus pipeline on small texts made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, item = text(60), text(30)
    texts = {i: text(120) for i in range(12)}
    texts[3] += " " + passage
    texts[7] = passage + " " + texts[7]
    texts[9] = texts[9] + " " + item
    texts[10] = texts[2] + " more"
    rows = [(i, t) for i, t in texts.items()] + [(10, text(80)), (5, texts[5]), (20, None), (21, ""), (None, text(9))]
    docs = spark.createDataFrame([(*r, "en", "a", r[0], "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, _id long, _digest string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    stages, kept = dict(corpus_pipeline.STAGES), {}
    for name in ("quality", "near_duplicates", "repeated_passages", "benchmark_leaks"):
        stages[name](spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert after.columns == docs.columns
        docs, kept[name] = after, sorted(((r.doc_id, r.text) for r in after.collect()), key=str)

    assert kept["quality"] == sorted(rows, key=str)
    assert kept["near_duplicates"] == sorted((r for r in rows if r != (10, texts[10])), key=str)
    cut = dict(kept["repeated_passages"])
    assert passage in cut[3] and cut[7] == texts[7].removeprefix(passage + " ")
    assert {i for i, _ in kept["near_duplicates"]} - {i for i, _ in kept["benchmark_leaks"]} == {9}

    pieces = stages["packing"](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in kept["benchmark_leaks"]}
