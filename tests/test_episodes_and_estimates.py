"""Episodes against a brute-force union-find, estimates against exact values,
and plan checks: no Python UDFs and no cartesian joins of stays."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.operators.episodes import connected_components
from staylens.plans import jobs


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, k) for k in range(2, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)


def test_episodes_match_brute_force(spark, small_dir):
    pairs = [tuple(r) for r in jobs.readmission_pairs(spark, small_dir).collect()]
    roots = _union_find(pairs)
    size = Counter(roots.values())
    want = {(v, r, size[r]) for v, r in roots.items()}
    got = {tuple(r) for r in jobs.readmission_episodes(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patient_estimates_within_tolerance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.hosp_nrd: (r.patients, r.stays) for r in
           jobs.approx_patients_per_hospital(spark, data_dir).collect()}
    stays = spark.read.parquet(os.path.join(data_dir, "stays.parquet"))
    exact = {r.hosp_nrd: (r.p, r.s) for r in stays.groupBy("hosp_nrd").agg(
        F.count_distinct("nrd_visitlink").alias("p"), F.count_distinct("key_nrd").alias("s")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[h][0] - exact[h][0]) / max(exact[h][0], 1) for h in exact]
    assert all(got[h][1] == exact[h][1] for h in exact)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_los_quantiles_within_rank_tolerance(spark, medium_dir):
    got = jobs.los_quantiles_by_drg(spark, medium_dir).collect()
    stays = spark.read.parquet(os.path.join(medium_dir, "stays.parquet")).dropDuplicates(["key_nrd"])
    from staylens.functions.codes import pad_stay_codes
    values = {}
    for r in stays.where(F.col("los").between(0, 365)).select(
            "drgver", pad_stay_codes(F.col("drg")).alias("drg"), "los").collect():
        values.setdefault((r.drgver, r.drg), []).append(r.los)
    assert {(r.drgver, r.drg) for r in got} == values.keys()
    for r in got:
        v = sorted(values[(r.drgver, r.drg)])
        assert r.stays == len(v)
        slack = max(1, math.ceil(0.01 * len(v)))
        for q, est in ((0.5, r.los_p50), (0.9, r.los_p90)):
            target = q * len(v)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


@pytest.mark.parametrize("name", ["readmission_pairs", "prior_stays", "prior_frequency",
                                  "prior_recency", "feature_set", "hospital_readmission_rate"])
def test_plans_have_no_python_udf_or_cartesian_join(spark, small_dir, name, capsys):
    getattr(jobs, name)(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
