"""Prior-stay pairs, history measures, severity records and the feature table."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from staylens.operators import history
from staylens.plans import jobs
from staylens.sources.severity import severity_records

NAMES = ["severity_records"]


def _distinct(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "stays.parquet")).select(
        "key_nrd", "nrd_visitlink", "nrd_daystoevent", "los", "dmonth", "dispuniform", "hosp_nrd", "totchg").collect()
    return list({r.key_nrd: r for r in rows}.values())


def _priors(stays):
    """(index stay, prior stay, gap) by comparing all stays of each patient."""
    by_patient = defaultdict(list)
    for r in stays:
        if r.nrd_visitlink is not None:
            by_patient[r.nrd_visitlink].append(r)
    for own in by_patient.values():
        for i in own:
            if not 2 <= i.dmonth <= 11 or i.dispuniform in (None, 20):
                continue
            for p in own:
                if p.key_nrd != i.key_nrd and p.los is not None and p.nrd_daystoevent <= i.nrd_daystoevent:
                    gap = i.nrd_daystoevent - p.nrd_daystoevent - p.los
                    if gap <= 30:
                        yield i, p, gap


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_comparing_all_stays(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pairs = list(_priors(_distinct(spark, data_dir)))
    want = {(i.key_nrd, p.key_nrd, gap) for i, p, gap in pairs}
    assert {tuple(r) for r in jobs.prior_stays(spark, data_dir).collect()} == want
    done = {x for x in want if x[2] >= 0}
    assert {tuple(r) for r in jobs.prior_completed_stays(spark, data_dir).collect()} == done

    priors, latest = defaultdict(list), {}
    for i, p, gap in pairs:
        priors[i.key_nrd].append(p)
        if gap >= 0:
            key = (p.nrd_daystoevent, -gap)
            latest[i.key_nrd] = max(latest.get(i.key_nrd, key), key)
    got = {r.key_nrd: (r.pif_visits, r.pif_hosp_nrd, r.pif_los) for r in jobs.prior_frequency(spark, data_dir).collect()}
    assert got == {k: (len(own), len({p.hosp_nrd for p in own}), sum(p.los for p in own if 0 <= p.los <= 365))
                   for k, own in priors.items()}
    got = {r.key_nrd: (r.pir_pv_day, -r.pir_days_between) for r in jobs.prior_recency_by_stay(spark, data_dir).collect()}
    assert got == latest


def _made_up_stays(spark, data_dir, values):
    """Stays made up for the test: copies of one delivered stay with other values."""
    one = spark.read.parquet(os.path.join(data_dir, "stays.parquet")).where("dmonth = 5 and dispuniform = 1 and died = 0 and drg is not null").limit(1)
    rows = spark.createDataFrame(values, "key_nrd long, nrd_visitlink string, nrd_daystoevent int, los int")
    return one.drop(*rows.columns).crossJoin(rows)


def test_stays_of_thousands_of_days(spark, small_dir):
    stays = _made_up_stays(spark, small_dir, [(1, "a", 0, 5000), (2, "a", 4000, 1), (3, "a", 5030, 1), (4, "a", 5031, 1)])
    got = {(r.key_nrd, r.prior_key_nrd) for r in history.prior_stays(stays).collect()}
    assert got == {(2, 1), (3, 1), (4, 3)}


def test_export_of_a_busy_patient(spark, small_dir, tmp_path):
    stays = _made_up_stays(spark, small_dir, [(k, "busy", 100 + k % 30, 0) for k in range(140)])
    stays.write.parquet(str(tmp_path / "stays.parquet"))
    for name in ("hospitals", "severity_lines", "code_catalog"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    visits = {r.key_nrd: r.pif_visits for r in jobs.feature_export(spark, str(tmp_path)).collect()}
    assert visits == {k: sum(j != k and j % 30 <= k % 30 for j in range(140)) for k in range(140)}


def test_a_hundred_thousand_stays_of_one_patient_in_a_month(spark, small_dir):
    n = 100_000
    keys = spark.range(n).selectExpr("id AS key_nrd", "'shared' AS nrd_visitlink", "int(id % 30) AS nrd_daystoevent", "0 AS los", "id % 3 AS hosp_nrd")
    one = spark.read.parquet(os.path.join(small_dir, "stays.parquet")).where("dmonth = 5 and dispuniform = 1 and drg is not null").limit(1)
    stays = one.drop(*keys.columns).crossJoin(keys).withColumn("target", F.lit(0))
    lookup = spark.createDataFrame([], "drgver string, drg string, msf string")
    got = history.prior_frequency(stays, lookup).groupBy("pif_visits").count().collect()
    until = Counter(k % 30 for k in range(n))
    want = {sum(until[d] for d in range(day + 1)) - 1: until[day] for day in range(30)}
    assert {r.pif_visits: r["count"] for r in got} == want
    # The best group of each stay holds the others of its day.
    best = history.prior_recency(stays, lookup, per_stay=True).groupBy("pir_days_between", "pir_visits").count().collect()
    assert {(r.pir_days_between, r.pir_visits): r["count"] for r in best} == dict(sum((Counter({(0, n - 1): n}) for n in until.values()), Counter()))


def test_strict_load_fails_before_any_row(spark, small_dir):
    with pytest.raises(ValueError, match="malformed"):
        jobs.severity_load_strict(spark, small_dir)


def test_line_ends_inside_fields_are_malformed(spark):
    lines = ["1,2,3,4,5\r\r", "1\r,2,3,4,5", "1,2,3,4,5\n", "1,2,3,4,5\r"]
    got = severity_records(spark.createDataFrame([(x,) for x in lines], "line string")).count()
    assert got == 1
