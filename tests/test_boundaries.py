"""Hand-worked boundary cases of the labels, history and scalar expressions.

All stays below are made up for the test; days are patient-relative.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.functions.codes import clean_labels, pad_lookup_codes, pad_stay_codes
from staylens.functions.flags import age_band_label, age_bands, age_bins
from staylens.functions.sentinels import recode_sentinel
from staylens.operators import cohort, history, readmission as ra
from staylens.schemas import CORE_SCHEMA

# key, patient, day, los, dmonth, died, elective, target, cohort, pif_visits, pir_days_between
CASES = [
    (1, "A", 100, 2, 4, 0, 0, 1, True, None, None),
    (2, "A", 132, 1, 5, 0, 0, 0, True, 1, 30),
    (3, "A", 164, 0, 6, 0, 0, 0, True, None, None),
    (4, "B", 100, 5, 4, 0, 0, 0, True, None, None),
    (5, "B", 105, 1, 4, 0, 0, 0, True, 1, 0),
    (6, "C", 100, 10, 4, 0, 0, 0, True, None, None),
    (7, "C", 104, 1, 4, 0, 0, 0, True, 1, None),
    (8, "D", 100, 1, 4, 0, 0, 1, True, None, None),
    (9, "D", 105, 1, 4, 0, 1, 1, True, 1, 4),
    (10, "D", 120, 1, 4, 0, 0, 0, True, 2, 14),
    (11, "E", 100, 1, 4, 1, 0, 0, False, None, None),
    (12, "E", 110, 1, 4, 0, 0, 0, True, 1, 9),
    (13, "F", 100, 1, 4, -9, 0, 1, False, None, None),
    (14, "F", 110, 1, 4, 0, -9, 0, True, 1, 9),
    (15, "G", 100, 1, 1, 0, 0, 1, False, None, None),
    (16, "G", 110, 2, 2, 0, 0, 0, True, 2, 9),
    (17, "G", 110, 3, 2, 0, 0, 0, True, 2, None),
    (18, "H", 100, -9999, 4, 0, 0, 0, True, None, None),
    (19, "H", 110, 1, 4, 0, 0, 0, True, None, None),
    (20, None, 100, 1, 4, 0, 0, 0, True, None, None),
    (21, None, 110, 1, 4, 0, 0, 0, True, None, None),
    (22, "I", 100, 200, 10, 0, 0, 1, True, None, None),
    (23, "I", 310, 1, 11, 0, 0, 0, True, 1, 10),
    (24, "J", 100, 1, 4, 0, 0, 0, True, None, None),
    (25, "J", 110, 1, 4, 0, None, 0, True, 1, 9),
]


@pytest.fixture(scope="module")
def stays(spark):
    rows = []
    for key, patient, day, los, month, died, elective, *_ in CASES:
        row = dict.fromkeys(CORE_SCHEMA.names)
        row.update(key_nrd=key, nrd_visitlink=patient, nrd_daystoevent=day, los=los,
                   dmonth=month, died=died, elective=elective,
                   dispuniform=20 if died == 1 else 1, drg="7", drgver="33", hosp_nrd=1)
        rows.append(row)
        if key == 10:  # a repeated delivery changes nothing
            rows.append(dict(row))
    return spark.createDataFrame(rows, CORE_SCHEMA)


@pytest.fixture(scope="module")
def msf(spark):
    return spark.createDataFrame([("33", "007", "M")], "drgver string, drg string, msf string")


def test_labels(stays):
    got = {r.key_nrd: r.target for r in ra.readmission_label(stays).collect()}
    assert got == {c[0]: c[7] for c in CASES}


def test_cohort(stays):
    got = {r.key_nrd for r in cohort.cohort_filter(ra.labelled_stays(stays)).collect()}
    assert got == {c[0] for c in CASES if c[8]}


def test_frequency_visits(stays, msf):
    got = {r.key_nrd: r.pif_visits for r in
           history.prior_frequency(ra.labelled_stays(stays), msf).collect()}
    assert got == {c[0]: c[9] for c in CASES if c[9] is not None}


def test_recency_gap(stays, msf):
    got = {r.key_nrd: r.pir_days_between for r in
           history.prior_recency(ra.labelled_stays(stays), msf).collect()}
    assert got == {c[0]: c[10] for c in CASES if c[10] is not None}


def test_recency_per_stay_keeps_both_same_day_stays(stays, msf):
    got = {r.key_nrd for r in
           history.prior_recency(ra.labelled_stays(stays), msf, per_stay=True).collect()}
    assert {16, 17} <= got


def test_completed_pairs_are_a_subset(stays):
    every = {tuple(r) for r in history.prior_stays(stays).collect()}
    done = {tuple(r) for r in history.prior_completed_stays(stays).collect()}
    assert done <= every and all(g >= 0 for _, _, g in done)


def test_padding(spark):
    df = spark.createDataFrame([(v,) for v in ["7", "42", "1234", "", None, ".", "-9"]], "c string")
    stay = [r[0] for r in df.select(pad_stay_codes(F.col("c"))).collect()]
    assert stay == ["007", "042", "1234", "", None, "00.", "0-9"]
    lookup = [r[0] for r in df.select(pad_lookup_codes(F.col("c"))).collect()]
    assert lookup == ["007", "042", "1234", "000", None, ".", "-09"]
    again = [r[0] for r in df.select(pad_stay_codes(pad_stay_codes(F.col("c")))).collect()]
    assert again == stay


def test_labels_cleaning(spark):
    df = spark.createDataFrame([("1: FOOS AGE 0-17: X",), (" .: MISSING\r",)], "c string")
    assert [r[0] for r in df.select(clean_labels(F.col("c"))).collect()] == ["FOOS AGE 0- X",
                                                                             "MISSING"]


def test_ages(spark):
    df = spark.createDataFrame([(a,) for a in [3, None, 4, 18, 19, 73, 89, 90, -1]], "age int")
    bands = [tuple(r) for r in df.select(*age_bands(F.col("age"))).collect()]
    assert bands[0] == bands[1] == (0, 0, 0, 0, 0)
    assert bands[2] == bands[3] == (1, 0, 0, 0, 0) and bands[4] == (0, 1, 0, 0, 0)
    assert bands[5] == bands[7] == (0, 0, 0, 0, 1)
    bins = [tuple(r) for r in df.select(*age_bins(F.col("age"))).collect()]
    assert bins[2] == (1, 0, 0, 0, 0) and bins[6] == (0, 0, 0, 0, 1) and bins[7] == (0,) * 5
    labels = [r[0] for r in df.select(age_band_label(F.col("age"))).collect()]
    assert labels == ["0-3", None, "4-18", "4-18", "19-36", "73+", "73+", "73+", None]


def test_sentinels(spark):
    df = spark.createDataFrame([(v,) for v in [-4, -5, -98, -99, -999999999, None, 7]], "v bigint")
    once = [r[0] for r in df.select(recode_sentinel(F.col("v"))).collect()]
    assert once == [-4, -1, -1, None, None, None, 7]
    twice = [r[0] for r in df.select(recode_sentinel(recode_sentinel(F.col("v")))).collect()]
    assert twice == once


def test_measures_on_boundaries(spark):
    from staylens.operators.measures import measure_values
    rows = [(1, 365, 100, 0, 1, -4, 2), (2, 366, -999999999, 2, -9, -1, None),
            (3, -9, 5, None, None, 0, None)]
    df = spark.createDataFrame(rows, "k int, los int, totchg bigint, hcup_ed int, pay1 int, "
                                     "prday1 int, prday2 int")
    wanted = {"los", "totalchg", "hcup_ed", "pay1_1", "pay1_7", "prday1_preadmit",
              "prday1_admit", "prday2_postadmit"}

    def col(name):
        return name if name in df.columns else "CAST(NULL AS INT)"
    aggs = [F.expr(f"sum({v}) AS {n}") for n, v in measure_values(col).items() if n in wanted]
    got = df.agg(*aggs).collect()[0].asDict()
    assert got == {"hcup_ed": 2, "los": 365, "pay1_1": 1, "pay1_7": 1, "prday1_preadmit": 2,
                   "prday1_admit": 1, "prday2_postadmit": 1, "totalchg": 105}
