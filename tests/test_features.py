"""The feature table and its preparation, value by value, and how stored inputs are joined."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.sentinels import recode_sentinel
from staylens.operators import export, features
from staylens.plans.batch import Batch


@pytest.fixture(scope="module")
def batch(spark, small_dir):
    stored = Batch(spark, small_dir, store=True)
    stored.features
    return stored


def _by_key(df):
    return {r.key_nrd: r.asDict() for r in df.collect()}


def test_every_column_comes_from_its_input(spark, batch):
    """Each row again, put together in plain Python from the tables it is made of."""
    stays = {r.key_nrd: r.asDict() for r in batch.cohort.collect()}
    hospitals = {r.hosp_nrd: r.asDict() for r in batch.hospitals.collect()}
    frequency, recency = _by_key(batch.frequency), _by_key(batch.recency)
    medical = {(r.drgver, r.drg) for r in batch.msf_lookup.where("msf = 'M'").collect()}
    severity = {}
    for r in batch.severity_scores.collect():
        severity.setdefault(r.key_nrd, set()).add((r.aprdrg_risk_mortality, r.aprdrg_severity))
    rows = batch.features.collect()
    assert {r.key_nrd for r in rows} == set(stays) and frequency and recency
    assert len(rows[0]) == 238 and rows[0].__fields__ == export.EXPORT_COLUMNS
    for r in rows:
        stay, row = stays[r.key_nrd], r.asDict()
        assert all(row[c] == stay[c] for c in features.STAY_COLUMNS)
        hospital = hospitals.get(stay["hosp_nrd"], {})
        assert all(row[c] == hospital.get(c) for c in features.HOSPITAL_COLUMNS)
        assert (r.aprdrg_risk_mortality, r.aprdrg_severity) in severity.get(r.key_nrd, {(None, None)})
        for columns, history in ((features.FREQUENCY_COLUMNS, frequency), (features.RECENCY_COLUMNS, recency)):
            own = history.get(r.key_nrd, {})
            assert all(row[c] == (own.get(c) or 0) for c in columns)
        assert r.medsurgflag_m == int((stay["drgver"], stay["drg"]) in medical)


def test_stored_inputs_are_joined_without_moving_them(spark, batch):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        plan = batch.feature_rows()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert not any(f"hashpartitioning({key}" in plan for key in ("key_nrd", "_r_key", "_f_key", "_s_key"))
    assert plan.count("Bucketed: true") == 4


def test_prepared_features(spark, batch):
    path = batch.export()
    scan = export.training_scan(spark, path)
    assert scan.columns == [c for c in export.EXPORT_COLUMNS if c not in ("key_nrd", "hosp_nrd")]
    rows = spark.read.parquet(path)
    assert scan.exceptAll(rows.drop("key_nrd", "hosp_nrd")).count() == 0
    ready = export.preprocess(rows.withColumn("los", F.when(F.col("key_nrd") % 2 == 0, -99).otherwise(F.col("los"))))
    types = dict(ready.dtypes)
    assert "key_nrd" not in types and {types[c] for c in export.FLOAT_COLUMNS} == {"double"}
    # Missing measurements are NULL again, and other columns keep their values.
    assert ready.where("los < 0").count() == 0 and ready.where("los is null").count() > 0
    once = rows.select(F.sum(recode_sentinel(F.col("pif_visits")))).first()[0]
    assert ready.agg(F.sum("pif_visits")).first()[0] == once


def test_direct_export_does_not_store_the_feature_table(spark, small_dir, tmp_path):
    batch = Batch(spark, small_dir, store=True, work_dir=str(tmp_path))
    path = batch.export(direct=True)
    assert str(tmp_path / "feature_set") not in batch.written
    assert batch.written[path] == spark.read.parquet(path).count() > 0
