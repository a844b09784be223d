"""Properties: results do not depend on row order, partitioning or where a
patient's days start."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens.operators import history, readmission as ra
from staylens.operators.catalog import drg_msf_lookup


def _stays(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "stays.parquet"))


def test_labels_ignore_row_order_and_partitioning(spark, small_dir):
    stays = _stays(spark, small_dir)
    base = {tuple(r) for r in ra.readmission_label(stays).collect()}
    shuffled = stays.repartition(5).orderBy(F.rand(17))
    assert {tuple(r) for r in ra.readmission_label(shuffled).collect()} == base


def test_shifting_one_patients_days_changes_no_feature(spark, small_dir):
    stays = _stays(spark, small_dir)
    msf = drg_msf_lookup(spark.read.parquet(os.path.join(small_dir, "code_catalog.parquet")))
    # Each patient's days move by an amount derived from the link, up to 1000 days.
    shift = F.pmod(F.xxhash64("nrd_visitlink"), F.lit(1000)).cast("int")
    moved = stays.withColumn("nrd_daystoevent", F.col("nrd_daystoevent") + F.coalesce(shift, F.lit(0)))

    def run(df):
        lab = ra.labelled_stays(df)
        labels = {tuple(r) for r in lab.select("key_nrd", "target").collect()}
        freq = {tuple(r) for r in history.prior_frequency(lab, msf).collect()}
        rec = history.prior_recency(lab, msf).drop("pir_ncs_day_disch", "pir_pv_day")
        return labels, freq, {tuple(r) for r in rec.collect()}

    assert run(stays) == run(moved)
