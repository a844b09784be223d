"""Streamed labels against the batch, with late and repeated stays and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens.plans import jobs
from staylens.streaming.labels import STREAM_COLUMNS, LabelState, start_label_stream, stays_stream


def test_labels_survive_restarts_and_late_stays(spark, small_dir, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    stays = spark.read.parquet(os.path.join(small_dir, "stays.parquet")).select(*STREAM_COLUMNS)
    state = LabelState(spark, str(tmp_path / "state"))
    assert state.labels().count() == 0
    # In no order of time, and the last part delivers a sixth of the stays again.
    part = F.pmod(F.hash("key_nrd"), F.lit(6))
    for arriving in (part.isin(0, 1), part.isin(2, 3, 4), part.isin(5, 0)):
        stays.where(arriving).coalesce(1).write.mode("append").parquet(landing)
        start_label_stream(stays_stream(spark, landing, stays.schema), state, checkpoint).awaitTermination()
    assert {tuple(r) for r in state.labels().collect()} == {tuple(r) for r in jobs.readmission_label(spark, small_dir).collect()}
    counts = {tuple(r) for r in state.hospital_counts().collect()}
    assert counts == {tuple(r) for r in jobs.hospital_readmission_rate(spark, small_dir).collect()}


def test_label_stream_keeps_no_more_state_files_than_cores_need(spark, small_dir, tmp_path):
    stays = spark.read.parquet(os.path.join(small_dir, "stays.parquet")).select(*STREAM_COLUMNS)
    stays.limit(100).write.parquet(str(tmp_path / "landing"))
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    try:
        query = start_label_stream(stays_stream(spark, str(tmp_path / "landing"), stays.schema),
                                   LabelState(spark, str(tmp_path / "state")), str(tmp_path / "checkpoint"))
        assert spark.conf.get(setting) == "64"
        query.awaitTermination()
    finally:
        spark.conf.set(setting, before)
    sizes = {o.numShufflePartitions for p in query.recentProgress for o in p.stateOperators}
    assert sizes == {2 * spark.sparkContext.defaultParallelism}
