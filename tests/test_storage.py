"""Stored tables: in-place update, delimited round trip and strict loading."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.codes import pad_stay_codes
from staylens.plans import jobs
from staylens.plans.batch import Batch
from staylens.plans.storage import read_current, store_table, update_in_place, write_version
from staylens.schemas import DRG_NAME_SCHEMA, SEVERITY_SCHEMA
from staylens.sources import delimited, severity


def test_padding_update_in_place_is_idempotent(spark, tmp_path, medium_dir):
    path = str(tmp_path / "stays")
    original = spark.read.parquet(os.path.join(medium_dir, "stays.parquet"))
    original = original.dropDuplicates(["key_nrd"])
    write_version(original, path, first=True)
    first = update_in_place(spark, path, {"drg": pad_stay_codes(F.col("drg"))})
    assert first.count() == original.count()
    assert first.where(F.length("drg").isin(1, 2)).count() == 0
    assert ({tuple(r) for r in original.drop("drg").collect()}
            == {tuple(r) for r in first.drop("drg").collect()})
    once = {tuple(r) for r in first.collect()}
    second = update_in_place(spark, path, {"drg": pad_stay_codes(F.col("drg"))})
    assert {tuple(r) for r in second.collect()} == once


def test_a_write_that_stops_midway_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.range(1000).repartition(4), path, first=True)
    reader = read_current(spark, path)
    fails = F.when(F.col("id") == 997, F.raise_error(F.lit("stopped"))).otherwise(-F.col("id"))
    with pytest.raises(Exception, match="stopped"):
        update_in_place(spark, path, {"id": fails})
    assert read_current(spark, path).agg(F.sum("id")).first()[0] == 499500
    update_in_place(spark, path, {"id": -F.col("id")})
    assert read_current(spark, path).agg(F.sum("id")).first()[0] == -499500
    # A reader that began before keeps what it had.
    assert reader.agg(F.sum("id")).first()[0] == 499500
    with pytest.raises(Exception, match="(?i)already exists"):
        write_version(spark.range(1), path, first=True)


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    rows = [("33", "007", "A & B / <C>  D"), ("34", ".", None), ("33", "", "x|y \"q\"")]
    df = spark.createDataFrame(rows, DRG_NAME_SCHEMA)
    path = str(tmp_path / "names")
    delimited.write_delimited(df, path, sep="|")
    back = delimited.load_delimited(spark, path, DRG_NAME_SCHEMA, sep="|")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                   if f.endswith(".csv"))
    assert "34|.|\n" in text


def test_lookup_roundtrip_equals_lookups(spark, medium_dir):
    back = jobs.lookup_roundtrip(spark, medium_dir)
    names = jobs.drg_name_lookup(spark, medium_dir)
    want = names.select(F.lit("drg_names"), "drgver", "drg", "drgName", F.lit(None).cast("string"))
    got = back.where(F.col("lookup") == "drg_names")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert back.groupBy("lookup").count().count() == 3


def test_headerless_csv_loads_against_schema(spark, tmp_path):
    path = tmp_path / "two.csv"
    path.write_text("1,1\n2,2")
    df = delimited.load_delimited(spark, str(path), spark.createDataFrame([], "col1 int, col2 int").schema)
    assert [tuple(r) for r in df.collect()] == [(1, 1), (2, 2)]


def test_severity_quarantine_accounts_for_every_line(spark, medium_dir):
    lines = spark.read.parquet(os.path.join(medium_dir, "severity_lines.parquet"))
    ok = severity.severity_records(lines).count()
    bad = severity.severity_quarantine(lines)
    assert ok + bad.count() == lines.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


# Made-up severity lines, one of them malformed on purpose.
LINES = ["1,2,3,4,2016000000001", "5,,7,8,2016000000002\r", "9,1,1,1,2016000000003.0"]


def test_severity_records_look_at_a_line_once(spark, capsys):
    # Made-up lines: good ones first, then malformed ones.
    good = ["1,2,3,4,5", "1,2,3,4,5\r", ",,,,", "-1,,3,4,-5", "1,2,3,4,9223372036854775807", "1,2,3,4,0000000000000000000005"]
    bad = ["1,2,3,4", "1,2,3,4,5,6", "", "--1,2,3,4,5", "1,2,3,4,9223372036854775808", " 1,2,3,4,5", "1,2,3,4,5\n", "1,NA,3,4,5"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    records = severity.severity_records(lines)
    assert sorted(r.key_nrd or 0 for r in records.collect()) == [-5, 0, 5, 5, 5, 9223372036854775807]
    assert {r.line for r in severity.severity_quarantine(lines).collect()} == set(bad)
    records.explain()
    assert severity.INTEGERS_LINE in capsys.readouterr().out


def test_strict_load_fails_and_writes_nothing(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    path = str(tmp_path / "severity")
    store_table(spark.createDataFrame([(1, 1, 1, 1, 1)], SEVERITY_SCHEMA), path)
    with pytest.raises(ValueError, match="2016000000003.0"):
        severity.load_severity_strict(spark, lines, path)
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(Exception, match="malformed severity line"):
        severity.strict_severity(lines).select("key_nrd").count()


def test_strict_load_of_good_lines(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in LINES[:2]], "line string")
    got = severity.load_severity_strict(spark, lines, str(tmp_path / "ok"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 3, 4, 2016000000001),
                                                (5, None, 7, 8, 2016000000002)]


def test_full_pipeline_writes_every_stage(spark, small_dir, tmp_path):
    from staylens.plans.pipeline import run_full_pipeline
    outputs = run_full_pipeline(spark, small_dir, str(tmp_path / "run"))
    counts = {name: output.row_count for name, output in outputs.items()}
    for name, (path, rows) in outputs.items():
        reader = spark.read.csv if name.startswith("lu_") else spark.read.parquet
        assert reader(path).count() == rows, name
    assert set(counts) == {"lu_drg_names", "lu_drg_msf", "lu_mdc_names", "severity",
                           "labelled_stays", "feature_set", "full_data", "sample_data"}
    assert counts["full_data"] == counts["feature_set"]
    assert counts["feature_set"] >= jobs.cohort_filter(spark, small_dir).count()
    full = spark.read.parquet(outputs["full_data"].path)
    sample = spark.read.parquet(outputs["sample_data"].path)
    assert len(full.columns) == 238 and sample.subtract(full).count() == 0
    assert all(str(r.key_nrd)[7:9] == "13" for r in sample.select("key_nrd").collect())


def test_sample_export_reads_only_patients_of_the_sample(spark, small_dir, tmp_path):
    stays = spark.createDataFrame([(20160001300, "a"), (20160009900, "a"), (20160009901, "b"), (20160001301, None)],
                                  "key_nrd long, nrd_visitlink string")
    stays.write.parquet(str(tmp_path / "stays.parquet"))
    batch = Batch(spark, str(tmp_path), sample=True)
    assert {r.key_nrd for r in batch.stays.collect()} == {20160001300, 20160009900, 20160001301}
    sample = {tuple(r) for r in jobs.sample_feature_export(spark, small_dir).collect()}
    full = jobs.feature_export(spark, small_dir).where("substring(string(key_nrd), 8, 2) = '13'")
    assert sample == {tuple(r) for r in full.collect()} and sample
