"""Delivered text files give the same tables as the stored ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.schemas import CORE_SCHEMA, HOSPITAL_SCHEMA
from staylens.sources import tables
from staylens.sources.delivery import store_delivery


def _as_text(df, schema, path):
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in schema.names]
    df.select(F.concat_ws(",", *fields)).write.text(path)


@pytest.fixture
def delivered(spark, small_dir, tmp_path):
    """Text files of the small tables; some codes get made-up quotation marks."""
    stays = tables.stays(spark, small_dir).withColumn(
        "i10_dx1", F.when(F.col("key_nrd") % 3 == 0, F.concat(F.lit('"'), "i10_dx1")).otherwise(F.col("i10_dx1")))
    files = {name: str(tmp_path / name) for name in ("stays", "hospitals", "severity", "catalog")}
    _as_text(stays, CORE_SCHEMA, files["stays"])
    _as_text(tables.hospitals(spark, small_dir), HOSPITAL_SCHEMA, files["hospitals"])
    tables.severity_lines(spark, small_dir).select("line").write.text(files["severity"])
    (tmp_path / "catalog").mkdir()
    for row in tables.code_catalog(spark, small_dir).collect():
        (tmp_path / "catalog" / row.file_name).write_bytes(row.body.encode())
    return stays, files


def test_delivery_gives_the_tables(spark, small_dir, tmp_path, delivered):
    stays, files = delivered
    out = str(tmp_path / "data")
    store_delivery(spark, out, **files)
    pairs = [(tables.stays(spark, out), stays)]
    pairs += [(read(spark, out), read(spark, small_dir))
              for read in (tables.hospitals, tables.severity_lines, tables.code_catalog)]
    for got, want in pairs:
        want = want.select(*got.columns)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.mark.parametrize("line", ["1,2,3", ",".join(["x"] * len(HOSPITAL_SCHEMA)), ",".join(["1"] * (len(HOSPITAL_SCHEMA) + 1))])
def test_a_bad_row_fails_the_load(spark, tmp_path, delivered, line):
    _, files = delivered
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(["1"] * len(HOSPITAL_SCHEMA)) + "\n" + line + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        store_delivery(spark, str(tmp_path / "data"), **files | {"hospitals": str(bad)})
