"""Catalogue sections, entries and lookups."""

from __future__ import annotations

import os

import pytest
from staylens.operators import catalog


# Made-up catalogue text in the shape of a format library.
SAMPLE = (
    "Value DRGv33f /* DRG - version 33 */\n"
    "  1 = '1: FOO''S AGE 0-17: X'\n"
    "  . = ' .: MISSING'\n"
    ";\n"
    "Value DRG33MSF /* DRG - version 33 to Medical/Surgical Flag */\n"
    "  '001' = 'P'\n"
    "  2 = 'M'\n"
    ";\n"
    "Value MDCv33f /* MDC - version 33 */\n"
    "  22 = '22: BURNS'\n"
    "  77 = '77: UNLISTED'\n"
    ";\n"
)


@pytest.fixture()
def sample_catalog(spark):
    return spark.createDataFrame([("formats.txt", SAMPLE)], "file_name string, body string")


def test_boundary_lookups(sample_catalog):
    names = {tuple(r) for r in catalog.drg_name_lookup(sample_catalog).collect()}
    assert names == {("33", "001", "FOOS AGE 0- X"), ("33", ".", "MISSING")}
    msf = {tuple(r) for r in catalog.drg_msf_lookup(sample_catalog).collect()}
    assert msf == {("33", "001", "P"), ("33", "2", "M")}
    mdc = {tuple(r) for r in catalog.mdc_name_lookup(sample_catalog).collect()}
    assert mdc == {("33", "22", "BURNS", "BURNS"), ("33", "77", "UNLISTED", None)}


def test_semicolon_in_label_ends_section(spark):
    text = "Value MDCv34f /* MDC - version 34 */\r\n  1 = 'A; B'\r\n  2 = 'C'\r\n;"
    df = spark.createDataFrame([("f", text)], "file_name string, body string")
    rows = catalog.catalog_entries(catalog.catalog_sections(df)).collect()
    assert [(r.code, r.label, r.line_no) for r in rows] == [("1", "A", 2)]


def test_missing_header_gives_no_row(spark):
    df = spark.createDataFrame([("f", "nothing here")], "file_name string, body string")
    assert catalog.catalog_sections(df).count() == 0
