"""Readers for the delivered tables of one data folder.

Each table is one Parquet dataset named after the table inside ``data_dir``.
Readers stay lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STAYS = "stays"
HOSPITALS = "hospitals"
SEVERITY_LINES = "severity_lines"
CODE_CATALOG = "code_catalog"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered stay records; a stay may be delivered more than once."""
    return read_table(spark, data_dir, STAYS)


def hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hospital; small and independent of the number of stays."""
    return read_table(spark, data_dir, HOSPITALS)


def severity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity records as delivered text lines (column ``line``)."""
    return read_table(spark, data_dir, SEVERITY_LINES)


def code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code catalogue texts, one row per file (``file_name``, ``body``)."""
    return read_table(spark, data_dir, CODE_CATALOG)
