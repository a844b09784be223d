"""From delivered text files to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import CORE_SCHEMA, HOSPITAL_SCHEMA
from staylens.sources import tables
from staylens.sources.delimited import load_delimited


def store_delivery(spark: SparkSession, data_dir: str, stays: str, hospitals: str, severity: str,
                   catalog: str) -> None:
    """Write the four tables that the jobs read into ``data_dir``.

    ``stays`` and ``hospitals`` are headerless comma-separated files in delivered
    column order, in which quotation marks are ordinary characters.  A row with a
    wrong number of fields or a value of the wrong type fails the load.  Severity
    lines are stored as they are, because their job sets malformed ones apart.
    ``catalog`` names the format library's files.  Existing tables are an error.
    """
    def store(df: DataFrame, name: str) -> None:
        df.write.parquet(tables.table_path(data_dir, name))

    store(load_delimited(spark, stays, CORE_SCHEMA, quoted=False), tables.STAYS)
    store(load_delimited(spark, hospitals, HOSPITAL_SCHEMA, quoted=False), tables.HOSPITALS)
    store(spark.read.text(severity, lineSep="\n").withColumnRenamed("value", "line"), tables.SEVERITY_LINES)
    store(spark.read.text(catalog, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")), tables.CODE_CATALOG)
