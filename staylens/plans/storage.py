"""Stored tables: plain ones, versioned ones, and counting rows while they are written.

A versioned table never changes a file that a reader may be using.  Each write goes
to a folder of its own, and only when it is complete does a commit, one small file,
name it as the current version.  A job that dies before that leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def store_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``; an existing table is an error unless
    ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def store_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` at ``path`` in buckets of ``key``, one file each; return it read back.

    Tables stored like this are joined on ``key`` without moving their rows again.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and an observation whose ``get["rows"]`` is known once ``df`` is written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("number long, version string").parquet(f"{path}/commits")


def write_version(df: DataFrame, path: str, first: bool = False) -> None:
    """Make ``df`` the current version of the table at ``path``.

    ``df`` may read the present version.  With ``first`` the table must not exist yet.
    One writer at a time is assumed; readers need no care.
    """
    spark = df.sparkSession
    number = 0 if first else _commits(spark, path).agg(F.max("number")).first()[0] + 1
    version = f"{number:06d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/versions/{version}")
    commit = spark.createDataFrame([(number, version)], "number long, version string").coalesce(1)
    commit.write.mode("errorifexists" if first else "append").parquet(f"{path}/commits")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    return spark.read.parquet(f"{path}/versions/{_commits(spark, path).orderBy(F.desc('number')).first().version}")


def update_in_place(spark: SparkSession, path: str, updates: dict[str, Column]) -> DataFrame:
    """Replace some columns of the versioned table at ``path``.

    No row is added or removed and other columns keep their values.
    """
    write_version(read_current(spark, path).withColumns(updates), path)
    return read_current(spark, path)
