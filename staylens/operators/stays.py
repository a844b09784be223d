"""Stay-level basics: de-duplication of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "key_nrd"
PATIENT = "nrd_visitlink"
DAY = "nrd_daystoevent"


def distinct_stays(stays: DataFrame) -> DataFrame:
    """One row per stay key.

    A repeated delivery of a stay repeats the whole row, so keeping one row per
    ``key_nrd`` equals a whole-row ``DISTINCT``.  Numbering rows within each
    key (rather than ``dropDuplicates``, which keeps a ``first()`` buffer per
    column and falls back to a sort-based aggregate for text columns) stays in
    generated code, and lets Catalyst prune every column a later step does
    not read.
    """
    per_key = Window.partitionBy(KEY).orderBy(KEY)
    return (stays.withColumn("_copy", F.row_number().over(per_key))
            .where(F.col("_copy") == 1).drop("_copy"))
