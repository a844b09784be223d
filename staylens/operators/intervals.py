"""Interval self-joins between stays of the same patient.

Both 30-day rules of the batch pair two stays of one patient when a point of
one stay (an admission day) falls inside an interval derived from the other
(days after a discharge).  A plain equi-join on the patient would compare all
stays of a patient with each other, which is quadratic for a patient link
shared by many records.  Instead, the interval side is cut into fixed-width
day buckets and the join key is (patient, bucket): every task sees only the
stays of one patient within a few weeks, and a hot patient is spread over
many tasks.

Long intervals are first clipped to the days that the points cover, so a freak
length of stay fills no more buckets than there are days in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 32
BUCKET = "_bucket"


def day_bucket(day: Column, width: int = BUCKET_DAYS) -> Column:
    """Bucket number of a day; monotone, so an interval covers a bucket range."""
    return F.floor(day / F.lit(width)).cast("long")


def interval_join(intervals: DataFrame, points: DataFrame, *,
                  interval_entity: str, lo: str, hi: str,
                  point_entity: str, point: str,
                  width: int = BUCKET_DAYS,
                  days: tuple[int, int] | None = None) -> DataFrame:
    """Inner join of rows with ``lo <= point <= hi`` and equal, non-NULL entities.

    ``intervals`` and ``points`` must have disjoint column names.  The result
    holds the columns of both sides plus ``_bucket``, the bucket of the point,
    and is hash-partitioned by (``point_entity``, ``_bucket``).  Callers whose
    intervals can be long pass the range of ``days`` that the points cover.
    """
    ivals = intervals.where(
        F.col(interval_entity).isNotNull() & F.col(lo).isNotNull()
        & F.col(hi).isNotNull() & (F.col(hi) >= F.col(lo)))
    pts = points.where(F.col(point_entity).isNotNull() & F.col(point).isNotNull())
    pts = pts.withColumn(BUCKET, day_bucket(F.col(point), width))

    inside = (F.col(point) >= F.col(lo)) & (F.col(point) <= F.col(hi))
    first, last = F.col(lo), F.col(hi)
    if days:
        first, last = F.greatest(first, F.lit(days[0])), F.least(last, F.lit(days[1]))
    bucketed = ivals.where(first <= last).withColumn(
        "_ibucket", F.explode(F.sequence(day_bucket(first, width), day_bucket(last, width))))
    return bucketed.join(
        pts,
        (F.col(interval_entity) == F.col(point_entity))
        & (F.col("_ibucket") == F.col(BUCKET)) & inside,
        "inner").drop("_ibucket")
