"""Readmission labels and hospital counts maintained over a stream of stays.

A stay's label depends on stays that may arrive later, late deliveries included.  The
stream joins itself: for each patient and 32 days Spark keeps

- the days on which an unplanned stay begins, each once, and
- the stays whose 30 days after discharge reach into these days.

A new stay is compared with this state alone, so a batch costs what its own patients
cost, whatever has arrived before.  A patient link that many records share is spread
over its days, and each of its stays meets at most 30 of them.

The stream appends to a label log: a stay when it arrives, and again once it is
followed by a readmission.  Repeats change nothing, since a stay's current label is its
highest.  Spark's file sink and the state follow the same checkpoint, so a stop or a
failure loses and doubles nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.cohort import in_cohort
from staylens.operators.intervals import interval_join
from staylens.operators.readmission import READMIT_GAPS, TARGET
from staylens.operators.stays import DAY, KEY, PATIENT
from staylens.plans.rates import RATE_COLUMNS, rate_by

# Stay columns the labels and the cohort counts need.
STREAM_COLUMNS = ["key_nrd", "nrd_visitlink", "nrd_daystoevent", "los", "died", "elective",
                  "dmonth", "hosp_nrd"]
LOG = "key_nrd bigint, hosp_nrd bigint, cohort boolean, target int"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _log_rows(stays: DataFrame) -> DataFrame:
    """Every arriving stay with target 0, and with target 1 once it has a readmission."""
    stays = stays.where(F.col(KEY).isNotNull()).withColumn("cohort", F.coalesce(in_cohort(), F.lit(False)))
    day = F.col(DAY).cast("long")
    discharge = day + F.col("los").cast("long")
    first, last = READMIT_GAPS
    waiting = stays.where(F.col("died") != 1).select(
        KEY, "hosp_nrd", "cohort", F.col(PATIENT).alias("a_link"),
        F.greatest(day + 1, discharge + first).alias("a_lo"), (discharge + last).alias("a_hi"))
    admissions = stays.where(F.col("elective") != 1).select(
        F.col(PATIENT).alias("b_link"), day.alias("b_day")).dropDuplicates()
    followed = interval_join(waiting, admissions, interval_entity="a_link", lo="a_lo", hi="a_hi",
                             point_entity="b_link", point="b_day")
    columns = [KEY, "hosp_nrd", "cohort"]
    return stays.select(*columns, F.lit(0).alias(TARGET)).unionByName(
        followed.select(*columns, F.lit(1).alias(TARGET)))


class LabelState:
    """The label log of one stream, kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = os.path.join(state_dir, "labels")

    def _current(self) -> DataFrame:
        """The latest label of every stay seen so far, with its hospital."""
        try:
            log = self.spark.read.schema(LOG).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], LOG)
        return log.groupBy(KEY, "hosp_nrd", "cohort").agg(F.max("target").alias("target"))

    def labels(self) -> DataFrame:
        """Current label of every stay seen so far."""
        return self._current().select(KEY, "target")

    def hospital_counts(self) -> DataFrame:
        """Current cohort and readmission counts per hospital of the first stay."""
        return rate_by(self._current().where("cohort"), "hosp_nrd").select("hosp_nrd", *RATE_COLUMNS)


def start_label_stream(stays_stream: DataFrame, state: LabelState,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining labels from a streaming DataFrame of stays.

    With ``available_now`` the query processes what has arrived and stops;
    started again with the same checkpoint, it resumes after the last
    committed micro-batch.

    Each batch writes several state files per shuffle partition, so the stream starts
    with no more partitions than keep every core busy; its checkpoint remembers them.
    """
    writer = _log_rows(stays_stream).writeStream.format("parquet").option("path", state.path).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    spark = state.spark
    partitions = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_CONF, partitions)


def stays_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stays arriving as Parquet files in ``landing_dir``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))
