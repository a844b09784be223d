"""Figures that need more than a plain rate: national estimates and case-mix adjustment.

Both reports first add up each hospital's stays, so whatever follows sees no more rows
of a group than there are hospitals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Standard errors below this are rounding noise.
NOISE = 1e-9


def national_rates(cohort: DataFrame) -> DataFrame:
    """Weighted stays, readmissions and rate of each principal diagnosis.

    Stays count by their discharge weight ``discwt``; those without a positive decimal
    weight are left out.  ``rate_se`` is the standard error of a ratio whose hospitals
    were sampled within strata: a stratum's variance comes from how its hospitals differ
    in ``z``, their weighted readmissions beyond the national rate.  Hospitals without
    the diagnosis have ``z = 0`` and count too; a stratum of one hospital adds nothing.
    """
    weight = F.when(F.col("discwt").rlike(r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), F.col("discwt").cast("double"))
    stays = cohort.withColumn("w", weight).where(F.col("w") > 0)
    sampled = stays.select("nrd_stratum", "hosp_nrd").distinct().groupBy("nrd_stratum").agg(F.count("*").alias("n"))

    hospitals = stays.groupBy("i10_dx1", "nrd_stratum", "hosp_nrd").agg(
        F.count("*").alias("stays"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("target")).alias("readmitted"))
    everywhere = Window.partitionBy("i10_dx1")
    rate = F.sum("readmitted").over(everywhere) / F.sum("w").over(everywhere)
    strata = hospitals.withColumn("z", F.col("readmitted") - rate * F.col("w")).join(sampled, "nrd_stratum") \
        .withColumn("mean", F.sum("z").over(Window.partitionBy("i10_dx1", "nrd_stratum")) / F.col("n")) \
        .groupBy("i10_dx1", "nrd_stratum", "n", "mean").agg(
            F.sum("stays").alias("stays"), F.sum("w").alias("w"), F.sum("readmitted").alias("readmitted"),
            F.sum((F.col("z") - F.col("mean")) ** 2).alias("squares"), F.count("*").alias("present"))
    squares = F.col("squares") + (F.col("n") - F.col("present")) * F.col("mean") ** 2
    variance = F.when(F.col("n") > 1, F.col("n") / (F.col("n") - 1) * squares).otherwise(0.0)
    out = strata.groupBy("i10_dx1").agg(
        F.sum("stays").alias("stays"), F.sum("w").alias("est_stays"), F.sum("readmitted").alias("est_readmitted"),
        F.sqrt(F.sum(variance)).alias("_error"))
    error = F.col("_error") / F.col("est_stays")
    return out.select("i10_dx1", "stays", "est_stays", "est_readmitted", (F.col("est_readmitted") / F.col("est_stays")).alias("rate"),
                      F.when(error < NOISE, 0.0).otherwise(error).alias("rate_se"))


def standardized_ratio(cohort: DataFrame) -> DataFrame:
    """Observed readmissions of each hospital over those expected from its case mix.

    A stay's expected risk is the readmission rate of its DRG and grouper version over
    all hospitals, so expected and observed readmissions have the same total.
    """
    mix = cohort.groupBy("hosp_nrd", "drgver", "drg").agg(F.count("*").alias("n"), F.sum("target").alias("observed"))
    group = Window.partitionBy("drgver", "drg")
    risk = F.sum("observed").over(group) / F.sum("n").over(group)
    out = mix.withColumn("expected", F.col("n") * risk).groupBy("hosp_nrd").agg(
        F.sum("n").alias("cohort_stays"), F.sum("observed").alias("observed"), F.sum("expected").alias("expected"))
    return out.withColumn("ratio", F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")))
