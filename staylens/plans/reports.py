"""Reports over labels, pairs and the cohort.

Aggregations are grouped with partial (map-side) aggregation, and joins to
small tables (lookups, hospitals) happen after aggregation, when both sides
have one row per group.  Top-k reports use a global ordered limit, which
keeps only ``k`` rows per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.codes import pad_stay_codes
from staylens.functions.flags import age_band_label
from staylens.plans.rates import RATE_COLUMNS, rate_by


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", F.col("readmitted") / F.col("cohort_stays"))


def rate_by_drg(cohort: DataFrame, drg_names: DataFrame) -> DataFrame:
    """Rate per (version, padded DRG) with the smallest matching DRG name."""
    rates = rate_by(cohort, "drgver", "drg")
    names = drg_names.groupBy(F.col("drgver").alias("_v"), F.col("drg").alias("_d")).agg(
        F.min("drgName").alias("drg_name"))
    out = rates.join(names, (rates["drgver"] == names["_v"]) & (rates["drg"] == names["_d"]), "left")
    return out.select("drgver", "drg", "drg_name", *RATE_COLUMNS)


def rate_by_mdc(cohort: DataFrame, mdc_names: DataFrame) -> DataFrame:
    """Rate per (version, raw MDC) with the smallest matching category name."""
    rates = rate_by(cohort, "drgver", "mdc")
    names = mdc_names.groupBy(F.col("drgver").alias("_v"), F.col("mdc").alias("_m")).agg(
        F.min("mdc_name").alias("mdc_name"))
    out = rates.join(names, (rates["drgver"] == names["_v"]) & (rates["mdc"] == names["_m"]), "left")
    return out.select("drgver", "mdc", "mdc_name", *RATE_COLUMNS)


def rate_by_payer(cohort: DataFrame) -> DataFrame:
    """Rate per raw primary payer; sentinels and NULL are groups of their own."""
    return rate_by(cohort, "pay1").select("pay1", *RATE_COLUMNS)


def rate_by_age_band(cohort: DataFrame) -> DataFrame:
    """Rate per age band ('0-3' ... '73+'; negative or NULL age is band NULL)."""
    return rate_by(cohort, age_band_label(F.col("age")).alias("band")).select("band", *RATE_COLUMNS)


def rate_by_month(cohort: DataFrame) -> DataFrame:
    """Rate per discharge month."""
    return rate_by(cohort, "dmonth").select("dmonth", *RATE_COLUMNS)


def rate_by_hospital_type(cohort: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Rate by bed size, ownership and teaching status of the stay's hospital.

    Cohort stays are first counted per hospital, so the hospital join and the
    final grouping work on one row per hospital.
    """
    per_hosp = cohort.groupBy("hosp_nrd").agg(
        F.count(F.lit(1)).alias("cohort_stays"), F.sum("target").cast("long").alias("readmitted"))
    attrs = hospitals.select(F.col("hosp_nrd").alias("_h"), "hosp_bedsize", "h_contrl",
                             "hosp_ur_teach")
    joined = per_hosp.join(attrs, per_hosp["hosp_nrd"] == attrs["_h"], "left")
    out = joined.groupBy("hosp_bedsize", "h_contrl", "hosp_ur_teach").agg(
        F.sum("cohort_stays").cast("long").alias("cohort_stays"),
        F.sum("readmitted").cast("long").alias("readmitted"))
    return _with_rate(out)


def rate_by_severity(cohort: DataFrame, severity: DataFrame) -> DataFrame:
    """Rate per severity subclass; a stay counts once in each distinct value.

    A stay without a record, or with only NULL values, is in group NULL.
    """
    values = severity.where(F.col("aprdrg_severity").isNotNull()).select(
        F.col("key_nrd").alias("_k"), "aprdrg_severity").distinct()
    joined = cohort.select("key_nrd", "target").join(
        values, F.col("key_nrd") == F.col("_k"), "left")
    return rate_by(joined, "aprdrg_severity").select("aprdrg_severity", *RATE_COLUMNS)


def rate_by_prior_visits(cohort: DataFrame, frequency: DataFrame) -> DataFrame:
    """Rate by the number of the patient's stays in the 30 days before admission."""
    visits = frequency.select(F.col("key_nrd").alias("_k"), "pif_visits")
    joined = cohort.select("key_nrd", "target").join(visits, F.col("key_nrd") == F.col("_k"), "left")
    prior = F.coalesce(F.col("pif_visits"), F.lit(0)).cast("long").alias("prior_visits")
    return rate_by(joined, prior).select("prior_visits", *RATE_COLUMNS)


def days_to_readmission(pairs_with_gap: DataFrame) -> DataFrame:
    """Number of stays by their smallest gap to an unplanned readmission."""
    first = pairs_with_gap.groupBy("key_nrd").agg(F.min("gap").alias("gap"))
    return first.groupBy("gap").agg(F.count(F.lit(1)).alias("stays"))


def other_hospital_readmissions(pairs: DataFrame) -> DataFrame:
    """Per first-stay hospital: pairs, pairs readmitted elsewhere, and the share."""
    elsewhere = ~F.col("readmit_hosp_nrd").eqNullSafe(F.col("first_hosp_nrd"))
    out = pairs.groupBy(F.col("first_hosp_nrd").alias("hosp_nrd")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(elsewhere, 1).otherwise(0)).cast("long").alias("elsewhere"))
    return out.withColumn("share", F.col("elsewhere") / F.col("pairs"))


def _ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank)


def drg_transitions(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent (version, DRG, readmission DRG) transitions."""
    counts = pairs.groupBy(
        F.col("first_drgver").alias("drgver"),
        pad_stay_codes(F.col("first_drg")).alias("from_drg"),
        pad_stay_codes(F.col("readmit_drg")).alias("to_drg"),
    ).agg(F.count(F.lit(1)).alias("pairs"))
    order = [F.desc("pairs"), F.asc_nulls_last("drgver"), F.asc_nulls_last("from_drg"),
             F.asc_nulls_last("to_drg")]
    return _ranked_top(counts, k, order).select("rank", "drgver", "from_drg", "to_drg", "pairs")


def top_patients_by_stays(labels: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patient links with the most distinct stays, with readmitted stays.

    ``labels`` holds one row per distinct stay with ``nrd_visitlink`` and ``target``.
    """
    counts = labels.where(F.col("nrd_visitlink").isNotNull()).groupBy("nrd_visitlink").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("target").cast("long").alias("readmitted"))
    order = [F.desc("stays"), F.asc("nrd_visitlink")]
    return _ranked_top(counts, k, order).select("rank", "nrd_visitlink", "stays", "readmitted")


def approx_patients_per_hospital(stays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients (HyperLogLog++) and exact distinct stays per hospital.

    ``stays`` must hold one row per stay; the patient sketch is merged map-side,
    so a hospital with a large share of stays costs no extra shuffle.
    """
    return stays.groupBy("hosp_nrd").agg(
        F.approx_count_distinct("nrd_visitlink", rsd).cast("long").alias("patients"),
        F.count(F.lit(1)).alias("stays"))


def los_quantiles_by_drg(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Stays and approximate median and 90th-percentile length of stay per DRG.

    Only lengths of stay from 0 to 365 count; ``accuracy`` bounds the rank
    error of the quantile sketch by ``1 / accuracy`` of the group's stays.
    """
    valid = stays.where(F.col("los").between(0, 365))
    return valid.groupBy("drgver", pad_stay_codes(F.col("drg")).alias("drg")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("los", 0.5, accuracy).cast("int").alias("los_p50"),
        F.percentile_approx("los", 0.9, accuracy).cast("int").alias("los_p90"))
