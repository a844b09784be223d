"""The 238-column feature table of cohort stays.

Cohort stays get their hospital attributes, severity scores, code flags,
recency and frequency history and age bands.  Every input but the two small
lookups and the hospital table is keyed by ``key_nrd``, so the joins are
co-partitioned on the stay key and the closing de-duplication runs inside
those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.flags import age_bands, flag, mdc_flags
from staylens.operators.cohort import in_cohort
from staylens.operators.measures import MEASURE_NAMES, NOT_EXPORTED

STAY_COLUMNS = (
    ["target", "age", "aweekend", "dispuniform", "dqtr", "elective", "female", "hcup_ed",
     "hosp_nrd", "key_nrd", "los", "i10_ndx", "i10_necause", "i10_npr", "nrd_stratum",
     "pay1", "pl_nchs"]
    + [f"prday{i}" for i in range(1, 16)]
    + ["rehabtransfer", "resident", "samedayevent", "totchg", "zipinc_qrtl"]
)
HOSPITAL_COLUMNS = ["hosp_bedsize", "h_contrl", "hosp_urcat4", "hosp_ur_teach", "n_disc_u",
                    "n_hosp_u", "s_disc_u", "s_hosp_u", "total_disc"]
SEVERITY_COLUMNS = ["aprdrg_risk_mortality", "aprdrg_severity"]
RECENCY_COLUMNS = ["pir_drg_match", "pir_days_between"] + [
    f"pir_{m}" for m in MEASURE_NAMES if m != "visits" and m not in NOT_EXPORTED]
FREQUENCY_COLUMNS = [f"pif_{m}" for m in MEASURE_NAMES if m not in NOT_EXPORTED]
HISTORY_COLUMNS = RECENCY_COLUMNS + FREQUENCY_COLUMNS


def enrich_stays(stays: DataFrame, hospitals: DataFrame, severity: DataFrame) -> DataFrame:
    """Stays with nine hospital attributes (by ``hosp_nrd``) and two severity
    scores (by ``key_nrd`` alone); NULL where nothing matches.

    A key with several severity records yields one row per record.
    """
    hosp = hospitals.select(F.col("hosp_nrd").alias("_h_hosp"), *HOSPITAL_COLUMNS)
    sev = severity.select(F.col("key_nrd").alias("_s_key"), *SEVERITY_COLUMNS)
    out = stays.join(sev, stays["key_nrd"] == sev["_s_key"], "left")
    out = out.join(hosp, out["hosp_nrd"] == hosp["_h_hosp"], "left")
    return out.select(*stays.columns, *HOSPITAL_COLUMNS, *SEVERITY_COLUMNS)


def feature_set(labelled: DataFrame, hospitals: DataFrame, severity_scores: DataFrame,
                msf_lookup: DataFrame, mdc_lookup: DataFrame,
                frequency: DataFrame, recency: DataFrame) -> DataFrame:
    """One row per distinct cohort feature row, 238 columns in export order.

    ``hospitals`` must hold one row per hospital (its key is unique), and
    ``severity_scores`` the distinct scores of each stay.

    ``labelled`` holds distinct stays with target and padded DRG; history
    tables come from :mod:`staylens.operators.history`.  Missing history is
    zero, so ``pir_days_between = 0`` means a zero gap or no history.  Flags
    test the looked-up codes, so an unmatched code gives all zeros.
    """
    cohort = labelled.where(in_cohort()).select(*STAY_COLUMNS, "drgver", "drg", "mdc")
    # A whole-row DISTINCT of the joined rows equals joining only distinct
    # values of what each multi-row input contributes: stays, recency and
    # frequency have one row per key, and hospitals one per hospital.  So the
    # severity scores and the two lookups are de-duplicated on the values the
    # table shows, and no 238-column aggregation is needed.
    rec = recency.select(F.col("key_nrd").alias("_r_key"), *RECENCY_COLUMNS)
    freq = frequency.select(F.col("key_nrd").alias("_f_key"), *FREQUENCY_COLUMNS)
    # Joins by stay key come first, so that all of them share one partitioning.
    out = cohort.join(rec, cohort["key_nrd"] == rec["_r_key"], "left")
    out = out.join(freq, out["key_nrd"] == freq["_f_key"], "left")
    out = enrich_stays(out, hospitals, severity_scores)
    msf = msf_lookup.select(F.col("drgver").alias("_m_ver"), F.col("drg").alias("_m_drg"),
                            flag(F.col("msf") == "M").alias("medsurgflag_m")).distinct()
    mdc = mdc_lookup.select(F.col("drgver").alias("_c_ver"), F.col("mdc").alias("_c_mdc"),
                            F.col("mdc").alias("_mdc")).distinct()
    out = out.join(msf, (out["drgver"] == msf["_m_ver"]) & (out["drg"] == msf["_m_drg"]), "left")
    out = out.join(mdc, (out["drgver"] == mdc["_c_ver"]) & (out["mdc"] == mdc["_c_mdc"]), "left")
    return out.select(
        *STAY_COLUMNS, *HOSPITAL_COLUMNS, *SEVERITY_COLUMNS,
        F.coalesce(F.col("medsurgflag_m"), F.lit(0)).alias("medsurgflag_m"),
        *mdc_flags(F.col("_mdc")),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in HISTORY_COLUMNS],
        *age_bands(F.col("age")))
