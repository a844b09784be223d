"""Named jobs over one data folder.

Each job takes a session and the folder holding the delivered tables and
returns a DataFrame; nothing is collected to the driver.  Jobs compose the
operators of :mod:`staylens.operators` through :class:`~staylens.plans.batch.Batch`.
Jobs whose purpose is to store a table write it into a fresh run folder under
the shared folder and return the stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.codes import pad_stay_codes
from staylens.functions.sentinels import recode_sentinel
from staylens.model import folds, impute, metrics, saved, train
from staylens.operators import catalog, codes, history
from staylens.operators import export as export_ops
from staylens.operators import cohort as cohort_ops
from staylens.operators import features as feature_ops
from staylens.operators import readmission as ra
from staylens.operators.stays import distinct_stays
from staylens.plans import estimates, quality, rates, reports
from staylens.plans.batch import Batch
from staylens.plans.storage import store_table, update_in_place, write_version
from staylens.session import run_folder
from staylens.sources import delimited, severity, tables
from staylens.schemas import DRG_MSF_SCHEMA, DRG_NAME_SCHEMA, MDC_NAME_SCHEMA


# Labels and cohort.
def readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (stay, unplanned readmission within 30 days) pairs."""
    return Batch(spark, data_dir).pairs


def readmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 readmission label of every distinct stay."""
    b = Batch(spark, data_dir)
    return ra.readmission_label(b.stays, b.pairs)


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling cohort with its labels."""
    return Batch(spark, data_dir).cohort.select("key_nrd", "hosp_nrd", "dmonth", "target")


def index_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays that may serve as index stays for history features."""
    rows = cohort_ops.index_eligibility(distinct_stays(tables.stays(spark, data_dir)))
    return rows.select("key_nrd", "nrd_visitlink", "nrd_daystoevent", "dmonth", "dispuniform")


def key_digit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable one-percent sample of distinct stays."""
    rows = cohort_ops.key_digit_sample(tables.stays(spark, data_dir).select("key_nrd", "nrd_visitlink"))
    return rows.dropDuplicates(["key_nrd"])


# History.
def prior_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prior stay within 30 days of each eligible index stay."""
    b = Batch(spark, data_dir)
    return history.prior_stays(b.stays)


def prior_completed_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior stays discharged 0 to 30 days before each eligible index admission."""
    b = Batch(spark, data_dir)
    return history.prior_completed_stays(b.stays)


def prior_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History measures over all prior stays of each index stay."""
    return Batch(spark, data_dir).frequency


def prior_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History measures over the most recent prior stays, one row per patient-day."""
    return Batch(spark, data_dir).recency


def prior_recency_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency measures with one row per index stay instead of per patient-day."""
    return Batch(spark, data_dir).recency_by_stay


# Catalogue and codes.
def catalog_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six lookup sections cut out of the catalogue texts."""
    return catalog.catalog_sections(tables.code_catalog(spark, data_dir))


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry lines of the lookup sections as (code, label) rows."""
    return catalog.catalog_entries(catalog.catalog_sections(tables.code_catalog(spark, data_dir)))


def drg_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned DRG names."""
    return Batch(spark, data_dir).drg_names


def drg_msf_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned DRG medical/surgical flags."""
    return Batch(spark, data_dir).msf_lookup


def mdc_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned MDC names and short names."""
    return Batch(spark, data_dir).mdc_names


def _code_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Batch(spark, data_dir)
    stays = distinct_stays(b.stays).withColumn("drg", pad_stay_codes(F.col("drg")))
    return codes.code_attributes(stays, b.msf_lookup, b.drg_names, b.mdc_names)


def stay_code_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """DRG name, medical/surgical flag and MDC names of each stay."""
    return _code_attributes(spark, data_dir).select(*codes.ATTRIBUTE_COLUMNS)


def code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot medical/surgical and MDC flags of each stay's looked-up codes."""
    return codes.code_flags(_code_attributes(spark, data_dir))


def lookup_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three lookups as headerless '|' files and read them back."""
    b = Batch(spark, data_dir)
    folder = run_folder(spark, "lookups")
    specs = [("drg_names", b.drg_names, DRG_NAME_SCHEMA, "drgName", None),
             ("drg_msf", b.msf_lookup, DRG_MSF_SCHEMA, "msf", None),
             ("mdc_names", b.mdc_names, MDC_NAME_SCHEMA, "mdc_name", "mdc_short")]
    out = None
    for name, df, schema, label, short in specs:
        path = os.path.join(folder, name)
        delimited.write_delimited(df, path, sep="|")
        back = delimited.load_delimited(spark, path, schema, sep="|")
        code = schema.names[1]
        back = back.select(F.lit(name).alias("lookup"), "drgver", F.col(code).alias("code"),
                           F.col(label).alias("label"),
                           (F.col(short) if short else F.lit(None).cast("string")).alias("mdc_short"))
        out = back if out is None else out.unionByName(back)
    return out


# Stays, hospitals and severity.
def severity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store parsed severity records and quarantined lines; return the records."""
    lines = tables.severity_lines(spark, data_dir)
    records, _ = severity.store_severity(spark, lines, run_folder(spark, "severity"))
    return records


def severity_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All severity lines as records; the job fails on any malformed line."""
    path = os.path.join(run_folder(spark, "severity-strict"), "records")
    return severity.load_severity_strict(spark, tables.severity_lines(spark, data_dir), path)


def enrich_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital attributes and severity scores of each distinct stay."""
    b = Batch(spark, data_dir)
    stays = distinct_stays(b.stays).select("key_nrd", "hosp_nrd")
    return feature_ops.enrich_stays(stays, b.hospitals, b.severity)


RECODED_COLUMNS = (["age", "aweekend", "died", "dispuniform", "elective", "female", "hcup_ed",
                    "los", "pay1", "pl_nchs"] + [f"prday{i}" for i in range(1, 16)]
                   + ["resident", "totchg", "zipinc_qrtl"])


def sentinel_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays with missing-value sentinels recoded."""
    stays = distinct_stays(tables.stays(spark, data_dir))
    return stays.select("key_nrd", *[recode_sentinel(F.col(c)).alias(c) for c in RECODED_COLUMNS])


def drg_padding_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct stays, pad their DRG codes in place, return (key, drg)."""
    path = os.path.join(run_folder(spark, "stays"), "nrd_core")
    write_version(distinct_stays(tables.stays(spark, data_dir)), path, first=True)
    stored = update_in_place(spark, path, {"drg": pad_stay_codes(F.col("drg"))})
    return stored.select("key_nrd", "drg")


# Feature table.
def feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 238-column feature table of cohort stays."""
    return Batch(spark, data_dir).features


# Reports.
def hospital_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day readmission rate of each hospital over the cohort."""
    return rates.hospital_readmission_rate(Batch(spark, data_dir).cohort)


def readmission_rate_by_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per DRG and grouper version, with the DRG name."""
    b = Batch(spark, data_dir)
    return reports.rate_by_drg(b.cohort, b.drg_names)


def readmission_rate_by_mdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per MDC and version, with the category name."""
    b = Batch(spark, data_dir)
    return reports.rate_by_mdc(b.cohort, b.mdc_names)


def readmission_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per expected primary payer."""
    return reports.rate_by_payer(Batch(spark, data_dir).cohort)


def readmission_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per age band."""
    return reports.rate_by_age_band(Batch(spark, data_dir).cohort)


def readmission_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per discharge month."""
    return reports.rate_by_month(Batch(spark, data_dir).cohort)


def readmission_rate_by_hospital_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by hospital bed size, ownership and teaching status."""
    b = Batch(spark, data_dir)
    return reports.rate_by_hospital_type(b.cohort, b.hospitals)


def readmission_rate_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by severity-of-illness subclass."""
    b = Batch(spark, data_dir)
    return reports.rate_by_severity(b.cohort, b.severity)


def readmission_rate_by_prior_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by the number of stays in the preceding 30 days."""
    b = Batch(spark, data_dir)
    return reports.rate_by_prior_visits(b.cohort, b.frequency)


def days_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays by days from discharge to their first unplanned readmission."""
    return reports.days_to_readmission(
        ra.readmission_pairs(tables.stays(spark, data_dir), with_gap=True))


def other_hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital, readmissions that took place at a different hospital."""
    pairs = ra.readmission_pairs(tables.stays(spark, data_dir), details=("hosp_nrd",))
    return reports.other_hospital_readmissions(pairs)


def drg_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent DRG-to-readmission-DRG transitions."""
    pairs = ra.readmission_pairs(tables.stays(spark, data_dir), details=("drgver", "drg"))
    return reports.drg_transitions(pairs)


def top_patients_by_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 patients with the most stays and their readmission-labelled stays."""
    b = Batch(spark, data_dir)
    labels = ra.attach_label(distinct_stays(b.stays).select("key_nrd", "nrd_visitlink"), b.pairs)
    return reports.top_patients_by_stays(labels)


def approx_patients_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients and exact distinct stays per hospital."""
    stays = distinct_stays(tables.stays(spark, data_dir).select("key_nrd", "hosp_nrd", "nrd_visitlink"))
    return reports.approx_patients_per_hospital(stays)


def los_quantiles_by_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile length of stay per DRG."""
    return reports.los_quantiles_by_drg(distinct_stays(tables.stays(spark, data_dir)))


def national_readmission_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """National stays and readmission rates per principal diagnosis, with standard errors."""
    return estimates.national_rates(Batch(spark, data_dir).cohort)


def hospital_standardized_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's readmissions against the number expected from its case mix."""
    return estimates.standardized_ratio(Batch(spark, data_dir).cohort)


# Quality checks.
def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay codes without an entry in their versioned lookup."""
    b = Batch(spark, data_dir)
    return quality.unmatched_codes(distinct_stays(b.stays), b.drg_names, b.msf_lookup, b.mdc_names)


def unmatched_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals named by stays but missing from the hospital table."""
    b = Batch(spark, data_dir)
    return quality.unmatched_hospitals(distinct_stays(b.stays), b.hospitals)


def severity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage between distinct stays and parsed severity records."""
    b = Batch(spark, data_dir)
    lines = tables.severity_lines(spark, data_dir)
    keys = b.stays.select("key_nrd").distinct()
    return quality.severity_coverage(keys, severity.severity_records(lines),
                                     severity.severity_quarantine(lines))


def repeated_stay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay records delivered more than once."""
    return quality.repeated_stay_rows(tables.stays(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every stage of the batch.

    Labelled stays and the feature table are stored once in a run folder, so
    the twelve counts do not each recompute the self-joins.
    """
    b = Batch(spark, data_dir, store=True)
    labels = ra.readmission_label(b.stays, b.pairs)
    return quality.stage_counts({
        "stays": distinct_stays(b.stays),
        "labelled_positive": labels.where(F.col("target") == 1),
        "readmission_pairs": b.pairs,
        "cohort": b.cohort,
        "cohort_positive": b.cohort.where(F.col("target") == 1),
        "sample": cohort_ops.key_digit_sample(b.features),
        "prior_stays": history.prior_stays(b.stays),
        "prior_frequency": b.frequency,
        "prior_recency": b.recency,
        "prior_recency_by_stay": b.recency_by_stay,
        "severity_records": b.severity,
        "feature_set": b.features,
    })


# Model.
def _export_rows(spark: SparkSession, data_dir: str, sample: bool = False) -> DataFrame:
    path = Batch(spark, data_dir, store=True, sample=sample).export(sample=sample, direct=True)
    return spark.read.parquet(path)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1..5 of every exported stay, stratified by label, seed 101."""
    rows = _export_rows(spark, data_dir).select("key_nrd", "target")
    return folds.stratified_folds(rows)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the mean of every feature over the other folds' rows."""
    rows = folds.stratified_folds(_export_rows(spark, data_dir))
    scan = rows.drop(*export_ops.IDENTIFIERS)
    return impute.fold_means(scan, train.feature_columns(scan))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree classifier on every exported stay; return feature importances."""
    scan = export_ops.training_scan(spark, Batch(spark, data_dir, store=True).export(direct=True))
    features = train.feature_columns(scan)
    fills = impute.overall_means(scan, features)
    model = train.train_boosted_trees(scan, features, fills)
    return train.feature_importances(spark, model)


def _scores(spark: SparkSession, data_dir: str, sample: bool = False) -> DataFrame:
    return train.out_of_fold_scores(_export_rows(spark, data_dir, sample))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold readmission probability of every exported stay."""
    return _scores(spark, data_dir).select("key_nrd", "fold", "score")


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold AUC of the boosted-tree classifier on the full export, and their mean."""
    return train.auc_table(spark, train.fold_aucs(_scores(spark, data_dir)))


def sample_cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold AUC of the boosted-tree classifier on the one-percent sample export."""
    return train.auc_table(spark, train.fold_aucs(_scores(spark, data_dir, sample=True)))


def score_new_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first three quarters, save the model, and score the fourth quarter's
    stays with the model loaded again."""
    rows = _export_rows(spark, data_dir)
    folder = run_folder(spark, "risk-model")
    saved.fit(rows.where(F.col("dqtr") <= 3)).save(folder)
    return saved.RiskModel.load(spark, folder).score(rows.where(F.col("dqtr") == 4))


def visit_count_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the prior-visit count as a readmission score.

    The AUC reads its scores several times, so they are stored first.
    """
    b = Batch(spark, data_dir)
    # It has one row per stay already.  Saying so lets Spark leave out its join, of which
    # the two columns need nothing.
    b.recency = b.recency.dropDuplicates(["key_nrd"])
    path = run_folder(spark, "visit-counts")
    store_table(b.features.select("target", "pif_visits"), path)
    return metrics.exact_auc(spark.read.parquet(path), "target", "pif_visits")


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of stays linked by 30-day readmissions, as connected components."""
    from staylens.operators.episodes import readmission_episodes as episodes
    from staylens.session import shared_dir
    shared_dir(spark)
    return episodes(Batch(spark, data_dir).pairs)


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, sentinel-recoded feature table as Parquet; return it read back."""
    return _export_rows(spark, data_dir)


def sample_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-percent key-digit sample of the export; return it read back."""
    return _export_rows(spark, data_dir, sample=True)


def preprocessed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export prepared for a learner: identifiers dropped, measures as doubles,
    right-open age bins, sentinels recoded."""
    return export_ops.preprocess(_export_rows(spark, data_dir))


def full_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch into a new run folder; return each output's row count."""
    from staylens.plans.pipeline import run_full_pipeline
    outputs = run_full_pipeline(spark, data_dir, run_folder(spark, "pipeline"))
    return spark.createDataFrame([(name, *output) for name, output in outputs.items()],
                                 "output string, path string, row_count bigint")
