"""Reports, code attributes and quality checks against DuckDB."""

from __future__ import annotations

import os

import pytest
from staylens.plans import jobs

NAMES = ["cohort_filter", "index_eligibility", "key_digit_sample", "sentinel_recode",
         "readmission_rate_by_drg", "readmission_rate_by_mdc", "readmission_rate_by_payer",
         "readmission_rate_by_month", "readmission_rate_by_age_band",
         "readmission_rate_by_hospital_type", "readmission_rate_by_severity",
         "days_to_readmission",
         "other_hospital_readmissions", "drg_transitions", "top_patients_by_stays",
         "unmatched_hospitals", "unmatched_codes", "repeated_stay_rows", "severity_coverage",
         "enrich_stays", "mdc_name_lookup", "stay_code_attributes", "code_flags",
         "hospital_standardized_ratio", "national_readmission_estimates"]


def test_expected_readmissions_add_up_to_the_observed(spark, medium_dir):
    rows = jobs.hospital_standardized_ratio(spark, medium_dir).collect()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.observed for r in rows))


def test_stage_counts_agree_with_the_jobs(spark, small_dir):
    counts = {r.stage: r.row_count for r in jobs.stage_counts(spark, small_dir).collect()}
    assert counts["readmission_pairs"] == jobs.readmission_pairs(spark, small_dir).count()
    assert counts["prior_stays"] == jobs.prior_stays(spark, small_dir).count()
    assert counts["prior_frequency"] == jobs.prior_frequency(spark, small_dir).count()
    assert counts["prior_recency"] == jobs.prior_recency(spark, small_dir).count()
    assert counts["cohort"] == jobs.cohort_filter(spark, small_dir).count()
    assert counts["stays"] == jobs.readmission_label(spark, small_dir).count()
    assert counts["sample"] <= counts["cohort"] <= counts["stays"]
