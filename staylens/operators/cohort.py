"""Row filters: index eligibility, the modelling cohort and the key sample.

The three survival tests differ on purpose: labels use ``died <> 1``, index
eligibility ``dispuniform <> 20`` and the cohort ``died = 0``.  A NULL fails
every comparison, and sentinel values pass or fail as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.stays import PATIENT

EXCLUDED_MONTHS = (1, 12)
DIED_DISPOSITION = 20


def _month_ok() -> Column:
    return ~F.col("dmonth").isin(*EXCLUDED_MONTHS)


def index_eligible() -> Column:
    """Stays that may be index stays for history features."""
    return _month_ok() & (F.col("dispuniform") != DIED_DISPOSITION)


def in_cohort() -> Column:
    """Labelled stays discharged February to November of patients who lived."""
    return _month_ok() & (F.col("died") == 0)


def index_eligibility(stays: DataFrame) -> DataFrame:
    """Stays that may serve as index stays (not January/December, not died)."""
    return stays.where(index_eligible())


def cohort_filter(labelled: DataFrame) -> DataFrame:
    """The modelling cohort; apply after labels and history are computed."""
    return labelled.where(in_cohort())


def key_digit_sample(df: DataFrame, digits: str = "13", start: int = 8) -> DataFrame:
    """Repeatable sample: key characters ``start`` and ``start + 1`` equal ``digits``.

    Counting starts at 1 from the left of the decimal key text, so keys shorter
    than ``start + 1`` characters never qualify.  Not random: the same keys
    qualify on every run and in every subset of the data.
    """
    text = F.col("key_nrd").cast("string")
    return df.where(F.substring(text, start, len(digits)) == F.lit(digits))


def sampled_patients(stays: DataFrame) -> DataFrame:
    """The patient links of all stays in the key sample, each once."""
    return key_digit_sample(stays).select(PATIENT).distinct()
