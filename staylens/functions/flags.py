"""One-hot flags: looked-up category codes and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Major diagnostic category codes '0' to '25' and '.', with their flag names.
MDC_FLAGS = [
    ("0", "mdc_notassign"), ("1", "mdc_nervous"), ("2", "mdc_eye"), ("3", "mdc_entm"),
    ("4", "mdc_respiratory"), ("5", "mdc_circulatory"), ("6", "mdc_digestive"),
    ("7", "mdc_hepatobiliary"), ("8", "mdc_musculoskeletal"), ("9", "mdc_skin"),
    ("10", "mdc_endocrine"), ("11", "mdc_kidneyurinary"), ("12", "mdc_malereprod"),
    ("13", "mdc_femalereprod"), ("14", "mdc_pregnancy"), ("15", "mdc_newborns"),
    ("16", "mdc_blood"), ("17", "mdc_myeloproliferative"), ("18", "mdc_infectparasitic"),
    ("19", "mdc_mental"), ("20", "mdc_alcoholdrug"), ("21", "mdc_poisoning"),
    ("22", "mdc_burns"), ("23", "mdc_hlthsvcs"), ("24", "mdc_multitrauma"),
    ("25", "mdc_hiv"), (".", "mdc_missing"),
]

# Inclusive age bands of the feature table; the last is open-ended.
AGE_BANDS = [("4-18", 4, 18), ("19-36", 19, 36), ("37-54", 37, 54), ("55-72", 55, 72),
             ("73+", 73, None)]

# Right-open age bins of the preprocessing step (edges 0, 4, 19, 37, 55, 73, 90);
# the first bin is dropped from the one-hot columns and age 90 is in no bin.
AGE_BINS = [("5-18", 4, 19), ("19-36", 19, 37), ("37-54", 37, 55), ("55-72", 55, 73),
            ("73+", 73, 90)]


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (also for NULL)."""
    return F.when(cond, 1).otherwise(0)


def mdc_flags(looked_up_mdc: Column) -> list[Column]:
    """The 27 category flags of a looked-up MDC; NULL or unknown gives all zeros."""
    return [flag(looked_up_mdc == code).alias(name) for code, name in MDC_FLAGS]


def age_bands(age: Column) -> list[Column]:
    """Five inclusive band flags; under 4 or NULL gives all zeros."""
    out = []
    for name, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        out.append(flag(cond).alias(name))
    return out


def age_bins(age: Column) -> list[Column]:
    """Five right-open bin flags of the preprocessing step."""
    return [flag((age >= lo) & (age < hi)).cast("tinyint").alias(name)
            for name, lo, hi in AGE_BINS]


def age_band_label(age: Column) -> Column:
    """Band name of an age: '0-3', the five bands above, NULL for negative or NULL."""
    expr = F.when(age.between(0, 3), "0-3")
    for name, lo, hi in AGE_BANDS:
        expr = expr.when(age >= lo if hi is None else age.between(lo, hi), name)
    return expr
