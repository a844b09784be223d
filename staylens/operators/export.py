"""Typing, recoding and preparing the feature table for export and training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.flags import AGE_BINS, age_bins
from staylens.functions.sentinels import recode_sentinel
from staylens.operators.features import (FREQUENCY_COLUMNS, HOSPITAL_COLUMNS,
                                         RECENCY_COLUMNS, SEVERITY_COLUMNS, STAY_COLUMNS)
from staylens.functions.flags import AGE_BANDS, MDC_FLAGS

IDENTIFIERS = ["hosp_nrd", "key_nrd"]
LABEL = "target"

_INT64 = {"key_nrd", "totchg", "n_disc_u", "s_disc_u", "total_disc", "pir_totalchg",
          "pif_totalchg"}
_INT32 = {"hosp_nrd"}
_INT16 = ({"los", "nrd_stratum", "n_hosp_u", "pir_los", "pif_los"}
          | {f"prday{i}" for i in range(1, 16)})
# Unsigned 8-bit columns; Spark has no unsigned types, so they widen to 16 bits.
_UINT8 = ({"s_hosp_u", "medsurgflag_m", "pif_i10_ndx"} | {n for _, n in MDC_FLAGS}
          | {n for n, _, _ in AGE_BANDS})


def _export_type(name: str) -> str:
    if name in _INT64:
        return "bigint"
    # History counts and sums grow with a patient's stays.
    if name in _INT32 or name.startswith(("pir_", "pif_")):
        return "int"
    if name in _INT16 or name in _UINT8:
        return "smallint"
    return "tinyint"


EXPORT_COLUMNS = (STAY_COLUMNS + HOSPITAL_COLUMNS + SEVERITY_COLUMNS + ["medsurgflag_m"]
                  + [n for _, n in MDC_FLAGS] + RECENCY_COLUMNS + FREQUENCY_COLUMNS
                  + [n for n, _, _ in AGE_BANDS])
EXPORT_TYPES: dict[str, str] = {name: _export_type(name) for name in EXPORT_COLUMNS}


def apply_dtypes(df: DataFrame, dtypes: dict[str, str] = EXPORT_TYPES,
                 overflow_to_null: bool = False) -> DataFrame:
    """Select the columns by name in ``dtypes`` order and narrow their types.

    A value that does not fit its type fails the job, or becomes NULL with
    ``overflow_to_null``.  NULLs stay NULL.
    """
    cast = (lambda c, t: F.col(c).try_cast(t)) if overflow_to_null else (
        lambda c, t: F.col(c).cast(t))
    return df.select(*[cast(c, t).alias(c) for c, t in dtypes.items()])


def recode_sentinels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Recode sentinels in every (or the given) integer column, keeping types."""
    columns = df.columns if columns is None else columns
    types = dict(df.dtypes)
    return df.select(*[
        recode_sentinel(F.col(c)).cast(types[c]).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def export_frame(features: DataFrame, overflow_to_null: bool = False) -> DataFrame:
    """Typed and recoded export rows: narrowing casts, then sentinel recoding."""
    return recode_sentinels(apply_dtypes(features, EXPORT_TYPES, overflow_to_null))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Snappy Parquet without any index column; an existing ``path`` is an
    error unless ``mode`` says otherwise."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def training_scan(spark, path: str) -> DataFrame:
    """Read an export for training: identifiers dropped, ``target`` kept as a column.

    A path that does not exist is an error.
    """
    return spark.read.parquet(path).drop(*IDENTIFIERS)


FLOAT_COLUMNS = (["los", "pl_nchs"] + [f"prday{i}" for i in range(1, 16)]
                 + ["totchg", "pir_totalchg", "pif_totalchg"])


def prepare_features(df: DataFrame) -> DataFrame:
    """Drop both identifiers and turn measurement columns into doubles."""
    out = df.drop(*IDENTIFIERS)
    return out.withColumns({c: F.col(c).cast("double") for c in FLOAT_COLUMNS if c in out.columns})


def preprocess(df: DataFrame) -> DataFrame:
    """Preparation, right-open age bins, then sentinel recoding, in that order."""
    out = prepare_features(df)
    bins = age_bins(F.col("age"))
    names = [n for n, _, _ in AGE_BINS]
    out = out.select(*[c for c in out.columns if c not in names], *bins)
    return out.select(*[
        (recode_sentinel(F.col(c)).cast(t) if t != "string" else F.col(c)).alias(c)
        for c, t in out.dtypes])
