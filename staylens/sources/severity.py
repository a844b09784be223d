"""Severity lines to typed records, with a quarantine or an all-or-nothing load.

A delivered line holds five comma-separated integer fields: ``aprdrg``,
``aprdrg_risk_mortality``, ``aprdrg_severity``, ``hosp_nrd``, ``key_nrd``.  An
empty field is NULL and one trailing carriage return is ignored.  A field is
valid when it is empty or an optional minus sign followed by decimal digits
that fit a 64-bit integer; quotes, spaces, decimal points and words are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import SEVERITY_FIELDS

FIELDS = [name for name, _ in SEVERITY_FIELDS]
INTEGER_TEXT = r"\A-?[0-9]+\z"
#: A line of integers and empty fields.  Only numbers of 19 digits and more can miss 64 bits.
INTEGERS_LINE = r"\A(?:-?[0-9]+)?(?:,(?:-?[0-9]+)?){%d}\r?\z" % (len(FIELDS) - 1)
LONG_NUMBER = "[0-9]{19}"


def _body(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(line)


def parse_severity_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when well-formed)."""
    parts = F.split(_body(F.col("line")), ",", -1)
    field = [F.get(F.col("_parts"), i) for i in range(len(FIELDS))]
    value = [F.when(f != "", f.try_cast("long")) for f in field]
    bad_text = [(f != "") & ~f.rlike(INTEGER_TEXT) for f in field]
    too_big = [(f != "") & f.rlike(INTEGER_TEXT) & v.isNull() for f, v in zip(field, value)]
    n = F.size(F.col("_parts"))
    reason = (
        F.when(n != len(FIELDS), F.format_string("expected %d fields, found %d", F.lit(len(FIELDS)), n))
        .when(F.greatest(*bad_text), F.lit("field is not an integer"))
        .when(F.greatest(*too_big), F.lit("integer does not fit 64 bits")))
    return lines.select("line", parts.alias("_parts")).select(
        "line", reason.alias("reason"),
        *[F.when(n == len(FIELDS), v).alias(name) for v, name in zip(value, FIELDS)])


def severity_records(lines: DataFrame) -> DataFrame:
    """Typed records of the well-formed lines; repeated lines stay repeated.

    One look at the whole line settles nearly all of them.  The reason, which takes every
    field apart several times, is only worked out for lines with very long numbers.
    """
    line = F.col("line")
    parsed = parse_severity_lines(lines.where(line.rlike(INTEGERS_LINE)))
    return parsed.where(~line.rlike(LONG_NUMBER) | F.col("reason").isNull()).select(*FIELDS)


def severity_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines, unchanged, with the reason they were set aside."""
    return parse_severity_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def store_severity(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write records and quarantine in one pass; return both, read back.

    The parsed lines are written once, partitioned by ``well_formed``, so the
    text is scanned and split a single time.
    """
    parsed = parse_severity_lines(lines).withColumn("well_formed", F.col("reason").isNull())
    parsed.write.partitionBy("well_formed").parquet(path)
    stored = spark.read.parquet(path)
    ok = F.col("well_formed").cast("boolean")
    records = stored.where(ok).select(*FIELDS)
    quarantine = stored.where(~ok).select("line", "reason")
    return records, quarantine


def strict_severity(lines: DataFrame) -> DataFrame:
    """All lines as records, failing the whole job at the first malformed line.

    The check is a filter over every line, so column pruning by a later step
    cannot skip it; the error quotes the offending line.
    """
    parsed = parse_severity_lines(lines)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed severity line ("), F.col("reason"),
                               F.lit("): "), F.col("line")))).otherwise(F.lit(True))
    return parsed.where(guard.cast("boolean")).select(*FIELDS)


def load_severity_strict(spark: SparkSession, lines: DataFrame, path: str,
                         mode: str = "errorifexists") -> DataFrame:
    """All-or-nothing load: validate every line first, then write the table.

    A malformed line raises before anything is written, so an existing table
    at ``path`` is never replaced by a failed load.
    """
    bad = severity_quarantine(lines).limit(1).collect()
    if bad:
        raise ValueError(f"malformed severity line ({bad[0].reason}): {bad[0].line!r}")
    strict_severity(lines).write.mode(mode).parquet(path)
    return spark.read.parquet(path)
