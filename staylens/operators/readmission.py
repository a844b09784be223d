"""Forward 30-day rule: readmission pairs, labels and labelled stays.

A stay *a* is followed by a readmission *b* when both belong to the same
(non-NULL, exact-text) patient link, *b* is admitted after *a*, *b* begins 1
to 30 days after *a*'s discharge (``b.day - a.day - a.los``), *a*'s patient
did not die (``died <> 1``) and *b* is not elective (``elective <> 1``).
Every qualifying later stay pairs, not just the next one, and sentinel
values are compared as plain numbers.  A NULL in any compared value fails
its condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.codes import pad_stay_codes
from staylens.operators.intervals import BUCKET, interval_join
from staylens.operators.stays import DAY, KEY, PATIENT, distinct_stays

READMIT_KEY = "readmit_key_nrd"
TARGET = "target"
#: Fewest and most days from a discharge to a readmission.
READMIT_GAPS = (1, 30)


def _gap(later_day: Column, earlier_day: Column, earlier_los: Column) -> Column:
    return (later_day.cast("long") - earlier_day.cast("long") - earlier_los.cast("long"))


def readmission_pairs(stays: DataFrame, min_gap: int = READMIT_GAPS[0], max_gap: int = READMIT_GAPS[1],
                      with_gap: bool = False, details: tuple[str, ...] = ()) -> DataFrame:
    """All (stay, later unplanned stay) pairs within the readmission window.

    Returns ``key_nrd``, ``readmit_key_nrd`` (and ``gap`` if asked), one row per
    distinct pair.  ``details`` names stay columns to add for both stays, as
    ``first_<name>`` and ``readmit_<name>``.  Repeated deliveries of a stay are
    removed after the join, inside the join's own partitions, so the whole
    operator costs one shuffle.
    """
    first = stays.where(F.col("died") != 1).select(
        F.col(KEY).alias("a_key"), F.col(PATIENT).alias("a_link"),
        F.col(DAY).alias("a_day"), F.col("los").alias("a_los"),
        *[F.col(c).alias(f"first_{c}") for c in details])
    discharge = F.col("a_day").cast("long") + F.col("a_los").cast("long")
    first = first.select(
        "*",
        F.greatest(F.col("a_day").cast("long") + 1, discharge + min_gap).alias("a_lo"),
        (discharge + max_gap).alias("a_hi"))
    later = stays.where(F.col("elective") != 1).select(
        F.col(KEY).alias("b_key"), F.col(PATIENT).alias("b_link"),
        F.col(DAY).alias("b_day"), *[F.col(c).alias(f"readmit_{c}") for c in details])
    # hi - lo <= max_gap - min_gap: the window itself bounds every interval.
    joined = interval_join(first, later, interval_entity="a_link", lo="a_lo", hi="a_hi",
                           point_entity="b_link", point="b_day")
    joined = joined.where(F.col("a_key") != F.col("b_key"))
    pairs = joined.dropDuplicates(["b_link", BUCKET, "a_key", "b_key"])
    cols = [F.col("a_key").alias(KEY), F.col("b_key").alias(READMIT_KEY)]
    if with_gap:
        cols.append(_gap(F.col("b_day"), F.col("a_day"), F.col("a_los")).cast("int").alias("gap"))
    cols += [F.col(f"{side}_{c}") for c in details for side in ("first", "readmit")]
    return pairs.select(*cols)


def readmission_label(stays: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``key_nrd`` and ``target``: 1 if the stay is the first stay of any pair.

    The label is never NULL; being a readmission oneself does not count.
    """
    if pairs is None:
        pairs = readmission_pairs(stays)
    keys = stays.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return attach_label(keys, pairs)


def attach_label(stays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``target`` to distinct stays by an existence join on ``key_nrd``."""
    positive = pairs.select(F.col(KEY).alias("_pos_key")).distinct()
    out = stays.join(positive, F.col(KEY) == F.col("_pos_key"), "left")
    return out.select(*stays.columns,
                      F.col("_pos_key").isNotNull().cast("int").alias(TARGET))


def labelled_stays(stays: DataFrame, pad_drg: bool = True) -> DataFrame:
    """Distinct stays with their ``target`` and, by default, padded ``drg``.

    Stays with a NULL key drop out, as in an inner join on the key.
    """
    unique = distinct_stays(stays.where(F.col(KEY).isNotNull()))
    out = attach_label(unique, readmission_pairs(stays))
    if pad_drg:
        out = out.withColumn("drg", pad_stay_codes(F.col("drg")))
    return out
