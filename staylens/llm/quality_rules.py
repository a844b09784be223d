"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a text when one of its ratios (symbols, repeated words,
capitals, ...) exceeds a cutoff.  Each stratum, such as a language, has cutoffs
of its own:

1. One half of its good documents gives candidate cutoffs, from loose to
   strict: the same quantile of every ratio.
2. On the other half, an exact binomial test asks whether the share of good
   documents that the candidate rejects is below ``risk``.  Candidates are tested
   in order and the last one before the first failure is taken, which needs no
   correction among them.  The error level is divided by the number of strata.

With a probability of at least ``1 - level``, no stratum loses more than
``risk`` of its good documents to the rules.  A stratum with too few labels to
certify anything has no cutoffs and keeps all that passes the fixed rules.

Defined results: a null text has no words and fails the fixed rules; a null
stratum is a stratum; repeated labels of a document count as good only if all are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.statistics import COUNTS, RATIOS, ratio_columns, text_statistics
from staylens.session import run_folder

MIN_WORDS = 50
REPEAT_PERCENT = 50
QUANTILES = (1.0, 0.9995, 0.999, 0.998, 0.997, 0.996, 0.995, 0.994, 0.993, 0.992, 0.991, 0.99)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` hits in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    base = math.lgamma(n + 1)
    return min(1.0, math.fsum(math.exp(
        base - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
        for i in range(k + 1)))


def certified_cutoffs(good: DataFrame, risk: float, level: float) -> DataFrame:
    """(``stratum``, ``cutoffs``) from good documents with columns ``stratum``, ``half`` and :data:`RATIOS`.

    Strata are few: one row for each is gathered.
    """
    spark = good.sparkSession
    quantiles = good.where("half = 0").groupBy("stratum").agg(
        *[F.percentile(r, F.array(*map(F.lit, QUANTILES))).alias(r) for r in RATIOS])
    tested = good.where("half = 1").alias("g").join(
        quantiles.alias("q"), F.col("g.stratum").eqNullSafe(F.col("q.stratum")))

    def rejected(i: int):
        return F.greatest(*[(F.col(f"g.{r}") > F.col(f"q.{r}")[i]).cast("int") for r in RATIOS])

    counts = tested.groupBy(F.col("g.stratum").alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(rejected(i)).alias(f"k{i}") for i in range(len(QUANTILES))])
    cutoffs = {r.stratum: r for r in quantiles.collect()}
    rows, found = [], counts.collect()
    for r in found:
        passed = -1
        while passed + 1 < len(QUANTILES) and \
                binomial_tail(r[f"k{passed + 1}"], r.n, risk) <= level / len(found):
            passed += 1
        if passed >= 0:
            rows.append((r.stratum, {c: float(cutoffs[r.stratum][c][passed]) for c in RATIOS}))
    return spark.createDataFrame(rows, "stratum string, cutoffs map<string, double>")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", risk: float = 0.02, level: float = 0.05) -> DataFrame:
    """(``id``, counts, ``base_failed``, ``kept``) for each row of ``docs``.

    ``labels`` has the id column and ``quality``, 1 for good documents.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                      F.col(stratum_col).cast("string").alias("stratum"))
    path = run_folder(docs.sparkSession, "statistics")
    text_statistics(own).write.parquet(path)
    stats = docs.sparkSession.read.parquet(path).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {REPEAT_PERCENT} * n_words")) \
        .withColumns(ratio_columns())
    judged = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("quality"))
    good = stats.where("not base_failed").join(judged.where("quality = 1").select("id"), "id") \
        .select("stratum", F.pmod(F.xxhash64("id"), F.lit(2)).alias("half"), *RATIOS)
    cutoffs = certified_cutoffs(good, risk, level).withColumnRenamed("stratum", "s")
    ruled = stats.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("s")), "left")
    exceeded = [F.coalesce(F.col(r) > F.col("cutoffs")[r], F.lit(False)) for r in RATIOS]
    fails = F.greatest(*[e.cast("int") for e in exceeded]) == 1
    return ruled.select("id", *COUNTS, "base_failed", (~F.col("base_failed") & ~fails).alias("kept"))
