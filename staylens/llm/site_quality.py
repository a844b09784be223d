"""Document quality from a classifier and from where the document was found.

A logistic model reads a document's own statistics.  Its probabilities are then
averaged by site and by path within the site.  A site's mean is shrunk towards
the mean of all documents, and a path's towards its site's, by an amount that the
data set: the less sites differ, and the fewer documents one has, the more of the
general level it gets.  A document's log odds are the classifier's plus the
difference between its path's level and the general one.

Defined results: a null or empty text is scored by its (zero) statistics; null
sites and paths are groups of their own; without labels of both kinds every
document scores 0.5 and is kept.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.statistics import ratio_columns, text_statistics
from staylens.session import run_folder

FEATURES = ("f_symbols", "f_marks", "f_upper", "f_repeats", "f_dup_lines", "f_length",
            "g_symbols", "g_marks", "g_upper", "g_repeats", "g_short")


def _features() -> dict[str, Column]:
    """Ratios, their square roots (small values tell much), and the text's length."""
    found = {f"f_{c}": F.col(c) for c in ("symbols", "marks", "upper", "repeats", "dup_lines")}
    found |= {f"g_{c}": F.sqrt(c) for c in ("symbols", "marks", "upper", "repeats")}
    return found | {"f_length": F.log1p("n_words"), "g_short": (F.col("n_words") < 20).cast("double")}


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def shrunk_levels(scored: DataFrame, keys: list[str], prior: DataFrame, prior_keys: list[str]) -> DataFrame:
    """(``keys``, ``level``): each group's mean of ``p``, shrunk towards its parent's ``level``.

    The weight of the parent, in documents, is the variance within groups
    over the variance between them, by the method of moments.
    """
    sums = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("m"), F.var_pop("p").alias("v"))
    match = [F.col(f"g.{k}").eqNullSafe(F.col(f"q.{k}")) for k in prior_keys] or [F.lit(True)]
    joined = sums.alias("g").join(prior.alias("q"), match).select(*[F.col(f"g.{k}") for k in keys], "n", "m", "v", "level")
    moments = joined.agg(
        F.sum(F.col("n") * F.col("v")).alias("within"), F.sum("n").alias("total"),
        F.sum(F.col("n") * (F.col("m") - F.col("level")) ** 2).alias("between"), F.count(F.lit(1)).alias("groups")).first()
    if not moments.total:
        return joined.select(*keys, "level")
    within = moments.within / moments.total
    between = max((moments.between - moments.groups * within) / moments.total, 1e-9)
    weight = max(within / between, 1.0)
    return joined.select(*keys, ((F.col("n") * F.col("m") + weight * F.col("level")) / (F.col("n") + weight)).alias("level"))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", path_col: str = "lang", threshold: float = 0.5) -> DataFrame:
    """(``id``, ``digest``, ``document_score``, ``site_level``, ``score``, ``kept``) for each row of ``docs``.

    ``labels`` has the id column and ``quality``, 1 for good and 0 for bad
    documents.  ``digest`` is Spark's ``hash`` of the text: rows that share an id but
    not their text are told apart by it.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"),
                      F.col(path_col).alias("path"), F.hash(F.col(text_col)).alias("digest"))
    path = run_folder(spark, "quality")
    text_statistics(own).write.parquet(path)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spark.read.parquet(path).withColumns(ratio_columns()).withColumns(_features())) \
        .select("id", "digest", "site", "path", "features")
    judged = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").cast("double").alias("label")).where("label in (0, 1)")
    train = vectors.join(judged, "id")
    kinds = train.select("label").distinct().count()
    if kinds == 2:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(train.select("features", "label"))
        scored = model.transform(vectors).withColumn("p", vector_to_array("probability")[1])
    else:
        scored = vectors.withColumn("p", F.lit(0.5))
    scored = scored.select("id", "digest", "site", "path", "p")
    general = scored.agg(F.avg("p").alias("level"))
    sites = shrunk_levels(scored, ["site"], general, [])
    paths = shrunk_levels(scored, ["site", "path"], sites, ["site"]).withColumnRenamed("level", "site_level")
    overall = general.first().level
    placed = scored.alias("d").join(paths.alias("s"), F.col("d.site").eqNullSafe(F.col("s.site"))
                                    & F.col("d.path").eqNullSafe(F.col("s.path"))).select("d.*", "site_level")
    odds = _logit(F.col("p")) + _logit(F.col("site_level")) - _logit(F.lit(0.5 if overall is None else overall))
    return placed.select("id", "digest", F.col("p").alias("document_score"), "site_level",
                         (1 / (1 + F.exp(-odds))).alias("score")) \
        .withColumn("kept", F.col("score") >= threshold)
