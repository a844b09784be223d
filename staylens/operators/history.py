"""Backward 30-day rule: prior stays and the history features built on them.

An index stay (eligible by :func:`staylens.operators.cohort.index_eligible`)
is paired with every other stay of the same patient that began no later and
was discharged at most 30 days before the index admission
(``gap = index.day - prior.day - prior.los <= 30``).  Without a lower bound on
the gap, overlapping stays count and two stays on one day are each other's
prior stays; the *completed* variant adds ``gap >= 0``.  Any stay can be a
prior stay.

:func:`prior_stays` lists the pairs.  The history measures never form them:

- :func:`prior_frequency` adds each stay's values on its admission day, takes them
  away 30 days after its discharge, and reads the running sums at each index stay.
- :func:`prior_recency` first finds, for each day of a patient, the two best groups of
  equal prior stays, and then measures only the groups that some index stay needs.

Both merge what one patient has on one day before anything else, so a patient link
that a large part of all records shares costs no more than its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.cohort import index_eligible
from staylens.operators.intervals import BUCKET, interval_join
from staylens.operators.measures import MEASURE_NAMES, PLAIN_SUMS, PRIOR_INPUTS, measure_values
from staylens.operators.stays import DAY, KEY, PATIENT, distinct_stays

MAX_GAP = 30
FREQUENCY_PREFIX = "pif_"
RECENCY_PREFIX = "pir_"
RECENCY_DESCRIPTORS = ["pir_ncs_day_disch", "pir_pv_day", "pir_curr_drg", "pir_prev_drg",
                       "pir_drg_match", "pir_mostrecent_admit", "pir_days_between",
                       "pir_target"]


def prior_pairs(stays: DataFrame, min_gap: int | None = None,
                max_gap: int = MAX_GAP) -> DataFrame:
    """(``key_nrd``, ``prior_key_nrd``, ``gap``) over distinct stays.

    ``min_gap=None`` gives all prior stays; ``min_gap=0`` the completed ones.
    """
    day = F.col(DAY).cast("long")
    discharge = day + F.col("los").cast("long")
    # From the first to the last index day that can follow a stay.
    lo = day if min_gap is None else F.greatest(day, discharge + min_gap)
    unique = distinct_stays(stays)
    prior = unique.select(F.col(KEY).alias("p_key"), F.col(PATIENT).alias("p_link"),
                          lo.alias("p_lo"), (discharge + max_gap).alias("p_hi"), discharge.alias("p_end"))
    index = unique.where(index_eligible()).select(
        F.col(KEY).alias("i_key"), F.col(PATIENT).alias("i_link"), day.alias("i_day"))
    days = stays.agg(F.min(DAY), F.max(DAY)).first() if min_gap is None else None
    pairs = interval_join(prior, index, interval_entity="p_link", lo="p_lo", hi="p_hi",
                          point_entity="i_link", point="i_day", days=days and (days[0] or 0, days[1] or 0))
    return pairs.where(F.col("i_key") != F.col("p_key")).select(
        F.col("i_key").alias(KEY), F.col("p_key").alias("prior_key_nrd"),
        (F.col("i_day") - F.col("p_end")).cast("int").alias("gap"))


def prior_stays(stays: DataFrame) -> DataFrame:
    """Every prior stay of each eligible index stay, overlapping ones included."""
    return prior_pairs(stays, None)


def prior_completed_stays(stays: DataFrame) -> DataFrame:
    """Prior stays discharged 0 to 30 days before the index admission."""
    return prior_pairs(stays, 0)


def _with_flags(stays: DataFrame, msf_lookup: DataFrame) -> DataFrame:
    """Add how often the lookup lists a stay's (version, DRG), at least once, and how
    often as medical and as surgical.  A stay counts as often as its code is listed."""
    lookup = msf_lookup.groupBy(F.col("drgver").alias("_lv"), F.col("drg").alias("_ld")).agg(
        F.count("*").alias("_listed"), F.count_if(F.col("msf") == "M").alias("_medical"),
        F.count_if(F.col("msf") == "P").alias("_surgical"))
    joined = stays.join(lookup, (F.col("drgver") == F.col("_lv")) & (F.col("drg") == F.col("_ld")), "left")
    return joined.drop("_lv", "_ld").fillna({"_listed": 1, "_medical": 0, "_surgical": 0})


FLAGS = ["_listed", "_medical", "_surgical"]
INPUTS = [c for c in PRIOR_INPUTS if c != "msf"] + FLAGS


def _values(prefix: str = "") -> dict[str, str]:
    """What a stay adds to each measure but the number of hospitals, as SQL."""
    flags = {"visits": f"{prefix}_listed", "msf_m": f"{prefix}_medical", "msf_p": f"{prefix}_surgical"}
    return {name: flags.get(name, f"({value}) * {prefix}_listed")
            for name, value in measure_values(lambda c: "NULL" if c == "msf" else prefix + c).items()}


def _sums(sign: str = "1") -> dict[str, str]:
    """Sums of all values, and of each plain sum's known values, for a set of stays."""
    values = _values()
    return ({name: f"sum({sign} * coalesce({v}, 0))" for name, v in values.items()}
            | {f"_n_{name}": f"sum(if({values[name]} IS NULL, 0, {sign}))" for name in PLAIN_SUMS})


SUMS = list(_sums())


def _without_own(own: str) -> list[str]:
    """The measures of a set of stays, less the stay itself where it is ``own``.

    Columns named like a measure hold the set's sums, ``_n_`` before a name the number
    of known values, ``hosp_nrd`` the hospitals and ``_here`` the stays at this one.
    """
    out = []
    for name, value in _values("i_").items():
        left = f"{name} - if({own}, coalesce({value}, 0), 0)"
        if name in PLAIN_SUMS:
            left = f"if(_n_{name} > if({own} AND {value} IS NOT NULL, 1, 0), {left}, NULL)"
        out.append(f"{left} AS {name}")
    alone = f"{own} AND i_hosp_nrd IS NOT NULL AND _here = i__listed"
    return [*out, f"hosp_nrd - if({alone}, 1, 0) AS hosp_nrd"]


SO_FAR = f"OVER (PARTITION BY {PATIENT} ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _changes(stays: DataFrame) -> DataFrame:
    """A stay's start (``sign`` 1) on its admission day and its end (-1) once it is no
    prior stay any more.  A stay that never is one has an empty start (0), to be read by
    index stays of that day."""
    start = F.struct("at", F.col("counts").cast("int").alias("sign"))
    end = F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    return stays.withColumn("c", F.explode(F.when(F.col("counts"), F.array(start, end)).otherwise(F.array(start))))


def _patients_with_history(stays: DataFrame) -> DataFrame:
    """Patients for whom some day has a prior stay other than its only index stay."""
    daily = _changes(stays).groupBy(PATIENT, F.col("c.at").alias("at")).agg(
        F.sum("c.sign").alias("n"), F.count_if(F.col("c.sign") == 0).alias("uncounted"))
    total = daily.select(PATIENT, "uncounted", F.expr(f"sum(n) {SO_FAR}").alias("n"))
    return total.where("n > 1 OR uncounted > 0 AND n > 0").select(F.col(PATIENT).alias("_link")).distinct()


def prior_frequency(labelled: DataFrame, msf_lookup: DataFrame) -> DataFrame:
    """The 84 measures over all prior stays of each eligible index stay.

    ``labelled`` holds distinct stays (with padded DRGs).  One row per index
    stay that has at least one prior stay: ``nrd_visitlink``, ``key_nrd`` and
    the ``pif_`` measures.
    """
    day = F.col(DAY).cast("long")
    until = day + F.col("los").cast("long") + MAX_GAP + 1
    stays = labelled.where(F.col(PATIENT).isNotNull() & F.col(DAY).isNotNull()).withColumns(
        {"at": day, "until": until, "counts": F.coalesce(until > day, F.lit(False)), "index": index_eligible()})
    # Most patients have no history; they leave before the many sums.
    stays = stays.join(_patients_with_history(stays), F.col(PATIENT) == F.col("_link"), "left_semi")
    stays = _with_flags(stays, msf_lookup).select(KEY, PATIENT, "at", "until", "counts", "index", *INPUTS)

    daily = _changes(stays).groupBy(PATIENT, F.col("hosp_nrd").alias("_hospital"), F.col("c.at").alias("at")).agg(
        *[F.expr(f"{total} AS {name}") for name, total in _sums("c.sign").items()])
    here = F.sum("visits").over(Window.partitionBy(PATIENT, "_hospital").orderBy("at"))
    running = daily.withColumn("_here", here).withColumn("hosp_nrd", F.expr(
        "if(_hospital IS NULL, 0, int(_here > 0) - int(_here > visits))")).selectExpr(
        f"{PATIENT} AS _link", "_hospital", "at AS _at", "_here",
        *[f"sum({c}) {SO_FAR} AS {c}" for c in [*SUMS, "hosp_nrd"]])

    index = stays.where("index").selectExpr(PATIENT, KEY, "at", "counts", *[f"{c} AS i_{c}" for c in INPUTS])
    found = index.join(running, (F.col(PATIENT) == F.col("_link")) & (F.col("at") == F.col("_at"))
                       & F.col("i_hosp_nrd").eqNullSafe(F.col("_hospital")))
    return found.selectExpr(PATIENT, KEY, *_without_own("counts")).where(F.col("visits") > 0) \
        .selectExpr(PATIENT, KEY, *[f"{c} AS {FREQUENCY_PREFIX}{c}" for c in MEASURE_NAMES])


GROUP = ["g_link", "g_day", "g_end", "g_drg"]


def _group_sums(stays: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sums of each wanted group of equal stays, on one row per hospital of it."""
    members = stays.join(wanted, (F.col(PATIENT) == F.col("g_link")) & (F.col("i_day") == F.col("g_day"))
                         & (F.col("i_end") == F.col("g_end")) & F.col("drg").eqNullSafe(F.col("g_drg")), "left_semi")
    here = members.groupBy(F.col(PATIENT).alias("g_link"), F.col("i_day").alias("g_day"), F.col("i_end").alias("g_end"),
                           F.col("drg").alias("g_drg"), F.col("hosp_nrd").alias("_hospital")).agg(
        *[F.expr(f"{total} AS {name}") for name, total in _sums().items()])
    group = f"OVER (PARTITION BY {', '.join(GROUP)})"
    return here.selectExpr(*GROUP, "_hospital", "visits AS _here", f"count(_hospital) {group} AS hosp_nrd",
                           *[f"sum({c}) {group} AS {c}" for c in SUMS])


def prior_recency(labelled: DataFrame, msf_lookup: DataFrame,
                  per_stay: bool = False) -> DataFrame:
    """The 84 measures over the most recent completed prior stays.

    Completed prior stays (gap 0 to 30) are grouped by index stay and by the
    prior stay's admission day, DRG and gap, so equal prior stays merge and
    ``pir_visits`` can exceed 1.  Of these groups one row is kept per
    (patient, index admission day), or per index stay with ``per_stay``: the
    latest prior admission, then the lowest index key, the smallest gap and
    the lowest prior DRG (NULL last).  Two index stays of one patient on one
    day therefore yield a single row unless ``per_stay`` is set.
    """
    day = F.col(DAY).cast("long")
    stays = _with_flags(labelled, msf_lookup).where(F.col(PATIENT).isNotNull() & F.col(DAY).isNotNull()) \
        .withColumns({"i_day": day, "i_end": day + F.col("los").cast("long")})

    # Groups of equal stays, and of those that end on one day the first two: an index
    # stay may be the only one of the first.
    start = F.greatest("p_day", "p_end")
    groups = stays.where("i_end is not null").groupBy(
        F.col(PATIENT).alias("_link"), F.col("i_day").alias("p_day"), F.col("i_end").alias("p_end"), F.col("drg").alias("p_drg")) \
        .agg(F.count("*").alias("members"), F.min("hosp_nrd").alias("hospital"))
    best = Window.partitionBy("_link", "p_end", "start").orderBy(F.desc("p_day"), F.asc_nulls_last("p_drg"))
    groups = groups.withColumn("start", start).withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= 2) \
        .withColumn("last", F.col("p_end") + MAX_GAP)

    index = stays.where(index_eligible())
    days = index.select(F.col(PATIENT).alias("d_link"), F.col("i_day").alias("d_day")).distinct()
    near = interval_join(groups, days, interval_entity="_link", lo="start", hi="last", point_entity="d_link", point="d_day")
    # At most two groups for each of 31 days of discharge.
    order = F.struct((-F.col("p_day")).alias("p_day"), (-F.col("p_end")).alias("p_end"), F.col("p_drg").isNull().alias("no_drg"),
                     F.col("p_drg").alias("p_drg"), "members", "hospital")
    near = near.groupBy("d_link", BUCKET, "d_day").agg(F.slice(F.sort_array(F.collect_list(order)), 1, 2).alias("near"))

    def own(g: Column) -> Column:
        return ((-g["p_day"] == F.col("i_day")) & F.coalesce(-g["p_end"] == F.col("i_end"), F.lit(False))
                & g["p_drg"].eqNullSafe(F.col("drg")))

    chosen = index.join(near, (F.col(PATIENT) == F.col("d_link")) & (F.col("i_day") == F.col("d_day"))) \
        .withColumn("g", F.get(F.filter("near", lambda g: ~own(g) | (g["members"] > 1)), F.lit(0))).where("g is not null")
    row = F.struct(F.col("g.p_day").alias("latest"), KEY, F.struct(
        "i_day", "drg", "target", own(F.col("g")).alias("own"), (-F.col("g.p_day")).alias("g_day"), (-F.col("g.p_end")).alias("g_end"),
        F.col("g.p_drg").alias("g_drg"), F.when(own(F.col("g")), F.col("hosp_nrd")).otherwise(F.col("g.hospital")).alias("hospital"),
        *[F.expr(f"{c} AS i_{c}") for c in INPUTS]).alias("stay")).alias("row")
    chosen = chosen.select(F.col(PATIENT).alias("g_link"), "i_day", row)
    if not per_stay:
        chosen = chosen.groupBy("g_link", "i_day").agg(F.min("row").alias("row"))
    chosen = chosen.select("g_link", f"row.{KEY}", "row.stay.*")
    sums = _group_sums(stays, chosen.select(*GROUP).distinct())
    found = chosen.alias("c").join(sums.alias("s"), (F.col("c.g_link") == F.col("s.g_link")) & (F.col("c.g_day") == F.col("s.g_day"))
                                   & (F.col("c.g_end") == F.col("s.g_end")) & F.col("c.g_drg").eqNullSafe(F.col("s.g_drg"))
                                   & F.col("hospital").eqNullSafe(F.col("_hospital")))
    measured = found.selectExpr(
        f"c.g_link AS {PATIENT}", KEY, "int(i_day) AS pir_ncs_day_disch", "int(c.g_day) AS pir_pv_day",
        "drg AS pir_curr_drg", "c.g_drg AS pir_prev_drg", "if(drg = c.g_drg, 1, 0) AS pir_drg_match",
        "1 AS pir_mostrecent_admit", "int(i_day - c.g_end) AS pir_days_between", "target AS pir_target", *_without_own("own"))
    return measured.selectExpr(PATIENT, KEY, *RECENCY_DESCRIPTORS, *[f"{c} AS {RECENCY_PREFIX}{c}" for c in MEASURE_NAMES])
