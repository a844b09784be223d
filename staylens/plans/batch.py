"""The readmission batch over one data folder, stage by stage.

:class:`Batch` builds each stage once, lazily, from the delivered tables:
labelled stays, lookups, severity records, history tables, the feature table
and its exports.  Stages used by several consumers can be stored as Parquet
in a run folder under the shared folder, which cuts the lineage and lets a
lost executor's work be recomputed from the stored table instead of from
the raw files.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import catalog, history
from staylens.operators import cohort as cohort_ops
from staylens.operators import export as export_ops
from staylens.operators import features as feature_ops
from staylens.operators import readmission as ra
from staylens.operators.stays import PATIENT
from staylens.plans.storage import counted, store_bucketed, store_table
from staylens.session import run_folder
from staylens.sources import severity, tables


# Stay columns read by history, features and reports; a stored copy of the
# labelled stays keeps only these (the diagnosis and procedure codes are unused).
LABELLED_COLUMNS = list(dict.fromkeys(
    feature_ops.STAY_COLUMNS
    + ["drgver", "drg", "mdc", "died", "dmonth", "nrd_visitlink", "nrd_daystoevent"]))


class Batch:
    """Stages of the batch for the tables in ``data_dir``.

    With ``sample`` the batch serves the key sample alone.  Labels and history of a stay
    depend on stays of the same patient only, so other patients are left out from the start.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: bool = False,
                 work_dir: str | None = None, sample: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.sample = sample
        self._work_dir = work_dir
        #: Rows of each table that was written, by path.
        self.written: dict[str, int] = {}

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or run_folder(self.spark, "batch")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """A stage read by several consumers: with ``store`` it is written once as
        Parquet, in buckets of the stay key, and read back.  Otherwise it stays part of
        each consumer's plan."""
        if not self.store:
            return df
        path = os.path.join(self.work_dir, name)
        rows, seen = counted(df)
        stored = store_bucketed(rows, path, "key_nrd")
        self.written[path] = seen.get["rows"]
        return stored

    # Delivered tables.
    @cached_property
    def stays(self) -> DataFrame:
        stays = tables.stays(self.spark, self.data_dir)
        if not self.sample:
            return stays
        # Stored first, so that Spark knows how few they are when it plans the joins.
        path = os.path.join(self.work_dir, "sample_patients")
        store_table(cohort_ops.sampled_patients(stays), path)
        patients = self.spark.read.parquet(path)
        return stays.join(patients, stays[PATIENT].eqNullSafe(patients[PATIENT]), "left_semi")

    @cached_property
    def hospitals(self) -> DataFrame:
        return tables.hospitals(self.spark, self.data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.code_catalog(self.spark, self.data_dir)

    @cached_property
    def severity(self) -> DataFrame:
        records = severity.severity_records(tables.severity_lines(self.spark, self.data_dir))
        return cohort_ops.key_digit_sample(records) if self.sample else records

    # Lookups.
    @cached_property
    def msf_lookup(self) -> DataFrame:
        return catalog.drg_msf_lookup(self.catalog)

    @cached_property
    def drg_names(self) -> DataFrame:
        return catalog.drg_name_lookup(self.catalog)

    @cached_property
    def mdc_names(self) -> DataFrame:
        return catalog.mdc_name_lookup(self.catalog)

    # Labels and history.
    @cached_property
    def pairs(self) -> DataFrame:
        return ra.readmission_pairs(self.stays)

    @cached_property
    def labelled(self) -> DataFrame:
        rows = ra.labelled_stays(self.stays)
        if self.store:
            rows = rows.select(*LABELLED_COLUMNS)
        return self._stored("labelled_stays", rows)

    @cached_property
    def cohort(self) -> DataFrame:
        return cohort_ops.cohort_filter(self.labelled)

    @cached_property
    def frequency(self) -> DataFrame:
        return self._stored("prior_frequency", history.prior_frequency(self.labelled, self.msf_lookup))

    @cached_property
    def recency(self) -> DataFrame:
        return self._stored("prior_recency", history.prior_recency(self.labelled, self.msf_lookup))

    @cached_property
    def recency_by_stay(self) -> DataFrame:
        return history.prior_recency(self.labelled, self.msf_lookup, per_stay=True)

    # Feature table and exports.
    @cached_property
    def severity_scores(self) -> DataFrame:
        """The distinct severity scores of each stay, dealt out by stay key."""
        scores = self.severity.select("key_nrd", *feature_ops.SEVERITY_COLUMNS).repartition("key_nrd").distinct()
        return self._stored("severity_scores", scores)

    def feature_rows(self) -> DataFrame:
        """The feature table's plan; stored inputs are joined where they lie."""
        return feature_ops.feature_set(
            self.labelled, self.hospitals, self.severity_scores, self.msf_lookup, self.mdc_names,
            self.frequency, self.recency)

    @cached_property
    def features(self) -> DataFrame:
        return self._stored("feature_set", self.feature_rows())

    def export(self, sample: bool = False, path: str | None = None, direct: bool = False) -> str:
        """Write the full (or key-sampled) typed export; return its path.

        With ``direct`` the feature table goes straight into the export and is not
        stored itself, which is cheaper if nothing else reads it.
        """
        rows = self.feature_rows() if direct else self.features
        if sample:
            rows = cohort_ops.key_digit_sample(rows)
        path = path or os.path.join(self.work_dir, "sample_data" if sample else "full_data")
        rows, seen = counted(export_ops.export_frame(rows))
        export_ops.write_parquet(rows, path)
        self.written[path] = seen.get["rows"]
        return path
