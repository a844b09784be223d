"""The whole batch in one run: lookups, labels, features and both exports.

Every output is written under one folder, with each stage stored before the
next reads it, so a rerun into a new folder gives the same rows and a failure
costs at most the stage that was running.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import SparkSession

from staylens.plans.batch import Batch
from staylens.plans.storage import counted
from staylens.sources import delimited, severity, tables


class Output(NamedTuple):
    """Where an output lies and how many rows were written."""

    path: str
    row_count: int


def run_full_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, Output]:
    """Write every stage of the batch under ``out_dir``; return the outputs by name.

    Outputs: the three lookups as headerless pipe-delimited text, parsed
    severity records with their quarantine, the labelled stays, the feature
    table, and the full and key-sampled typed exports.  Rows are counted by the
    writes themselves.
    """
    batch = Batch(spark, data_dir, store=True, work_dir=out_dir)
    outputs: dict[str, Output] = {}
    for name, lookup in (("lu_drg_names", batch.drg_names), ("lu_drg_msf", batch.msf_lookup),
                         ("lu_mdc_names", batch.mdc_names)):
        path = os.path.join(out_dir, "lookups", name)
        rows, seen = counted(lookup)
        delimited.write_delimited(rows, path, sep="|")
        outputs[name] = Output(path, seen.get["rows"])
    path = os.path.join(out_dir, "severity")
    lines, seen = counted(tables.severity_lines(spark, data_dir))  # each line gives one row
    batch.severity, _ = severity.store_severity(spark, lines, path)
    outputs["severity"] = Output(path, seen.get["rows"])
    batch.export()
    batch.export(sample=True)
    for name in ("labelled_stays", "feature_set", "full_data", "sample_data"):
        path = os.path.join(out_dir, name)
        outputs[name] = Output(path, batch.written[path])
    return outputs
