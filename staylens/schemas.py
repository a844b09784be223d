"""Declared schemas of the delivered files, the code lookups and the export.

Delivered files carry no header, so column order is part of the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _numbered(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, n + 1)]


# Stay (core) file, in delivered column order.
CORE_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, T.IntegerType()) for c in ("age", "aweekend", "died")]
    + [("discwt", T.StringType())]
    + [(c, T.IntegerType()) for c in ("dispuniform", "dmonth", "dqtr")]
    + [(c, T.StringType()) for c in ["drg", "drgver", "drg_nopoa"]
       + _numbered("i10_dx", 35) + _numbered("i10_ecause", 4)]
    + [(c, T.IntegerType()) for c in ("elective", "female", "hcup_ed")]
    + [(c, T.LongType()) for c in ("hosp_nrd", "key_nrd")]
    + [("los", T.IntegerType())]
    + [(c, T.StringType()) for c in ("mdc", "mdc_nopoa")]
    + [(c, T.IntegerType()) for c in ("i10_ndx", "i10_necause", "i10_npr", "nrd_daystoevent")]
    + [("nrd_stratum", T.LongType()), ("nrd_visitlink", T.StringType())]
    + [(c, T.IntegerType()) for c in ("pay1", "pl_nchs")]
    + [(c, T.StringType()) for c in _numbered("i10_pr", 15)]
    + [(c, T.IntegerType()) for c in _numbered("prday", 15)
       + ["rehabtransfer", "resident", "samedayevent"]]
    + [("totchg", T.LongType())]
    + [(c, T.IntegerType()) for c in ("year", "zipinc_qrtl")]
    + [(c, T.StringType()) for c in ("dxver", "prver")]
)

HOSPITAL_FIELDS: list[tuple[str, T.DataType]] = [
    (c, T.LongType()) for c in (
        "hosp_bedsize", "h_contrl", "hosp_nrd", "hosp_urcat4", "hosp_ur_teach",
        "nrd_stratum", "n_disc_u", "n_hosp_u", "s_disc_u", "s_hosp_u",
        "total_disc", "year")
]

SEVERITY_FIELDS: list[tuple[str, T.DataType]] = [
    (c, T.LongType()) for c in (
        "aprdrg", "aprdrg_risk_mortality", "aprdrg_severity", "hosp_nrd", "key_nrd")
]

DRG_NAME_FIELDS = [(c, T.StringType()) for c in ("drgver", "drg", "drgName")]
DRG_MSF_FIELDS = [(c, T.StringType()) for c in ("drgver", "drg", "msf")]
MDC_NAME_FIELDS = [(c, T.StringType()) for c in ("drgver", "mdc", "mdc_name", "mdc_short")]


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CORE_SCHEMA = struct(CORE_FIELDS)
HOSPITAL_SCHEMA = struct(HOSPITAL_FIELDS)
SEVERITY_SCHEMA = struct(SEVERITY_FIELDS)
DRG_NAME_SCHEMA = struct(DRG_NAME_FIELDS)
DRG_MSF_SCHEMA = struct(DRG_MSF_FIELDS)
MDC_NAME_SCHEMA = struct(MDC_NAME_FIELDS)
