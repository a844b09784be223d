"""The 84 history measures over a set of prior stays, declared as data.

The same measures describe all prior stays of the last 30 days (prefix
``pif_``) and the most recent prior stays (prefix ``pir_``).  Each measure is
a sum over prior-stay columns; guarded sums add only valid values,
plain sums are NULL when every input is NULL, and category counts compare
raw values, so sentinels fall in no category but the catch-all ones.
"""

from __future__ import annotations

from collections.abc import Callable

# Columns of a prior stay that the measures read (besides its key).
PRIOR_INPUTS = (
    ["aweekend", "elective", "hcup_ed", "hosp_nrd", "los", "i10_ndx", "i10_necause",
     "i10_npr", "msf", "dispuniform", "pay1", "pl_nchs"]
    + [f"prday{i}" for i in range(1, 16)]
    + ["rehabtransfer", "resident", "samedayevent", "totchg"]
)

# Disposition codes counted by name.
DISPOSITIONS = [("routine", 1), ("sth", 2), ("othermedfac", 5), ("hhc", 6), ("ama", 7),
                ("unk", 99)]
# Same-day-event codes counted by name.
SAME_DAY_EVENTS = [("noxfer", 0), ("xfer", 1), ("diffhosp", 2), ("samehosp", 3),
                   ("3ormoredisch", 4)]
# Valid codes of payer and patient location; any other non-NULL value lands in bucket 7.
CATEGORY_CODES = [1, 2, 3, 4, 5, 6]
PROCEDURE_SLOTS = 15
MISSING_CHARGE = -999999999


def _if(condition: str, value: str = "1") -> str:
    return f"CASE WHEN {condition} THEN {value} ELSE 0 END"


def measure_values(c: Callable[[str], str] = str) -> dict[str, str]:
    """What one prior stay adds to every measure that is a sum, as SQL by suffix.  The
    number of distinct hospitals is not among them.

    ``c(name)`` names the prior stay's column ``name``.
    """
    codes = ", ".join(map(str, CATEGORY_CODES))
    out = {
        "visits": "1",
        "aweekend": _if(f"{c('aweekend')} IN (0, 1)", c("aweekend")),
        "elective": _if(f"{c('elective')} IN (0, 1)", c("elective")),
        # A NULL indicator counts as an emergency record.
        "hcup_ed": _if(f"NOT {c('hcup_ed')} <=> 0"),
        "los": _if(f"{c('los')} BETWEEN 0 AND 365", c("los")),
        "i10_ndx": c("i10_ndx"),
        "i10_necause": c("i10_necause"),
        "i10_npr": c("i10_npr"),
        "msf_m": _if(f"{c('msf')} = 'M'"),
        "msf_p": _if(f"{c('msf')} = 'P'"),
    }
    out |= {f"dispuniform_{name}": _if(f"{c('dispuniform')} = {code}") for name, code in DISPOSITIONS}
    for col in ("pay1", "pl_nchs"):
        out |= {f"{col}_{v}": _if(f"{c(col)} = {v}") for v in CATEGORY_CODES}
        out[f"{col}_7"] = _if(f"{c(col)} NOT IN ({codes})")
    for i in range(1, PROCEDURE_SLOTS + 1):
        day = c(f"prday{i}")
        out[f"prday{i}_preadmit"] = _if(f"{day} BETWEEN -4 AND -1")
        out[f"prday{i}_admit"] = _if(f"{day} = 0")
        out[f"prday{i}_postadmit"] = _if(f"{day} > 0 AND {day} <= {c('los')} + 3")
    out |= {"rehabtransfer": c("rehabtransfer"), "resident": c("resident")}
    out |= {f"samedayevent_{name}": _if(f"{c('samedayevent')} = {code}") for name, code in SAME_DAY_EVENTS}
    out["totalchg"] = _if(f"{c('totchg')} <> {MISSING_CHARGE}", c("totchg"))
    return out


MEASURE_NAMES = (
    ["visits", "aweekend", "elective", "hcup_ed", "hosp_nrd", "los", "i10_ndx",
     "i10_necause", "i10_npr", "msf_m", "msf_p"]
    + [f"dispuniform_{name}" for name, _ in DISPOSITIONS]
    + [f"{col}_{v}" for col in ("pay1", "pl_nchs") for v in CATEGORY_CODES + [7]]
    + [f"prday{i}_{when}" for i in range(1, PROCEDURE_SLOTS + 1)
       for when in ("preadmit", "admit", "postadmit")]
    + ["rehabtransfer", "resident"]
    + [f"samedayevent_{name}" for name, _ in SAME_DAY_EVENTS]
    + ["totalchg"]
)
# Measures that are NULL when every prior stay's value is.
PLAIN_SUMS = ["i10_ndx", "i10_necause", "i10_npr", "rehabtransfer", "resident"]
# Measures left out of the exported feature table.
NOT_EXPORTED = {f"dispuniform_{name}" for name, _ in DISPOSITIONS}
