"""Code catalogue texts to versioned lookup tables.

A catalogue is a format library: a section starts at a header line such as
``Value DRGv33f /* DRG - version 33 */`` and ends at the next ``;``; its entry
lines read ``code = 'label'``.  The catalogue arrives as a DataFrame of whole
texts (``file_name``, ``body``), so sections, entries and lookups are plain
column expressions and explodes that run wherever the rows live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.codes import clean_labels, pad_lookup_codes, strip_space

# Section headers of the lookups, as exact text.
DRG_NAME_HEADERS = {
    "33": "Value DRGv33f /* DRG - version 33 */",
    "34": "Value DRGv34f /* DRG - version 34 */",
}
DRG_MSF_HEADERS = {
    "33": "Value DRG33MSF /* DRG - version 33 to Medical/Surgical Flag */",
    "34": "Value DRG34MSF /* DRG - version 34 to Medical/Surgical Flag */",
}
MDC_NAME_HEADERS = {
    "33": "Value MDCv33f /* MDC - version 33 */",
    "34": "Value MDCv34f /* MDC - version 34 */",
}
LOOKUP_HEADERS = (list(DRG_NAME_HEADERS.values()) + list(DRG_MSF_HEADERS.values())
                  + list(MDC_NAME_HEADERS.values()))

# Short names of the standard major diagnostic category names, ordered by
# category number (0 to 25), then the name used for a missing category.
MDC_SHORT_NAMES = {
    "PRINCIPAL DX CANNOT BE ASSIGNED TO MDC": "NOT ASSIGNED",
    "DISEASES & DISORDERS OF THE NERVOUS SYSTEM": "NERVOUS",
    "DISEASES & DISORDERS OF THE EYE": "EYE",
    "DISEASES & DISORDERS OF THE EAR, NOSE, MOUTH & THROAT": "ENTM",
    "DISEASES & DISORDERS OF THE RESPIRATORY SYSTEM": "RESPIRATORY",
    "DISEASES & DISORDERS OF THE CIRCULATORY SYSTEM": "CIRCULATORY",
    "DISEASES & DISORDERS OF THE DIGESTIVE SYSTEM": "DIGESTIVE",
    "DISEASES & DISORDERS OF THE HEPATOBILIARY SYSTEM & PANCREAS": "HEPATOBILIARY",
    "DISEASES & DISORDERS OF THE MUSCULOSKELETAL SYSTEM & CONN TISSUE": "MUSCULOSKELETAL",
    "DISEASES & DISORDERS OF THE SKIN, SUBCUTANEOUS TISSUE & BREAST": "SKIN",
    "ENDOCRINE, NUTRITIONAL & METABOLIC DISEASES & DISORDERS": "ENDOCRINE",
    "DISEASES & DISORDERS OF THE KIDNEY & URINARY TRACT": "KIDNEY & URINARY",
    "DISEASES & DISORDERS OF THE MALE REPRODUCTIVE SYSTEM": "MALE REPRO",
    "DISEASES & DISORDERS OF THE FEMALE REPRODUCTIVE SYSTEM": "FEMALE REPRO",
    "PREGNANCY, CHILDBIRTH & THE PUERPERIUM": "PREGNANCY",
    "NEWBORNS & OTHER NEONATES WITH CONDTN ORIG IN PERINATAL PERIOD": "NEWBORNS",
    "DISEASES & DISORDERS OF BLOOD, BLOOD FORMING ORGANS, IMMUNOLOG DISORD": "BLOOD",
    "MYELOPROLIFERATIVE DISEASES & DISORDERS, POORLY DIFFERENTIATED NEOPLASM": "MYELOPROLIFERATIVE",
    "INFECTIOUS & PARASITIC DISEASES, SYSTEMIC OR UNSPECIFIED SITES": "INFECT & PARASITIC",
    "MENTAL DISEASES & DISORDERS": "MENTAL",
    "ALCOHOL/DRUG USE & ALCOHOL/DRUG INDUCED ORGANIC MENTAL DISORDERS": "ALCOHOL/DRUG",
    "INJURIES, POISONINGS & TOXIC EFFECTS OF DRUGS": "POISONINGS",
    "BURNS": "BURNS",
    "FACTORS INFLUENCING HLTH STAT & OTHR CONTACTS WITH HLTH SERVCS": "HLTH SERVCS",
    "MULTIPLE SIGNIFICANT TRAUMA": "MULTIPLE TRAUMA",
    "HUMAN IMMUNODEFICIENCY VIRUS INFECTIONS": "HIV",
    "MISSING": "MISSING",
}

ENTRY_SEPARATOR = " = "


def _section_of(body: Column, header: str) -> Column:
    """Text from the first occurrence of ``header`` up to the next ``;``."""
    pos = F.locate(header, body)
    rest = body.substr(pos, F.length(body))
    return F.when(pos > 0, F.substring_index(rest, ";", 1))


def catalog_sections(catalog: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """One row per (header, catalogue row) whose body contains the header.

    A ``;`` inside a label ends the section, and a section without a closing
    ``;`` runs to the end of the text.
    """
    headers = LOOKUP_HEADERS if headers is None else headers
    found = F.array(*[
        F.struct(F.lit(h).alias("header"), _section_of(F.col("body"), h).alias("section"))
        for h in headers])
    out = catalog.select("file_name", F.inline(found))
    return out.where(F.col("section").isNotNull()).select("header", "file_name", "section")


def _clean_part(text: Column) -> Column:
    return strip_space(F.regexp_replace(text, "'", ""))


def catalog_entries(sections: DataFrame) -> DataFrame:
    """One row per entry line (``code = label``) of every section.

    ``line_no`` counts lines from 1 at the header.  Code and label are split at
    the first ``' = '``; apostrophes are removed and white space is stripped.
    """
    lines = sections.select(
        "header",
        F.posexplode(F.split(F.col("section"), "\n")).alias("pos", "line"))
    entries = lines.where(F.col("line").contains(ENTRY_SEPARATOR))
    sep_at = F.locate(ENTRY_SEPARATOR, F.col("line"))
    return entries.select(
        F.regexp_extract("header", r"^Value\s+(\S+)", 1).alias("fmt"),
        F.regexp_extract("header", r"version\s+(\d+)", 1).alias("drgver"),
        (F.col("pos") + 1).cast("int").alias("line_no"),
        _clean_part(F.substring_index(F.col("line"), ENTRY_SEPARATOR, 1)).alias("code"),
        _clean_part(F.col("line").substr(sep_at + len(ENTRY_SEPARATOR),
                                         F.length("line"))).alias("label"))


def _lookup_entries(catalog: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Entries of the given version -> header sections, versions stacked."""
    return catalog_entries(catalog_sections(catalog, list(headers.values())))


def drg_name_lookup(catalog: DataFrame) -> DataFrame:
    """(``drgver``, ``drg``, ``drgName``): zero-filled codes, cleaned names."""
    e = _lookup_entries(catalog, DRG_NAME_HEADERS)
    return e.select("drgver", pad_lookup_codes(F.col("code")).alias("drg"),
                    clean_labels(F.col("label")).alias("drgName"))


def drg_msf_lookup(catalog: DataFrame) -> DataFrame:
    """(``drgver``, ``drg``, ``msf``): codes as written, flag ``M`` or ``P``."""
    e = _lookup_entries(catalog, DRG_MSF_HEADERS)
    return e.select("drgver", F.col("code").alias("drg"), F.col("label").alias("msf"))


def mdc_short_name(name: Column) -> Column:
    """Exact, case-sensitive short name of a category name; NULL if unknown."""
    pairs = [F.lit(x) for kv in MDC_SHORT_NAMES.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), name)


def mdc_name_lookup(catalog: DataFrame) -> DataFrame:
    """(``drgver``, ``mdc``, ``mdc_name``, ``mdc_short``)."""
    e = _lookup_entries(catalog, MDC_NAME_HEADERS)
    name = clean_labels(F.col("label"))
    return e.select("drgver", F.col("code").alias("mdc"), name.alias("mdc_name"),
                    mdc_short_name(name).alias("mdc_short"))
