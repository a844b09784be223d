"""Code and label expressions built from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue labels start with a numeric prefix such as '42: '.  Every match of
# one or more characters from space, digit and '.' followed by ':' is removed,
# wherever it occurs in the label.
LABEL_PREFIX_PATTERN = r"[ 0-9.]+:"
# Leading and trailing white space, including tabs and carriage returns.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def pad_stay_codes(code: Column) -> Column:
    """Prefix one- and two-character codes with zeros to three characters.

    ``'7'`` gives ``'007'``, ``'42'`` gives ``'042'``, ``'.'`` gives ``'00.'``;
    other lengths, the empty string and NULL are unchanged.  Idempotent.
    """
    return F.when(F.length(code).isin(1, 2), F.lpad(code, 3, "0")).otherwise(code)


def pad_lookup_codes(code: Column) -> Column:
    """Zero-fill to three characters after a leading sign; ``'.'`` is kept.

    ``'7'`` gives ``'007'``, ``'-9'`` gives ``'-09'``, ``''`` gives ``'000'``;
    codes of three or more characters are unchanged.
    """
    sign = F.substring(code, 1, 1)
    signed = sign.isin("-", "+")
    padded_signed = F.concat(sign, F.lpad(F.substring(code, 2, 1 << 20), 2, "0"))
    return (F.when(code.isNull() | (code == ".") | (F.length(code) >= 3), code)
            .when(signed, padded_signed)
            .otherwise(F.lpad(code, 3, "0")))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def clean_labels(label: Column) -> Column:
    """Drop every numeric ``NN:`` prefix pattern, then strip white space."""
    return strip_space(F.regexp_replace(label, LABEL_PREFIX_PATTERN, ""))
