"""Headerless delimited files read against declared schemas, and written back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options shared by writer and reader, so that text round-trips unchanged:
# white space is kept, NULL is an empty field and an empty string is "".
_TEXT_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader reports an unquoted empty field as the null marker and a quoted
# one ("") as the empty string; a NUL character never occurs in the text.
_READ_NULL = "\u0000"


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   strict: bool = True, quoted: bool = True) -> DataFrame:
    """Read headerless delimited text against ``schema`` (bound by position).

    Without ``quoted``, quotation marks are ordinary characters and an empty
    field is NULL.

    With ``strict``, a row with a wrong field count or an unparsable value
    fails the read.  Strictness is only guaranteed when every column is
    read, so store the full rows before projecting them.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).option("sep", sep)
    if quoted:
        reader = reader.option("nullValue", _READ_NULL).option("emptyValue", "")
    else:
        reader = reader.option("quote", "").option("nullValue", "")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    return reader.schema(schema).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless delimited text; an existing ``path`` is an
    error unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**_TEXT_OPTIONS).option("sep", sep) \
        .option("nullValue", "").option("emptyValue", '""').csv(path)
