"""Missing-value sentinels of integer columns.

Values from -98 to -5 mark a missing category and become -1; values of -99 or
less mark a missing measurement and become NULL; -4 and above are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = -1


def recode_sentinel(c: Column) -> Column:
    """Recode one integer column; idempotent and the same for every column."""
    return (F.when(c <= -99, F.lit(None))
            .when(c <= -5, F.lit(MISSING_CATEGORY))
            .otherwise(c))
