"""Reading yes/no spellings as booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import _col, trim_ws

#: Spellings read as true and as false, after trimming and lower-casing.
TRUE_WORDS = ("true", "yes", "y", "1", "t")
FALSE_WORDS = ("false", "no", "n", "0", "f")
BOOLEAN_WORDS = TRUE_WORDS + FALSE_WORDS


def boolean_key(c) -> Column:
    """The trimmed, lower-cased spelling that boolean detection compares."""
    return F.lower(trim_ws(_col(c)))


def parse_boolean(c) -> Column:
    """True/false for known spellings, NULL for anything else or NULL."""
    k = boolean_key(c)
    return (F.when(k.isin(*TRUE_WORDS), F.lit(True))
            .when(k.isin(*FALSE_WORDS), F.lit(False)))
