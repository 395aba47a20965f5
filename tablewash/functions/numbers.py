"""Reading formatted numbers such as ``$52,000.00``, ``(20,000)`` or ``61000%``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import WS_CHARS, _col

#: Characters deleted before a value is read as a number: thousands separator,
#: currency signs and percent (percent is not divided by 100).
NUMBER_DECORATIONS = ",$€£%"

#: A plain decimal literal: optional sign, digits with optional fraction or a
#: leading point, optional exponent.  Spark's cast alone would also accept
#: ``1d``, ``1.5f`` or ``0x1p3``, which are not numbers in a roster.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def number_text(c) -> Column:
    """The text left after deleting decorations and all white space, with ``(x)`` read as ``-x``.

    Deleting characters is a native ``translate``; no regex runs per value.
    """
    s = F.translate(_col(c), NUMBER_DECORATIONS + WS_CHARS, "")
    return F.when(s.startswith("(") & s.endswith(")") & (F.length(s) >= 2),
                  F.concat(F.lit("-"), F.substring(s, F.lit(2), F.length(s) - 2))).otherwise(s)


def parse_number(c) -> Column:
    """Formatted text to double; anything that is not a plain number gives NULL."""
    s = number_text(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def nan_to_null(c) -> Column:
    """NULL for NaN, so that NaN never sorts above every number or counts as a value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
