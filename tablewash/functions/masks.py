"""Masks for personal data, as native expressions (no per-row Python).

Every mask leaves NULL as NULL and leaves the literal texts ``'nan'``,
``'None'`` and ``''`` unchanged; lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import _col, trim_ws

#: Values a mask passes through unchanged.
MASK_PASSTHROUGH = ("nan", "None", "")

#: First characters that mark a Chinese name (CJK unified ideographs and extension A).
CJK_FIRST = r"^[\x{4E00}-\x{9FFF}\x{3400}-\x{4DBF}]"

#: Order in which masks are applied when a column falls in several categories.
MASK_ORDER = ("name", "phone", "id_card", "email", "address")


def _guard(raw: Column, masked: Column) -> Column:
    return F.when(raw.isNull() | raw.isin(*MASK_PASSTHROUGH), raw).otherwise(masked)


def _stars(n: Column) -> Column:
    return F.repeat(F.lit("*"), n)


def mask_name(c) -> Column:
    """First character kept; Chinese names star every other character, others at most four."""
    raw = _col(c)
    s = trim_ws(raw)
    n = F.length(s)
    masked = (F.when(n <= 1, s)
              .when(s.rlike(CJK_FIRST), F.concat(F.substring(s, 1, 1), _stars(n - 1)))
              .otherwise(F.concat(F.substring(s, 1, 1), _stars(F.least(n - 1, F.lit(4))))))
    return _guard(raw, masked)


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def mask_phone(c) -> Column:
    """First three and last four digits kept; short numbers have every digit starred."""
    raw = _col(c)
    d = _digits(raw)
    masked = F.when(F.length(d) >= 7,
                    F.concat(F.substring(d, 1, 3), F.lit("****"), F.substring(d, -4, 4))
                    ).otherwise(F.regexp_replace(raw, "[0-9]", "*"))
    return _guard(raw, masked)


def mask_id_card(c) -> Column:
    """First six and last four digits kept around eight stars; letters are dropped."""
    raw = _col(c)
    d = _digits(raw)
    masked = F.when(F.length(d) >= 10,
                    F.concat(F.substring(d, 1, 6), F.lit("********"), F.substring(d, -4, 4))
                    ).otherwise(F.regexp_replace(raw, "[0-9]", "*"))
    return _guard(raw, masked)


def mask_email(c) -> Column:
    """First character of the local part and the whole domain kept."""
    raw = _col(c)
    s = trim_ws(raw)
    at = F.instr(s, "@")
    local = F.substring_index(s, "@", 1)
    domain = F.substr(s, at + 1)
    masked = (F.when(at == 0, s)
              .when(F.length(local) <= 1, F.concat(F.lit("*@"), domain))
              .otherwise(F.concat(F.substring(local, 1, 1), F.lit("****@"), domain)))
    return _guard(raw, masked)


def mask_address(c) -> Column:
    """First three characters kept, then one star per further character, at most ten."""
    raw = _col(c)
    s = trim_ws(raw)
    n = F.length(s)
    masked = F.when(n <= 3, s).otherwise(
        F.concat(F.substring(s, 1, 3), _stars(F.least(n - 3, F.lit(10)))))
    return _guard(raw, masked)


MASKS = {
    "name": mask_name,
    "phone": mask_phone,
    "id_card": mask_id_card,
    "email": mask_email,
    "address": mask_address,
}


def mask_in_order(c, categories) -> Column:
    """Apply the masks of ``categories`` one after another in ``MASK_ORDER``."""
    out = _col(c)
    for category in MASK_ORDER:
        if category in categories:
            out = MASKS[category](out)
    return out
