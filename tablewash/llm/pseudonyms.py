"""Replace personal data by pseudonyms of the same format, equal ones for equal values.

Numbers and dates that pass their check are permuted with a key: a Feistel
network over the two halves of the value, whose result is again a valid number
or date of that format.  Values stay linked across documents, and different
values never meet.  Names of mail addresses and secret tokens, which have no
number to permute, become keyed digests of their format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What a value looks like, in the order in which they are tried.
FORMATS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "card": r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d-]|\.\d)",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "phone": r"(?<![\d.-])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-]|\.\d)",
    "social": r"(?<![\d.-])(?!000|666|9\d\d)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-]|\.\d)",
    "date": r"(?<![\d.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-]|\.\d)",
}
ANY = "|".join(FORMATS.values())

_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LEAP_DAY = "right(v.m, 5) = '02-29'"
_YEAR = "bigint(left(v.m, 4))"
#: For each format: sizes a and b of the value's halves, the halves x and y, and the value made of new ones.
PERMUTED = {
    "card": ("10000000L", "100000000L", "bigint(left(v.d, 7))", "bigint(substr(v.d, 8, 8))", None),
    "phone": ("100000L", "100000L", "bigint(left(right(v.d, 10), 5))", "bigint(right(v.d, 5))", None),
    "address": ("65536L", "65536L", "bigint(split(v.m, '[.]')[0]) * 256 + bigint(split(v.m, '[.]')[1])",
                "bigint(split(v.m, '[.]')[2]) * 256 + bigint(split(v.m, '[.]')[3])",
                "concat_ws('.', v.x div 256, v.x % 256, v.y div 256, v.y % 256)"),
    # Areas 001 to 899 without 666, groups 01 to 99; serials 0001 to 9999.
    "social": ("88902L", "9999L", "(bigint(left(v.d, 3)) - if(left(v.d, 3) > '666', 2, 1)) * 99 "
               "+ bigint(substr(v.d, 4, 2)) - 1", "bigint(right(v.d, 4)) - 1",
               "concat_ws('-', lpad(v.x div 99 + if(v.x div 99 >= 665, 2, 1), 3, '0'), "
               "lpad(v.x % 99 + 1, 2, '0'), lpad(v.y + 1, 4, '0'))"),
    # Years from 1900 and days of a 365-day year; the 49 leap days keep to themselves.
    "date": (f"if({_LEAP_DAY}, 7L, 200L)", f"if({_LEAP_DAY}, 7L, 365L)",
             f"if({_LEAP_DAY}, ({_YEAR} - 1904) div 28, {_YEAR} - 1900)",
             f"if({_LEAP_DAY}, ({_YEAR} - 1904) div 4 % 7, "
             "bigint(dayofyear(try_to_date(concat('2001', substr(v.m, 5)), 'yyyy-MM-dd'))) - 1)",
             f"if({_LEAP_DAY}, concat(1904 + 28 * v.x + 4 * v.y, '-02-29'), "
             "concat(1900 + v.x, '-', date_format(date_add(date'2001-01-01', int(v.y)), 'MM-dd')))"),
}


def _luhn(digits: str) -> str:
    """SQL for the check digit that belongs after a digit string."""
    return (f"pmod(-aggregate(transform(split(reverse({digits}), ''), (c, i) -> if(c = '', 0, if(i % 2 = 1, int(c), "
            "int(c) * 2 - if(int(c) > 4, 9, 0)))), 0, (a, x) -> a + x), 10)")


def _choose(of: int) -> str:
    return "case v.kind " + " ".join(f"when '{k}' then {v[of]}" for k, v in PERMUTED.items() if v[of]) + " end"


def _with(**fields: str) -> str:
    """SQL that gives every value ``v`` of the list the named fields."""
    return "transform(_found, v -> named_struct(" + ", ".join(f"'{k}', {e}" for k, e in fields.items()) + "))"


def pseudonymised(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text_col`` replaced, and the number of values as ``n_replaced``.

    Covers payment cards with a right check digit, phone numbers, social
    security numbers and IPv4 addresses in their valid ranges, and dates that
    exist (1900 to 2099, year first); besides, the part of mail addresses before
    the ``@`` and hexadecimal secrets.  Numbers that fail their check stay.
    ``key`` is a text of letters and digits; who has it can undo the
    permutations.  Null texts stay null.  Texts are searched whole.
    """
    if not key.isalnum():
        raise ValueError("the key must consist of letters and digits")
    kinds = " ".join(f"when m rlike r'^(?:{p})$' then '{k}'" for k, p in FORMATS.items())
    kept = {k: f"v.{k}" for k in ("m", "d", "kind", "a", "b", "x", "y")}
    half = lambda side, k: (f"bigint(conv(left(sha2(concat('{key}:', v.kind, ':{k}:', v.{side}), 256), 15), 16, 10))")
    rows = documents.withColumn("_found", F.when(F.col(text_col).rlike(ANY), F.regexp_extract_all(
        text_col, F.lit(ANY), F.lit(0))))
    rows = rows.withColumn("_found", F.expr(
        f"transform(_found, m -> named_struct('m', m, 'd', {_DIGITS}, 'kind', case {kinds} end))"))
    valid = (f"case v.kind when 'card' then {_luhn('left(v.d, 15)')} = int(right(v.d, 1)) "
             "when 'date' then try_to_date(v.m, 'yyyy-MM-dd') is not null else true end")
    rows = rows.withColumn("_found", F.expr(_with(m="v.m", d="v.d", kind=f"if({valid}, v.kind, 'none')")))
    rows = rows.withColumn("_found", F.expr(_with(m="v.m", d="v.d", kind="v.kind", a=_choose(0), b=_choose(1),
                                                  x=_choose(2), y=_choose(3))))
    for k in range(ROUNDS):
        rows = rows.withColumn("_found", F.expr(_with(**kept | {"x": f"pmod(v.x + {half('y', k)}, v.a)"})))
        rows = rows.withColumn("_found", F.expr(_with(**kept | {"y": f"pmod(v.y + {half('x', k)}, v.b)"})))
    # New digits of cards and phone numbers go where the old ones stand.
    rows = rows.withColumn("_found", F.expr(_with(**kept | {
        "d": "case v.kind when 'card' then concat(lpad(v.x, 7, '0'), lpad(v.y, 8, '0')) when 'phone' then "
             "concat(left(v.d, length(v.d) - 10), lpad(v.x, 5, '0'), lpad(v.y, 5, '0')) end"})))
    digits = f"if(v.kind = 'card', concat(v.d, {_luhn('v.d')}), v.d)"
    placed = ("array_join(transform(split(v.m, ''), (c, i) -> if(c rlike '[0-9]', substr(v.d, length(regexp_replace("
              "left(v.m, i + 1), '[^0-9]', '')), 1), c)), '')")
    rows = rows.withColumn("_found", F.expr(_with(**kept | {"d": digits})))
    digest = f"sha2(concat('{key}:', lower(v.m)), 256)"
    made = (f"case when v.kind in ('card', 'phone') then {placed} "
            f"when v.kind = 'mail' then concat(left({digest}, 12), substr(v.m, instr(v.m, '@'))) "
            f"when v.kind = 'secret' then if(v.m = upper(v.m), upper(left({digest}, length(v.m))), "
            f"left({digest}, length(v.m))) when v.kind = 'none' then v.m else {_choose(4)} end")
    rows = rows.withColumn("_new", F.expr(f"transform(_found, v -> {made})"))
    return (rows.withColumn("n_replaced", F.expr("coalesce(size(filter(_found, v -> v.kind <> 'none')), 0)"))
            .withColumn(text_col, F.when(F.col("_found").isNull(), F.col(text_col)).otherwise(F.array_join(F.zip_with(
                F.split(text_col, ANY), "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")))
            .drop("_found", "_new"))
