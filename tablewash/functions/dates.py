"""Reading dates written in mixed formats, and the cheap "looks like a date" test.

Accepted forms after trimming (a date may be followed by ``' '`` or ``'T'`` and
``H:MM`` or ``H:MM:SS``, otherwise it is midnight):

* ``Y-M-D``, ``Y/M/D``, ``Y.M.D`` with a 4-digit year, and ``YYYYMMDD``;
* ``A/B/YYYY``, ``A-B-YYYY``, ``A.B.YYYY``: month A and day B, but day A and
  month B when A is above 12;
* ``Month D, YYYY``, ``Mon D YYYY``, ``D Mon YYYY``, ``D-Mon-YYYY`` with English
  month names or three-letter abbreviations in any case.

Each form is one anchored regular expression whose groups feed
``try_make_timestamp_ntz``, so impossible dates (Feb 30, month 13) give NULL
and the whole parse stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import _col, let, trim_ws

#: English month names and their three-letter abbreviations.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec")

#: A value looks like a date when it contains one of these anywhere: a
#: numeric date with separators, eight digits in a row, or a month
#: abbreviation in any case (even inside a word).
DATE_HINT = (r"(?i)\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}|\d{8}|"
             + "|".join(MONTH_ABBREVIATIONS))

_NAME = "(?i:" + "|".join(MONTH_NAMES) + ")"
_SHORT = "(?i:" + "|".join(MONTH_ABBREVIATIONS) + ")"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[ T]\d{1,2}:[0-5]\d(?::[0-5]\d)?)?$"

# Each form: anchored pattern, then which digit run (1-based, in order of
# appearance) holds year, month and day; 0 means "from the month name" and
# None "from fixed positions" (YYYYMMDD).  The time, when present, is always
# the last two or three digit runs.
_FORMS = (
    (rf"^{_YEAR}([-/.])\d{{1,2}}\1\d{{1,2}}" + _TIME, 1, 2, 3, False),
    (rf"^{_YEAR}\d{{4}}" + _TIME, None, None, None, False),
    (rf"^\d{{1,2}}([-/.])\d{{1,2}}\1{_YEAR}" + _TIME, 3, 1, 2, True),
    (rf"^(?:{_NAME} \d{{1,2}},|{_SHORT} \d{{1,2}},?) {_YEAR}" + _TIME, 2, 0, 1, False),
    (rf"^(?:\d{{1,2}} (?:{_NAME}|{_SHORT}) |\d{{1,2}}-{_SHORT}-){_YEAR}" + _TIME, 2, 0, 1, False),
)


def looks_like_date(c) -> Column:
    """True when the value contains a date-like pattern (see ``DATE_HINT``).

    Month abbreviations are found with plain substring search on the
    lower-cased text; only texts with a digit run the numeric pattern.
    """
    c = _col(c)
    low = F.lower(c)
    named = F.lit(False)
    for m in MONTH_ABBREVIATIONS:
        named = named | (F.instr(low, m) > 0)
    numeric = c.rlike(r"\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}|\d{8}")
    return named | numeric


def _month_number(name: Column) -> Column:
    abbreviations = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(abbreviations, F.lower(F.substring(name, 1, 3))).cast("int")


def parse_datetime(c) -> Column:
    """Mixed-format date text to ``timestamp_ntz``; anything else gives NULL.

    Per value: a few anchored pattern tests (the first that matches wins),
    one extraction of all digit runs, and ``try_make_timestamp_ntz``, which
    returns NULL for impossible dates.
    """
    return _parse_trimmed(trim_ws(_col(c)))


def _parse_trimmed(s: Column) -> Column:
    plausible = s.rlike("^[0-9A-Za-z]")
    runs_expr = F.regexp_extract_all(s, F.lit(r"(\d+)"), 1)
    return F.when(plausible, let(runs_expr, lambda runs: _from_runs(s, runs)))


def _from_runs(s: Column, runs: Column) -> Column:
    n_runs = F.size(runs)

    def run(i):
        return F.element_at(runs, i).try_cast("int")

    def time_part(first_time_run):
        has_time = n_runs >= first_time_run + 1
        has_sec = n_runs >= first_time_run + 2
        hour = F.when(has_time, run(F.lit(first_time_run))).otherwise(F.lit(0))
        minute = F.when(has_time, run(F.lit(first_time_run + 1))).otherwise(F.lit(0))
        second = F.when(has_sec, run(F.lit(first_time_run + 2))).otherwise(F.lit(0))
        return hour, minute, second

    out = None
    for pattern, gy, gm, gd, swap in _FORMS:
        if gy is None:
            year = F.substring(s, 1, 4).try_cast("int")
            month = F.substring(s, 5, 2).try_cast("int")
            day = F.substring(s, 7, 2).try_cast("int")
            first_time = 2
        else:
            year = run(F.lit(gy))
            month = _month_number(F.regexp_extract(s, "([A-Za-z]+)", 1)) if gm == 0 else run(F.lit(gm))
            day = run(F.lit(gd))
            first_time = 1 + max(gy, gm, gd)
        if swap:
            month, day = (F.when(month > 12, day).otherwise(month),
                          F.when(month > 12, month).otherwise(day))
        hour, minute, second = time_part(first_time)
        value = F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(16,6)"))
        cond = s.rlike(pattern)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def timestamp_to_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def micros_to_timestamp(c) -> Column:
    """Inverse of :func:`timestamp_to_micros`."""
    return F.timestamp_add("MICROSECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
