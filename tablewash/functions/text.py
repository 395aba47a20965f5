"""Text tidying expressions: Unicode-aware trimming, space collapsing, null words.

Spark's ``trim`` removes only ASCII spaces and Java's ``\\s`` is ASCII unless
asked otherwise, so the white-space class is spelled out: it is the set of
characters Python's ``str.isspace`` accepts (tab, line breaks, U+3000 and the
other Unicode space characters), which is what "strip" means for the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white-space characters (those Python's ``str.isspace`` accepts).
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
            "\u2028\u2029\u202f\u205f\u3000")

#: The same set as a Java regex character class.
WS = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

#: Found in every text that trimming or collapsing white space would change.
UNTIDY = WS.replace("\\x{1F} ", "\\x{1F}") + "|  |^ | $"

#: Any character but the printable ones of ASCII; other white space is among them.
UNUSUAL = "[^ -~]"

#: Values that the cleaning treats as missing after trimming (exact, case-sensitive).
CLEANING_NULL_WORDS = ("nan", "None", "")

#: Null-like tokens a default CSV reader turns into missing values
#: (exact, case-sensitive, no trimming).
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                   "n/a", "nan", "null")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark would otherwise recompute a shared sub-expression (a trim, a regex
    extraction) at every place it is referenced inside ``CASE`` branches.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (a native character trim, no regex)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def ltrim_ws(c) -> Column:
    """Remove leading Unicode white space only."""
    return F.ltrim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Replace every run of Unicode white space by one ASCII space (edges kept)."""
    return F.regexp_replace(_col(c), f"{WS}+", " ")


def null_words_to_null(c, words=CLEANING_NULL_WORDS) -> Column:
    """Turn exact null words into SQL NULL."""
    c = _col(c)
    return F.when(c.isin(*words), F.lit(None).cast("string")).otherwise(c)


def normalize_text(c) -> Column:
    """Trim, collapse inner white space, then null the cleaning's null words.

    Applying it twice gives the same result as applying it once.  Most texts are
    tidy already: one search tells, and only the others are rewritten, once each.
    Plain ASCII texts without a doubled or outer space are spared the search.
    """
    c = _col(c)
    suspect = c.rlike(UNUSUAL) | c.contains("  ") | c.startswith(" ") | c.endswith(" ")
    tidied = let(collapse_ws(trim_ws(c)), lambda text: null_words_to_null(text))
    return F.when(suspect & c.rlike(UNTIDY), tidied).otherwise(null_words_to_null(c))


def csv_null_tokens_to_null(c) -> Column:
    """Null the CSV reader's default null-like tokens (no trimming)."""
    return null_words_to_null(c, CSV_NULL_TOKENS)
