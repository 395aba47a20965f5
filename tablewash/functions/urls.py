"""Parsing source addresses: scheme, host, path, source type and reader format.

Addresses are entered by hand, so they may be padded, upper-case, lack a
scheme or carry queries and fragments.  Everything is a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import _col, ltrim_ws

#: Schemes a collector may fetch.
ALLOWED_SCHEMES = ("http", "https")

#: Path endings that mark a file download, and the reader of each extension.
FILE_EXTENSIONS = (".csv", ".xlsx", ".xls")
READER_BY_EXTENSION = {"csv": "csv", "xlsx": "excel", "xls": "excel", "json": "json"}


def _clean(c) -> Column:
    return ltrim_ws(_col(c))


def scheme(c) -> Column:
    """Lower-cased text before ``://``; NULL without ``://``."""
    s = _clean(c)
    return F.when(F.instr(s, "://") > 0, F.lower(F.substring_index(s, "://", 1)))


def _after_scheme(s: Column) -> Column:
    return F.substr(s, F.instr(s, "://") + 3)


def netloc(c) -> Column:
    """Text after ``://`` up to the first ``/``, ``?`` or ``#``; empty without ``://``."""
    s = _clean(c)
    return F.when(F.instr(s, "://") > 0,
                  F.regexp_extract(_after_scheme(s), r"^([^/?#]*)", 1)).otherwise(F.lit(""))


def host(c) -> Column:
    """Host without port, as written (case kept); NULL without ``://``."""
    s = _clean(c)
    return F.when(F.instr(s, "://") > 0,
                  F.regexp_extract(_after_scheme(s), r"^([^/?#:]*)", 1))


def path(c) -> Column:
    """Path without query and fragment; the whole text when there is no ``://``."""
    s = _clean(c)
    rest = F.when(F.instr(s, "://") > 0,
                  F.regexp_extract(_after_scheme(s), r"^[^/?#]*([^?#]*)", 1)).otherwise(s)
    return F.regexp_extract(rest, r"^([^?#]*)", 1)


def source_type(c) -> Column:
    """``file`` for download paths, ``api`` for API hosts or ``/json`` paths, else ``table``."""
    p = F.lower(path(c))
    h = netloc(c)
    is_file = p.endswith(FILE_EXTENSIONS[0])
    for ext in FILE_EXTENSIONS[1:]:
        is_file = is_file | p.endswith(ext)
    is_api = (F.instr(h, "api") > 0) | p.endswith("/json")
    return (F.when(_col(c).isNull(), F.lit(None).cast("string"))
            .when(is_file, F.lit("file"))
            .when(is_api, F.lit("api"))
            .otherwise(F.lit("table")))


def extension(c) -> Column:
    """Lower-cased text after the last ``.`` of the path's last segment; NULL without a dot."""
    last = F.substring_index(path(c), "/", -1)
    return F.when(F.instr(last, ".") > 0, F.lower(F.substring_index(last, ".", -1)))


def reader_format(ext: Column) -> Column:
    """Reader for an extension; no extension reads as CSV; unknown gives NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in READER_BY_EXTENSION.items() for x in kv])
    return F.when(ext.isNull(), F.lit("csv")).otherwise(F.element_at(mapping, ext))
