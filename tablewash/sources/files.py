"""Load files with the reader that their extension calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.functions.urls import READER_BY_EXTENSION


def read_by_extension(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """Read a file, or a folder of files named like one, by the extension of ``path``.

    No extension reads as CSV; an extension without a reader is an error.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    extension = name.rsplit(".", 1)[-1].lower() if "." in name else "csv"
    reader = READER_BY_EXTENSION.get(extension)
    if reader not in ("csv", "json"):
        raise ValueError(f"no reader for files of type {extension!r}")
    return spark.read.schema(schema).options(**options).format(reader).load(path)
