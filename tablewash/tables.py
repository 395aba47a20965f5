"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.session import fresh_output_dir


#: Frees the files of a finished query's exchanges at once instead of when the driver next collects garbage.
_FREE_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    """Write a new table and free the disk that its exchanges took; nothing else reads these."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_EXCHANGES, "false")
    conf.set(_FREE_EXCHANGES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_EXCHANGES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read the same rows however often they run, also after an
    executor is lost.
    """
    path = fresh_output_dir(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job under names of their own, each dropped once it has served."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._made = spark, fresh_output_dir(spark, job), set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name``, which must be new, and read it back."""
        _write(df, f"{self._folder}/{name}")
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object has written; nothing may read it any more."""
        self._made.remove(name)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
