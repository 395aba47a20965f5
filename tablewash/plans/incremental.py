"""Cleans rows batch by batch as they land, with the result of one run over all of them.

A state folder keeps, per batch, the different rows it brought, each with a hash by
which later batches recognise repeats, and those rows cleaned, with gaps in their
dates.  Gaps are closed when the result is read, as the next known date may land in
any later batch.  A new plan is fitted on value counts; these are saved and
added up, so every row is counted once however often plans are fitted.

A batch writes to a new folder and counts once a log names that folder.  A run
that stops anywhere and starts again therefore neither loses nor doubles rows,
and a batch that is handed in again is left as it is.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.operators.value_counts import added_up, value_counts
from tablewash.plans.clean import CleaningPlan, fit_counts, start_plan
from tablewash.session import path_exists
from tablewash.tables import stored


#: What a state folder adds to the rows of a batch: their hash, and the landing number of an equal row of earlier batches.
_HASH = ("_hash_a", "_hash_b")
_ADDED = (*_HASH, "_earlier")


def row_hash(columns) -> dict[str, Column]:
    """128 bits that tell different rows apart; NULL differs from any value and equals NULL."""
    values = [*[F.col(c).isNotNull() for c in columns], *[F.col(c) for c in columns]]
    return dict(zip(_HASH, (F.xxhash64(*values), F.xxhash64(F.lit(1), *values))))


class IncrementalCleaning:
    """The state of one cleaning of landing rows, kept in ``folder``.

    ``order_col`` numbers the rows in landing order, ``compare`` decides which
    rows are equal; of equal rows the one with the smallest number stays, in
    whichever batch it lands.  ``options`` go to :func:`~tablewash.plans.clean.fit_counts`.
    """

    def __init__(self, spark: SparkSession, folder: str, order_col: str, compare, **options):
        self._spark, self._folder = spark, folder
        self._order, self._compare, self._options = order_col, list(compare), options
        self._logs: dict[str, list] = {}

    # ---------------------------------------------------------------- what is kept

    def _log(self, name: str, schema: str) -> list:
        """Lines of a log; only this object adds to it while it is in use, so it is read once."""
        if name not in self._logs:
            path = f"{self._folder}/{name}"
            self._logs[name] = [tuple(r) for r in self._spark.read.schema(schema).parquet(path).collect()] \
                if path_exists(self._spark, path) else []
        return self._logs[name]

    def _note(self, name: str, schema: str, *row) -> None:
        lines = self._log(name, schema)
        self._spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self._folder}/{name}")
        lines.append(row)

    def batches(self) -> dict[int, str]:
        """Folders of the finished batches by their numbers."""
        return dict(self._log("batches", "batch long, folder string"))

    def _kept(self, name: str, batches, schema=None) -> DataFrame | None:
        """What some of the finished batches have written under ``name``."""
        paths = [f"{folder}/{name}" for batch, folder in self.batches().items() if batch in batches]
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(*paths) if paths else None

    def _plans(self) -> dict[int, CleaningPlan]:
        return {version: CleaningPlan.from_json(plan) for version, plan in self._log("plans", "version long, plan string")}

    def _counts(self, before: int) -> DataFrame | None:
        """Value counts of all batches before one, from those saved last and the rows that have landed since."""
        log = "batches long, folder string"
        counted, folder = max([x for x in self._log("counted", log) if x[0] <= before], default=(0, None))
        rows = self._kept("landed", range(counted, before))
        parts = [self._spark.read.parquet(folder)] if folder else []
        if rows is not None:
            new = rows.where("_earlier is null").drop(*_ADDED)
            parts.append(value_counts(new, [c for c in new.columns if c != self._order]))
            folder = f"{self._folder}/counts/{before}-{uuid.uuid4().hex}"
            (added_up(*parts) if len(parts) > 1 else parts[0]).write.parquet(folder)
            self._note("counted", log, before, folder)
        return self._spark.read.parquet(folder) if folder else None

    # ---------------------------------------------------------------- plans

    def _fitted(self, plan: CleaningPlan, counts: DataFrame, version: int, **more) -> CleaningPlan:
        fit_counts(plan, counts, expect_gaps=True, **more, **self._options)
        self._note("plans", "version long, plan string", version, plan.to_json())
        return plan

    def start(self, rows: DataFrame) -> None:
        """Fit the first plan on ``rows``, unless there is one.  Its column types hold for all batches."""
        if not self._plans():
            plan = start_plan(rows, self._order, self._compare)
            unique = plan.deduplicated(plan.prepared(rows))
            counts = value_counts(unique, [c for c in unique.columns if c != self._order])
            self._fitted(plan, stored(counts, "value-counts"), 0)

    def plan(self, version: int, batch: int) -> CleaningPlan:
        """Plan ``version``; a new one is fitted on the value counts of all batches before ``batch``."""
        plans = self._plans()
        counts = None if version in plans else self._counts(batch)
        if version in plans or counts is None:
            return plans.get(version, plans[0])
        return self._fitted(replace(plans[0]), counts, version, settled=plans[0])

    # ---------------------------------------------------------------- rows

    def add(self, rows: DataFrame, batch: int, version: int = 0) -> None:
        """Clean the rows of one batch with plan ``version`` and remember them."""
        if batch in self.batches():
            return
        plan, folder = self.plan(version, batch), f"{self._folder}/rows/{batch}-{uuid.uuid4().hex}"
        tidied = plan.prepared(rows)
        unique = tidied.withColumns(row_hash(self._compare)).groupBy(*_HASH).agg(
            F.min(F.struct(self._order, *[c for c in tidied.columns if c != self._order])).alias("first"))
        found = unique.select(*_HASH, *[F.col(f"first.{c}").alias(c) for c in tidied.columns])
        number = tidied.schema[self._order].dataType.simpleString()
        known = self._kept("landed", range(batch), f"_hash_a long, _hash_b long, `{self._order}` {number}")
        if known is None:
            found = found.withColumn("_earlier", F.lit(None).cast(number))
        else:  # both sides are dealt out by hash already, so the rows move only once
            earlier = known.groupBy(*_HASH).agg(F.min(self._order).alias("_earlier"))
            found = found.join(earlier, [*_HASH], "left").where(F.col("_earlier").isNull() | (F.col(self._order) < F.col("_earlier")))
        found.write.parquet(f"{folder}/landed")
        landed = self._spark.read.schema(found.schema).parquet(f"{folder}/landed").drop(*_ADDED)
        plan.apply(landed, deduplicated=True, fill_times=False).write.parquet(f"{folder}/cleaned")
        self._note("batches", "batch long, folder string", batch, folder)

    def result(self) -> DataFrame:
        """All cleaned rows so far, repeats across batches removed and dates interpolated over the whole."""
        cleaned, plan = self._kept("cleaned", self.batches()), self._plans()[0]
        if cleaned is None:
            raise ValueError("no batch has been cleaned yet")
        replaced = self._kept("landed", self.batches()).where("_earlier is not null").select(F.col("_earlier").alias("_number"))
        return plan.with_times(cleaned.join(replaced, F.col(self._order) == F.col("_number"), "left_anti"))
