"""Structured Streaming jobs over landing folders.

Every job reads a folder of landed Parquet files as a stream, writes each
micro-batch to ``<out>/<part>/batch=<id>`` with overwrite (a re-run of a
batch after a restart replaces its own output, so nothing is lost or
doubled), and keeps its progress in a checkpoint folder.  ``run_available``
processes everything that has landed and stops; the same queries can run
continuously with a processing-time trigger instead.  ``files_per_batch`` files
make a micro-batch: the files of one delivery are read side by side.

No query holds state between batches.  The de-duplication writes the smallest
landing id per group of equal employee values of each batch, and the smallest of
all batches wins when they are read, so a row that lands late still counts;
the hourly quality counts append per-(hour, row id) partial counts that are
summed when read, so late rows update their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.masks import mask_in_order
from tablewash.plans.incremental import IncrementalCleaning
from tablewash.schema import EMPLOYEE_COLUMNS, missing_expr
from tablewash.sources import api_json
from tablewash.sources.html_tables import html_table_cells
from tablewash.session import path_exists

#: Fixed column-to-category map of the landing mask.
LANDING_MASKS = {"employee_name": ["name"], "phone": ["phone"], "email": ["email"],
                 "id_card": ["id_card"], "address": ["address"]}


def landed_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Files of ``folder`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(folder))


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run_available(stream: DataFrame, checkpoint: str, handle_batch) -> None:
    """Process everything available now through ``handle_batch(df, batch_id)``, then stop."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(handle_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- de-duplication


def stream_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, schema,
                 files_per_batch: int = 1) -> DataFrame:
    """Rows with repeated employee values removed as files land; first by landing id kept."""
    rest = [c for c in schema.fieldNames() if c not in EMPLOYEE_COLUMNS and c != "row_id"]
    stream = landed_stream(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy(*EMPLOYEE_COLUMNS).agg(F.min(F.struct("row_id", *rest)).alias("first"))
        _write_batch(best, f"{out}/updates/batch={batch_id}")

    run_available(stream, checkpoint, handle)
    return dedup_result(spark, out, schema)


def dedup_result(spark: SparkSession, out: str, schema) -> DataFrame:
    """Current de-duplicated rows: the first of each group over all batches."""
    updates = spark.read.parquet(f"{out}/updates")
    kept = updates.groupBy(*EMPLOYEE_COLUMNS).agg(F.min("first").alias("first"))
    return kept.select(*[F.col(f"first.{c}").alias(c) if c not in EMPLOYEE_COLUMNS else F.col(c)
                         for c in schema.fieldNames()])


# ---------------------------------------------------------------- masking


def stream_mask(spark: SparkSession, landing: str, out: str, checkpoint: str, schema,
                categories=None, files_per_batch: int = 1) -> DataFrame:
    """Personal columns masked as rows land, with a fixed column-to-category map."""
    categories = categories or LANDING_MASKS
    stream = landed_stream(spark, landing, schema, files_per_batch)
    masked = stream.select(*[mask_in_order(F.col(c), categories[c]).alias(c) if c in categories else F.col(c)
                             for c in schema.fieldNames()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/rows/batch={batch_id}")

    run_available(masked, checkpoint, handle)
    return _read_parts(spark, f"{out}/rows", schema).drop("batch")


# ---------------------------------------------------------------- API documents and pages


def stream_api_records(spark: SparkSession, landing: str, sources: DataFrame, out: str, checkpoint: str,
                       schema, files_per_batch: int = 1) -> DataFrame:
    """API documents turned into record rows as they land; rejects kept apart.

    ``sources`` (``source_id``, ``json_path``) is a static lookup joined to
    each micro-batch.
    """
    stream = landed_stream(spark, landing, schema, files_per_batch)
    paths = sources.select("source_id", "json_path")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, rejects = api_json.read_records(batch.join(paths, "source_id", "left"))
        _write_batch(records, f"{out}/records/batch={batch_id}")
        _write_batch(rejects, f"{out}/rejects/batch={batch_id}")

    run_available(stream, checkpoint, handle)
    return _read_parts(spark, f"{out}/records",
                       "doc_id bigint, source_id bigint, record_index int, field string, value string").drop("batch")


def stream_html_cells(spark: SparkSession, landing: str, out: str, checkpoint: str, schema,
                      files_per_batch: int = 1) -> DataFrame:
    """Table cells of crawled pages as pages arrive."""
    stream = landed_stream(spark, landing, schema, files_per_batch)
    cells = html_table_cells(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/cells/batch={batch_id}")

    run_available(cells, checkpoint, handle)
    return _read_parts(spark, f"{out}/cells", "page_id bigint, table_index int, row_index int, col_index int, "
                                             "is_header boolean, value string").drop("batch")


# ---------------------------------------------------------------- landing quality


def stream_quality_hourly(spark: SparkSession, landing: str, out: str, checkpoint: str, schema,
                          files_per_batch: int = 1) -> DataFrame:
    """Per landing hour: rows, missing employee cells and re-delivered copies."""
    stream = landed_stream(spark, landing, schema, files_per_batch)
    probe = spark.createDataFrame([], schema)
    missing = sum((missing_expr(probe, c).cast("long") for c in EMPLOYEE_COLUMNS), F.lit(0))
    partial = stream.select(F.date_trunc("hour", F.col("loaded_at")).cast("timestamp_ntz").alias("hour"),
                            "row_id", missing.alias("missing_cells"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_id = batch.groupBy("hour", "row_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("missing_cells").alias("missing_cells"))
        _write_batch(per_id, f"{out}/partials/batch={batch_id}")

    run_available(partial, checkpoint, handle)
    return hourly_result(spark, out)


def hourly_result(spark: SparkSession, out: str) -> DataFrame:
    parts = spark.read.parquet(f"{out}/partials")
    per_id = parts.groupBy("hour", "row_id").agg(F.sum("n").alias("n"), F.sum("missing_cells").alias("m"))
    return per_id.groupBy("hour").agg(F.sum("n").cast("long").alias("n_rows"),
                                      F.sum("m").cast("long").alias("missing_cells"),
                                      (F.sum("n") - F.count(F.lit(1))).cast("long").alias("n_redelivered"))


# ---------------------------------------------------------------- cleaning


def stream_clean(spark: SparkSession, landing: str, out: str, checkpoint: str, schema,
                 initial: DataFrame, refit_every: int = 4, files_per_batch: int = 1) -> DataFrame:
    """Rows cleaned as they land with a plan fitted on earlier data, refitted on a schedule.

    The first plan is fitted on ``initial``; after every ``refit_every`` batches
    a new one follows from the value counts saved so far, with the same column
    types.  Repeats are recognised across batches, and missing dates are
    interpolated over everything that has landed.
    """
    state = IncrementalCleaning(spark, out, "row_id", EMPLOYEE_COLUMNS, untyped_cols=("source_file",))
    state.start(initial)
    run_available(landed_stream(spark, landing, schema, files_per_batch), checkpoint,
                  lambda batch, batch_id: state.add(batch, batch_id, batch_id // refit_every))
    return state.result()
