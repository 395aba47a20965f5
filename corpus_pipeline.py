"""Prepares a text corpus for training a language model, stage by stage.

Every stage is ``stage(spark, docs, tables_dir)`` over the rows its predecessor
kept.  ``docs`` is a Parquet table; all stages but the last return its columns.
Nulls in any column, empty tables, repeated rows and further columns are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import decontaminate, language, mixing, sharding, similar
from tablewash.session import read_table
from tablewash.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Name the language of documents without a label, and drop those in which none can be told.

    These have no text, or no letter in it.  A corpus without any language
    labels loses the same documents, and the others keep no label.
    """
    model = language.fit(docs)
    if not model[0]:
        return docs.where(language.has_letter(F.col("text")))
    told = docs.select(F.struct("*").alias("document"), language.predicted(model, F.col("text")).alias("told")) \
        .where(F.col("told.lang_pred") != language.UNDETERMINED)
    named = {"lang": F.coalesce("document.lang", "told.lang_pred")}
    return told.select([named.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep the row with the smallest id, whole.

    Rows are told apart by their place in the input files, so one of several
    identical rows stays too.  Documents without words have no group and stay.
    """
    row = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    groups = similar.similar_groups(docs.select(row.alias("row"), "text"), id_col="row")
    others = groups.where("row <> component_id").select(F.struct("row.file", "row.place").alias("other"))
    placed = docs.select(F.struct("*").alias("document"), F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("at"))
    return placed.join(others, (F.col("at.file") == F.col("other.file")) & (F.col("at.place") == F.col("other.place")), "left_anti") \
        .select("document.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    found = stored(decontaminate.contaminated(texts, read_table(spark, tables_dir, "benchmark"), id_col="text_hash")
                   .select("text_hash").distinct(), "contaminated-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: texts repeat, and the last one of a source may be cut."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    rows = docs.select("doc_id", "source", "text", mixing.word_count().alias("size"), others.alias("document"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return mixing.taken_texts(mixing.mixed(rows)).select(
        [changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, in place of columns of these names: 24 shards of equal row counts and mixture."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return sharding.sharded(rows, 24, version=F.xxhash64("document.text")).select(
        *[F.col("document")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
