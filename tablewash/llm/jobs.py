"""Jobs over a folder of Parquet tables; each is ``job(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import (centroids, class_model, decontaminate, language, minhash, mixing, pseudonyms, quality, sharding,
                            similar, sketches, token_counts)
from tablewash.llm.tables import remainder_of_id
from tablewash.session import read_table
from tablewash.tables import stored


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of texts it shares 80 % of its word 5-grams with."""
    return similar.similar_groups(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document by the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    measured = stored(quality.text_measures(read_table(spark, tables_dir, "documents")), "text-measures") \
        .withColumn("held_out", remainder_of_id(3) == 1)
    model = quality.fit_quality(measured.where("not held_out"), read_table(spark, tables_dir, "labels"))
    return quality.scored(measured, model).select("doc_id", "held_out", "score", "predicted")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", remainder_of_id(4) == 2)
    model = language.fit(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language.predicted(model, F.col("text")).alias("p")) \
        .select("doc_id", "held_out", "p.lang_pred", "p.score")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a language model learnt from nine tenths of them."""
    held_out = remainder_of_id(10) == 0
    documents = read_table(spark, tables_dir, "documents")
    return class_model.class_scores(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mixed(rows).select("doc_id", "size", "source_size", "target", "taken")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, 24 shards of equal row counts and mixture."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.sharded(rows, 24).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                             F.lit(None).cast("int").alias("grown_shard"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of a copy whose last third is another's text, and how alike they are.

    The copy's last third gives way to the start of the document with the next lower id.
    """
    rows = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = sketches.with_next(sketches.sketch(rows, "text", "sketch"), ["text", "sketch"]) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
    third = F.expr("int(n_chars div 3)")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - third),
                                              F.left("next_text", third)))
    rows = sketches.sketch(rows.drop("text", "next_text"), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.printed(F.col("sketch")).alias("fingerprint"),
        sketches.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "tablewash") -> DataFrame:
    """Every document with personal data replaced by linked pseudonyms; give a secret ``key`` of your own."""
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(rows, key)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates, of which the one with the smallest id is kept."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, out of 16."""
    return centroids.clustered(read_table(spark, tables_dir, "embeddings"))
