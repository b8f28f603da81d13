"""Prepare training tokens from raw documents: filter, clean, deduplicate, decontaminate, encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, including extra ones. Each row is evaluated on its own text, even if its `doc_id` is null
or duplicated. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, sha2, size, struct

from tallyspan.joins import join_null_safe
from tallyspan.llm.bpe import round_trip
from tallyspan.llm.decontamination import find_contamination
from tallyspan.llm.jaccard_join import find_near_duplicate_groups
from tallyspan.llm.line_dedup import drop_shared_lines
from tallyspan.llm.quality import evaluate_quality
from tallyspan.llm.tables import read_table
from tallyspan.llm.tasks import text_hash
from tallyspan.sources.tables import repartition_if_small
from tallyspan.storage.scratch import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with empty text."""
    return _exclude_rejected(docs, evaluate_quality(docs).filter(~col("kept")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`, keeping every document."""
    cleaned = drop_shared_lines(
        docs.select("doc_id", "text", _columns_as_struct(docs.drop("text")))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    row = col("row")
    return cleaned.select(
        *(updates.get(name, row[name]).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates.

    Among rows with the same `doc_id`, the one whose text sorts first is kept. Rows with a null ID
    and documents with no words are also kept.
    """
    groups = find_near_duplicate_groups(docs, width=5, threshold=0.8)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    rows = docs.select("doc_id", _columns_as_struct(docs))
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct("row.text")).alias("row"))
    )
    return deduplicated.union(rows.filter(col("doc_id").isNull())).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return _exclude_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and SHA-256 hash of the decoded text."""
    return round_trip(docs).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, repartition_if_small(docs), sf_dir))
    return docs


def _columns_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a single struct to avoid name collisions."""
    return struct(*(f"`{name}`" for name in docs.columns)).alias("row")


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    keys = ["doc_id", "text_hash"]
    rows = docs.select("doc_id", text_hash(), _columns_as_struct(docs))
    rejected_keys = rejected.select(*keys).distinct().hint("shuffle_hash")
    return join_null_safe(rows, rejected_keys, keys, "left_anti").select("row.*")
