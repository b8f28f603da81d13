"""Predefined corpus queries. Each takes `(spark, tables_dir)` and returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    crc32,
    lit,
    min_by,
    sha2,
    size,
    struct,
    to_json,
)

from tallyspan.llm.bpe import round_trip
from tallyspan.llm.decontamination import find_contamination
from tallyspan.llm.jaccard_join import find_near_duplicate_groups
from tallyspan.llm.language_id import identify_languages, fit_language_models
from tallyspan.llm.line_dedup import drop_shared_lines
from tallyspan.llm.lm_scoring import score_texts
from tallyspan.llm.quality import MEASURES, evaluate_quality
from tallyspan.llm.tables import read_table
from tallyspan.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyspan.sources.tables import repartition_if_small

TOXICITY_THRESHOLD = 0.3


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% `held_out` fold from training."""
    held_out = _in_fold(0, of=5)
    models = fit_language_models(_read_documents(spark, tables_dir).filter(~held_out))
    predictions = identify_languages(_read_documents(spark, tables_dir), models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trigram log10 probabilities, excluding the 20% `held_out` fold from training."""
    return score_texts(
        _read_documents(spark, tables_dir), in_training=~_in_fold(1, of=5)
    ).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's count of dropped shared lines and a digest of the remaining text."""
    deduplicated = drop_shared_lines(
        _read_documents(spark, tables_dir).select("doc_id", "text")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and highest-coverage item."""
    docs = _read_documents(spark, tables_dir)
    matches = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
        .withColumn("contaminated", col("n_items") > 0)
        .select("doc_id", "contaminated", "n_items", "item_id", "coverage")
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return round_trip(_read_documents(spark, tables_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, tokenizer fertility and `kept` flag."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_read_documents(spark, tables_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *MEASURES,
        array_join("out_of_band", ",").alias("out_of_band"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents into connected components by 3-word shingle Jaccard similarity >= 0.9."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, tables_dir), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% `held_out` fold's labels from training."""
    docs = _read_documents(spark, tables_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_table(spark, tables_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
