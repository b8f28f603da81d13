"""Quality filtering that rejects per-language outliers on metrics from public tokenizers.

Boilerplate, symbol noise and broken encodings show up as few characters per token, a high byte
fallback rate or low token entropy. Normal values depend on language, script and length, so the
acceptance bands are derived from the quartiles of all comparable documents. Texts are read once
and never shuffled.
"""

from dataclasses import dataclass
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    percentile,
    size,
    struct,
    when,
)

from tallyspan.joins import join_lookup
from tallyspan.llm import vocabularies
from tallyspan.llm.tasks import map_texts, text_hash
from tallyspan.llm.text_measures import (
    COUNTS_SCHEMA,
    FERTILITY_SCHEMA,
    FertilityMeter,
    compute_text_counts,
)
from tallyspan.llm.words import Words
from tallyspan.storage.scratch import saved

MEASURES = (
    "chars_per_token",
    "multilingual_chars_per_token",
    "byte_fallback_share",
    "token_entropy",
)
WELL_COVERED_SCRIPTS = ("Latin", "Cyrillic")

# Each text is compared against the first of these groups that has enough documents.
_PEER_GROUPS = {
    "language_and_size": ["lang", "script", "size_class"],
    "language": ["lang", "script"],
    "script_and_size": ["script", "size_class"],
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, minimum band widths and hard limits for quality filtering.

    A band extends `fence` interquartile ranges beyond the quartiles, and at least as far from the
    median as its `*_slack` specifies. It requires at least `min_band_docs` distinct texts.
    The hard limits on characters per token and byte fallback apply to well-covered scripts and to
    texts without letters.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_band_docs: int = 30
    fence: float = 3.0
    fertility_slack: tuple[float, float] = (0.82, 1.5)
    fallback_slack: float = 0.1
    entropy_slack: float = 0.5
    min_chars_per_token: float = 1.2
    max_fallback_share: float = 0.3
    min_entropy: float = 3.0


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    piece_model: str = vocabularies.BYTE_FALLBACK_PIECES,
    multilingual_ranks: str = vocabularies.MULTILINGUAL_RANKS,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `base_failed`, `out_of_band` and final `kept` flag.

    `docs` must also have a `lang` column. `base_failed` flags texts with too few words or too many
    words in repeated 8-grams. `out_of_band` lists the metrics that violate a hard limit or fall
    outside the band for the text's language (or, as a fallback, its script). Bounds are inclusive.

    Null or empty text has zero words and null ratios, and fails the base rules. A null or rare
    `lang` falls back to the script's band. Each input row produces one output row, with a
    `text_hash` to distinguish rows whose `doc_id` is null or duplicated. Other columns are ignored,
    and empty input returns an empty result.
    """
    meter = FertilityMeter(
        vocabularies.read_vocabulary(piece_model),
        vocabularies.read_ranks(multilingual_ranks),
    )
    broadcast_meter = docs.sparkSession.sparkContext.broadcast(meter)

    def compute_metrics(texts: pa.StringArray) -> list:
        words = Words.between_spaces(texts)
        return [
            *compute_text_counts(texts, words),
            *broadcast_meter.value.measure(words),
        ]

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = saved(
        map_texts(
            docs,
            compute_metrics,
            f"{COUNTS_SCHEMA}, {FERTILITY_SCHEMA}",
            ("doc_id", text_hash(), "lang"),
        )
    ).withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)

    with_bands = metrics.withColumn("size_class", length(F.bin("n_tokens")))
    baseline_docs = with_bands.filter(~col("base_failed")).drop("doc_id").distinct()
    for name, keys in _PEER_GROUPS.items():
        bands = saved(
            _compute_bands(baseline_docs, keys, rules).withColumnRenamed("band", name)
        )
        with_bands = join_lookup(with_bands, bands, keys, "left")
    out_of_band = _out_of_band_measures(coalesce(*_PEER_GROUPS), rules)
    return with_bands.select(
        *metrics.columns, out_of_band.alias("out_of_band")
    ).withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))


def _compute_bands(
    baseline_docs: DataFrame, keys: list[str], rules: QualityRules
) -> DataFrame:
    """Compute each metric's acceptance band for every group with enough documents.

    Values are rounded so that exact quartiles need only a small histogram that tasks can merge.
    """
    quartiles = baseline_docs.groupBy(*keys).agg(
        count("*").alias("n_docs"),
        *(
            percentile(F.round(name, 2), [0.25, 0.5, 0.75]).alias(name)
            for name in MEASURES
        ),
    )

    # Entropy grows with length, so it is only comparable across texts of similar size.
    entropy_slack = rules.entropy_slack if "size_class" in keys else inf

    def build_band(name: str) -> Column:
        q1, median, q3 = (col(name)[index] for index in range(3))
        low, high = {
            "byte_fallback_share": (lit(0.0), median + rules.fallback_slack),
            "token_entropy": (median - entropy_slack, lit(inf)),
        }.get(name, [median * factor for factor in rules.fertility_slack])
        margin = rules.fence * (q3 - q1)
        return array(least(low, q1 - margin), greatest(high, q3 + margin)).alias(name)

    eligible_groups = quartiles.filter(col("n_docs") >= rules.min_band_docs)
    return eligible_groups.select(
        *keys, struct(*map(build_band, MEASURES)).alias("band")
    )


def _out_of_band_measures(band: Column, rules: QualityRules) -> Column:
    is_covered = col("script").isNull() | col("script").isin(*WELL_COVERED_SCRIPTS)
    limit_violations = {
        "chars_per_token": is_covered
        & (col("chars_per_token") < rules.min_chars_per_token),
        "byte_fallback_share": is_covered
        & (col("byte_fallback_share") > rules.max_fallback_share),
        "token_entropy": col("token_entropy") < rules.min_entropy,
    }

    def label_outlier(name: str) -> Column:
        is_out_of_band = ~col(name).between(band[name][0], band[name][1])
        return when(is_out_of_band | limit_violations.get(name, False), name)

    return array_compact(array(*map(label_outlier, MEASURES)))
