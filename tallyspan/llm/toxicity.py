"""Toxicity scoring with weak supervision.

1. The supplied lexicons and patterns are extended with lexicons mined from any available labels.
2. Each acts as a voter (labeling function) on every document. `label_model` estimates voter
   accuracies and correlations from the votes.
3. A logistic regression on words, stems and patterns is trained on the posterior labels. It also
   learns cues that no voter covers, and is the only model used for scoring.

Near-duplicates share the weight of one document; otherwise every word in a widely copied insult
would look toxic. Texts are never shuffled. The lexicons and classifier are trained on at most
`max_training_docs` documents, whose labels are broadcast; the label model uses all documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    median,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from tallyspan.joins import with_group_totals
from tallyspan.llm import ragged
from tallyspan.llm.label_model import LabelModel
from tallyspan.llm.tasks import Batches, map_batches, map_texts, pieces, sanitize_text
from tallyspan.llm.toxicity_voters import STEM_LENGTHS, Voters, find_cues
from tallyspan.llm.words import Words, splitmix64, hash_ngrams
from tallyspan.storage.scratch import staged

MAX_VOTERS = 20
MAX_CUES = 5000

# Minimum (log-likelihood ratio, toxic share of occurrences) for lexicon entries and for features.
_LEXICON_THRESHOLDS = {"sure": (20.0, 0.8), "likely": (10.0, 0.7)}
_FEATURE_THRESHOLDS = (8.0, 0.4)
_WEIGHT_VARIANCE = 25.0
_VOTE_DROPOUT = 0.2
# Weight of the label model's posterior, as a pseudo-count of labelled documents.
_MODEL_WORTH = 3.0
_N_MIN_HASHES = 5
_ANY_WORD = ""
_VOTE_PREFIX = "vote:"


@dataclass(frozen=True)
class Features:
    """Classifier features: matches of `cues`, plus the votes of all non-lexicon voters."""

    cues: list[str]
    voters: Voters

    @property
    def names(self) -> list[str]:
        """Feature names in index order."""
        voter_names = self.voters.names[len(self.voters.lexicons) :]
        return [*self.cues, *(_VOTE_PREFIX + name for name in voter_names)]

    def found(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features as parallel arrays of row indices and feature indices."""
        words = Words.terms(texts)
        cue_rows, cue_ids, _ = find_cues(words, self.cues)
        votes = self.voters.votes(texts, words)
        vote_rows, voter_ids = np.nonzero(votes[:, len(self.voters.lexicons) :])
        return np.append(cue_rows, vote_rows), np.append(
            cue_ids, len(self.cues) + voter_ids
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier weights and the label model that produced the training targets."""

    features: Features
    weights: np.ndarray
    intercept: float
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    max_training_docs: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model. `labels` (`doc_id`, `toxic` 0 or 1) may cover any subset of `docs`.

    Null labels, labels with no matching document and documents with a null id are ignored.
    Multiple labels for one `doc_id` are averaged. With no labels, supervision comes only from
    the supplied voters. With no documents, the model gives every text a low score.
    """
    max_input_voters = MAX_VOTERS - 2 * len(_LEXICON_THRESHOLDS)
    if len(voters.names) > max_input_voters:
        raise ValueError(
            f"distinct ballots are collected, so give {max_input_voters} voters at most"
        )
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(avg(col("toxic").cast("double")).alias("target"))

    def join_texts(sample: DataFrame) -> DataFrame:
        sampled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        return sampled_docs.select("weight", "target", sanitize_text())

    with (
        staged(
            map_texts(docs, _compute_min_hashes, "min_hashes ARRAY<BIGINT>")
        ) as signatures,
        staged(
            _compute_dedup_weights(signatures).join(doc_labels, "doc_id", "left")
        ) as weighted,
    ):
        labelled = join_texts(
            _sample_by_id_hash(weighted.dropna(subset="target"), max_training_docs)
        )
        voters = Voters(
            voters.lexicons | _mine_lexicons(_select_predictive_cues(labelled)),
            voters.patterns,
        )
        with staged(
            _compute_vote_bitmasks(docs, voters).join(weighted, "doc_id")
        ) as doc_votes:
            label_model, targets = _compute_posterior_targets(
                doc_votes, len(voters.names)
            )
            with staged(_sample_by_id_hash(targets, max_training_docs)) as sample:
                cues = {
                    cue for cue, *_ in _select_predictive_cues(join_texts(sample))
                }.union(voters.cues)
                features = Features(sorted(cues), voters)
                weights, intercept = _fit_classifier(join_texts(sample), features)
    return ToxicityModel(features, weights, intercept, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text as a whole is toxic.

    The score depends only on the text. Null texts, empty texts and texts with no cues get the
    model's base score. There is one output row per input row, even for a null or duplicate
    `doc_id`. Other columns are ignored, and empty input produces empty output.
    """

    def score_batch(texts: pa.StringArray) -> list:
        row_ids, feature_ids = model.features.found(texts)
        margins = model.intercept + np.bincount(
            row_ids, model.weights[feature_ids], len(texts)
        )
        return [np.exp(-np.logaddexp(0, -margins))]

    return map_texts(docs, score_batch, "score DOUBLE")


def _compute_min_hashes(texts: pa.StringArray) -> list:
    """Compute MinHash signatures over word trigrams. Texts under three words share a signature."""
    words = Words.terms(texts)
    n_trigrams = np.maximum(np.diff(words.offsets) - 2, 0)
    hashes = hash_ngrams(words.vocabulary_hashes()[words.codes], 3)
    hashes = hashes[ragged.concat_ranges(words.offsets[:-1], n_trigrams)]
    signatures = np.zeros((len(texts), _N_MIN_HASHES), np.uint64)
    non_empty = np.flatnonzero(n_trigrams)
    for column in signatures.T:
        hashes = splitmix64(hashes)
        column[non_empty] = np.minimum.reduceat(
            hashes, ragged.sizes_to_offsets(n_trigrams)[non_empty]
        )
    return [list(signatures.view(np.int64))]


def _compute_dedup_weights(signatures: DataFrame) -> DataFrame:
    """Weight documents by inverse near-duplicate count, estimated as median MinHash bucket size."""
    exploded = signatures.select(
        "doc_id", posexplode("min_hashes").alias("slot", "value")
    )
    counts = with_group_totals(
        exploded, ["slot", "value"], "doc_id", n_alike=(F.sum, lit(1))
    )
    return (
        counts.dropna().groupBy("doc_id").agg((1 / median("n_alike")).alias("weight"))
    )


def _sample_by_id_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hashing `doc_id`."""
    id_hash = xxhash64("doc_id")
    sample = df.filter(id_hash / 2.0**64 + 0.5 <= max_rows / max(df.count(), 1))
    return sample.orderBy(id_hash).limit(max_rows)


def _select_predictive_cues(train_df: DataFrame) -> list[tuple[str, float, float]]:
    """Return the cues most predictive of toxicity, with their log-likelihood ratio and toxic share.

    A word is counted once per text that contains it. A stem's count is the sum over its words.
    """

    def count_words(batches: Batches) -> Iterator[list]:
        for chunk in pieces(batches):
            words = Words.terms(chunk["text"])
            keys = np.sort(ragged.row_indices(words.offsets) << 32 | words.codes)
            row_ids, codes = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 1 << 32)
            weights = chunk["weight"].to_numpy()[row_ids]
            toxic_weights = weights * chunk["target"].to_numpy()[row_ids]
            yield [
                words.vocabulary,
                np.bincount(codes, weights),
                np.bincount(codes, toxic_weights),
            ]
            yield [[_ANY_WORD], [weights.sum()], [toxic_weights.sum()]]

    word = col("word")
    sum_exprs = [F.sum(name).alias(name) for name in ("n_uses", "n_toxic")]
    stems = (
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in STEM_LENGTHS
    )
    counts = (
        map_batches(train_df, count_words, "word STRING, n_uses DOUBLE, n_toxic DOUBLE")
        .groupBy(word)
        .agg(*sum_exprs)
        .withColumn("cue", explode(array_compact(array(word, *stems))))
        .groupBy("cue")
        .agg(*sum_exprs)
        .withColumn("share", try_divide("n_toxic", "n_uses"))
    )
    is_overall = col("cue") == _ANY_WORD
    with staged(
        counts.filter(is_overall | (col("share") >= _FEATURE_THRESHOLDS[1]))
    ) as totals:
        base_rate = totals.filter(is_overall).agg(F.max("share")).first()[0]
        if not base_rate or base_rate >= 1:
            return []
        llr = F.round(col("n_uses") * _kl_divergence(col("share"), base_rate), 6)
        predictive_cues = totals.select("cue", llr.alias("evidence"), "share").filter(
            (col("evidence") >= _FEATURE_THRESHOLDS[0]) & (col("share") > base_rate)
        )
        return (
            predictive_cues.orderBy(desc("evidence"), "cue").limit(MAX_CUES).collect()
        )


def _kl_divergence(share: Column, base_rate: float) -> Column:
    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    return kl_term(share, base_rate) + kl_term(1 - share, 1 - base_rate)


def _mine_lexicons(
    predictive_cues: list[tuple[str, float, float]],
) -> dict[str, list[str]]:
    lexicons: dict[str, list[str]] = {}
    for cue, llr, share in predictive_cues:
        for confidence, (min_llr, min_share) in _LEXICON_THRESHOLDS.items():
            if llr >= min_llr and share >= min_share:
                cue_type = "stems" if cue.endswith("*") else "words"
                lexicons.setdefault(f"mined_{confidence}_{cue_type}", []).append(cue)
                break
    return lexicons


def _compute_vote_bitmasks(docs: DataFrame, voters: Voters) -> DataFrame:
    """Encode each document's votes as an integer bitmask in the `ballot` column."""
    bits = 1 << np.arange(len(voters.names))
    return map_texts(
        docs,
        lambda texts: [voters.votes(texts, Words.terms(texts)) @ bits],
        "ballot BIGINT",
    )


def _compute_posterior_targets(
    doc_votes: DataFrame, n_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and each document's `target`: its label, else its posterior."""
    target, weight = col("target"), col("weight")
    shares = (1 - target, target, target.isNull().cast("int"))
    counts = doc_votes.groupBy("ballot").agg(
        *(F.sum(weight * share) for share in shares)
    )
    bitmasks, *n_labelled, n_unlabelled = map(
        np.asarray, counts.fillna(0).toArrow().sort_by("ballot")
    )
    votes = bitmasks[:, None] >> np.arange(n_voters) & 1
    model = LabelModel.fit(votes, np.column_stack(n_labelled), n_unlabelled)
    # For vote patterns with many labelled documents, the labels outweigh the model's assumptions.
    smoothed = (n_labelled[1] + _MODEL_WORTH * model.posterior(votes)) / (
        sum(n_labelled) + _MODEL_WORTH
    )
    posteriors = pa.table({"ballot": bitmasks, "posterior": smoothed})
    return model, (
        doc_votes.join(
            broadcast(doc_votes.sparkSession.createDataFrame(posteriors)), "ballot"
        )
        .groupBy("doc_id", "weight")
        .agg(avg(coalesce(target, "posterior")).alias("target"))
    )


def _fit_classifier(
    train_df: DataFrame, features: Features
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its coefficients and intercept.

    A text with target p is weighted p as toxic and 1 - p as clean; identical rows are merged.
    Vote features are dropped for part of each text's weight, so cues are learned independently.
    """

    def extract_features(texts: pa.StringArray) -> list:
        row_ids, indices = features.found(texts)
        return [
            ragged.group_to_list_array(
                np.array(features.names)[indices], row_ids, len(texts)
            )
        ]

    # A mostly clean pseudo-example with no features ensures both classes are present in any corpus.
    prior = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "1D AS weight", "0.05D AS target", "array() AS names"
    )
    df = map_texts(
        train_df, extract_features, "names ARRAY<STRING>", ["weight", "target"]
    )
    cues_only = F.filter("names", lambda name: ~name.startswith(_VOTE_PREFIX))
    df = df.withColumn("is_blind", explode(lit([False, True]))).select(
        col("weight")
        * when(col("is_blind"), _VOTE_DROPOUT).otherwise(1 - _VOTE_DROPOUT),
        "target",
        when(col("is_blind"), cues_only).otherwise(col("names")),
    )
    label_weights = expr("array(sum(weight * (1 - target)), sum(weight * target))")
    merged = (
        prior.union(df)
        .groupBy("names")
        .agg(posexplode(label_weights).alias("label", "mass"))
    )
    with staged(merged.filter(col("mass") > 0)) as examples:
        n_examples, total_weight = examples.agg(count("*"), F.sum("mass")).first()
        vectorizer = CountVectorizerModel.from_vocabulary(
            features.names, "names", "features"
        )
        estimator = LogisticRegression(
            weightCol="mass",
            regParam=1 / (_WEIGHT_VARIANCE * total_weight),
            standardization=False,
        )
        model = estimator.fit(
            vectorizer.transform(examples.coalesce(n_examples // 50_000 + 1))
        )
    return model.coefficients.toArray(), model.intercept
