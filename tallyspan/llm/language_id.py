"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own subword probabilities. The forward algorithm sums a text's likelihood over
all segmentations, and expectation maximisation fits the probabilities to that same likelihood
(Kudo, 2018). Subwords do not cross word boundaries, so both steps process only distinct words. Long
runs of letters are split into words of `WORD_BYTES`, all of which are scored. Only one value per
language and subword is collected and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyspan.llm import ragged
from tallyspan.llm.lattice import Lattice, PieceTrie
from tallyspan.llm.tasks import Batches, map_batches, map_texts, pieces, sanitize_text
from tallyspan.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks
from tallyspan.llm.words import Words
from tallyspan.storage.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 500
WORD_BYTES = 512

_PSEUDO_COUNT = 0.01
_TEXT_BYTES = 12 << 20
# Scoring uses about one byte of memory per language per byte of text.
_SCORE_BYTES = 128 << 20
_LATTICE_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models: languages in ascending order, each with a row of subword log-probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray
    trie: PieceTrie

    def log_likelihoods(self, texts: pa.StringArray) -> np.ndarray:
        """Return the log-likelihood of each text, with one row per language."""
        words = Words.terms(texts).cut_every(WORD_BYTES)
        word_scores = np.empty((len(self.languages), len(words.vocabulary)), np.float32)
        for word_slice, lattice in _iter_lattices(words.vocabulary, self.trie):
            word_scores[:, word_slice] = [
                lattice.log_likelihoods(row) for row in self.log_probabilities
            ]
        return np.array(
            [ragged.row_sums(row[words.codes], words.offsets) for row in word_scores]
        )


def fit_language_models(
    docs: DataFrame, vocabulary: str = MULTILINGUAL_RANKS, n_iterations: int = 3
) -> LanguageModels:
    """Fit one model per `lang` value on all of its texts; `vocabulary` is a `.tiktoken` file.

    Rows with a null `lang` or no words are ignored, and duplicate rows count each time. Raises
    `ValueError` for more than `MAX_LANGUAGES` languages, since all models are broadcast.
    """
    trie = PieceTrie.of(list(read_ranks(vocabulary)))
    with staged(_count_words(docs)) as word_counts:
        language_rows = (
            word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        languages = sorted(language for (language,) in language_rows)
        models = _build_models_from_counts(
            languages, np.zeros((len(languages), trie.n_pieces)), trie
        )
        for _ in range(n_iterations):
            models = _build_models_from_counts(
                languages, _compute_expected_counts(word_counts, models), trie
            )
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and posterior probability `score`.

    Prediction uses only the text and a uniform prior; ties go to the first language in sort order.
    The result is `und` with score 0 if the text is null or has no letters, or if no languages were
    fitted. Each input row produces one output row, even if its `doc_id` is null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def predict(texts: pa.StringArray) -> list:
        if not broadcast_models.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        scores = broadcast_models.value.log_likelihoods(texts)
        predicted = pa.array(broadcast_models.value.languages).take(
            scores.argmax(axis=0)
        )
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return [
            pc.if_else(has_letter, predicted, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]

    max_bytes = min(_TEXT_BYTES, _SCORE_BYTES // max(len(models.languages), 1))
    return map_texts(
        docs, predict, "lang_pred STRING, score DOUBLE", max_bytes=max_bytes
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in pieces(
                    [batch.filter(pc.equal(batch["lang"], language))], _TEXT_BYTES
                ):
                    words = Words.terms(chunk["text"]).cut_every(WORD_BYTES)
                    frequencies = np.bincount(words.codes)
                    yield [
                        pa.repeat(language, len(frequencies)),
                        words.vocabulary,
                        frequencies,
                    ]

    labelled = docs.filter(col("lang").isNotNull()).select("lang", sanitize_text())
    partial_counts = map_batches(
        labelled, count_partition, "lang STRING, word STRING, n_uses BIGINT"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n_uses").alias("n_uses"))


def _iter_lattices(
    words: pa.StringArray, trie: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    """Yield bounded-size lattices, prefixing each word with the space its first subword expects."""
    prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    for word_slice in ragged.iter_batch_slices(
        pc.binary_length(prefixed).to_numpy(), _LATTICE_BYTES
    ):
        yield word_slice, Lattice(prefixed[word_slice], trie)


def _compute_expected_counts(
    word_counts: DataFrame, models: LanguageModels
) -> np.ndarray:
    broadcast_models = word_counts.sparkSession.sparkContext.broadcast(models)

    def run_e_step(batches: Batches) -> Iterator[list]:
        local_models = broadcast_models.value
        counts = np.zeros_like(local_models.log_probabilities)
        for batch in batches:
            for language in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                row = local_models.languages.index(language.as_py())
                frequencies = lang_batch["n_uses"].to_numpy()
                log_probabilities = local_models.log_probabilities[row]
                for word_slice, lattice in _iter_lattices(
                    lang_batch["word"], local_models.trie
                ):
                    counts[row] += lattice.expected_counts(
                        log_probabilities, frequencies[word_slice]
                    )
        yield [np.flatnonzero(counts), counts[counts != 0]]

    partial_counts = map_batches(word_counts, run_e_step, "cell BIGINT, n DOUBLE")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    broadcast_models.destroy()
    counts = np.zeros_like(models.log_probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_models_from_counts(
    languages: list[str], counts: np.ndarray, trie: PieceTrie
) -> LanguageModels:
    smoothed = counts + _PSEUDO_COUNT
    return LanguageModels(
        languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), trie
    )
