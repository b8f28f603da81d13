"""Test the segmentation lattice and language identification using synthetic languages."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyspan.llm import language_id
from tallyspan.llm.language_id import identify_languages, fit_language_models
from tallyspan.llm.lattice import Lattice, PieceTrie
from tests.helpers import multiset, rows
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns

SYLLABLES = {
    "aa": "ka lo mi nu ta",
    "bb": "ko la mu ni ta",
    "cc": "жи на ро ст",
    "dd": "帳 票 の 日",
}


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_forward_backward_matches_brute_force_enumeration():
    pieces = [
        b"a",
        b"b",
        b"\xc3",
        b"\xa9",
        b"ab",
        b"ba",
        b"aba",
        b"aa",
        b"b\xc3",
        "é".encode(),
    ]
    words = ["a", "ababaab", "béaaa", "bb"]
    word_counts = np.array([3, 1, 2, 5])
    trie = PieceTrie.of(pieces)
    probabilities = np.random.default_rng(0).random(trie.n_pieces)
    log_likelihoods = []
    counts = np.zeros(trie.n_pieces)
    for word, n in zip(words, word_counts):
        segmentations = [
            (ids, probabilities[ids].prod())
            for ids in enumerate_segmentations(word.encode(), pieces)
        ]
        total = sum(weight for _, weight in segmentations)
        log_likelihoods.append(math.log(total))
        for ids, weight in segmentations:
            np.add.at(counts, ids, n * weight / total)

    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(np.log(probabilities), word_counts) == pytest.approx(
        counts
    )


@pytest.fixture(scope="module")
def training(spark):
    records = [
        (1, TextGenerator(0, syllables.split()).text(1500), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    edge_cases = [(2, "ka lo", None), (3, None, "aa"), (None, "...", "wordless")]
    return with_conflicting_columns(documents(spark, records + edge_cases))


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


def test_identifies_language_from_unseen_words(spark, models):
    assert models.languages == list(SYLLABLES)
    generators = [
        TextGenerator(1, syllables.split()) for syllables in SYLLABLES.values()
    ]
    records = [
        (n, generator.text(8), "wrong")
        for n, generator in enumerate(generators)
        for _ in range(25)
    ]
    predictions = identify_languages(documents(spark, records), models).filter(
        "score > 0.9"
    )
    assert rows(predictions, "doc_id", "lang_pred") == multiset(
        *list(enumerate(SYLLABLES)) * 25
    )


def test_more_iterations_increase_training_likelihood(training, models):
    text = pa.array([TextGenerator(0, SYLLABLES["aa"].split()).text(1500)])
    baseline_models = fit_language_models(training, n_iterations=1)
    assert (
        models.log_likelihoods(text)[0, 0] > baseline_models.log_likelihoods(text)[0, 0]
    )


def test_scores_full_text_and_returns_undetermined_without_letters(spark, models):
    long_text = "kalo minu " * 2000 + "kola muni " * 30_000
    records = [
        (1, None),
        (1, ""),
        (None, "12 + 3 🙂"),
        (4, long_text),
        (5, "kalominu" * 1000),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, records)), models
    )
    assert rows(predictions) == multiset(
        (1, "und", 0.0),
        (1, "und", 0.0),
        (None, "und", 0.0),
        (4, "bb", 1.0),
        (5, "aa", 1.0),
    )


def test_fits_and_scores_long_unspaced_text_without_truncation(spark):
    aa_text = "kalominu" * 100_000
    bb_text = "kolamuni" * 100_000
    unspaced_models = fit_language_models(
        documents(spark, [(1, aa_text, "aa"), (2, bb_text, "bb")])
    )
    predictions = identify_languages(
        documents(spark, [aa_text + bb_text * 2, bb_text + aa_text * 2]),
        unspaced_models,
    )
    assert rows(predictions) == multiset((0, "bb", 1.0), (1, "aa", 1.0))


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    tied_predictions = identify_languages(docs, fit_language_models(docs))
    assert rows(tied_predictions) == multiset((1, "yy", 0.5), (2, "yy", 0.5))
    untrained_predictions = identify_languages(docs, fit_language_models(docs.limit(0)))
    assert set(rows(untrained_predictions, "lang_pred")) == {("und",)}


def test_rejects_too_many_languages(training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_models(training)
