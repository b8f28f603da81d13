"""Test the label model and weakly supervised toxicity classifier. Abusive texts are synthetic."""

from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from tallyspan.llm.label_model import LabelModel
from tallyspan.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyspan.llm.toxicity_voters import Voters
from tallyspan.llm.words import Words
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def test_label_model_recovers_rates_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.1], [0.7, 0.5, 0.6, 0.4]])
    votes = rng.random((len(y_true), 4)) < rates[y_true.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.01)]
    ).astype(int)
    vote_patterns, n_docs = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(vote_patterns, np.zeros((len(vote_patterns), 2)), n_docs)
    assert model.class_share[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracy == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.02
    )
    assert model.parent[4] == 3 or model.parent[3] == 4
    assert model.correlation[3, 4] > 0.9 and abs(model.correlation[0, 1]) < 0.05
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 0, 1, 0, 0]])
    )
    assert correlated < 0.15 and independent > 0.95


def test_voters_match_whole_words_stems_and_patterns():
    voters = Voters({"word": ["clown"], "stem": ["moro*"]}, {"pattern": "(?i)shut up"})
    texts = pa.array(["Clown!", "clownfish", "a MORONIC clown", "Shut up", ""])
    votes = voters.votes(texts, Words.terms(texts))
    assert [[*compress(voters.names, row)] for row in votes] == [
        ["word"],
        [],
        ["word", "stem", "recurring"],
        ["pattern"],
        [],
    ]


def test_classifier_learns_toxic_word_missing_from_lexicons(spark):
    generator = TextGenerator()
    suffixes = [
        "idiot loser grumpkin",
        "stupid trash grumpkin",
        "pathetic clown scum",
        *[""] * 12,
    ]
    docs = documents(
        spark, [f"{generator.text(30)} {suffixes[n % 15]}" for n in range(600)]
    )
    model = fit_toxicity_model(docs, make_df(spark, [], LABEL_SCHEMA))
    assert "grumpkin" not in model.features.voters.cues
    texts = [
        "you grumpkin",
        generator.text(30),
        f"{generator.text(100_000)} pathetic clown scum",
    ]
    scored = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert scored[0].score > 0.5 and scored[1].score < 0.1 and scored[2].score > 0.5


def test_learns_lexicon_from_capped_sample_of_labels(spark):
    generator = TextGenerator()
    docs = documents(
        spark, [generator.text(30) + " blorft" * (n % 8 == 0) for n in range(800)]
    )
    label_rows = [(n, int(n % 8 == 0)) for n in range(500)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    labels = with_conflicting_columns(make_df(spark, label_rows, LABEL_SCHEMA))
    model = fit_toxicity_model(
        with_conflicting_columns(docs), labels, max_training_docs=300
    )
    assert "blorft" in model.features.voters.cues
    flagged = score_toxicity(docs, model).filter("score >= 0.3")
    assert set(collect_by_id(flagged)) == set(range(0, 800, 8))

    edge_cases = score_toxicity(
        documents(spark, [(1, None), (1, ""), (None, "blorft")]), model
    )
    assert rows(edge_cases, "doc_id", edge_cases.score > 0.3) == multiset(
        (1, False), (1, False), (None, True)
    )


def test_toxic_near_duplicates_do_not_cause_false_positives(spark):
    generator = TextGenerator()
    original = generator.text(80)
    texts = [generator.text(80) + " idiot" * (n % 10 == 0) for n in range(600)]
    texts += [f"{generator.edited(original, 2)} idiot" for _ in range(300)]
    docs = documents(spark, texts)
    toxic_ids = {n for n, text in enumerate(texts) if "idiot" in text}
    labels = make_df(
        spark, [(n, int(n in toxic_ids)) for n in range(0, 900, 3)], LABEL_SCHEMA
    )
    flagged = score_toxicity(docs, fit_toxicity_model(docs, labels)).filter(
        "score >= 0.3"
    )
    assert set(collect_by_id(flagged)) == toxic_ids


def test_rejects_too_many_voters(spark):
    voters = Voters({str(n): ["x"] for n in range(30)})
    with pytest.raises(ValueError, match="voters at most"):
        fit_toxicity_model(
            documents(spark, []), make_df(spark, [], LABEL_SCHEMA), voters
        )
