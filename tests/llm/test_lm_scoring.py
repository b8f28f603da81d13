"""Test the sharded n-gram automaton against a reference implementation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyspan.llm.lm_scoring import score_texts
from tests.helpers import multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


class ReferenceModel:
    def __init__(self, texts, order, prior=10.0):
        self.order, self.prior = order, prior
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams_of(text)
            for start in range(len(ngram))
        )
        self.histories = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.tokens = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def grams_of(self, text):
        tokens = ("start", *(text or "").encode().lower().split(), "end")
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        ngram_count = self.grams[ngram]
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_count + 0.5) / (history_count + 0.5 * (len(self.tokens) + 1))
        prior_weight = self.prior * math.sqrt(history_count or 1)
        return (ngram_count + prior_weight * self.probability(ngram[1:])) / (
            history_count + prior_weight
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams_of(text))


def test_reference_probabilities_sum_to_one_for_every_history():
    model = ReferenceModel(["a b a b c", "b a", ""], order=3)
    for history in [*model.histories, (b"new", b"a")]:
        total = sum(
            model.probability((*history, token)) for token in [*model.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "blocks_per_region"), [(1, 9), (2, 2), (3, 9), (4, 9)]
)
def test_sharded_scores_match_reference_model(
    spark, monkeypatch, order, blocks_per_region
):
    monkeypatch.setattr("tallyspan.llm.blocks.BLOCKS_PER_REGION", blocks_per_region)
    monkeypatch.setattr("tallyspan.llm.blocks.KEYS_PER_SHARD", 700)
    generator = TextGenerator()
    texts = [*EDGE_CASE_TEXTS, *(generator.text(n * 20) for n in range(25))]
    texts += [generator.edited(text, 5) for text in texts[-10:]]
    model = ReferenceModel([text for n, text in enumerate(texts) if n % 3], order)
    scored = collect_by_id(
        score_texts(documents(spark, texts), col("doc_id") % 3 != 0, order)
    )
    assert [scored[n].score for n in range(len(texts))] == pytest.approx(
        [*map(model.score, texts)]
    )


def test_word_order_affects_perplexity_but_not_unigram_score(spark):
    words = TextGenerator().words(200)
    texts = [" ".join(words)] * 2 + [" ".join(reversed(words))]
    scored = collect_by_id(score_texts(documents(spark, texts), col("doc_id") == 0))
    assert scored[1].unigram_score == pytest.approx(scored[2].unigram_score)
    assert scored[1].perplexity < scored[2].perplexity / 5


def test_rows_with_duplicate_or_null_ids_are_counted_separately(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, "a b")])
    )
    scored = score_texts(docs, col("doc_id") == 1)
    assert rows(
        scored, "doc_id", "in_training", "n_tokens", "n_known", "train_tokens"
    ) == multiset((1, True, 2, 2, 4), (1, True, 2, 2, 4), (None, False, 3, 2, 4))


def test_large_text_scores_zero_with_empty_training_set(spark):
    scored = score_texts(documents(spark, ["many words " * 500_000]), lit(False))
    assert rows(scored, "n_tokens", "n_known", "score") == multiset((1_000_001, 0, 0.0))
