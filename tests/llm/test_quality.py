"""Test tokenizer fertility metrics and their accepted ranges. Low-quality texts are synthetic."""

import math
from collections import Counter

import pytest
import sentencepiece

from tallyspan.llm.quality import evaluate_quality
from tallyspan.llm.vocabularies import BYTE_FALLBACK_PIECES, read_vocabulary
from tests.helpers import multiset, rows
from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def test_metrics_match_sentencepiece_tokenization(spark):
    texts = {
        "Latin": "the cat and the ᚠᚢ hat",
        "Cyrillic": "мир и cat мир",
        None: "12 + 3",
    }
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(BYTE_FALLBACK_PIECES)
    )
    results = collect_by_id(
        evaluate_quality(documents(spark, list(texts.values()))), "script"
    )
    for script, text in texts.items():
        ids, row = model.encode(text), results[script]
        probabilities = [n / len(ids) for n in Counter(ids).values()]
        assert row.chars_per_token == pytest.approx(
            len(text.replace(" ", "")) / len(ids)
        )
        assert row.byte_fallback_share == pytest.approx(
            sum(map(model.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_accepted_ranges_are_per_language_with_script_fallback(spark):
    fluent_generator = TextGenerator()
    choppy_generator = TextGenerator(1, "qxa zvo jqe xwi vqu kja wzo".split())
    baseline = [(0, fluent_generator.text(110), "fluent") for _ in range(150)]
    baseline += [(0, choppy_generator.text(50), "choppy") for _ in range(35)]
    noise = " ".join(f"{word}ᚠ" for word in fluent_generator.words(60))
    edge_cases = [
        (1, choppy_generator.text(50), "fluent"),
        (2, noise, None),
        (3, fluent_generator.text(110), None),
    ]
    results = evaluate_quality(documents(spark, baseline + edge_cases))
    rejected = collect_by_id(results.filter("NOT kept"))
    assert set(rejected) == {1, 2} and not any(
        row.base_failed for row in rejected.values()
    )
    assert "chars_per_token" in rejected[1].out_of_band
    assert "byte_fallback_share" in rejected[2].out_of_band


def test_base_rules_at_boundary_values(spark):
    words = TextGenerator().vocabulary
    texts = [words[:19], words[:20], words[:85] + words[:15], words[:84] + words[:15]]
    results = evaluate_quality(documents(spark, [" ".join(text) for text in texts]))
    assert rows(
        results, "n_words", "n_repeat_words", "base_failed", "kept"
    ) == multiset(
        (19, 0, True, False),
        (20, 0, False, True),
        (100, 30, False, True),
        (99, 30, True, False),
    )


def test_edge_case_rows_are_evaluated_separately(spark):
    prose = TextGenerator().text(50)
    records = [
        (1, prose),
        (1, prose),
        (1, None),
        (None, ""),
        (None, TextGenerator().text(700_000)),
    ]
    results = evaluate_quality(with_conflicting_columns(documents(spark, records)))
    assert rows(results, "doc_id", "n_words", "kept") == multiset(
        (1, 50, True),
        (1, 50, True),
        (1, 0, False),
        (None, 0, False),
        (None, 700_000, True),
    )
