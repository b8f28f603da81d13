"""Test that inserted benchmark items are flagged and clean texts are not. All items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.llm import decontamination
from tallyspan.llm.decontamination import common_subsequence_length, find_contamination
from tallyspan.llm.latent_space import Passages, fit_latent_space
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns

ITEM_SCHEMA = "item_id BIGINT, text STRING"


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4)))
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row, row = row, [0]
        for i, other in enumerate(second):
            row.append(
                prev_row[i] + 1 if term == other else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(first, second) == row[-1]


def test_axes_are_the_leading_singular_vectors(spark):
    generator = TextGenerator()
    topics = [generator.text(25) for _ in range(4)]
    texts = [
        generator.edited(topic, 3)
        for n, topic in enumerate(topics)
        for _ in range(10 + 5 * n)
    ]
    docs = documents(spark, texts)
    space = fit_latent_space(docs, docs, rank=4, n_power_steps=3)
    passages = Passages.of(pa.array(texts))
    tfidf = np.zeros((len(texts), len(space.axes)))
    for row, buckets in zip(tfidf, passages.buckets()):
        np.add.at(row, space.row_of[buckets], space.idf[buckets])
    norms = np.linalg.norm(tfidf, axis=1, keepdims=True)
    ((_, embeddings),) = space.project(passages)
    expected = np.linalg.svdvals(tfidf / norms)[:4]
    assert np.linalg.norm(embeddings / norms, axis=0) == pytest.approx(
        expected, rel=1e-3
    )


def test_detects_copies_and_paraphrases_with_more_items_than_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150_000)
    generator = TextGenerator()
    items = [generator.text(15 + n % 50) for n in range(1000)]

    def pad_with_filler(passage):
        return f"{generator.text(generator.random.randint(0, 99))} {passage} {generator.text(60)}"

    copies = [
        pad_with_filler(item.upper().replace(" ", ",\n", 3)) for item in items[:200]
    ]
    paraphrases = [
        pad_with_filler(generator.edited(item, len(item.split()) // 3))
        for item in items[200:400]
    ]
    docs = documents(
        spark, copies + paraphrases + [generator.text(300) for _ in range(300)]
    )
    matches = find_contamination(
        docs, make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    matched_pairs = rows(matches, "doc_id", "item_id")
    assert all(doc_id == item_id < 400 for doc_id, item_id in matched_pairs)
    assert all(matched_pairs[n, n] == 1 for n in range(200))
    assert len(matched_pairs) >= 200 + 0.95 * 200


def test_answer_is_required_for_loose_paraphrase_but_not_long_excerpt(spark):
    generator = TextGenerator()
    words = generator.vocabulary[500:520]
    long_item = generator.words(300)
    paraphrase = " ".join(word if n % 2 else "other" for n, word in enumerate(words))
    items = [(1, " ".join(words), "forty two"), (2, " ".join(long_item), None)]
    texts = [
        f"{paraphrase}: Forty-two!",
        f"{paraphrase}: seven",
        " ".join(long_item[100:140]),
    ]
    benchmark = make_df(spark, items, f"{ITEM_SCHEMA}, answer STRING")
    matches = find_contamination(documents(spark, texts), benchmark)
    assert rows(matches, "doc_id", "item_id", "n_common", "has_answer") == multiset(
        (0, 1, 10, True), (2, 2, 40, False)
    )


def test_matches_each_row_with_nulls_duplicates_and_very_long_text(spark):
    generator = TextGenerator()
    item = generator.text(20)
    filler = generator.text(700_000)
    records = [
        (1, item),
        (1, item),
        (1, "clean"),
        (2, None),
        (3, ""),
        (None, f"{filler} {item}"),
    ]
    benchmark = with_conflicting_columns(
        make_df(spark, [(None, item), (5, None), (6, "?")], ITEM_SCHEMA)
    )
    docs = with_conflicting_columns(documents(spark, records))
    assert rows(
        find_contamination(docs, benchmark), "doc_id", "item_id", "coverage"
    ) == multiset((1, None, 1.0), (1, None, 1.0), (None, None, 1.0))
    assert find_contamination(docs, benchmark.limit(0)).isEmpty()
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
