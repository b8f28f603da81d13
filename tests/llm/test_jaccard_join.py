"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyspan.llm import jaccard_join
from tallyspan.llm.components import find_connected_components
from tallyspan.llm.jaccard_join import (
    find_near_duplicate_groups,
    find_similar_documents,
)
from tallyspan.llm.pigeonhole import Partitioned
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    return {
        (low, high): len(left & right) / len(left | right)
        for (low, left), (high, right) in combinations(enumerate(sets), 2)
        if not left.isdisjoint(right)
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    }


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def families():
    """Generate chain- and star-shaped near-duplicate clusters and boilerplate-heavy texts."""
    generator = TextGenerator(4)
    texts = list(EDGE_CASE_TEXTS * 2)
    for n_words in (2, 5, 9, 10, 11, 20, 28, 45, 60, 90, 150, 400):
        cluster = [generator.text(n_words)]
        for _ in range(22):
            n_edits = generator.random.randint(1, n_words // 25 + 2)
            cluster.append(generator.edited(generator.random.choice(cluster), n_edits))
        texts += cluster
    boilerplate = generator.text(70)
    texts += [f"{boilerplate} {generator.text(n % 20)}" for n in range(60)]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.6), (2, 1.0)]
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, families, width, threshold
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)
    monkeypatch.setattr("tallyspan.llm.blocks.KEYS_PER_SHARD", 3000)
    monkeypatch.setattr("tallyspan.llm.blocks.BLOCKS_PER_REGION", width)
    sets = [shingles(text, width) for text in families]
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    edges = brute_force_similar_pairs(sets, threshold)
    docs = documents(spark, families)

    members, pairs = find_similar_documents(docs, width, threshold)
    assert rows(members) == multiset(*zip(range(len(sets)), map(len, sets), class_ids))
    assert rows(pairs) == multiset(
        *(
            (*edge, jaccard)
            for edge, jaccard in edges.items()
            if set(edge) <= set(class_ids)
        )
    )
    groups = find_near_duplicate_groups(docs, width, threshold)
    assert rows(groups, "doc_id", "component_id") == multiset(
        *enumerate(reference_connected_components(len(sets), edges))
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    def range_text(start, stop):
        return " ".join(map(str, range(start, stop)))

    records = [
        (1, range_text(0, 10)),
        (2, range_text(0, 9)),
        (3, range_text(20, 29)),
        (4, range_text(20, 28)),
    ]
    records += [
        (None, range_text(0, 10)),
        (7, range_text(0, 9)),
        (7, "x y"),
        (8, "Y X"),
        (8, "Y X"),
    ]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, records)), 1, 0.9
    )
    assert rows(groups, "doc_id", "component_id") == multiset(
        (1, 1), (2, 1), (3, 3), (4, 4), (None, None), (7, 1), (7, 1), (8, 1), (8, 1)
    )


def test_large_sparse_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def candidates_spy(grouped):
        candidates = find_candidates(grouped)
        candidate_counts.append(candidates.count())
        return candidates

    find_candidates = jaccard_join._candidates
    candidate_counts = []
    generator = TextGenerator()
    monkeypatch.setattr(jaccard_join, "_candidates", candidates_spy)
    # Each text has 4 of 20 variable words; a pair must share at least 3 to meet the threshold.
    common = generator.vocabulary[:25]
    variable = generator.vocabulary[25:45]
    texts = [
        " ".join(common + generator.random.sample(variable, 4)) for _ in range(3000)
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), width=1, threshold=0.9)
    assert set(rows(groups, "component_id")) == {(0,)}
    assert candidate_counts[0] <= 20 * len(texts) and candidate_counts[1] == 0


def test_long_texts_are_compared_without_truncation(spark):
    generator = TextGenerator()
    prefix = generator.text(150_000)
    suffix = generator.text(60_000)
    texts = [
        f"{prefix} {tail}"
        for tail in (suffix, generator.edited(suffix, 50), generator.text(60_000))
    ]
    groups = find_near_duplicate_groups(documents(spark, texts))
    assert rows(groups, "doc_id", "component_id") == multiset((0, 0), (1, 0), (2, 2))


def test_allocation_skips_long_posting_lists_and_exceeds_max_difference():
    tokens = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    partitioned = Partitioned.of(tokens, np.array([0, 100]), Fraction(9, 10))
    is_frequent = np.arange(len(partitioned.subsets)) % 2 == 0
    allocation = partitioned.allocate(
        np.where(is_frequent, 1000, 1), np.zeros(len(is_frequent), int)
    )
    assert not allocation[is_frequent].any() and allocation.max() == 2
    assert allocation.sum() == (partitioned.max_difference_to_smaller + 1).sum()


def test_chain_and_star_components_are_labelled_by_min_node_id(spark):
    chain = random.Random(1).sample(range(100, 300), 200)
    edges = [tuple(sorted(edge)) for edge in pairwise(chain)] + [
        (n, 999) for n in range(500, 600)
    ]
    assert rows(
        find_connected_components(make_df(spark, edges, "low BIGINT, high BIGINT"))
    ) == multiset(
        *((100, n) for n in range(101, 300)),
        *((500, n) for n in [*range(501, 600), 999]),
    )
