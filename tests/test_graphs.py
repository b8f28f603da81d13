"""Test iterative operators on graphs that need many iterations or have high-degree nodes."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tallyspan.operators.account_groups import linked_accounts
from tallyspan.operators.centrality import DAMPING, activity_rank
from tests.helpers import AS_OF, multiset, make_event, make_df, rows


def test_connected_components_handle_long_chains_and_high_degree_users(spark):
    chain = random.Random(3).sample(range(10, 210), 200)
    records = [
        make_event(account_id=a, user_id=n + offset)
        for n, a in enumerate(chain)
        for offset in (0, 1)
    ]
    records += [make_event(account_id=1000 + n, user_id=-1) for n in range(300)]
    records += [
        make_event(account_id=5, user_id=-2),
        make_event(client="other", account_id=99, user_id=-1),
    ]
    components_df = linked_accounts(make_df(spark, records), AS_OF)
    assert rows(components_df, "group_id", "n_accounts", "n_users") == multiset(
        *[(10, 200, 201)] * 200, *[(1000, 300, 1)] * 300, (5, 1, 1), (99, 1, 1)
    )


@pytest.mark.parametrize("edges_per_part", [10_000, 3])
def test_pagerank_matches_stationary_distribution(spark, monkeypatch, edges_per_part):
    monkeypatch.setattr("tallyspan.operators.centrality.EDGES_PER_PART", edges_per_part)
    n = 14
    weights = np.random.default_rng(5).integers(0, 4, (n, n)) * (
        1 - np.eye(n, dtype=int)
    )
    weights[:2] = 0
    transitions = [pair for pair in np.ndindex(n, n) for _ in range(weights[pair])]
    start = datetime(2024, 1, 1, 3, 45)
    records = [
        make_event(
            user_id=user_id,
            activity=str(activity),
            ts=start + timedelta(minutes=30 * position),
        )
        for user_id, transition in enumerate(transitions)
        for position, activity in enumerate(transition)
    ]
    records += [
        records[0],
        make_event(activity=None),
        make_event(client="lone", activity="only"),
    ]

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n
    )
    stationary = np.linalg.matrix_power(
        DAMPING * transition_matrix + (1 - DAMPING) / n, 500
    )[0]
    expected = {
        "only": 1.0,
        **{str(activity): score for activity, score in enumerate(stationary)},
    }

    ranked_df = activity_rank(make_df(spark, records))
    assert dict(ranked_df.select("activity", "score").collect()) == pytest.approx(
        expected, abs=1e-9
    )
