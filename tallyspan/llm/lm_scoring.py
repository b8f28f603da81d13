"""Text scoring with a word n-gram language model represented as a weighted backoff automaton.

States represent histories. Each n-gram seen in training is an arc, and each state has a failure arc
to its history without the oldest word (Allauzen, Mohri and Roark, 2003). The model is never pruned
or collected on one node: n-grams are counted in shards, and each block of documents receives only
the counts for the states and arcs reachable from its own texts.

The model uses interpolated smoothing. A history seen c times assigns `prior * sqrt(c)` pseudocounts
to the lower-order distribution, since the number of distinct next words follows Heaps' law.
Unigrams use additive smoothing of 0.5, with one extra arc for out-of-vocabulary words.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit
from xxhash import xxh3_64_intdigest

from tallyspan.llm.blocks import (
    Block,
    aggregate_corpus_totals,
    map_blocks_with_totals,
    stage_blocks,
    unpack_totals,
    unpack_words,
    build_word_blocks,
)
from tallyspan.llm.ragged import sizes_to_offsets, positions_in_row, row_sums
from tallyspan.llm.words import extend_hashes
from tallyspan.storage.scratch import saved, staged

_END_HASH = np.uint64(xxh3_64_intdigest(b""))
_LANE_TOKENS = 128
_SCORES = (
    "doc_id BIGINT, in_training BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
    "unigram_score DOUBLE, score DOUBLE"
)


def score_texts(
    docs: DataFrame, in_training: Column, order: int = 3, prior: float = 10.0
) -> DataFrame:
    """Compute each text's log10 probability under a model fit on the `in_training` rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns `doc_id`, `in_training`, `n_tokens`, `n_known` (tokens seen in training),
    `unigram_score`, `score`, `perplexity` and `train_tokens` (total tokens in the training rows).

    Null or empty text yields only the end token. Each row is counted and scored independently, even
    if its `doc_id` is null or duplicated; a null `in_training` is treated as false. With no
    training rows, all scores are 0. Other columns are ignored, and empty input returns an empty
    result.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    with ExitStack() as stack:
        blocks = stack.enter_context(stage_blocks(build_word_blocks(docs, in_training)))
        # Count one n-gram length at a time so only that length's shuffle data is on disk.
        counts = [
            stack.enter_context(
                staged(
                    aggregate_corpus_totals(
                        blocks, partial(_count_training_ngrams, length)
                    )
                )
            ).withColumn("length", lit(length))
            for length in range(1, order + 1)
        ]
        vocab_size = counts[0].agg(F.sum("n_present")).first()[0] or 0
        train_docs = blocks.select(inline(arrays_zip("marks", "sizes"))).where("marks")
        n_tokens = train_docs.agg(F.sum(col("sizes") + 1)).first()[0] or 0
        score_fn = partial(
            _score_block, order, prior, n_tokens + 0.5 * (vocab_size + 1)
        )
        scores = saved(
            map_blocks_with_totals(
                blocks, reduce(DataFrame.union, counts), score_fn, _SCORES
            )
        )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"perplexity": perplexity, "train_tokens": lit(n_tokens).cast("long")}
    )


@dataclass(frozen=True)
class _NGrams:
    """The distinct n-grams of one length in a block.

    `history` (the n-gram without its last token) and `suffix` (without its first token) are indices
    into the (n-1)-grams. `ending_at` is the index of the n-gram ending at each token, or -1.
    """

    key: np.ndarray
    last_token: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    ending_at: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with one failure arc per state.

    Arcs are keyed by `state * n_labels + token`. State 0 is the root.
    """

    n_labels: int
    memory: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and accumulated weights, backing off until an arc matches."""
        arcs = self.arcs.get_indexer(states * self.n_labels + tokens)
        targets = self.arc_target[arcs]
        weights = self.arc_weight[arcs]
        if len(misses := np.flatnonzero(arcs < 0)):
            targets[misses], suffix_weights = self.step(
                self.failure_target[states[misses]], tokens[misses]
            )
            weights[misses] = self.failure_weight[states[misses]] + suffix_weights
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's weight in one left-to-right pass over end-token-terminated texts.

        The stream is split into lanes for vectorized processing. A state depends on only the last
        `memory` tokens, so each lane initializes its state by reading that many preceding tokens.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states, weights = np.zeros_like(starts), []
        for offset in range(-self.memory, _LANE_TOKENS):
            states, weight = self.step(states, tokens[(starts + offset) % len(tokens)])
            weights.append(weight)
        return np.column_stack(weights[self.memory :]).ravel()[: len(tokens)]


def _extract_ngrams(block: Block, order: int) -> tuple[list[_NGrams], np.ndarray]:
    """Return a block's n-grams of each length and its document offsets in the token stream.

    The end token has the highest code and also serves as the start token of the next text.
    """
    hashes, codes, word_offsets = unpack_words(block)
    tokens = np.insert(codes, word_offsets[1:], len(hashes)).astype(np.int64)
    hashes = np.append(hashes, _END_HASH)
    offsets = sizes_to_offsets(np.diff(word_offsets) + 1)
    n_labels = len(hashes)
    positions = positions_in_row(offsets)
    root = np.zeros(n_labels, np.int64)
    levels = [_NGrams(hashes, np.arange(n_labels), root, root, tokens)]
    for length in range(2, order + 1):
        lower_order = levels[-1]
        ends = np.flatnonzero(positions >= length - 2)
        ngram_ids, pairs = pd.factorize(
            lower_order.ending_at[ends - 1] * n_labels + tokens[ends]
        )
        history, last_token = np.divmod(pairs, n_labels)
        suffix = np.empty_like(pairs)
        ending_at = np.full(len(tokens), -1)
        suffix[ngram_ids], ending_at[ends] = lower_order.ending_at[ends], ngram_ids
        key = extend_hashes(lower_order.key[history], hashes[last_token])
        levels.append(_NGrams(key, last_token, history, suffix, ending_at))
    return levels, offsets


def _count_training_ngrams(
    length: int, block: Block
) -> tuple[np.ndarray, list[np.ndarray]]:
    levels, offsets = _extract_ngrams(block, length)
    ngrams = levels[-1]
    train_mask = np.repeat(block["marks"], np.diff(offsets)) & (ngrams.ending_at >= 0)
    return ngrams.key, [
        np.bincount(ngrams.ending_at[train_mask], minlength=len(ngrams.key))
    ]


def _compile_automaton(
    levels: list[_NGrams],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    prior: float,
) -> BackoffAutomaton:
    """Build the backoff automaton for a block's n-grams from their corpus-wide counts."""
    n_labels = len(unigram_probs)
    context_size = len(levels) - 1
    state_offsets = sizes_to_offsets([1, *(len(ngrams.key) for ngrams in levels)])
    probs = unigram_probs
    target = levels[0].last_token + 1 if context_size else levels[0].history
    arcs = [(levels[0].last_token, target, probs)]
    failure_arcs = [([0], [1.0])]
    for depth, ngrams in enumerate(levels[1:], 1):
        ngram_counts = counts[depth]
        history_counts = counts[depth - 1]
        pseudocounts = prior * np.sqrt(np.maximum(history_counts, 1))
        mass = history_counts + pseudocounts
        failure_arcs.append(
            (state_offsets[depth - 1] + levels[depth - 1].suffix, pseudocounts / mass)
        )

        probs = (
            ngram_counts + pseudocounts[ngrams.history] * probs[ngrams.suffix]
        ) / mass[ngrams.history]
        is_state = (ngrams.last_token != n_labels - 1) & (depth < context_size)
        state_ids = state_offsets[depth + 1] + np.arange(len(ngram_counts))
        target = np.where(is_state, state_ids, target[ngrams.suffix])
        key = (state_offsets[depth] + ngrams.history) * n_labels + ngrams.last_token
        arcs.append(
            (key[ngram_counts > 0], target[ngram_counts > 0], probs[ngram_counts > 0])
        )
    keys, targets, arc_probs = map(np.concatenate, zip(*arcs))
    failure_targets, backoff_factors = map(np.concatenate, zip(*failure_arcs))
    weights = np.log10(arc_probs)
    failure_weights = np.log10(backoff_factors)
    return BackoffAutomaton(
        n_labels,
        context_size,
        pd.Index(keys),
        targets,
        weights,
        failure_targets,
        failure_weights,
    )


def _score_block(
    order: int, prior: float, unigram_mass: float, block: Block, answers: pa.Table
) -> list:
    levels, offsets = _extract_ngrams(block, order)
    counts = [
        unpack_totals(ngrams.key, answers.filter(pc.field("length") == length))[0]
        for length, ngrams in enumerate(levels, 1)
    ]
    tokens = levels[0].ending_at
    unigram_probs = (counts[0] + 0.5) / unigram_mass
    return [
        block["doc_ids"],
        block["marks"],
        np.diff(offsets),
        row_sums((counts[0] > 0)[tokens], offsets),
        row_sums(np.log10(unigram_probs)[tokens], offsets),
        row_sums(
            _compile_automaton(levels, counts, unigram_probs, prior).traverse(tokens),
            offsets,
        ),
    ]
