"""Subword segmentation lattices for computing likelihoods and expected counts over many words."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyspan.llm import ragged
from tallyspan.llm.words import strings_to_bytes


@dataclass(frozen=True)
class PieceTrie:
    """Trie of reversed subword pieces. `arcs[i]` is `node * 256 + byte` and leads to node `i + 1`."""

    n_pieces: int
    arcs: pd.Index
    piece_of_arc: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "PieceTrie":
        """Build a trie of distinct `pieces`, numbered in order, then any missing single bytes."""
        pieces = [
            *dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        ]
        arcs: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = arcs.setdefault(node * 256 + byte, len(arcs) + 1)
            terminal_nodes.append(node)
        piece_of_arc = np.full(len(arcs), -1)
        piece_of_arc[np.array(terminal_nodes) - 1] = np.arange(len(pieces))
        return cls(len(pieces), pd.Index(list(arcs)), piece_of_arc)


class Lattice:
    """Lattice over non-empty words, with a node after each byte and an edge per matching piece.

    Node 0 is the start node for all words. The rest are numbered by depth within the word, so the
    forward algorithm processes all words in one vectorised step per depth.
    """

    def __init__(self, words: pa.StringArray, trie: PieceTrie):
        data, offsets = strings_to_bytes(words)
        depth = ragged.positions_in_row(offsets)
        depth_order = np.argsort(depth, kind="stable")
        node_after = np.empty(len(data), np.int64)
        node_after[depth_order] = np.arange(1, len(data) + 1)

        edges = []
        end_pos = depth_order
        trie_nodes = np.zeros(len(data), np.int64)
        for lookback in count():
            arcs = trie.arcs.get_indexer(trie_nodes * 256 + data[end_pos - lookback])
            end_pos = end_pos[arcs >= 0]
            arcs = arcs[arcs >= 0]
            pieces = trie.piece_of_arc[arcs]
            has_prefix = depth[end_pos] > lookback
            matches = np.flatnonzero(pieces >= 0)
            sources = np.where(
                has_prefix[matches], node_after[end_pos[matches] - lookback - 1], 0
            )
            edges.append((sources, node_after[end_pos[matches]], pieces[matches]))
            end_pos = end_pos[has_prefix]
            trie_nodes = arcs[has_prefix] + 1
            if not len(end_pos):
                break
        sources, targets, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(targets, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._first_edge = ragged.sizes_to_offsets(np.bincount(targets))
        self._layers = list(
            pairwise((ragged.sizes_to_offsets(np.bincount(depth)) + 1).tolist())
        )
        self._word_ends = node_after[offsets[1:] - 1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations."""
        return self._forward(log_probabilities)[self._word_ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by `word_counts`."""
        log_alpha = self._forward(log_probabilities)
        edge_scores = log_alpha[self._sources] + log_probabilities[self._pieces]
        edge_counts = np.exp(edge_scores - log_alpha[self._targets])
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._word_ends] = word_counts
        for start, end in reversed(self._layers):
            edges = slice(self._first_edge[start], self._first_edge[end])
            edge_counts[edges] *= node_counts[self._targets[edges]]
            node_counts[self._sources[edges]] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(len(self._first_edge) - 1)
        weights = log_probabilities[self._pieces]
        for start, end in self._layers:
            edges = slice(self._first_edge[start], self._first_edge[end])
            edge_scores = log_alpha[self._sources[edges]] + weights[edges]
            edge_offsets = self._first_edge[start:end] - edges.start
            log_alpha[start:end] = np.logaddexp.reduceat(edge_scores, edge_offsets)
        return log_alpha
