"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Construction starts from one state with a self-loop for every byte and applies the merges in
priority order (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
Merging u and v adds a transition uv alongside every path u, v, and redirects the transitions on u
to a copy of their target state with no transition on v. Each word then has exactly one accepted
path, which is its encoding.

Two properties keep the transition table to megabytes rather than O(states * tokens). First, all
transitions on a token lead to the same state. Second, a transition on uv exists wherever one on u
did at the time of the merge. With suitably numbered tokens, each merge therefore removes one
contiguous range: v and all tokens later formed by extending v.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START = 0


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA transition table, plus a trie for finding the tokens that match at a position.

    `gaps[state]` holds the sorted bounds of the `column[token]` ranges that have no transition.
    """

    labels: dict[int, bytes]
    column: dict[int, int]
    target: dict[int, int]
    gaps: list[array]
    prefixes: dict[bytes, int | None]

    @classmethod
    def compile(
        cls, vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "TokenAutomaton":
        """Build the DFA from `merges`. Each must combine two existing tokens into a new one."""
        alphabet = [token for label, token in vocab.items() if len(label) == 1]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        n_descendants = dict.fromkeys(vocab.values(), 1)
        for left, _, merged in reversed(rules):
            n_descendants[left] += n_descendants[merged]

        column, range_end, n_columns = {}, {}, 0
        for token in alphabet:
            column[token] = n_columns
            range_end[token] = n_columns = n_columns + n_descendants[token]
        target = dict.fromkeys(alphabet, START)
        gaps = [array("i")]
        automaton = cls(
            {token: label for label, token in vocab.items()}, column, target, gaps, {}
        )

        for left, right, merged in rules:
            if left not in column or right not in column or merged in column:
                raise ValueError(
                    f"the merge that makes {automaton.labels[merged]} is out of order"
                )
            if (
                left in target
                and (next_state := automaton.step(target[left], right)) is not None
            ):
                gaps.append(
                    _add_gap(gaps[target[left]], column[right], range_end[right])
                )
                target[left], target[merged] = len(gaps) - 1, next_state
            range_end[merged] = range_end[left]
            column[merged] = range_end[left] = range_end[left] - n_descendants[merged]

        reachable = {automaton.labels[token]: token for token in target}
        automaton.prefixes.update(
            {key[:n]: None for key in reachable for n in range(1, len(key))}
        )
        automaton.prefixes.update(reachable)
        return automaton

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if BPE cannot produce `token` in `state`."""
        if (
            token not in self.target
            or bisect_right(self.gaps[state], self.column[token]) % 2
        ):
            return None
        return self.target[token]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique accepted path for `word`.

        The backtracking search tries longer tokens first. Every prefix also has a unique accepted
        path, so no position is visited twice and the running time is linear in the word length.
        """
        path: list[int] = []
        candidate_stack = [self._labels_at(word, 0)]
        position = 0
        while position < len(word):
            if candidate_stack[-1]:
                token = candidate_stack[-1].pop()
                if (
                    self.step(self.target[path[-1]] if path else START, token)
                    is not None
                ):
                    path.append(token)
                    position += len(self.labels[token])
                    candidate_stack.append(self._labels_at(word, position))
            elif path:
                candidate_stack.pop()
                position -= len(self.labels[path.pop()])
            else:
                raise ValueError(f"the vocabulary lacks a byte of {word!r}")
        return path

    def _labels_at(self, word: bytes, start: int) -> list[int]:
        tokens = []
        for end in range(start + 1, len(word) + 1):
            if (prefix := word[start:end]) not in self.prefixes:
                break
            if (token := self.prefixes[prefix]) is not None:
                tokens.append(token)
        return tokens


def _add_gap(gaps: array, start: int, end: int) -> array:
    """Return a copy of `gaps` with the interval [start, end) merged in."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return gaps[:lo] + array("i", bounds) + gaps[hi:]
