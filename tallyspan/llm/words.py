"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyspan.llm import ragged

WHITESPACE = " \t\n\x0b\x0c\r"


def byte_class(predicate: Callable[[int], bool]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns a boolean mask of the bytes satisfying `predicate`."""
    table = bytes(map(predicate, range(256)))
    return lambda data: np.frombuffer(bytearray(data.data).translate(table), bool)


_is_non_whitespace = byte_class(lambda byte: chr(byte) not in WHITESPACE)
_is_term_byte = byte_class(lambda byte: byte >= 0x80 or chr(byte).isalnum())
_is_mark_or_ideograph_lead_byte = byte_class(
    lambda byte: byte == 0xC2 or 0xE2 <= byte <= 0xE9
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `i` has `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.StringArray) -> "Words":
        """Split texts on ASCII whitespace, without normalizing the words."""
        data, bounds = strings_to_bytes(texts)
        return cls._runs(data, bounds, _is_non_whitespace(data), bounds)

    @classmethod
    def terms(cls, texts: pa.StringArray) -> "Words":
        """Split texts into lowercase words without punctuation. Each kana or ideograph is a word."""
        data, bounds = strings_to_bytes(pc.utf8_lower(texts))
        in_word = _is_term_byte(data)
        leads = np.flatnonzero(_is_mark_or_ideograph_lead_byte(data))
        # Punctuation and symbols: U+0080 to U+00BF and U+2000 to U+303F.
        is_punct = (data[leads] <= 0xE2) | (
            (data[leads] == 0xE3) & (data[leads + 1] == 0x80)
        )
        punct = leads[is_punct]
        ideographs = leads[~is_punct]
        in_word[np.concatenate([punct, punct + 1, punct[data[punct] != 0xC2] + 2])] = (
            False
        )
        return cls._runs(
            data, bounds, in_word, np.concatenate([bounds, ideographs, ideographs + 3])
        )

    @classmethod
    def _runs(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        in_word: np.ndarray,
        split_points: np.ndarray,
    ) -> "Words":
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[split_points] = False
        is_start = in_word & ~prev_in_word[:-1]
        word_bytes = data[in_word]
        words = bytes_to_strings(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_start), bounds)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def cut_every(self, n_bytes: int) -> "Words":
        """Split long words every `n_bytes` bytes, rounding down to a UTF-8 character boundary."""
        data, bounds = strings_to_bytes(self.vocabulary)
        n_parts = -(-np.diff(bounds) // n_bytes)
        if n_parts.sum() == len(self.vocabulary):
            return self
        part_offsets = ragged.sizes_to_offsets(n_parts)
        starts = (
            np.repeat(bounds[:-1], n_parts)
            + ragged.positions_in_row(part_offsets) * n_bytes
        )
        while (is_continuation_byte := data[starts] >> 6 == 0b10).any():
            starts -= is_continuation_byte
        parts = bytes_to_strings(data, np.append(starts, len(data))).dictionary_encode()
        part_ids = ragged.concat_ranges(part_offsets[self.codes], n_parts[self.codes])
        offsets = ragged.sizes_to_offsets(n_parts[self.codes])[self.offsets]
        return Words(parts.dictionary, parts.indices.to_numpy()[part_ids], offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


class WordCache:
    """Memoizes a function of distinct words, caching up to `max_bytes` of words and results.

    When full, it evicts the newer half of its entries, since frequent words tend to appear first.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._results = pa.concat_arrays(
            [self._results, self._compute(words.take(misses))]
        )
        results = self._results.take(indices)
        while self._words.nbytes + self._results.nbytes > self._max_bytes:
            retained = np.arange(len(self._words) // 2)
            self._words, self._results = self._words.take(retained), self._results.take(
                retained
            )
        return results


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their byte offsets."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets, without copying `data`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each word sequence's hash with the hash of its next word."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * 0x9E3779B97F4A7C15 + word_hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` consecutive word hashes."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:n_ngrams]
    for shift in range(1, ngram_size):
        hashes = extend_hashes(hashes, word_hashes[shift : shift + n_ngrams])
    return hashes
