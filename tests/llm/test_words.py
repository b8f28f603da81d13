"""Test the vectorised text helpers against pure Python equivalents."""

from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.llm import ragged
from tallyspan.llm.words import WordCache, Words


def decode_words(words):
    return ragged.to_list_array(
        words.vocabulary.take(words.codes), words.offsets
    ).to_pylist()


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé帳🙂")))
def test_splits_words_on_ascii_whitespace(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert (
        decode_words(Words.between_spaces(pa.array(["skipped", *texts])[1:]))
        == expected
    )


def test_terms_are_lowercased_and_stripped_of_punctuation():
    texts = pa.array(["«Ça», dit-il—“OK”!", "", "帳票。x2", "…"])
    assert decode_words(Words.terms(texts)) == [
        ["ça", "dit", "il", "ok"],
        [],
        ["帳", "票", "x2"],
        [],
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.text(" aé帳🙂")), st.integers(4, 9))
def test_splits_long_words_losslessly_at_character_boundaries(texts, n_bytes):
    def split_word(word):
        end_offsets = accumulate(len(character.encode()) for character in word)
        chunks = groupby(zip(word, end_offsets), lambda pair: (pair[1] - 1) // n_bytes)
        return ["".join(character for character, _ in chunk) for _, chunk in chunks]

    words = Words.between_spaces(pa.array(texts, pa.string())).cut_every(n_bytes)
    assert decode_words(words) == [
        [*chain(*map(split_word, text.split()))] for text in texts
    ]
    assert words.vocabulary.unique() == words.vocabulary


def test_batch_slices_cover_all_rows_without_splitting_oversized_rows():
    assert list(ragged.iter_batch_slices(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(ragged.iter_batch_slices(np.array([], int), 10)) == []


def test_cache_computes_only_misses_and_evicts_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, max_bytes=40)
    for words in (["a", "bb"], ["bb", "ccc"], ["d" * 50], ["a", "ccc"]):
        assert cache(pa.array(words)).to_pylist() == [*map(len, words)]
    assert cache_misses == ["a", "bb", "ccc", "d" * 50, "ccc"]
