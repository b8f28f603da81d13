"""Test the BPE automaton against a reference merge implementation and the tokenizers library."""

import random
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspan.llm.bpe import ByteLevelBpe, decode_tokens, encode_texts
from tallyspan.llm.bpe_automaton import START, TokenAutomaton
from tallyspan.llm.vocabularies import BYTE_BPE, read_vocabulary
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0'sdt.é1帳🙂",
    "  ",
    "\N{EM SPACE}",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def own():
    return ByteLevelBpe.load(BYTE_BPE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))


def apply_reference_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = {b"a": 0, b"b": 1}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            list(vocab), [1 / len(token) ** 2 for token in vocab], k=2
        )
        if left + right not in vocab:
            merges.append((left, right))
            vocab[left + right] = len(vocab)
    automaton = TokenAutomaton.compile(vocab, merges)
    for word in map(bytes, product(b"ab", repeat=9)):
        assert automaton.encode(word) == [
            vocab[token] for token in apply_reference_merges(word, merges)
        ]
    for tokens in product(vocab, repeat=2):
        state = automaton.step(START, vocab[tokens[0]])
        is_accepted = (
            state is not None and automaton.step(state, vocab[tokens[1]]) is not None
        )
        assert is_accepted == (
            apply_reference_merges(b"".join(tokens), merges) == list(tokens)
        )


def test_encoding_matches_library_for_mixed_whitespace_and_scripts(own, library):
    @settings(database=None, deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    def check(texts):
        encoded = own.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == [library.encode(text).ids for text in texts]
        assert own.decode(encoded) == texts

    check()


def test_unicode_character_classes_match_library(own, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, sys.maxunicode]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    expected = [encoding.ids for encoding in library.encode_batch_fast(texts)]
    assert own.encode(pa.array(texts)).to_pylist() == expected


def test_encode_decode_round_trip_preserves_text(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 50_000, "very long " * 600_000]
    records = [(None, text) for text in texts] + [(1, "a")] * 2
    docs = with_conflicting_columns(documents(spark, records))
    assert rows(decode_tokens(encode_texts(docs)), "doc_id", "text") == multiset(
        *((None, text or "") for text in texts), (1, "a"), (1, "a")
    )


def test_decode_tolerates_malformed_token_lists(spark, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    token_lists = [None, [], [64, None, -1, 10**6, 65], partial_char_ids]
    encoded = make_df(
        spark, list(enumerate(token_lists)), "doc_id BIGINT, token_ids ARRAY<INT>"
    )
    assert rows(decode_tokens(encoded), "doc_id", "text") == multiset(
        (0, ""), (1, ""), (2, "ab"), (3, library.decode(partial_char_ids))
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelBpe.load("word_bpe_49k.json")
