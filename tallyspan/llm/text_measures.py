"""Per-text quality metrics: word counts, repetition counts and tokenizer fertility."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from tallyspan.llm import ragged
from tallyspan.llm.vocabularies import SPLIT_PATTERN
from tallyspan.llm.words import (
    WordCache,
    Words,
    byte_class,
    strings_to_bytes,
    extend_hashes,
    hash_ngrams,
)

COUNTS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
FERTILITY_SCHEMA = (
    "script STRING, n_tokens BIGINT, chars_per_token DOUBLE, multilingual_chars_per_token DOUBLE, "
    "byte_fallback_share DOUBLE, token_entropy DOUBLE"
)
REPEAT_WIDTH = 8
# Unicode script names. A word is assigned to the first script that matches any of its characters.
SCRIPTS = (
    "Hiragana Katakana Hangul Han Thai Khmer Myanmar Tibetan Devanagari Bengali Gurmukhi Gujarati "
    "Tamil Telugu Kannada Malayalam Sinhala Ethiopic Arabic Hebrew Georgian Armenian Greek "
    "Cyrillic Latin"
).split()
OTHER_SCRIPT = "Other"

_is_symbol = byte_class(lambda byte: chr(byte) in "#*$%&|<>")


def compute_text_counts(texts: pa.StringArray, words: Words) -> list[np.ndarray]:
    """Compute the `COUNTS_SCHEMA` columns for a batch of texts."""
    data, byte_offsets = strings_to_bytes(texts)
    return [
        np.diff(words.offsets),
        _count_word_chars(words),
        ragged.row_sums(_is_symbol(data), byte_offsets),
        _count_duplicate_lines(texts),
        _count_words_in_repeats(words),
    ]


@dataclass(frozen=True)
class FertilityMeter:
    """Measures fertility for two public tokenizers: byte-fallback SentencePiece and byte BPE."""

    piece_model: bytes
    multilingual_ranks: dict[bytes, int]

    def measure(self, words: Words) -> list[pa.Array]:
        """Compute the `FERTILITY_SCHEMA` columns. Ratios are null for texts with no words."""
        encoded = self._cut_words(words.vocabulary)

        def sum_by_text(per_word: pa.Array) -> np.ndarray:
            return ragged.row_sums(per_word.to_numpy()[words.codes], words.offsets)

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
            return pa.array(
                numerator / np.maximum(denominator, 1), mask=denominator == 0
            )

        n_chars = _count_word_chars(words)
        n_tokens = sum_by_text(encoded.field("pieces").value_lengths())
        tokens, _ = ragged.from_list_array(encoded.field("pieces").take(words.codes))
        return [
            _detect_dominant_scripts(words, encoded.field("script").to_numpy()),
            n_tokens,
            safe_divide(n_chars, n_tokens),
            safe_divide(n_chars, sum_by_text(encoded.field("n_multilingual"))),
            safe_divide(sum_by_text(encoded.field("n_fallback")), n_tokens),
            safe_divide(_compute_information_bits(tokens, n_tokens), n_tokens),
        ]

    @cached_property
    def _cut_words(self) -> WordCache:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        is_fallback = np.array(
            [model.is_byte(piece_id) for piece_id in range(len(model))]
        )
        multilingual = tiktoken.Encoding(
            "multilingual",
            pat_str=SPLIT_PATTERN.format(letter=r"\p{L}", number=r"\p{N}", space=r"\s"),
            mergeable_ranks=self.multilingual_ranks,
            special_tokens={},
        )

        def tokenize(uncached_words: pa.StringArray) -> pa.StructArray:
            word_list = uncached_words.to_pylist()
            pieces = pa.array(
                model.encode(word_list, num_threads=1), pa.list_(pa.int32())
            )
            piece_ids, offsets = ragged.from_list_array(pieces)
            word_stats = {
                "n_fallback": ragged.row_sums(is_fallback[piece_ids], offsets),
                "n_multilingual": [
                    len(multilingual.encode_ordinary(f" {w}")) for w in word_list
                ],
                "script": _detect_word_scripts(uncached_words),
            }
            columns = (pa.array(values, pa.int32()) for values in word_stats.values())
            return pa.StructArray.from_arrays(
                [pieces, *columns], ["pieces", *word_stats]
            )

        return WordCache(tokenize)


def _count_word_chars(words: Words) -> np.ndarray:
    return ragged.row_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
    )


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(split).to_numpy()
    codes = lines.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    is_duplicate = (
        pd.Index(row_ids * len(is_non_blank) + codes).duplicated() & is_non_blank[codes]
    )
    return np.bincount(row_ids[is_duplicate], minlength=len(texts))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    n_ngrams = np.maximum(np.diff(words.offsets) - REPEAT_WIDTH + 1, 0)
    starts = ragged.concat_ranges(words.offsets[:-1], n_ngrams)
    ngram_hashes = hash_ngrams(words.vocabulary_hashes()[words.codes], REPEAT_WIDTH)[
        starts
    ]
    keys = extend_hashes(
        ngram_hashes,
        ragged.row_indices(ragged.sizes_to_offsets(n_ngrams)).view(np.uint64),
    )
    duplicate_starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WIDTH):
        is_covered[duplicate_starts + shift] = True
    return ragged.row_sums(is_covered, words.offsets)


def _compute_information_bits(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Compute each text's information content in bits under its own unigram token distribution."""
    token_rows = ragged.row_indices(ragged.sizes_to_offsets(n_tokens))
    keys, counts = np.unique(token_rows << 32 | tokens, return_counts=True)
    row_ids = keys >> 32
    return np.bincount(
        row_ids, counts * np.log2(n_tokens[row_ids] / counts), len(n_tokens)
    )


def _detect_word_scripts(words: pa.StringArray) -> np.ndarray:
    """Return each word's index in `[*SCRIPTS, OTHER_SCRIPT, None]`; None means no letters."""
    patterns = [*(rf"\p{{{script}}}" for script in SCRIPTS), r"\pL"]
    scripts = np.full(len(words), len(patterns))
    scripts[np.asarray(pc.match_substring_regex(words, "[A-Za-z]"))] = SCRIPTS.index(
        "Latin"
    )
    non_ascii = np.flatnonzero(np.asarray(pc.invert(pc.string_is_ascii(words))))
    non_ascii_words = words.take(non_ascii)
    for script, pattern in reversed(list(enumerate(patterns))):
        scripts[
            non_ascii[np.asarray(pc.match_substring_regex(non_ascii_words, pattern))]
        ] = script
    return scripts


def _detect_dominant_scripts(words: Words, scripts: np.ndarray) -> pa.StringArray:
    """Return each text's most common script by word count, or null if it has no letters."""
    n_texts = len(words.offsets) - 1
    names = [*SCRIPTS, OTHER_SCRIPT, None]
    bin_ids = ragged.row_indices(words.offsets) * len(names) + scripts[words.codes]
    counts = np.bincount(bin_ids, minlength=n_texts * len(names)).reshape(n_texts, -1)[
        :, :-1
    ]
    return pa.array(names).take(
        np.where(counts.any(axis=1), counts.argmax(axis=1), len(names) - 1)
    )
