"""Byte-level BPE encoding and decoding of whole texts, using the DFA in `bpe_automaton`.

Both directions run in a single pass without a shuffle. Only the automaton is broadcast, and its
size depends only on the vocabulary. Each distinct word in a batch is encoded once.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyspan.llm import ragged
from tallyspan.llm.bpe_automaton import TokenAutomaton
from tallyspan.llm.tasks import Batches, map_batches, map_texts
from tallyspan.llm.vocabularies import BYTE_BPE, SPLIT_PATTERN, read_vocabulary
from tallyspan.llm.words import (
    WordCache,
    byte_class,
    strings_to_bytes,
    bytes_to_strings,
)

# Characters with the Unicode White_Space property.
_WHITESPACE_CLASS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Bytes that tokenizer files store as is. The rest are mapped to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_DECODE_TOKENS = 2_000_000

_is_ascii_graphic = byte_class(lambda byte: 0x20 < byte < 0x7F)
_is_non_space_lead_byte = byte_class(
    lambda byte: byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3)
)


def encode_texts(docs: DataFrame, vocabulary: str = BYTE_BPE) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, using the `tokenizers` JSON file `vocabulary`.

    Added tokens are recognized in the text but never inserted, and there is no truncation or
    padding. Null or empty text has no tokens. Each input row produces one output row, even if its
    `doc_id` is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        ByteLevelBpe.load(vocabulary)
    )
    return map_texts(
        docs, lambda texts: [tokenizer_bc.value.encode(texts)], "token_ids ARRAY<INT>"
    )


def decode_tokens(encoded: DataFrame, vocabulary: str = BYTE_BPE) -> DataFrame:
    """Return `doc_id`, `token_ids` and the decoded `text` for each row.

    Null ids, unknown ids and null lists decode to the empty string. Invalid UTF-8 is replaced with
    U+FFFD. Rows and other columns are handled as in `encode_texts`.
    """
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(
        ByteLevelBpe.load(vocabulary)
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            n_tokens = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for rows in ragged.iter_batch_slices(n_tokens, _DECODE_TOKENS):
                yield [
                    *batch[rows].columns,
                    tokenizer_bc.value.decode(batch["token_ids"][rows]),
                ]

    df = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    return map_batches(
        df, decode_batches, f"{df.schema.toNullable().toDDL()}, text STRING"
    )


def round_trip(docs: DataFrame, vocabulary: str = BYTE_BPE) -> DataFrame:
    """Like `encode_texts` then `decode_tokens`, with one Python worker per task instead of two."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        ByteLevelBpe.load(vocabulary)
    )

    def encode_and_decode(texts: pa.StringArray) -> list:
        token_ids = tokenizer_bc.value.encode(texts)
        return [token_ids, tokenizer_bc.value.decode(token_ids)]

    return map_texts(docs, encode_and_decode, "token_ids ARRAY<INT>, text STRING")


@dataclass(frozen=True)
class ByteLevelBpe:
    """A byte-level BPE tokenizer that operates on Arrow arrays."""

    automaton: TokenAutomaton
    added_tokens: dict[str, int]
    word_pattern: re.Pattern

    @classmethod
    def load(cls, vocabulary: str) -> "ByteLevelBpe":
        """Compile a `tokenizers` JSON file, which must describe plain byte-level BPE."""
        config = json.loads(read_vocabulary(vocabulary))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{vocabulary} does not describe plain byte-level BPE")
        unprintable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        code_point_to_byte = dict(enumerate(unprintable_bytes, 0x100))

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(code_point_to_byte).encode("latin-1")

        model = config["model"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = {
            to_bytes(key): token
            for key, token in model["vocab"].items()
            if key not in added
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        return cls(
            TokenAutomaton.compile(vocab, merges), added, _compile_split_pattern()
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, text_offsets = strings_to_bytes(texts)
        boundaries = _find_safe_word_boundaries(data, text_offsets)
        chunks = bytes_to_strings(data, boundaries).dictionary_encode()
        ids, offsets = ragged.from_list_array(
            self._chunk_ids(chunks.dictionary).take(chunks.indices)
        )
        return ragged.to_list_array(
            ids, offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids by concatenating the bytes of its tokens."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        data, ends = strings_to_bytes(
            self._labels.take(np.minimum(ids.view(np.uint32), unknown_id))
        )
        offsets = ragged.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return [
            str(text.data, "utf-8", "replace")
            for text in np.split(data, ends[offsets])[1:-1]
        ]

    @cached_property
    def _labels(self) -> pa.BinaryArray:
        """Lookup table from token id to bytes, with empty entries for unknown ids."""
        added = {
            token: content.encode() for content, token in self.added_tokens.items()
        }
        labels = self.automaton.labels | added
        return pa.array(
            [labels.get(token, b"") for token in range(max(labels) + 2)], pa.binary()
        )

    @cached_property
    def _chunk_ids(self) -> WordCache:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def tokenize(chunk: str) -> list[int]:
            ids = []
            for part in added_token_pattern.split(chunk):
                if part in self.added_tokens:
                    ids.append(self.added_tokens[part])
                else:
                    for word in self.word_pattern.findall(part):
                        ids += self.automaton.encode(word.encode())
            return ids

        return WordCache(
            lambda chunks: pa.array(
                map(tokenize, chunks.to_pylist()), pa.list_(pa.int32())
            )
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            re.search("[ \n]", token["content"])
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config["added_tokens"]
        )
    )


def _find_safe_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the text boundaries and the byte offsets where the split pattern always splits.

    It always splits before a space followed by non-whitespace and a newline after non-whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _is_non_space_lead_byte(data[1:])
    is_boundary[1:-1] |= (data[1:] == ord("\n")) & _is_ascii_graphic(data[:-1])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _compile_split_pattern() -> re.Pattern:
    """Compile the split pattern with letter and number classes from Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = bytes_to_strings(
        data, np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    )

    def build_character_class(mask: pa.BooleanArray) -> str:
        flags = mask.to_numpy(zero_copy_only=False)
        runs = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            f"{chr(code_points[lo])}-{chr(code_points[hi - 1])}" for lo, hi in runs
        )

    letter = build_character_class(pc.utf8_is_alpha(characters))
    number = build_character_class(pc.utf8_is_numeric(characters))
    return re.compile(
        SPLIT_PATTERN.format(letter=letter, number=number, space=_WHITESPACE_CLASS)
    )
