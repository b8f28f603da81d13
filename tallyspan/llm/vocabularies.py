"""Readers for public tokenizer files.

Files are read on the driver and broadcast, so executors do not need a local copy.
"""

import base64
import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_FALLBACK_PIECES = "piece_bpe_32k.model"

# Pre-tokenization regex for byte-level BPE, with placeholders for the three character classes.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)


def read_vocabulary(name: str) -> bytes:
    """Read a tokenizer file, given its absolute path or its name within `$TOKENIZER_DIR`."""
    if os.path.isabs(name):
        return Path(name).read_bytes()
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def read_ranks(name: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a mapping from token bytes to merge rank."""
    entries = map(bytes.split, read_vocabulary(name).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}
