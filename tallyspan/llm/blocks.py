"""Compute exact corpus-wide totals for billions of keys and join them back to their documents.

A *block* is a single row containing a few megabytes of documents. Each block sends its distinct
keys and their subtotals as requests to the shards that own the keys' hash ranges. Shards aggregate
the requests, and their responses are cogrouped with the original blocks. This is equivalent to an
aggregation and join on the key, but uses one row per block and shard instead of one per key. The
shard count scales with the input. A hot key can appear in every block, so when there are many
blocks, they are first pre-aggregated in groups called *regions*.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyspan.llm.ragged import sizes_to_offsets
from tallyspan.llm.tasks import (
    Batches,
    arrow_schema,
    map_batches,
    pieces,
    sanitize_text,
)
from tallyspan.llm.words import Words
from tallyspan.storage.scratch import staged

KEYS_PER_SHARD = 500_000
BLOCKS_PER_REGION = 10_000

Block = dict[str, Any]

_WORD_BLOCK_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, marks ARRAY<BOOLEAN>, sizes ARRAY<BIGINT>, "
    "codes BINARY, hashes BINARY, max_keys BIGINT"
)
_REQUEST_SCHEMA = "block BIGINT, shard BIGINT, keys BINARY, subtotals BINARY"
_RESPONSE_SCHEMA = "block BIGINT, shard BIGINT, totals BINARY, n_present BIGINT"


def stage_blocks(blocks: DataFrame) -> AbstractContextManager[DataFrame]:
    """Assign IDs to `blocks` and materialize them so retried tasks read identical blocks."""
    return staged(blocks.withColumn("block", monotonically_increasing_id()))


def build_word_blocks(docs: DataFrame, flag: Column) -> DataFrame:
    """Pack documents into blocks of ASCII-lowercased words, with a boolean `flag` per document."""

    def pack_blocks(batches: Batches) -> Iterator[list]:
        for chunk in pieces(batches):
            words = Words.between_spaces(pc.ascii_lower(chunk["text"]))
            yield [
                [chunk["doc_id"].to_pylist()],
                [chunk["mark"].to_pylist()],
                [np.diff(words.offsets)],
                [_pack_byte_planes(words.codes)],
                [words.vocabulary_hashes().tobytes()],
                [len(words.codes) + len(chunk)],
            ]

    flag_col = coalesce(flag, lit(False)).alias("mark")
    return map_batches(
        docs.select("doc_id", flag_col, sanitize_text()),
        pack_blocks,
        _WORD_BLOCK_SCHEMA,
    )


def unpack_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a word block into vocabulary hashes, word codes and document offsets."""
    hashes = np.frombuffer(block["hashes"], np.uint64)
    return (
        hashes,
        _unpack_byte_planes(block["codes"], np.int32).ravel(),
        sizes_to_offsets(block["sizes"]),
    )


def aggregate_corpus_totals(
    blocks: DataFrame,
    mapper: Callable[[Block], tuple[np.ndarray, Sequence[np.ndarray]]],
    reducers: Sequence[np.ufunc] = (np.add,),
) -> DataFrame:
    """Aggregate values by key across blocks; read the shard responses with `unpack_totals`.

    `mapper` returns a block's uniformly distributed 64-bit keys (up to roughly its `max_keys`) and
    one integer column per function in `reducers`. The sum of `n_present` over all responses is the
    number of distinct keys whose first total is nonzero.
    """
    n_blocks, max_keys = blocks.agg(count("*"), F.sum("max_keys")).first()
    n_shards = (max_keys or 0) // KEYS_PER_SHARD + 1
    n_regions = n_blocks // BLOCKS_PER_REGION + 1

    def build_requests(batches: Batches) -> Iterator[list]:
        for block in _iter_blocks(batches):
            keys, _, subtotals = _reduce_by_key(*mapper(block), reducers)
            shards, starts = np.unique(
                ((keys >> 32) * n_shards) >> 32, return_index=True
            )
            packets = (_encode_packets(values, starts) for values in (keys, subtotals))
            yield [
                np.full(len(shards), block["block"]),
                shards.astype(np.int64),
                *packets,
            ]

    def aggregate_shard(asked: pa.Table) -> pa.Table:
        _, inverse, totals = _aggregate_requests(reducers, asked)
        return _build_responses(asked, totals[inverse], np.count_nonzero(totals[:, 0]))

    def aggregate_region(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        (shard, region), (keys, _, subtotals) = key, _aggregate_requests(
            reducers, asked
        )
        packets = {
            "keys": [_pack_byte_planes(keys)],
            "subtotals": [_pack_byte_planes(subtotals)],
        }
        return pa.table(
            {"block": [region.as_py()], "shard": [shard.as_py()], **packets}
        )

    requests = map_batches(blocks, build_requests, _REQUEST_SCHEMA)
    if n_regions == 1:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
    regions = requests.groupBy("shard", pmod(xxhash64("block"), lit(n_regions)))
    region_requests = regions.applyInArrow(aggregate_region, _REQUEST_SCHEMA)
    region_responses = region_requests.groupBy("shard").applyInArrow(
        aggregate_shard, _RESPONSE_SCHEMA
    )
    return regions.cogroup(region_responses.groupBy("shard", "block")).applyInArrow(
        partial(_fan_out_response, len(reducers)), _RESPONSE_SCHEMA
    )


def map_blocks_with_totals(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[Block, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Build output columns by applying `func` to each block and its responses, one at a time."""
    output_schema = arrow_schema(schema)

    def process_block(block: pa.Table, answered: pa.Table) -> pa.Table:
        return pa.table(
            list(func(block.to_pylist()[0], answered)), schema=output_schema
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def unpack_totals(
    keys: np.ndarray, responses: pa.Table, n_columns: int = 1
) -> np.ndarray:
    """Return each column's corpus-wide totals for the `keys` requested by one block."""
    totals = _decode_packets(responses.sort_by("shard")["totals"], np.int64, n_columns)
    return totals[np.unique(keys, return_inverse=True)[1]].T


def _iter_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _aggregate_requests(
    reducers: Sequence[np.ufunc], asked: pa.Table
) -> tuple[np.ndarray, ...]:
    subtotals = _decode_packets(asked["subtotals"], np.int64, len(reducers))
    return _reduce_by_key(
        _decode_packets(asked["keys"], np.uint64).ravel(), subtotals.T, reducers
    )


def _fan_out_response(n_columns: int, asked: pa.Table, answered: pa.Table) -> pa.Table:
    """Expand a region's response into one response per block."""
    totals = unpack_totals(
        _decode_packets(asked["keys"], np.uint64).ravel(), answered, n_columns
    )
    return _build_responses(asked, totals.T, answered["n_present"][0].as_py())


def _build_responses(asked: pa.Table, totals: np.ndarray, n_present: int) -> pa.Table:
    starts = sizes_to_offsets(pc.binary_length(asked["keys"]).to_numpy() // 8)[:-1]
    return (
        asked.select(["block", "shard"])
        .append_column("totals", [_encode_packets(totals, starts)])
        .append_column("n_present", [[n_present] + [0] * (len(asked) - 1)])
    )


def _reduce_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray], reducers: Sequence[np.ufunc]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the inverse indices and the aggregated values per key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.empty((len(reducers), len(unique_keys)), np.int64)
    for total, values, reducer in zip(totals, columns, reducers, strict=True):
        total[inverse] = values if reducer.identity is None else reducer.identity
        reducer.at(total, inverse, values.astype(np.int64, copy=False))
    return unique_keys, inverse, totals.T


def _pack_byte_planes(rows: np.ndarray) -> bytes:
    """Byte-shuffle `rows`, grouping bytes by position so unused high bytes compress well."""
    return np.ascontiguousarray(np.column_stack([rows])).view(np.uint8).T.tobytes()


def _unpack_byte_planes(packet: bytes, dtype: type, n_columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(packet, np.uint8).reshape(
        np.dtype(dtype).itemsize * n_columns, -1
    )
    return np.ascontiguousarray(planes.T).view(dtype)


def _encode_packets(rows: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [_pack_byte_planes(part) for part in np.split(rows, starts)[1:]]


def _decode_packets(
    packets: pa.ChunkedArray, dtype: type, n_columns: int = 1
) -> np.ndarray:
    rows = (
        _unpack_byte_planes(packet, dtype, n_columns) for packet in packets.to_pylist()
    )
    return np.concatenate([np.empty((0, n_columns), dtype), *rows])
