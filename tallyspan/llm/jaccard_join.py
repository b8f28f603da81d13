"""Exact document self-join on the Jaccard similarity of word shingles.

1. Partition each shingle set into segments (see `pigeonhole`) and count identical subsets. Most
   sets have enough unique subsets to rule out any match, and are pruned.
2. Deduplicate the remaining sets into equivalence classes. Build an inverted index of their subsets
   and one-deletion neighbourhoods, and use posting list lengths to choose the cheapest probes.
3. Group classes by *anchor*, the first entry in their posting lists, and probe once per group. A
   list with n near-duplicates therefore yields about n candidates instead of n squared.
4. Compare each group with its candidates exactly, in tiles of bounded size. When only connected
   components are needed, skip comparisons between classes already known to be connected.

Shingles are compared as 64-bit hashes. No posting list, group or candidate set is ever truncated.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyspan.joins import join_salted, with_group_totals
from tallyspan.llm import ragged
from tallyspan.llm.blocks import (
    Block,
    aggregate_corpus_totals,
    map_blocks_with_totals,
    stage_blocks,
    unpack_totals,
    unpack_words,
    build_word_blocks,
)
from tallyspan.llm.components import find_connected_components
from tallyspan.llm.pigeonhole import Partitioned
from tallyspan.llm.tasks import Batches, map_batches
from tallyspan.llm.words import splitmix64, hash_ngrams
from tallyspan.storage.scratch import saved, staged

TILE_SETS = 512
TILE_SHINGLES = 500_000

_BLOCK_SHINGLES = 100_000
_MATRIX_COLUMNS = 4096
_GROUP = ("anchor_id", "is_tied")
_PROFILE = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, shingles BINARY"
_CLASS_BLOCK = (
    "doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, shingles BINARY, max_keys BIGINT"
)
_PLAN = (
    "doc_id BIGINT, n_shingles BIGINT, shingles ARRAY<BIGINT>, ticket BIGINT, anchor BIGINT, "
    "probes ARRAY<BIGINT>, postings ARRAY<BIGINT>"
)


class SimilarDocuments(NamedTuple):
    """`members` has `doc_id`, `n_shingles` and `class_id`; `pairs` has `low`, `high`, `jaccard`."""

    members: DataFrame
    pairs: DataFrame


def find_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarDocuments:
    """Return each document's equivalence class and all class pairs that meet `threshold`.

    Documents with identical shingle sets form a class, identified by its minimum `doc_id`. See
    `find_near_duplicate_groups` for shingling and edge cases. That function is cheaper when large
    clusters of near-duplicates do not need to be enumerated pair by pair.
    """
    ratio = _to_fraction(threshold)
    with _build_index(docs, width, ratio) as (members, plans):
        grouped = plans.withColumns({"anchor_id": col("anchor"), "is_tied": lit(False)})
        with staged(_candidates(grouped)) as candidates:
            pairs = _cogroup_tiles(
                grouped, candidates, _plan_grids(grouped, candidates)
            ).applyInArrow(
                partial(_find_similar_pairs, ratio),
                "low BIGINT, high BIGINT, jaccard DOUBLE",
            )
            return SimilarDocuments(saved(members), saved(pairs.distinct()))


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `class_id` and `component_id` for each row.

    Each text is split on ASCII whitespace, with A-Z lower-cased, and reduced to its distinct
    `width`-word shingles; a shorter text is a single shingle. Two documents share an edge if their
    Jaccard similarity is at least `threshold`. `class_id` is the minimum ID with the same shingle
    set, and `component_id` is the minimum ID in the connected component.

    A null text or one with no words has an empty set and no edges. A row with a null `doc_id` also
    has no edges, and its class and component are null. Rows with the same `doc_id` are all
    returned, and act as one node with their combined edges. Other columns are ignored, and empty
    input produces empty output.
    """
    ratio = _to_fraction(threshold)
    with _build_index(docs, width, ratio) as (members, plans), ExitStack() as stack:
        grouped = stack.enter_context(staged(_group_by_anchor(plans, ratio)))
        candidates = stack.enter_context(staged(_candidates(grouped)))
        large_grids = _plan_grids(grouped, candidates).where(
            "n_row > 1 AND n_column > 1"
        )
        if large_grids.count():
            # Diagonal tiles connect most of a dense cluster, so its other tiles can be skipped.
            diagonal_tiles = _cogroup_tiles(
                grouped, candidates, large_grids, only_diagonal=True
            )
            initial_edges = _build_edges(grouped, diagonal_tiles, ratio)
            grouped = stack.enter_context(
                staged(_regroup_large_components(grouped, initial_edges))
            )
            candidates = stack.enter_context(staged(_candidates(grouped)))
        edges = _build_edges(
            grouped,
            _cogroup_tiles(grouped, candidates, _plan_grids(grouped, candidates)),
            ratio,
        )
        duplicate_edges = members.where("class_id < doc_id").select(
            "class_id", "doc_id"
        )
        components = find_connected_components(edges.union(duplicate_edges))
        with_components = members.join(components, col("doc_id") == col("high"), "left")
        component_id = coalesce("low", "doc_id").alias("component_id")
        return saved(with_components.select(*members.columns, component_id))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    ratio: Fraction, n_shared: T, size_sum: T
) -> T:
    return n_shared * ratio.denominator >= (size_sum - n_shared) * ratio.numerator


@contextmanager
def _build_index(
    docs: DataFrame, width: int, ratio: Fraction
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each document's class, and the probes and postings of each unpruned class."""
    with ExitStack() as stack:
        with (
            stage_blocks(build_word_blocks(docs, col("doc_id").isNotNull())) as blocks,
            staged(
                aggregate_corpus_totals(blocks, partial(_count_subsets, width, ratio))
            ) as counts,
        ):
            profiles = map_blocks_with_totals(
                blocks, counts, partial(_build_profiles, width, ratio), _PROFILE
            )
            profiles = stack.enter_context(staged(profiles))
        members = stack.enter_context(staged(_assign_classes(profiles)))
        build_entries = partial(_build_index_entries, ratio)
        reducers = (np.add, np.add, np.minimum)
        with (
            stage_blocks(_build_class_blocks(profiles)) as blocks,
            staged(
                aggregate_corpus_totals(blocks, build_entries, reducers)
            ) as posting_stats,
        ):
            plans = map_blocks_with_totals(
                blocks, posting_stats, partial(_plan_probes, ratio), _PLAN
            )
            plans = stack.enter_context(staged(plans.where(size("postings") > 0)))
        yield members, plans


def _build_shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct shingle hashes and offsets for the documents in a word block."""
    hashes, codes, word_offsets = unpack_words(block)
    n_words = np.diff(word_offsets)
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(hashes[codes], np.repeat(word_offsets[1:], n_padding), 0)
    n_windows = np.maximum(n_words + n_padding - width + 1, 0)
    starts = ragged.sizes_to_offsets(n_words + n_padding)[:-1]
    shingles = splitmix64(
        hash_ngrams(padded, width)[ragged.concat_ranges(starts, n_windows)]
    )
    offsets = ragged.sizes_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][n_windows > 0]] = True
    return shingles[is_first], ragged.sizes_to_offsets(
        ragged.row_sums(is_first, offsets)
    )


def _count_subsets(
    width: int, ratio: Fraction, block: Block
) -> tuple[np.ndarray, list]:
    subsets = Partitioned.of(*_build_shingle_sets(block, width), ratio).subsets
    return subsets, [np.ones(len(subsets), np.int64)]


def _build_profiles(
    width: int, ratio: Fraction, block: Block, counts: pa.Table
) -> list:
    """Return each document's shingle count, plus its digest and shingle set unless pruned."""
    shingles, offsets = _build_shingle_sets(block, width)
    partitioned = Partitioned.of(shingles, offsets, ratio)
    shingle_sets = [None] * len(block["doc_ids"])
    for row in partitioned.unsettled_sets(
        unpack_totals(partitioned.subsets, counts)[0] == 1
    ):
        if block["marks"][row]:
            shingle_sets[row] = shingles[offsets[row] : offsets[row + 1]].tobytes()
    digests = [packed and xxh3_128_digest(packed) for packed in shingle_sets]
    return [block["doc_ids"], np.diff(offsets), digests, shingle_sets]


def _assign_classes(profiles: DataFrame) -> DataFrame:
    metadata = profiles.drop("shingles")
    unpruned = with_group_totals(
        metadata.where(col("digest").isNotNull()),
        ["digest"],
        "doc_id",
        class_id=(F.min, "doc_id"),
    )
    pruned = metadata.where(col("digest").isNull()).withColumn(
        "class_id", col("doc_id")
    )
    return unpruned.unionByName(pruned).drop("digest")


def _build_class_blocks(profiles: DataFrame) -> DataFrame:
    def pack_blocks(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for rows in ragged.iter_batch_slices(
                batch["n_shingles"].to_numpy(), _BLOCK_SHINGLES
            ):
                ids, sizes, shingle_sets = (
                    column.to_pylist() for column in batch[rows].columns
                )
                yield [[ids], [sizes], [b"".join(shingle_sets)], [3 * sum(sizes)]]

    classes = (
        profiles.where(col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles"))
    )
    return map_batches(
        classes.select("doc_id", "n_shingles", "shingles"), pack_blocks, _CLASS_BLOCK
    )


def _partition_classes(block: Block, ratio: Fraction) -> tuple[Partitioned, np.ndarray]:
    """Return a class block's segments and each class's pseudorandom sort key (`ticket`)."""
    shingles = np.frombuffer(block["shingles"], np.uint64)
    sort_keys = splitmix64(np.array(block["doc_ids"], np.int64).view(np.uint64)).view(
        np.int64
    )
    return (
        Partitioned.of(shingles, ragged.sizes_to_offsets(block["sizes"]), ratio),
        sort_keys,
    )


def _build_index_entries(ratio: Fraction, block: Block) -> tuple[np.ndarray, list]:
    """Return each signature with a subset flag, a deletion flag and, for subsets, a sort key."""
    partitioned, sort_keys = _partition_classes(block, ratio)
    signatures = np.concatenate([partitioned.subsets, partitioned.deletions])
    is_subset = np.arange(len(signatures)) < len(partitioned.subsets)
    min_sort_key = np.full(len(signatures), np.iinfo(np.int64).max)
    min_sort_key[is_subset] = sort_keys[partitioned.segment_set]
    return signatures, [is_subset, ~is_subset, min_sort_key]


def _plan_probes(ratio: Fraction, block: Block, lists: pa.Table) -> list:
    """Return each class with the posting lists it probes and its postings that others may probe.

    Posting lists for deletions are keyed by the bitwise complement of the signature.
    """
    partitioned, sort_keys = _partition_classes(block, ratio)
    subsets = partitioned.subsets
    deletions = partitioned.deletions
    segment_set = partitioned.segment_set
    token_set = segment_set[partitioned.token_segment]
    totals = unpack_totals(np.concatenate([subsets, deletions]), lists, n_columns=3)
    (n_postings, n_longer, min_equal_key), (n_shorter, _, min_shorter_key) = np.split(
        totals, [len(subsets)], axis=1
    )
    n_equal = n_postings - 1
    n_any_shorter = np.bincount(
        partitioned.token_segment, n_shorter, len(subsets)
    ).astype(np.int64)
    allocation = partitioned.allocate(n_equal, n_longer + n_any_shorter)
    probe_equal = (allocation >= 1) & (n_equal > 0)
    probe_longer = (allocation == 2) & (n_longer > 0)
    probe_shorter = (allocation == 2)[partitioned.token_segment] & (n_shorter > 0)

    anchors = sort_keys.copy()
    np.minimum.at(anchors, segment_set[probe_equal], min_equal_key[probe_equal])
    np.minimum.at(anchors, token_set[probe_shorter], min_shorter_key[probe_shorter])

    def group_keys_by_class(
        *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> pa.ListArray:
        keys = np.concatenate([keys[mask] for keys, _, mask in selections])
        rows = np.concatenate([rows[mask] for _, rows, mask in selections])
        return ragged.group_to_list_array(keys.view(np.int64), rows, len(sort_keys))

    probes = group_keys_by_class(
        (subsets, segment_set, probe_equal),
        (~subsets, segment_set, probe_longer),
        (deletions, token_set, probe_shorter),
    )
    postings = group_keys_by_class(
        (subsets, segment_set, n_equal + n_longer > 0),
        (~deletions, token_set, n_shorter > 0),
    )
    shingles = np.frombuffer(block["shingles"], np.int64)
    shingle_sets = ragged.to_list_array(
        shingles, ragged.sizes_to_offsets(block["sizes"])
    )
    return [
        block["doc_ids"],
        block["sizes"],
        shingle_sets,
        sort_keys,
        anchors,
        probes,
        postings,
    ]


def _group_by_anchor(plans: DataFrame, ratio: Fraction) -> DataFrame:
    """Set `is_tied` on classes that match their anchor and so need no pairwise comparison.

    The remaining classes are grouped by their anchor's anchor, giving fewer groups per cluster.
    """
    anchors = plans.select(
        col("ticket").alias("anchor"),
        struct("doc_id", "anchor", "shingles").alias("first"),
    )
    n_shared = size(array_intersect("shingles", "first.shingles")).cast("long")
    matches_anchor = _meets_jaccard_threshold(
        ratio, n_shared, col("n_shingles") + size("first.shingles")
    )
    anchored_to_other = (
        join_salted(plans.where("ticket != anchor"), anchors, ["anchor"], "doc_id")
        .withColumn("is_tied", matches_anchor)
        .withColumn("anchor_id", expr("if(is_tied, first.doc_id, first.anchor)"))
    )
    anchored_to_self = plans.where("ticket = anchor").withColumns(
        {"anchor_id": col("doc_id"), "is_tied": lit(True)}
    )
    return anchored_to_self.unionByName(anchored_to_other.drop("first"))


def _candidates(grouped: DataFrame) -> DataFrame:
    """Return the classes in each group's probed posting lists, excluding its `is_tied` members.

    The groups probing a list are collected into one row. The row stays small because their anchors
    cannot exceed the list's minimum sort key, and longer lists have lower minimums.
    """
    group_key = struct(*_GROUP)
    probing_groups = (
        grouped.withColumn("list", explode("probes"))
        .groupBy("list")
        .agg(collect_set(group_key).alias("readers"))
    )
    postings = grouped.select(
        "doc_id", "n_shingles", *_GROUP, explode("postings").alias("list")
    )
    all_probing_groups = flatten(collect_set("readers"))
    return (
        join_salted(postings, probing_groups, ["list"], "doc_id")
        .groupBy(
            "doc_id", "n_shingles", when(col("is_tied"), group_key).alias("tied_to")
        )
        .agg(all_probing_groups.alias("readers"))
        .select(
            inline(array_except("readers", array("tied_to"))), "doc_id", "n_shingles"
        )
    )


def _plan_grids(grouped: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the number of bounded-size chunks for each group's members and its candidates."""
    n_chunks = ceil(
        greatest(count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES)
    )
    return (
        grouped.groupBy(*_GROUP)
        .agg(n_chunks.alias("n_row"))
        .join(candidates.groupBy(*_GROUP).agg(n_chunks.alias("n_column")), list(_GROUP))
    )


def _cogroup_tiles(
    grouped: DataFrame,
    candidates: DataFrame,
    grids: DataFrame,
    only_diagonal: bool = False,
) -> PandasCogroupedOps:
    """Cogroup a chunk of group members with a chunk of candidates for each tile in `grids`."""

    def group_by_tile(classes: DataFrame, axis: str, other_axis: str) -> GroupedData:
        n_chunks = col(f"n_{axis}")
        n_other_chunks = col(f"n_{other_axis}")
        chunk_id = pmod(xxhash64("doc_id", lit(axis)), n_chunks)
        if only_diagonal:
            diagonal_ids = sequence(
                chunk_id, greatest(n_chunks, n_other_chunks) - 1, n_chunks
            )
            coords = {"row": explode(diagonal_ids), "column": lit(0)}
        else:
            coords = {
                axis: chunk_id,
                other_axis: explode(sequence(lit(0), n_other_chunks - 1)),
            }
        with_grids = join_salted(
            classes.select(*_GROUP, "doc_id"), grids, _GROUP, "doc_id"
        )
        replicated = with_grids.join(
            grouped.select("doc_id", "shingles"), "doc_id"
        ).withColumns(coords)
        tile = struct(*_GROUP, "row", "column").alias("tile")
        # Alias the columns so Spark can disambiguate the two sides, which share a source table.
        columns = (col(name).alias(name) for name in ("doc_id", "shingles"))
        return replicated.select(tile, *columns).groupBy("tile")

    return group_by_tile(grouped, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )


def _build_edges(
    grouped: DataFrame, tiles: PandasCogroupedOps, ratio: Fraction
) -> DataFrame:
    """Build enough edges to connect each group's `is_tied` members and each tile's similar pairs."""
    anchor_edges = grouped.where("is_tied AND doc_id != anchor_id").select(
        least("doc_id", "anchor_id"), greatest("doc_id", "anchor_id")
    )
    forest_edges = tiles.applyInArrow(
        partial(_build_spanning_forest, ratio), "low BIGINT, high BIGINT"
    )
    return forest_edges.union(anchor_edges)


def _regroup_large_components(grouped: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge each connected component that exceeds the tile size into one `is_tied` group."""
    with_components = grouped.join(
        find_connected_components(edges), col("doc_id") == col("high"), "left"
    )
    with_sizes = with_group_totals(
        with_components.withColumn("root", coalesce("low", "doc_id")),
        ["root"],
        "doc_id",
        n_sets=(F.sum, lit(1)),
        volume=(F.sum, "n_shingles"),
    )
    is_large = (col("n_sets") > TILE_SETS) | (col("volume") > TILE_SHINGLES)
    anchor_id = when(is_large, col("root")).otherwise(col("anchor_id"))
    regrouped = with_sizes.withColumns(
        {"anchor_id": anchor_id, "is_tied": is_large | col("is_tied")}
    )
    return regrouped.select(*grouped.columns)


def _find_similar_pairs(ratio: Fraction, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return the pairs in one tile that meet the Jaccard threshold."""
    left_sets, right_sets = (
        ragged.from_list_array(side["shingles"].combine_chunks())
        for side in (left, right)
    )
    n_shared = _compute_intersection_sizes(left_sets, right_sets)
    size_sum = np.add.outer(np.diff(left_sets[1]), np.diff(right_sets[1]))
    matches = np.nonzero(_meets_jaccard_threshold(ratio, n_shared, size_sum))
    ids = left["doc_id"].to_numpy()[matches[0]], right["doc_id"].to_numpy()[matches[1]]
    jaccard = n_shared[matches] / (size_sum[matches] - n_shared[matches])
    pairs = pa.table(
        {"low": np.minimum(*ids), "high": np.maximum(*ids), "jaccard": jaccard}
    )
    return pairs.filter(ids[0] != ids[1])


def _compute_intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over shared tokens."""
    (left_tokens, left_offsets), (right_tokens, right_offsets) = sides
    distinct, codes = np.unique(
        np.concatenate([left_tokens, right_tokens]), return_inverse=True
    )
    codes = np.split(codes, [len(left_tokens)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in codes)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)

    def build_incidence(
        offsets: np.ndarray, columns: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        matrix = np.zeros((len(offsets) - 1, end - start), np.float32)
        in_range = (columns >= start) & (columns < end)
        matrix[ragged.row_indices(offsets)[in_range], columns[in_range] - start] = 1
        return matrix

    sizes = np.zeros((len(left_offsets) - 1, len(right_offsets) - 1), np.int64)
    n_columns, (left_columns, right_columns) = is_shared.sum(), (
        code_to_column[side] for side in codes
    )
    for start, end in pairwise([*range(0, n_columns, _MATRIX_COLUMNS), n_columns]):
        left = build_incidence(left_offsets, left_columns, start, end)
        sizes += (
            left @ build_incidence(right_offsets, right_columns, start, end).T
        ).astype(np.int64)
    return sizes


def _build_spanning_forest(
    ratio: Fraction, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return an edge from each non-root class in a tile to the minimum ID in its component."""
    pairs = _find_similar_pairs(ratio, left, right)
    ids = np.union1d(left["doc_id"], right["doc_id"])
    low, high = (
        np.searchsorted(ids, pairs[column].to_numpy()) for column in ("low", "high")
    )
    root = np.arange(len(ids))
    while (root[low] != root[high]).any():
        np.minimum.at(
            root, np.maximum(root[low], root[high]), np.minimum(root[low], root[high])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"low": ids[root], "high": ids}).filter(ids[root] != ids)
