"""Detect benchmark items in a corpus, including paraphrased or truncated copies.

Every document passage is projected into a latent space fitted to the benchmark's passages (see
`latent_space`). Pairs with high cosine similarity are candidates. They are verified by the longest
common subsequence (LCS) of their terms, with a lower threshold if the item's answer also appears.

Documents are never shuffled. The benchmark is broadcast in blocks of about `BLOCK_BYTES` of text,
and the corpus is scanned once for term frequencies and once per block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tallyspan.llm import ragged
from tallyspan.llm.latent_space import (
    N_BUCKETS,
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    hash_to_bucket,
    fit_latent_space,
)
from tallyspan.llm.tasks import Batches, map_batches, pieces, text_hash, sanitize_text
from tallyspan.storage.scratch import saved

BLOCK_BYTES = 4 << 20

_SEARCH_COLUMNS = 4096
_LOOKUPS_AT_ONCE = 1_000_000
_MATCH = (
    "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, position BIGINT, cosine DOUBLE, "
    "n_common BIGINT, coverage DOUBLE, has_answer BOOLEAN"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for selecting candidate passage pairs and verifying them as matches.

    `min_cosine` applies to full passages and scales with the square root of the length for shorter
    ones. An item matches if the LCS covers `min_coverage` of its terms and the terms found make up
    at least that fraction of its IDF weight. If its answer is present, `min_answered_coverage`
    applies instead. An item also matches if `min_run` terms of one passage are found in order.
    """

    rank: int = 256
    min_cosine: float = 0.5
    min_coverage: float = 0.55
    min_answered_coverage: float = 0.35
    min_run: int = 22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the item's last
    five terms. The output has `doc_id`, `text_hash`, `item_id`, and the best match's `position`
    (term offset in the document), `cosine`, `n_common`, `coverage` and `has_answer`. Ties go to the
    first match.

    Matching ignores case and punctuation. Texts and items that are null or have no words never
    match. Rows of both tables are matched independently, even with null or duplicate ids, and
    `text_hash` distinguishes such documents. Other columns are ignored, and no rows are returned if
    either table is empty.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    answer = coalesce(make_valid_utf8(answer.cast("string")), lit(""))
    items = benchmark.select("item_id", sanitize_text(), answer.alias("answer"))
    space = fit_latent_space(items, docs, rules.rank)
    n_blocks = (
        items.agg(F.sum(_estimate_item_bytes())).first()[0] or 0
    ) // BLOCK_BYTES + 1
    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    indexes = (
        _BenchmarkIndex(items.filter(block_id == block).toArrow(), space, rules)
        for block in range(n_blocks)
    )
    return reduce(DataFrame.union, (_search_index(docs, index) for index in indexes))


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Hyyrö (2004)."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(first):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for term_mask in filter(None, map(term_masks.get, second)):
        matched = unmatched & term_mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _buckets_in_ranges(
    buckets: np.ndarray, terms: np.ndarray, first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """For each `i`, check whether any term in `terms[first[i]:end[i]]` hashes to `buckets[i]`."""
    positions = np.arange(first.min(), end.max())
    keys = np.sort(hash_to_bucket(terms[positions]) << 32 | positions)
    next_keys = np.append(keys, N_BUCKETS << 32)[
        np.searchsorted(keys, buckets << 32 | first)
    ]
    return next_keys < (buckets << 32 | end)


def _estimate_item_bytes() -> Column:
    """Estimate an item's size, with a minimum because even short items need a full-size vector."""
    return greatest(octet_length(concat("text", "answer")), lit(4 * PASSAGE_WORDS))


def _search_index(docs: DataFrame, index: "_BenchmarkIndex") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Batches) -> Iterator[list]:
        for batch in pieces(batches):
            if matches := index_bc.value.matches(Passages.of(batch["text"])):
                rows, *match_columns = map(list, zip(*matches))
                yield [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    *match_columns,
                ]

    matches = saved(
        map_batches(docs.select("doc_id", text_hash(), sanitize_text()), search, _MATCH)
    )
    index_bc.destroy()
    return matches


class _BenchmarkIndex:
    """A search index over one block of benchmark items, with a unit vector for each passage."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: MatchRules):
        self.space = space
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.items, self.answers = (
            Passages.of(items[name].cast(pa.string()).combine_chunks())
            for name in ("text", "answer")
        )
        self.buckets = hash_to_bucket(self.items.terms)
        vector_batches = [vectors for _, vectors in space.directions(self.items)]
        self.directions = np.vstack([space.axes[:0], *vector_batches])
        length_ratios = np.count_nonzero(self.items.buckets(), axis=1) / PASSAGE_WORDS
        self.min_cosines = (rules.min_cosine * np.sqrt(length_ratios)).astype(
            np.float32
        )

    def matches(self, passages: Passages) -> list[tuple]:
        """Return the best match per text and item as (text index, `item_id`, *match columns)."""
        best: dict[tuple[int, int], tuple] = {}
        for passage, item_passage, cosine, *region in self._promising(passages):
            pair = int(passages.text[passage]), int(self.items.text[item_passage])
            scores = self._confirmed(passages, passage, item_passage, *region)
            if scores and (pair not in best or scores > best[pair][2:]):
                best[pair] = (int(passages.start[passage]), cosine, *scores)
        return [
            (text, self.item_ids[item], *match) for (text, item), match in best.items()
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate pairs as arrays of document passages, item passages and cosines."""
        item_sizes = np.diff(self.items.offsets)[self.items.text]
        for batch, vectors in self.space.directions(passages):
            for start in range(0, len(self.directions), _SEARCH_COLUMNS):
                column_slice = slice(start, start + _SEARCH_COLUMNS)
                cosines = vectors @ self.directions[column_slice].T
                hits = np.flatnonzero(cosines >= self.min_cosines[column_slice])
                rows, cols = np.divmod(hits, cosines.shape[1])
                for chunk in ragged.iter_batch_slices(
                    item_sizes[cols + start], _LOOKUPS_AT_ONCE
                ):
                    yield rows[chunk] + batch.start, cols[chunk] + start, cosines.flat[
                        hits[chunk]
                    ]

    def _promising(self, passages: Passages) -> Iterator[tuple]:
        """Prefilter candidates to those that could match if all their common terms were in order.

        Each result includes the range of `passages.terms` expected to contain the item, and the
        fraction of the item's IDF weight found in that range.
        """
        for doc_passages, item_passages, cosines in self._candidates(passages):
            text = passages.text[doc_passages]
            item = self.items.text[item_passages]
            sizes = np.diff(self.items.offsets)[item]
            n_answer = np.diff(self.answers.offsets)[item]
            aligned = (
                passages.offsets[text]
                + passages.start[doc_passages]
                - self.items.start[item_passages]
            )
            margin = PASSAGE_WORDS + sizes // 4
            first = np.maximum(aligned - margin, passages.offsets[text])
            end = np.minimum(
                aligned + sizes + n_answer + margin, passages.offsets[text + 1]
            )

            item_buckets = self.buckets[
                ragged.concat_ranges(self.items.offsets[item], sizes)
            ]
            is_present = _buckets_in_ranges(
                item_buckets,
                passages.terms,
                np.repeat(first, sizes),
                np.repeat(end, sizes),
            )
            weights = self.space.idf[item_buckets]
            offsets = ragged.sizes_to_offsets(sizes)
            share = ragged.row_sums(weights * is_present, offsets) / ragged.row_sums(
                weights, offsets
            )
            may_match = share >= min(
                self.rules.min_answered_coverage, self.rules.min_coverage
            )
            may_match |= ragged.row_sums(is_present, offsets) >= self.rules.min_run
            columns = (doc_passages, item_passages, cosines, first, end, share)
            yield from zip(*(column[may_match].tolist() for column in columns))

    def _confirmed(
        self,
        passages: Passages,
        passage: int,
        item_passage: int,
        first: int,
        end: int,
        share: float,
    ) -> tuple[int, float, bool] | None:
        """Return `n_common`, `coverage` and `has_answer` if the candidate matches, else None."""
        item = self.items.text[item_passage]
        region = passages.terms[first:end]
        item_terms = self.items.terms_of(item)
        answer = self.answers.terms_of(item)
        has_answer = (
            answer if len(answer) else item_terms[-5:]
        ).tobytes() in region.tobytes()
        threshold = (
            self.rules.min_answered_coverage if has_answer else self.rules.min_coverage
        )
        n_common = common_subsequence_length(item_terms.tolist(), region.tolist())
        is_match = min(n_common / len(item_terms), share) >= threshold
        if not is_match and n_common >= self.rules.min_run:
            excerpt = self.items.around(item_passage, 0)
            window = passages.around(passage, STRIDE)
            is_match = common_subsequence_length(excerpt, window) >= self.rules.min_run
        return (n_common, n_common / len(item_terms), has_answer) if is_match else None
