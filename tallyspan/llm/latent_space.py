"""TF-IDF vectors of short passages, projected into a latent space by distributed randomised SVD.

Terms are hashed into `N_BUCKETS` columns, so collected and broadcast data is bounded by `N_BUCKETS`
times the rank, regardless of the number of passages. The passage matrix is only materialised in
chunks within tasks (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.llm import ragged
from tallyspan.llm.tasks import Batches, map_batches, pieces, sanitize_text
from tallyspan.llm.words import Words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
N_BUCKETS = 1 << 17

_OVERSAMPLING = 8
_CHUNK_ROWS = 1024


def hash_to_bucket(term_hashes: np.ndarray) -> np.ndarray:
    """Map each term hash to a nonzero bucket index."""
    return (term_hashes % (N_BUCKETS - 1) + 1).astype(np.int64)


@dataclass(frozen=True)
class Passages:
    """Texts split into 16-term *strides*; each pair of adjacent strides in a text is a passage.

    `strides` holds the term buckets, padded with bucket 0. For each passage, `first_stride` is its
    index into `strides`, `text` is its text index, and `start` is its term offset in that text.
    """

    terms: np.ndarray
    offsets: np.ndarray
    strides: np.ndarray
    first_stride: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Passages":
        """Split `texts` into overlapping passages; every term appears in one or two of them."""
        words = Words.terms(texts)
        hashes = words.vocabulary_hashes()
        n_terms = np.diff(words.offsets)
        n_strides = np.where(n_terms > 0, np.maximum(-(-n_terms // STRIDE), 2), 0)
        stride_starts = ragged.sizes_to_offsets(n_strides)[:-1]
        n_passages = np.maximum(n_strides - 1, 0)
        buckets = np.zeros(n_strides.sum() * STRIDE, np.int32)
        buckets[ragged.concat_ranges(stride_starts * STRIDE, n_terms)] = hash_to_bucket(
            hashes
        )[words.codes]
        passage_offsets = ragged.sizes_to_offsets(n_passages)
        return cls(
            hashes[words.codes],
            words.offsets,
            buckets.reshape(-1, STRIDE),
            ragged.concat_ranges(stride_starts, n_passages),
            ragged.row_indices(passage_offsets),
            ragged.positions_in_row(passage_offsets) * STRIDE,
        )

    def terms_of(self, text_index: int) -> np.ndarray:
        """Return the 64-bit term hashes of one text."""
        return self.terms[self.offsets[text_index] : self.offsets[text_index + 1]]

    def around(self, passage_index: int, margin: int) -> list[int]:
        """Return a passage's term hashes with up to `margin` terms of context on each side."""
        terms = self.terms_of(self.text[passage_index])
        start = self.start[passage_index]
        return terms[max(start - margin, 0) : start + PASSAGE_WORDS + margin].tolist()

    def buckets(self, passage_indices: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Return one row of term buckets per selected passage."""
        stride_indices = self.first_stride[passage_indices]
        return np.hstack(
            [self.strides[stride_indices], self.strides[stride_indices + 1]]
        )


@dataclass(frozen=True)
class LatentSpace:
    """IDF weight and row of `axes` for each bucket; unused buckets map to the all-zero row 0."""

    idf: np.ndarray
    row_of: np.ndarray
    axes: np.ndarray

    def project(self, passages: Passages) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield passage embeddings in chunks. The axes already include the IDF weights."""
        for start in range(0, len(passages.text), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            stride_indices = passages.first_stride[chunk]
            rows = self.row_of[
                passages.strides[stride_indices[0] : stride_indices[-1] + 2]
            ]
            stride_sums = np.zeros((len(rows), self.axes.shape[1]), np.float32)
            for column in rows.T:
                stride_sums += self.axes.take(column, axis=0)
            yield chunk, (stride_sums[:-1] + stride_sums[1:])[
                stride_indices - stride_indices[0]
            ]

    def directions(self, passages: Passages) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield L2-normalised embeddings from `project`, so dot products are cosine similarities."""
        for chunk, embeddings in self.project(passages):
            norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
            yield chunk, embeddings / np.maximum(norms, np.finfo(np.float32).tiny)[
                :, None
            ]


def fit_latent_space(
    indexed: DataFrame, corpus: DataFrame, rank: int, n_power_steps: int = 1
) -> LatentSpace:
    """Compute the leading right singular vectors of the passage matrix of `indexed`.

    IDF is computed over the strides of both DataFrames. All indexed texts are weighted equally.
    """
    indexed_frequencies = _count_stride_frequencies(indexed)
    frequencies = indexed_frequencies + _count_stride_frequencies(corpus)
    idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    used_buckets = np.flatnonzero(indexed_frequencies[1:]) + 1
    bucket_to_row = np.zeros(N_BUCKETS, np.int32)
    bucket_to_row[used_buckets] = np.arange(1, len(used_buckets) + 1)
    empty_space = LatentSpace(idf, bucket_to_row, np.zeros((1, 0), np.float32))
    if not len(used_buckets):
        return empty_space

    def build_space(basis: np.ndarray) -> LatentSpace:
        return replace(
            empty_space, axes=np.pad(basis * idf[used_buckets, None], ((1, 0), (0, 0)))
        )

    shape = len(used_buckets), min(rank + _OVERSAMPLING, len(used_buckets))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(n_power_steps):
        basis = np.linalg.qr(_multiply_gram_matrix(indexed, build_space(basis))).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _multiply_gram_matrix(indexed, build_space(basis))
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][:rank]
    return build_space(basis @ eigenvectors[:, top_indices])


def _count_stride_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the strides containing each bucket; bucket 0 holds the total number of strides."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros(N_BUCKETS, np.int64)
        for batch in pieces(batches):
            strides = np.sort(Passages.of(batch["text"]).strides)
            counts += np.bincount(
                strides[np.diff(strides, prepend=0) > 0], minlength=N_BUCKETS
            )
            counts[0] += len(strides)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        docs.select(sanitize_text()), count_partition, "bucket BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_BUCKETS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _multiply_gram_matrix(docs: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute A'AQ, where A is the normalised TF-IDF passage matrix and Q the basis of `space`."""
    broadcast_space = docs.sparkSession.sparkContext.broadcast(space)

    def multiply_partition(batches: Batches) -> Iterator[list]:
        space = broadcast_space.value
        product = np.zeros_like(space.axes)
        for batch in pieces(batches):
            passages = Passages.of(batch["text"])
            passages_per_text = np.bincount(passages.text)[passages.text]
            for chunk, embeddings in space.project(passages):
                buckets = passages.buckets(chunk)
                weights = space.idf[buckets]
                tf = (buckets[..., None] == buckets[:, None]).sum(axis=2)
                embeddings /= (
                    (weights**2 * tf).sum(axis=1) * passages_per_text[chunk]
                )[:, None]
                for column, weight in zip(buckets.T, weights.T):
                    np.add.at(
                        product, space.row_of[column], embeddings * weight[:, None]
                    )
        starts = range(1, len(product), _CHUNK_ROWS)
        yield [
            list(starts),
            [product[start : start + _CHUNK_ROWS].tobytes() for start in starts],
        ]

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            first_row = batch["first_row"][:1]
            for values in batch["values"].to_pylist():
                total += np.frombuffer(values, np.float32).astype(np.float64)
        yield pa.record_batch(
            {"first_row": first_row, "values": [np.float32(total).tobytes()]}
        )

    schema = "first_row BIGINT, values BINARY"
    partial_products = map_batches(
        docs.select(sanitize_text()), multiply_partition, schema
    )
    chunks = sorted(
        partial_products.groupBy("first_row")
        .applyInArrow(sum_products, schema)
        .collect()
    )
    broadcast_space.destroy()
    values = np.frombuffer(b"".join(chunk["values"] for chunk in chunks), np.float32)
    return values.reshape(-1, space.axes.shape[1])
