"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD, both fitted on all documents.

A passage is a sliding window of 32 words with a stride of 16. The SVD uses the subspace iteration of Halko,
Martinsson and Tropp (2011). The matrix stays distributed; only its products with a thin basis are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from repomart.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from repomart.llm.batches import Columns, map_partitions, map_texts, sanitize_text
from repomart.llm.text import DIGIT, LETTER, WordBatch, lower_case_words
from repomart.sources.storage import Scratch

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_WORD_CHARACTERS = LETTER | DIGIT
_OVERSAMPLING = 8
_ROWS_PER_STEP = 256
_STEPS_PER_SUM = 48
_PASSAGES_PER_SEGMENT = 64
_PACKED_DTYPE = np.dtype("<i4")
_MAX_FLOAT32_SUM_LENGTH = 512
_ROUNDING_TOLERANCE = 1e-9


def tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric tokens."""
    return lower_case_words(texts, _WORD_CHARACTERS)


@dataclass(frozen=True)
class Passages:
    """Texts encoded as rows of term IDs, one stride per row. Passage ``i`` spans rows ``row[i]`` and ``row[i] + 1``.

    It starts at word ``offset[i]`` of text ``text[i]``. Out-of-vocabulary words and padding use ID ``len(vocabulary)``.
    """

    rows: np.ndarray
    row: np.ndarray
    text: np.ndarray
    offset: np.ndarray
    row_bounds: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, vocabulary: pa.Array) -> Self:
        """Build the passages covering each text. A text without words produces no passages."""
        n_rows = np.where(
            words.counts > 0, np.maximum(-(-words.counts // STRIDE), 2), 0
        )
        row_bounds = lengths_to_offsets(n_rows)
        terms = np.full(row_bounds[-1] * STRIDE, len(vocabulary))
        terms[concat_ranges(row_bounds[:-1] * STRIDE, words.counts)] = words.places_in(
            vocabulary
        )
        return cls._of_rows(terms.reshape(-1, STRIDE), row_bounds)

    @classmethod
    def of_stretches(cls, segments: pa.Array) -> Self:
        """Build passages from segments (see ``stretches``), as bytes or term ID lists. Each is treated as one text."""
        term_ids = [
            np.frombuffer(terms, _PACKED_DTYPE) if isinstance(terms, bytes) else terms
            for terms in segments.tolist()
        ]
        row_bounds = lengths_to_offsets([len(terms) // STRIDE for terms in term_ids])
        return cls._of_rows(np.concatenate(term_ids).reshape(-1, STRIDE), row_bounds)

    @classmethod
    def _of_rows(cls, rows: np.ndarray, row_bounds: np.ndarray) -> Self:
        n_passages = np.maximum(np.diff(row_bounds) - 1, 0)
        text_indices = parent_indices(lengths_to_offsets(n_passages))
        positions = concat_ranges(0, n_passages)
        return cls(
            rows,
            row_bounds[text_indices] + positions,
            text_indices,
            positions * rows.shape[1],
            row_bounds,
        )

    def narrowed(self, stride: int) -> Self:
        """Split the same texts into shorter passages. The new stride must evenly divide the current one."""
        return self._of_rows(
            self.rows.reshape(-1, stride),
            self.row_bounds * (self.rows.shape[1] // stride),
        )

    def runs(self, length: int, unknown_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each n-gram of ``length`` known words and the last passage containing its first word."""
        terms = self.rows.ravel()
        stride = self.rows.shape[1]
        hashes, starts = window_hashes(
            mix64(terms.astype(np.uint64)), self.row_bounds * stride, length
        )
        unknown_cumsum = lengths_to_offsets(terms == unknown_id)
        in_vocabulary = unknown_cumsum[starts] == unknown_cumsum[starts + length]
        return (
            hashes[in_vocabulary],
            np.searchsorted(self.row, starts[in_vocabulary] // stride, "right") - 1,
        )

    def terms(self) -> np.ndarray:
        """Return one row of term IDs per passage."""
        return np.hstack([self.rows[self.row], self.rows[self.row + 1]])

    def stretches(self) -> list[bytes]:
        """Split the term IDs into segments of bounded length, which overlap so that each passage is in exactly one.

        Segments are packed as bytes, which Spark writes and reads much faster than arrays.
        """
        is_segment_start = self.offset % (_PASSAGES_PER_SEGMENT * STRIDE) == 0
        rows = self.rows.astype(_PACKED_DTYPE)
        starts = self.row[is_segment_start]
        ends = np.minimum(
            starts + _PASSAGES_PER_SEGMENT + 1,
            self.row_bounds[self.text[is_segment_start] + 1],
        )
        return [
            rows[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def terms_of_text(self, text_idx: int) -> np.ndarray:
        """Return the term IDs of one text, including padding."""
        return self.rows[
            self.row_bounds[text_idx] : self.row_bounds[text_idx + 1]
        ].ravel()

    def vectors(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (index of the first passage, latent vectors) for each chunk of passages."""
        return (
            (first_idx, vectors)
            for _, first_idx, vectors in vectors_by_size([self], term_vectors)
        )


def vectors_by_size(
    passages_by_size: Sequence[Passages], term_vectors: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (size index, index of the first passage, latent vectors) for each chunk and passage size.

    ``passages_by_size`` holds the base passages followed by ``narrowed`` versions with decreasing strides. Term vectors
    are looked up only for the shortest stride, and their sums are rolled up for the longer ones.
    """
    base_passages = passages_by_size[0]
    for start, end in pairwise(
        [*base_passages.row[::_ROWS_PER_STEP], len(base_passages.rows)]
    ):
        rows = base_passages.rows[start : end + 1]
        columns = rows.reshape(-1, passages_by_size[-1].rows.shape[1]).T
        sums = term_vectors.take(columns[0], axis=0)
        for column in columns[1:]:
            sums += term_vectors.take(column, axis=0)
        for size_idx, passages in reversed(list(enumerate(passages_by_size))):
            n_splits = rows.shape[1] // passages.rows.shape[1]
            while len(sums) > n_splits * len(rows):
                sums = sums[::2] + sums[1::2]
            first, last = np.searchsorted(
                passages.row, [start * n_splits, end * n_splits]
            )
            yield size_idx, first, (sums[:-1] + sums[1:]).take(
                passages.row[first:last] - start * n_splits, axis=0
            )


def fit_term_vectors(
    documents: DataFrame,
    targets: DataFrame,
    vocabulary: pa.Array,
    rank: int,
    iterations: int,
) -> np.ndarray:
    """Fit the latent space and return one vector per term, plus a final zero vector for unknown words and padding.

    Summing a passage's term vectors gives its TF-IDF vector in the latent space. IDF is computed over all passages in
    ``documents``. The SVD is fitted on those and all passages in ``targets``, giving both sets the same total weight.
    """

    def encode_segments(batch: pa.RecordBatch) -> Columns:
        return {
            "terms": Passages.of(tokenize_words(batch["text"]), vocabulary).stretches()
        }

    with Scratch() as scratch:
        # Materialize the term IDs for reuse in every pass, so the texts are tokenized only once.
        corpus_df, target_df = (
            scratch.materialize(
                map_texts(df.select(sanitize_text()), encode_segments, "terms binary")
            )
            for df in (documents, targets)
        )
        counts, n_passages = _count_passage_frequencies(corpus_df, len(vocabulary))
        [n_target_passages] = target_df.select(
            F.sum(F.length("terms") / (STRIDE * _PACKED_DTYPE.itemsize) - 1)
        ).first()
        idf = np.append(np.log1p((n_passages + 1) / (counts + 1)), 0)
        matrix_df = corpus_df.withColumn("weight", lit(1 / (n_passages or 1))).union(
            target_df.withColumn("weight", lit(1 / (n_target_passages or 1)))
        )
        return (
            idf[:, None] * right_singular_vectors(matrix_df, idf, rank, iterations)
        ).astype(np.float32)


def right_singular_vectors(
    matrix_df: DataFrame, idf: np.ndarray, rank: int, iterations: int
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the TF-IDF matrix, as columns.

    The matrix has one row per passage in the ``terms`` segments, scaled to a squared L2 norm of ``weight``. Output
    columns beyond the rank of the matrix are zero.
    """
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(idf), rank + _OVERSAMPLING))
    )
    for _ in range(iterations):
        basis, _ = np.linalg.qr(_gram_product(matrix_df, idf, basis))
    eigenvalues, eigenvectors = np.linalg.eigh(
        _gram_product(matrix_df, idf, basis, projected=True)
    )
    eigenvectors *= eigenvalues > _ROUNDING_TOLERANCE * eigenvalues[-1]
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _count_passage_frequencies(
    segments_df: DataFrame, unknown_id: int
) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each vocabulary term, and the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(unknown_id + 1, np.int64)
        for batch in batches:
            terms = np.sort(Passages.of_stretches(batch["terms"]).terms(), axis=1)
            counts += np.bincount(
                terms[np.diff(terms, axis=1, append=np.int32(unknown_id)) > 0],
                minlength=unknown_id + 1,
            )
            counts[unknown_id] += len(
                terms
            )  # Store the passage count in the otherwise unused unknown-term slot.
        yield {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_partitions(segments_df, count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        totals["term"].to_numpy(), totals["sum(n)"].to_numpy(), unknown_id + 1
    )
    return counts[:unknown_id], int(counts[unknown_id])


def _gram_product(
    matrix_df: DataFrame, idf: np.ndarray, basis: np.ndarray, projected: bool = False
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` or, if ``projected``, ``basis.T @ A.T @ A @ basis``, which needs no per-term sums.

    Each task computes partial sums over its passages, which Spark then aggregates by output row.
    """
    width = basis.shape[1]
    shape = (width, width) if projected else basis.shape
    broadcast = matrix_df.sparkSession.sparkContext.broadcast(
        (idf, np.ascontiguousarray(idf[:, None] * basis, np.float32))
    )

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        idf_weights, term_vectors = broadcast.value
        partial_sums = np.zeros(shape)
        for batch in batches:
            passages = Passages.of_stretches(batch["terms"])
            terms = passages.terms()
            row_weights = batch["weight"].to_numpy()[passages.text]
            for chunks in batched(passages.vectors(term_vectors), _STEPS_PER_SUM):
                starts, vector_chunks = zip(*chunks)
                vectors = np.vstack(vector_chunks)
                chunk_slice = slice(starts[0], starts[0] + len(vectors))
                scale = row_weights[chunk_slice] / np.maximum(
                    _squared_norms(terms[chunk_slice], idf_weights), 1e-12
                )
                if projected:
                    vectors *= np.sqrt(scale).astype(np.float32)[:, None]
                    partial_sums += vectors.T @ vectors
                else:
                    vectors *= scale.astype(np.float32)[:, None]
                    _accumulate_by_term(
                        partial_sums,
                        vectors,
                        passages.rows,
                        passages.row[chunk_slice],
                        idf_weights,
                    )
        nonzero_rows = np.flatnonzero(partial_sums.any(axis=1))
        yield {
            "row": nonzero_rows,
            "sums": pa.FixedSizeListArray.from_arrays(
                partial_sums[nonzero_rows].ravel(), width
            ),
        }

    sums = array(*(F.sum(col("sums")[column]) for column in range(width))).alias("sums")
    totals = (
        map_partitions(matrix_df, multiply_partition, "row long, sums array<double>")
        .groupBy("row")
        .agg(sums)
        .toArrow()
    )
    broadcast.unpersist()
    product = np.zeros(shape)
    product[totals["row"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return product if projected else idf[:, None] * product


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF vector, given one row of term IDs per passage."""
    terms = np.sort(terms, axis=1)
    run_ends = np.flatnonzero(np.diff(terms, axis=1, append=np.int32(-1)) != 0)
    tfidf = np.diff(run_ends, prepend=-1) * idf.take(terms.take(run_ends))
    return np.bincount(run_ends // PASSAGE_WORDS, tfidf**2)


def _accumulate_by_term(
    totals: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    start_rows: np.ndarray,
    idf: np.ndarray,
) -> None:
    """Add each passage's vector to ``totals`` for each of its known words. Passages start at ``rows[start_rows]``."""
    terms = rows[start_rows[0] : start_rows[-1] + 2].ravel()
    start_rows = start_rows - start_rows[0]
    row_sums = np.zeros((start_rows[-1] + 3, vectors.shape[1]), vectors.dtype)
    row_sums[start_rows + 1] = vectors
    row_sums = row_sums[:-1] + row_sums[1:]
    positions = np.flatnonzero(idf.take(terms) != 0)
    terms, row_indices = np.divmod(
        np.sort(terms[positions] * np.int64(len(row_sums)) + positions // STRIDE),
        len(row_sums),
    )
    bounds = run_offsets(terms)
    counts = np.diff(bounds)
    # Terms with the same frequency are summed as one block, which is much faster than np.add.at or reduceat.
    for count in np.unique(counts):
        starts = bounds[:-1][counts == count]
        block = row_sums.take(row_indices[starts + np.arange(count)[:, None]], axis=0)
        totals[terms[starts]] += block.sum(
            axis=0, dtype=np.float32 if count <= _MAX_FLOAT32_SUM_LENGTH else np.float64
        )
