"""Detect benchmark contamination in training documents, including paraphrased benchmark items.

Each document passage is projected into a latent semantic space and compared with the benchmark passages by cosine
similarity. Candidates are verified by the word-level longest common subsequence (LCS) of the item and the surrounding
text. A lower threshold applies if the item's answer is also present, and a long verbatim excerpt counts as a match
regardless of item length.

Surrounding words dilute the similarity of short items, so these are also compared with passages of about their own
length. Passages that share a word n-gram are always candidates, so no verbatim copy or excerpt is missed.

The benchmark is the query set. It is split into size-bounded blocks, and each block is broadcast and matched against
all documents, so the documents are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    length,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from repomart.llm.arrays import concat_ranges
from repomart.llm.batches import apply_text_udf, sanitize_text
from repomart.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    fit_term_vectors,
    vectors_by_size,
    tokenize_words,
)
from repomart.sources.storage import materialize

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "word_offset": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "answer_found": pa.bool_(),
    "excerpt_found": pa.bool_(),
}
_LEAKS_TYPE = pa.list_(pa.struct(_LEAK_FIELDS))

# (cosine similarity, document index, passage word offset, index of the target benchmark passage)
_Candidate = tuple[float, int, int, int]

# Maximum length of a paraphrase relative to the item, and maximum distance in words from its end to the answer.
_STRETCH_FACTOR = 1.5
_ANSWER_DISTANCE = 64

# An item without an answer is a completion task, so its last words are used as the answer.
_CLOSING_WORDS = 8

# Strides for the shorter passage sizes. Each size covers the items shorter than a passage of twice that size.
_SHORT_STRIDES = (STRIDE // 2, STRIDE // 4)


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for the latent space, candidate retrieval and match verification.

    A candidate needs a cosine similarity of at least ``min_cosine`` with an item passage. Its projection onto that
    passage's vector must also reach ``min_extent`` times the vector's norm, so that one shared word among
    out-of-vocabulary words is not enough. Sharing ``min_common_words`` consecutive words with the item also qualifies
    a passage. Overlap is the fraction of the item's words in the LCS. An excerpt is ``excerpt_words`` consecutive
    words of the item.
    """

    rank: int = 128
    power_iterations: int = 1
    min_cosine: float = 0.45
    min_extent: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_common_words: int = 8
    excerpt_words: int = 20
    block_characters: int = 500_000


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row per matching document (``doc_id``, ``text``) and item (``item_id``, ``text``, optional ``answer``).

    Each row has the ``word_offset`` and ``cosine`` of the matching passage, the ``overlap``, and flags for whether the
    answer or an excerpt was found. Case and punctuation are ignored. Null and empty texts never match, nor do items
    shorter than ``min_common_words`` words, which can occur by chance. Benchmark items are deduplicated.
    Duplicate documents and null IDs pass through, other columns are ignored, and the result is empty if either input
    is empty.
    """
    documents_df = documents_df.select("doc_id", "text")
    leak_dfs = [
        documents_df.select("doc_id", inline(leaks))
        for leaks in _build_search_columns(documents_df, benchmark_df, config)
    ]
    return reduce(lambda acc, df: acc.union(df), leak_dfs)


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag and return the remaining rows unchanged."""
    clean_df = documents_df
    for block_idx, leaks in enumerate(
        _build_search_columns(documents_df, benchmark_df, config)
    ):
        # Materialize between blocks so that an executor does not hold all block indexes at once.
        clean_df = (materialize(clean_df) if block_idx else clean_df).where(
            size(leaks) == 0
        )
    return clean_df


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-parallel algorithm of Allison and Dix (1986), as simplified by Crochemore et al. (2001).
    """
    term_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term in right:
        if matches := unmatched & term_masks.get(term, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _has_common_ngram(left: Sequence[int], right: Sequence[int], n: int) -> bool:
    ngrams = {tuple(left[i : i + n]) for i in range(len(left) - n + 1)}
    return any(tuple(right[i : i + n]) in ngrams for i in range(len(right) - n + 1))


def _context_slice(offset: int, margin: int) -> slice:
    """Return a slice covering the passage at ``offset`` plus ``margin`` words on each side."""
    return slice(max(offset - margin, 0), offset + PASSAGE_WORDS + margin)


def _build_search_columns(
    documents_df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig
) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing the block's items found in ``text``."""
    spark = documents_df.sparkSession
    answer = col("answer") if "answer" in benchmark_df.columns else lit(None)
    items_df = benchmark_df.select(
        "item_id", sanitize_text(), answer.cast("string").alias("answer")
    ).distinct()
    [total_chars] = items_df.select(
        F.sum(length(concat_ws(" ", "item_id", "text", "answer")))
    ).first()
    n_blocks = (total_chars or 0) // config.block_characters + 1
    for block_idx in range(n_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        index = spark.sparkContext.broadcast(
            _BenchmarkIndex(documents_df, block_df, config)
        )
        yield apply_text_udf(
            spark,
            partial(_search_index, index),
            from_arrow_type(_LEAKS_TYPE),
            col("text"),
        )


def _search_index(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)


class _BenchmarkIndex:
    """Search index for one benchmark block: item terms and unit passage vectors in a latent space fitted for it."""

    def __init__(
        self, documents_df: DataFrame, block_df: DataFrame, config: RetrievalConfig
    ) -> None:
        items = block_df.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        item_words, answer_words = (
            tokenize_words(items[column].combine_chunks())
            for column in ("text", "answer")
        )
        self._retrieval = config
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = pa.concat_arrays(
            [item_words.strings, answer_words.strings]
        ).unique()
        self._items, answer_terms = (
            [
                terms.tolist()
                for terms in np.split(
                    words.places_in(self._vocabulary), words.bounds[1:-1]
                )
            ]
            for words in (item_words, answer_words)
        )
        self._answers = [
            answer or item[-_CLOSING_WORDS:]
            for item, answer in zip(self._items, answer_terms)
        ]
        self._passages = Passages.of(item_words, self._vocabulary)
        if len(item_words.strings):
            fit_args = config.rank, config.power_iterations
            self._term_vectors = fit_term_vectors(
                documents_df, block_df, self._vocabulary, *fit_args
            )
            vectors = np.vstack(
                [batch for _, batch in self._passages.vectors(self._term_vectors)]
            )
            self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
            self._directions = np.ascontiguousarray(vectors.T / self._lengths)
            self._item_words = item_words.counts[self._passages.text]
            hashes, targets = self._passages.runs(
                config.min_common_words, len(self._vocabulary)
            )
            ngrams = np.unique(
                np.column_stack([hashes, targets.astype(np.uint64)]), axis=0
            )
            self._run_hashes = ngrams[:, 0].copy()
            self._run_targets = ngrams[:, 1].astype(np.int64)

    def search(self, texts: pa.Array) -> pa.Array:
        passages = Passages.of(tokenize_words(texts), self._vocabulary)
        leaks: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for cosine, doc_idx, offset, target_idx in self._candidates(passages):
            item_idx = self._passages.text[target_idx]
            if item_idx not in leaks[doc_idx]:
                if leak := self._confirmed(
                    item_idx,
                    self._passages.offset[target_idx],
                    passages.terms_of_text(doc_idx),
                    offset,
                ):
                    leaks[doc_idx][item_idx] = dict(
                        leak,
                        item_id=self._item_ids[item_idx],
                        word_offset=offset,
                        cosine=cosine,
                    )
        return pa.array(
            [
                [doc_leaks[item_idx] for item_idx in sorted(doc_leaks)]
                for doc_leaks in leaks
            ],
            _LEAKS_TYPE,
        )

    def _candidates(self, passages: Passages) -> Iterator[_Candidate]:
        """Yield candidates ordered by descending passage size, then by descending cosine similarity."""
        if not len(self._passages.row):
            return
        min_words = self._retrieval.min_common_words
        ngrams = passages.runs(min_words, len(self._vocabulary))
        passages_by_size = [passages]
        finders = [self._pair_finder(passages, np.arange(len(self._lengths)), ngrams)]
        for stride in _SHORT_STRIDES:
            targets = np.flatnonzero(
                (self._item_words >= min_words) & (self._item_words < 4 * stride)
            )
            if len(targets):
                passages_by_size.append(passages.narrowed(stride))
                finders.append(self._pair_finder(passages_by_size[-1], targets))
        candidates_by_size: list[list[_Candidate]] = [[] for _ in passages_by_size]
        for size_idx, batch_start, vectors in vectors_by_size(
            passages_by_size, self._term_vectors
        ):
            candidates_by_size[size_idx] += finders[size_idx](batch_start, vectors)
        for candidates in candidates_by_size:
            yield from sorted(candidates, key=lambda candidate: -candidate[0])

    def _pair_finder(
        self,
        passages: Passages,
        targets: np.ndarray,
        ngrams: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> Callable[[int, np.ndarray], Iterator[_Candidate]]:
        """Return a function that finds similar (passage, target) pairs in a batch of passage vectors.

        If ``ngrams`` is given, pairs that share an n-gram are included too, and ``targets`` must list all targets.
        """
        unit_vectors = self._directions[:, targets]
        min_projections = self._retrieval.min_extent * self._lengths[targets]

        def find_pairs(batch_start: int, vectors: np.ndarray) -> Iterator[_Candidate]:
            projections = vectors @ unit_vectors
            norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)
            pairs = np.flatnonzero(projections >= min_projections)
            pairs = pairs[
                projections.take(pairs) / norms[pairs // len(targets)]
                >= self._retrieval.min_cosine
            ]
            if ngrams:
                pairs = np.union1d(
                    pairs, self._sharing_runs(*ngrams, batch_start, len(vectors))
                )
            passage_idx, target_idx = np.divmod(pairs, len(targets))
            cosine = (
                (projections.take(pairs) / norms[passage_idx]).astype(float).round(4)
            )
            columns = (
                cosine,
                passages.text[batch_start + passage_idx],
                passages.offset[batch_start + passage_idx],
                targets[target_idx],
            )
            return zip(*(column.tolist() for column in columns))

        return find_pairs

    def _sharing_runs(
        self,
        hashes: np.ndarray,
        passage_idx: np.ndarray,
        batch_start: int,
        n_passages: int,
    ) -> np.ndarray:
        """Return the pairs that share an n-gram, as flat indices into a (batch passages, all targets) matrix."""
        batch_slice = slice(
            *np.searchsorted(passage_idx, [batch_start, batch_start + n_passages])
        )
        low, high = (
            np.searchsorted(self._run_hashes, hashes[batch_slice], side)
            for side in ("left", "right")
        )
        rows = np.repeat(passage_idx[batch_slice] - batch_start, high - low)
        return (
            rows * len(self._lengths)
            + self._run_targets[concat_ranges(low, high - low)]
        )

    def _confirmed(
        self, item_idx: int, item_offset: int, doc_terms: np.ndarray, doc_offset: int
    ) -> dict | None:
        """Verify an item against the document window aligned by the two passages. Returns match details or None."""
        item_terms = self._items[item_idx]
        answer = self._answers[item_idx]
        config = self._retrieval
        start = max(int(doc_offset - _STRETCH_FACTOR * item_offset) - STRIDE, 0)
        end = (
            doc_offset
            + max(int(_STRETCH_FACTOR * (len(item_terms) - item_offset)), PASSAGE_WORDS)
            + STRIDE
        )
        n_common = lcs_length(
            item_terms,
            list(filter(set(item_terms).__contains__, doc_terms[start:end].tolist())),
        )
        if n_common < config.min_common_words:
            return None
        overlap = n_common / len(item_terms)
        excerpt_len = config.excerpt_words
        excerpt_found = n_common >= excerpt_len and _has_common_ngram(
            item_terms[_context_slice(item_offset, excerpt_len)],
            doc_terms[_context_slice(doc_offset, excerpt_len)].tolist(),
            excerpt_len,
        )
        is_strong_match = excerpt_found or overlap >= config.min_overlap
        if not is_strong_match and overlap < config.min_overlap_with_answer:
            return None
        answer_found = _has_common_ngram(
            answer,
            doc_terms[start : end + _ANSWER_DISTANCE + len(answer)].tolist(),
            len(answer),
        )
        if not is_strong_match and not answer_found:
            return None
        return {
            "overlap": overlap,
            "answer_found": answer_found,
            "excerpt_found": excerpt_found,
        }
