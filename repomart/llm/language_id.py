"""Language identification with one Bloom filter of character n-grams per language.

The filters share their size and hash functions and are stored bit-sliced: a slot holds one bit for every language.
ANDing the slots of an n-gram therefore tests membership in all languages at once. Hits are counted per language over
the whole text and corrected for the false positives expected from each filter's fill ratio. The language with the
highest corrected count is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from repomart.llm.arrays import GOLDEN_GAMMA, histograms, mix64
from repomart.llm.batches import (
    Columns,
    map_partitions,
    apply_text_udf,
    sanitize_text,
    iter_slices,
)
from repomart.llm.expressions import in_sample
from repomart.llm.text import LETTER, TextBatch
from repomart.operators.ranking import top_n_per_group
from repomart.sources.literals import literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Text in a trained language scores well above this threshold; other scripts and random letters score below it.
MIN_SCORE = 0.3

_MAX_NGRAM_LENGTH = 5
_NUM_HASHES = 2
_SLOTS_PER_NGRAM = 8

# Drop an n-gram from a language if its relative frequency in another is at least this many times as high.
_DOMINANCE_RATIO = 3

_CHARACTERS_PER_STEP = 2**15
_STEPS_PER_COUNT = 64
_NGRAM_COUNTS_SCHEMA = "language long, gram long, count_all long"
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, where bit ``i % 8`` of ``planes[i // 8]`` is the filter for ``languages[i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and ``score`` for each text."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, text_indices in _iter_ngram_hashes(texts):
            start = text_indices[0]
            n_texts = text_indices[-1] + 1 - text_indices[0]
            slots = _hash_to_slots(hashes, self.planes.shape[1])
            for plane_idx, plane in enumerate(self.planes):
                mask_counts = histograms(
                    text_indices - start,
                    np.bitwise_and.reduce(plane.take(slots)),
                    n_texts,
                    256,
                )
                hits[start : start + n_texts, plane_idx] += mask_counts @ _BYTE_TO_BITS
            ngram_counts[start : start + n_texts] += mask_counts.sum(
                axis=1, keepdims=True
            )
        fp_rates = self.false_positive_rates
        corrected_hits = (hits.reshape(len(texts), -1) - ngram_counts * fp_rates) / (
            1 - fp_rates
        )
        scores = corrected_hits[:, : max(len(self.languages), 1)] / np.maximum(
            ngram_counts, 1
        )
        predicted_ids = np.where(
            ngram_counts[:, 0] > 0, scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def train_bloom_filters(
    labelled_df: DataFrame,
    documents_per_language: int = 2000,
    grams_per_language: int = 50_000,
) -> LanguageBloomFilters:
    """Train one Bloom filter per language from labelled documents (``doc_id``, ``text``, ``lang``).

    About ``documents_per_language`` whole texts are sampled per language. Each filter stores at most
    ``grams_per_language`` characteristic n-grams, most frequent first, and is sized at one byte per n-gram. Rows with a
    null language or no letters contribute no n-grams.
    """
    labelled_df = labelled_df.select("doc_id", "text", "lang").filter(
        "lang IS NOT NULL"
    )
    doc_counts = count_documents_by_language(labelled_df)
    fractions = [
        (lang, idx, documents_per_language / n_docs)
        for idx, (lang, n_docs) in enumerate(doc_counts.items())
    ]
    fractions = literal_table(
        labelled_df.sparkSession, fractions, "lang string, language long, share double"
    )
    sample_df = labelled_df.join(F.broadcast(fractions), "lang").filter(
        in_sample(col("share"))
    )
    counts_df = map_partitions(
        sample_df.select("language", sanitize_text()),
        _count_ngrams,
        _NGRAM_COUNTS_SCHEMA,
    )
    top_ngrams_df = top_n_per_group(
        counts_df.groupBy("language", "gram").agg(F.sum("count_all").alias("n")),
        ["language"],
        [desc("n"), "gram"],
        grams_per_language,
    )
    profiles_df = (
        top_ngrams_df.withColumn(
            "rate", col("n") / F.sum("n").over(Window.partitionBy("language"))
        )
        .withColumn("highest_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") * _DOMINANCE_RATIO > col("highest_rate"))
    )
    return _build_bloom_filters(
        tuple(doc_counts),
        profiles_df.select("language", "gram").toArrow(),
        _SLOTS_PER_NGRAM * grams_per_language,
    )


def predict_language(documents: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that are characteristic of that language.

    The prediction uses only ``text``. If it is null or has no letters, or if no language was trained, the result is
    ``und`` with score 0. Ties go to the language that sorts first. All rows and columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _prediction_column(documents, filters)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    documents: DataFrame, filters: LanguageBloomFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, unchanged. With empty filters, keep rows whose text has a letter."""
    if not filters.planes.any():
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(
        _prediction_column(documents, filters)["score"] >= min_score
    )


def count_documents_by_language(documents: DataFrame) -> dict[str, int]:
    """Return the document count for each non-null ``lang``, sorted by language."""
    counts = (
        documents.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return dict(counts)


def _prediction_column(documents: DataFrame, filters: LanguageBloomFilters) -> Column:
    spark = documents.sparkSession
    broadcast = spark.sparkContext.broadcast(filters)
    return apply_text_udf(
        spark,
        lambda texts: broadcast.value.identify(texts),
        "lang_pred string, score double",
        col("text"),
    )


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (hashes, text indices) for the n-grams of all lowercased words, including word boundaries."""
    batch = TextBatch.of(pc.utf8_lower(texts))
    code_points = batch.code_points()
    bounds = batch.character_bounds()
    letters = np.insert(code_points * LETTER.take(code_points), bounds, 0)
    bounds = bounds + np.arange(len(bounds))
    for start in range(0, len(letters), _CHARACTERS_PER_STEP):
        window = letters[
            start : start + _CHARACTERS_PER_STEP + _MAX_NGRAM_LENGTH - 1
        ].astype(np.uint64)
        text_indices = np.repeat(
            np.arange(len(batch)),
            np.diff(bounds.clip(start, start + _CHARACTERS_PER_STEP)),
        )
        rolling_hashes = window + 1
        in_word = window[:-1] + window[1:] > 0
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + window[length - 1 :]
            if len(positions := np.flatnonzero(in_word[:_CHARACTERS_PER_STEP])):
                yield mix64(rolling_hashes[positions]), text_indices[positions]
            in_word = in_word[:-1] & (window[length - 1 : -1] > 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_slices(batches):
        for chunks in batched(_iter_ngram_hashes(batch["text"]), _STEPS_PER_COUNT):
            hashes, text_indices = map(np.concatenate, zip(*chunks))
            ngrams = pa.table(
                {
                    "language": batch["language"].take(text_indices),
                    "gram": hashes.view(np.int64),
                }
            )
            counts = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield {name: counts[name].to_numpy() for name in counts.column_names}


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Return one row of slot indices per hash function, using the two 32-bit halves of each n-gram hash."""
    return (np.stack([hashes >> 32, hashes & 0xFFFFFFFF]) * n_slots >> 32).view(
        np.int64
    )


def _build_bloom_filters(
    languages: tuple[str, ...], profiles: pa.Table, n_slots: int
) -> LanguageBloomFilters:
    planes = np.zeros((max(-(-len(languages) // 8), 1), n_slots), np.uint8)
    language_ids = profiles["language"].to_numpy()
    for slots in _hash_to_slots(profiles["gram"].to_numpy().view(np.uint64), n_slots):
        np.bitwise_or.at(
            planes, (language_ids // 8, slots), (1 << language_ids % 8).astype(np.uint8)
        )
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in planes]
        )
        / n_slots
    )
    return LanguageBloomFilters(languages, planes, fill_ratios**_NUM_HASHES)
