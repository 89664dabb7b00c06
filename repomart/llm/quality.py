"""Quality rules: word, symbol and repetition counts, and each document's distance from its language profile.

A language profile consists of a character class histogram and a common word histogram. Symbol-heavy text, all-caps
text and tables diverge from the first; keyword lists and keyword stuffing diverge from the second. Each class share
is the median across documents, so low-quality documents in a raw corpus do not skew the profile.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from repomart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    histograms,
    parent_indices,
    window_hashes,
)
from repomart.llm.batches import Columns, map_texts, sanitize_text
from repomart.llm.language_id import count_documents_by_language
from repomart.llm.text import (
    ASCII_SPACE,
    DIGIT,
    LETTER,
    NOT_ASCII,
    SPACE,
    UPPER_CASE,
    TextBatch,
    WordBatch,
    character_class,
    lower_case_words,
)
from repomart.operators.ranking import top_n_per_group

_REPEAT_WINDOW = 8
_SYMBOLS = character_class("#*$%&|<>")
_WORD_CHARACTERS = ~ASCII_SPACE

# Each character is assigned to the first matching class, or to a final catch-all class.
_CHARACTER_CLASSES = [
    ASCII_SPACE,
    _SYMBOLS,
    UPPER_CASE,
    LETTER & NOT_ASCII,
    LETTER,
    DIGIT,
    character_class(".,;:'\"()-"),
    SPACE,
]
_BLANK_CLASS = 0
_SYMBOL_CLASS = 1
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_CLASS_BY_CODE_POINT = np.select(
    _CHARACTER_CLASSES,
    np.arange(len(_CHARACTER_CLASSES), dtype=np.uint8),
    len(_CHARACTER_CLASSES),
)

# Number of bins used to approximate the median share of each class.
_HISTOGRAM_BINS = 500

_PROFILE_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "kind": pa.string(), "key": pa.string(), "n": pa.int64()}
)
_QUALITY_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, class_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. A distance is checked only if the text has enough characters or words to estimate it."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_class_distance: float = 0.22
    min_characters_for_classes: int = 80
    max_word_distance: float = 0.28
    min_words_for_words: int = 50


@dataclass(frozen=True)
class LanguageProfile:
    """A language's median character class shares and common word counts. The last count covers all other words."""

    class_shares: np.ndarray
    common_words: pa.Array
    word_counts: np.ndarray


def build_language_profiles(
    documents: DataFrame, n_common_words: int = 24
) -> dict[str, LanguageProfile]:
    """Build a profile from all texts of each non-null ``lang``. Counts are aggregated per task before the shuffle."""
    labelled = documents.select("lang", sanitize_text()).where(
        col("lang").isin(list(count_documents_by_language(documents)))
    )
    partial_counts = map_texts(
        labelled,
        _count_profile_features,
        "lang string, kind string, key string, n long",
    )
    totals = partial_counts.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    # Apply the top-N limit only to words by giving every other key its own group.
    group_key = when(col("kind") != "word", col("key"))
    top_counts = top_n_per_group(
        totals, ["lang", "kind", group_key], [desc("n"), "key"], n_common_words
    )
    counts = defaultdict(lambda: defaultdict(dict))
    for row in sorted(top_counts.collect(), key=lambda row: row.rank):
        counts[row.lang][row.kind][row.key] = row.n
    return {
        lang: LanguageProfile(
            np.array(
                [
                    _histogram_median(by_kind[f"class {class_id}"])
                    for class_id in range(_N_CLASSES)
                ]
            ),
            pa.array(list(by_kind["word"]), pa.string()),
            np.array(
                [
                    *by_kind["word"].values(),
                    by_kind["total"]["words"] - sum(by_kind["word"].values()),
                ]
            ),
        )
        for lang, by_kind in sorted(counts.items())
        if by_kind["word"]
    }


def evaluate_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and pass/fail flags per document (``doc_id``, ``text``, ``lang``), without a shuffle.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated 8-gram. ``base_failed`` flags too few words or too many
    repeated words. ``kept`` is true if the text passes those checks and no Jensen-Shannon distance exceeds its
    threshold. A distance is null if the text is too short to estimate it or ``profiles`` is empty. A text whose
    language is null or has no profile is compared with the nearest profile.

    Null text is treated as empty and fails. Duplicate rows and null ids pass through, other columns are ignored, and
    empty input returns no rows.
    """
    sanitized = documents.select("doc_id", "lang", sanitize_text())
    return map_texts(
        sanitized,
        lambda batch: _evaluate_batch(batch, profiles, thresholds),
        _QUALITY_SCHEMA,
    )


def jensen_shannon_distance(
    counts: np.ndarray, reference_counts: np.ndarray
) -> np.ndarray:
    """Return each row's distance (0 to 1) from the reference distribution, corrected for small-sample bias."""
    sample_size = np.maximum(counts.sum(axis=1), 1)
    shares = counts / sample_size[:, None]
    reference = reference_counts / reference_counts.sum()
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    # Approximate expected divergence of a sample drawn from the reference distribution itself.
    sampling_bias = (np.count_nonzero(reference) - 1) / (8 * np.log(2) * sample_size)
    return np.sqrt(np.maximum(divergence - sampling_bias, 0))


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


def _histogram_median(documents_per_bin: Mapping[str, int]) -> float:
    counts = np.array(
        [
            documents_per_bin.get(str(bin_index), 0)
            for bin_index in range(_HISTOGRAM_BINS + 1)
        ]
    )
    return (np.searchsorted(counts.cumsum(), counts.sum() / 2) + 0.5) / _HISTOGRAM_BINS


def _count_profile_features(batch: pa.RecordBatch) -> Columns:
    count_batches = []
    for lang in pc.unique(batch["lang"]):
        strings = batch["text"].filter(pc.equal(batch["lang"], lang))
        words = lower_case_words(strings, LETTER).strings
        class_counts = _count_character_classes(
            TextBatch.of(strings.filter(pc.not_equal(strings, "")))
        )
        class_bins = class_counts.T * _HISTOGRAM_BINS // class_counts.sum(axis=1)
        counts_by_kind = {
            f"class {i}": pa.array(bins).value_counts().flatten()
            for i, bins in enumerate(class_bins)
        }
        counts_by_kind |= {
            "word": words.value_counts().flatten(),
            "total": (["words"], [len(words)]),
        }
        for kind, (keys, counts) in counts_by_kind.items():
            columns = [
                pa.repeat(lang, len(keys)),
                pa.repeat(kind, len(keys)),
                keys,
                counts,
            ]
            count_batches.append(
                pa.record_batch(columns, names=_PROFILE_COUNTS_SCHEMA.names).cast(
                    _PROFILE_COUNTS_SCHEMA
                )
            )
    return dict(
        zip(_PROFILE_COUNTS_SCHEMA.names, pa.concat_batches(count_batches).columns)
    )


def _evaluate_batch(
    batch: pa.RecordBatch,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds,
) -> Columns:
    texts = TextBatch.of(batch["text"])
    words = texts.words(_WORD_CHARACTERS)
    class_counts = _count_character_classes(texts)
    n_characters = class_counts.sum(axis=1)
    n_repeated = _count_repeated_words(words)
    base_failed = (words.counts < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeated_percent * words.counts
    )

    normalized_words = lower_case_words(batch["text"], LETTER)
    class_distance, word_distance = _profile_distances(
        class_counts, normalized_words, batch["lang"], profiles
    )
    class_distance[n_characters < thresholds.min_characters_for_classes] = np.nan
    word_distance[normalized_words.counts < thresholds.min_words_for_words] = np.nan
    is_outlier = (class_distance > thresholds.max_class_distance) | (
        word_distance > thresholds.max_word_distance
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": n_characters - class_counts[:, _BLANK_CLASS],
        "n_symbols": class_counts[:, _SYMBOL_CLASS],
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_outlier,
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }


def _profile_distances(
    class_counts: np.ndarray,
    words: WordBatch,
    languages: pa.Array,
    profiles: Mapping[str, LanguageProfile],
) -> np.ndarray:
    """Return each text's class and word distances from its language profile, falling back to the nearest profile."""
    nearest = np.full((2, len(languages)), np.nan)
    vocabulary = pa.chunked_array(
        [profile.common_words for profile in profiles.values()], pa.string()
    ).unique()
    counts = histograms(
        parent_indices(words.bounds),
        words.places_in(vocabulary),
        len(languages),
        len(vocabulary) + 1,
    )
    languages = np.array(
        [lang if lang in profiles else None for lang in languages.to_pylist()], object
    )
    for lang, profile in profiles.items():
        rows = np.flatnonzero(np.equal(languages, lang) | np.equal(languages, None))
        common_counts = counts[
            np.ix_(rows, pc.index_in(profile.common_words, vocabulary).to_numpy())
        ]
        word_counts = np.column_stack(
            [common_counts, words.counts[rows] - common_counts.sum(axis=1)]
        )
        class_distance = jensen_shannon_distance(
            class_counts[rows], profile.class_shares
        )
        word_distance = jensen_shannon_distance(word_counts, profile.word_counts)
        is_further = class_distance + word_distance >= nearest[:, rows].sum(axis=0)
        nearest[:, rows] = np.where(
            is_further, nearest[:, rows], [class_distance, word_distance]
        )
    return nearest


def _count_character_classes(texts: TextBatch) -> np.ndarray:
    return histograms(
        parent_indices(texts.character_bounds()),
        _CLASS_BY_CODE_POINT.take(texts.code_points()),
        len(texts),
        _N_CLASSES,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    ngram_hashes, starts = window_hashes(words.hashes(), words.bounds, _REPEAT_WINDOW)
    doc_salted_hashes = (
        ngram_hashes
        + parent_indices(words.bounds)[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    ngram_ids = pa.array(doc_salted_hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.strings), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])
