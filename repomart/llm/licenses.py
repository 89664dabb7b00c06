"""License detection: an exact set-similarity join of text blocks with license templates, plus exact phrase matching.

A block matches a template if it contains at least a given fraction of the template's distinct words. Templates are
grouped by stride, which is their length rounded up to a power of two. Blocks are sliding windows two strides long that
advance by one stride, so every template-length passage is fully contained in some block, regardless of line breaks.

The join follows PPJoin (Xiao et al., 2008). Token ids are assigned in ascending order of corpus frequency. If a pair
requires an overlap of ``n``, the block must have at least ``n`` tokens (length filter), both sets must share a token
before their last ``n - 1`` (prefix filter), and both must have ``n`` remaining from their first shared token onward
(positional filter). The filters produce no false negatives, and the remaining candidate pairs are verified exactly.

Templates in a family differ by only a word or two, so one notice can match several. Each match is therefore aligned
with its block to find its word span, and is ranked only against overlapping matches from the same family.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    every,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from repomart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from repomart.llm.batches import Columns, map_partitions, map_texts, sanitize_text
from repomart.llm.license_templates import TEMPLATES
from repomart.llm.text import NOT_ASCII, TextBatch, WordBatch, character_class
from repomart.sources.literals import literal_table

# Maps license names to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# At this threshold, notices of up to six words must match in full, so "released under the BSD license" is not MIT.
MIN_CONTAINMENT = 0.85

# Caps the size of the broadcast template index. The full texts of all well-known licenses total far less than this.
MAX_TEMPLATE_WORDS = 2_000_000

_WORD_CHARACTERS = character_class(string.ascii_lowercase + string.digits) | NOT_ASCII

# Alignment cost of omitting a template word, relative to a cost of 1 for skipping a word of the text.
_OMISSION_COST = 2

_BLOCKS_SCHEMA = "doc_id long, text_hash long, stride long, first_word long, tokens array<long>, words array<long>"
_MATCH_SPANS_SCHEMA = (
    "doc_id long, text_hash long, label string, family string, containment double, "
    "start long, end long, scattered boolean, share double, overlap long"
)
_TEMPLATES_SCHEMA = (
    "template long, label string, family string, wanted array<long>, needed long"
)
_PREFIXES_SCHEMA = "template long, stride long, token long, needed long"
_MENTIONS_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>"


@dataclass(frozen=True)
class _Template:
    label: str
    family: str
    stride: int
    words: list[int]
    tokens: list[int]
    needed: int

    @property
    def prefix(self) -> list[int]:
        return self.tokens[: len(self.tokens) - self.needed + 1]


class _MatchSpan(NamedTuple):
    start: int
    end: int
    scattered: bool
    share: float
    overlap: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) with its phrase mentions, ``labels`` and ``score``.

    ``labels`` combines the labels from ``find_phrase_mentions`` and from template matches. Overlapping matches in a
    family are resolved by preferring aligned over scattered matches, then higher template coverage, then more shared
    words, then the label that sorts first. ``score`` is the maximum containment of any match, or 0 if there is none.
    Null text is treated as empty. Duplicate rows are preserved, and rows with the same id (including null) share
    their matches. Other columns are ignored, and empty input returns no rows.
    """
    family_keys = ["doc_id", "text_hash", "family"]
    best_matches = (
        _locate_match_spans(*_match_templates(documents, templates, min_containment))
        .withColumn(
            "rank", struct("scattered", -col("share"), -col("overlap"), "label")
        )
        .groupBy(*family_keys, "start", "end", "rank")
        .agg(F.max("containment").alias("containment"))
        .withColumn("word", explode(sequence("start", col("end") - 1)))
        .withColumn(
            "leads",
            col("rank") == F.min("rank").over(Window.partitionBy(*family_keys, "word")),
        )
        .groupBy(*family_keys, "start", "end", "rank")
        .agg(every("leads").alias("wins"), F.max("containment").alias("containment"))
        .groupBy(col("doc_id").alias("matched_id"))
        .agg(
            expr("collect_set(rank.label) FILTER (WHERE wins) AS labels"),
            F.max("containment").alias("score"),
        )
    )
    labels = array_sort(array_union("base_labels", coalesce("labels", array())))
    scanned = find_phrase_mentions(documents, phrases).join(
        best_matches, expr("doc_id <=> matched_id"), "left"
    )
    return scanned.withColumns(
        {"labels": labels, "score": coalesce("score", lit(0.0))}
    ).drop("matched_id")


def find_matching_blocks(
    documents: DataFrame,
    templates: Sequence[tuple[str, str, str]],
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return every matching pair of a block and a (label, family, text) template, without shuffling any text.

    A block spans ``block_words`` words starting at ``first_word``. ``template`` is an index into ``templates``.
    """
    matches, _ = _match_templates(documents, templates, min_containment)
    return matches.drop("text_hash", "words")


def find_phrase_mentions(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Return each document's word count (``n_words``) and a summary of its exact phrase matches.

    ``n_base`` is the match count, ``first_word`` and ``last_word`` are the min and max start positions (or null), and
    ``base_labels`` are the matched labels. Words are runs of lowercased ASCII letters, digits and non-ASCII characters.
    """
    phrase_words = _tokenize_words(pa.array(list(phrases), pa.string()))
    vocabulary = phrase_words.strings.unique()
    encoded_phrases = list(
        zip(
            phrases.values(),
            np.split(phrase_words.places_in(vocabulary), phrase_words.bounds[1:-1]),
        )
    )

    def find_mentions(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_words(batch["text"])
        tokens = words.places_in(vocabulary)
        doc_indices = parent_indices(words.bounds)
        starts = [[] for _ in range(len(batch))]
        labels = [set() for _ in range(len(batch))]
        for label, phrase in encoded_phrases:
            positions = np.flatnonzero(tokens == phrase[0])
            positions = positions[
                positions + len(phrase) <= words.bounds[doc_indices[positions] + 1]
            ]
            positions = positions[
                (tokens[positions[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            for doc_index, position in zip(doc_indices[positions], positions):
                starts[doc_index].append(position - words.bounds[doc_index])
                labels[doc_index].add(label)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_base": [len(doc_starts) for doc_starts in starts],
            "first_word": [min(doc_starts, default=None) for doc_starts in starts],
            "last_word": [max(doc_starts, default=None) for doc_starts in starts],
            "base_labels": [sorted(doc_labels) for doc_labels in labels],
        }

    return map_texts(
        documents.select("doc_id", sanitize_text()), find_mentions, _MENTIONS_SCHEMA
    )


def _match_templates(
    documents: DataFrame,
    templates: Sequence[tuple[str, str, str]],
    min_containment: float,
) -> tuple[DataFrame, list[_Template]]:
    """Return matching blocks (with ``words`` and ``text_hash``) and the templates encoded with the same token ids."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    spark = documents.sparkSession
    words = _tokenize_words(pa.array([text for _, _, text in templates], pa.string()))
    if not 0 < len(words.strings) <= MAX_TEMPLATE_WORDS or not words.counts.all():
        raise ValueError(
            f"Every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
        )
    vocabulary = _sort_vocabulary_by_frequency(documents, words.strings.unique())
    encoded_templates = [
        _build_template(label, family, tokens, min_containment)
        for (label, family, _), tokens in zip(
            templates, np.split(words.places_in(vocabulary), words.bounds[1:-1])
        )
    ]
    prefixes = [
        (i, tmpl.stride, token, tmpl.needed)
        for i, tmpl in enumerate(encoded_templates)
        for token in tmpl.prefix
    ]
    template_rows = [
        (i, tmpl.label, tmpl.family, tmpl.tokens, tmpl.needed)
        for i, tmpl in enumerate(encoded_templates)
    ]
    probes = _build_candidate_blocks(documents, vocabulary, encoded_templates).select(
        "*", posexplode("tokens").alias("position", "token")
    )
    matches = (
        probes.join(
            broadcast(literal_table(spark, prefixes, _PREFIXES_SCHEMA)),
            ["stride", "token"],
        )
        .filter("size(tokens) - position >= needed")
        .join(
            broadcast(literal_table(spark, template_rows, _TEMPLATES_SCHEMA)),
            ["template", "needed"],
        )
        .withColumn("common", array_intersect("tokens", "wanted"))
        # Deduplicate pairs that share several prefix tokens by keeping only the row for the first one.
        .filter("size(common) >= needed AND token = array_min(common)")
        .selectExpr(
            "doc_id",
            "text_hash",
            "words",
            "first_word",
            "2 * stride AS block_words",
            "template",
            "label",
            "family",
            "size(common) AS overlap",
            "size(common) / size(wanted) AS containment",
        )
    )
    return matches, encoded_templates


def _tokenize_words(texts: pa.Array) -> WordBatch:
    return TextBatch.of(pc.ascii_lower(texts)).words(_WORD_CHARACTERS)


def _sort_vocabulary_by_frequency(
    documents: DataFrame, vocabulary: pa.Array
) -> pa.Array:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(_tokenize_words(batch["text"]).places_in(vocabulary))[
            : len(vocabulary)
        ]
        return {"token": np.flatnonzero(counts), "n": counts[counts > 0]}

    counts = map_texts(
        documents.select(sanitize_text()), count_tokens, "token long, n long"
    )
    totals = counts.groupBy("token").sum("n").toArrow()
    frequency = np.bincount(
        totals["token"].to_numpy(), totals["sum(n)"].to_numpy(), len(vocabulary)
    )
    return vocabulary.take(np.argsort(frequency, kind="stable"))


def _build_template(
    label: str, family: str, words: np.ndarray, min_containment: float
) -> _Template:
    tokens = np.unique(words).tolist()
    min_overlap = next(
        n for n in range(1, len(tokens) + 1) if n / len(tokens) >= min_containment
    )
    return _Template(
        label,
        family,
        1 << (len(words) - 1).bit_length(),
        words.tolist(),
        tokens,
        min_overlap,
    )


def _build_candidate_blocks(
    documents: DataFrame, vocabulary: pa.Array, templates: list[_Template]
) -> DataFrame:
    """Return the sorted token set and word sequence of each block that passes the length and prefix filters."""
    filters: dict[int, tuple[int, np.ndarray]] = {}
    for template in templates:
        min_overlap, prefix_mask = filters.get(template.stride) or (
            template.needed,
            np.zeros(len(vocabulary), bool),
        )
        prefix_mask[template.prefix] = True
        filters[template.stride] = min(min_overlap, template.needed), prefix_mask

    def extract_blocks(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_words(batch["text"])
        tokens = words.places_in(vocabulary)
        in_vocab = np.flatnonzero(tokens < len(vocabulary))
        doc_starts = words.bounds[parent_indices(words.bounds)[in_vocab]]
        strides, starts, token_sets = [], [], []
        for stride, (min_overlap, prefix_mask) in filters.items():
            # Blocks overlap, so each word belongs to the block starting in its stride and to the previous block.
            block_starts = in_vocab - (in_vocab - doc_starts) % stride
            pairs = np.sort(
                np.stack([block_starts, np.maximum(block_starts - stride, doc_starts)])
                * len(vocabulary)
                + tokens[in_vocab],
                None,
            )
            start, token = np.divmod(pairs[run_offsets(pairs)[:-1]], len(vocabulary))
            offsets = run_offsets(start)
            has_prefix_token = np.logical_or.reduceat(prefix_mask[token], offsets[:-1])
            candidates = np.flatnonzero(
                (np.diff(offsets) >= min_overlap) & has_prefix_token
            )
            strides.append(np.full(len(candidates), stride))
            starts.append(start[offsets[candidates]])
            token_sets.append(pa.ListArray.from_arrays(offsets, token).take(candidates))
        start = np.concatenate(starts)
        doc_indices = np.searchsorted(words.bounds, start, "right") - 1
        lengths = np.minimum(
            2 * np.concatenate(strides), words.bounds[doc_indices + 1] - start
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "stride": np.concatenate(strides),
            "first_word": start - words.bounds[doc_indices],
            "tokens": pa.concat_arrays(token_sets),
            "words": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths),
                tokens[concat_ranges(start, lengths)].astype(np.int64),
            ),
        }

    texts = documents.select("doc_id", sanitize_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    return map_texts(texts, extract_blocks, _BLOCKS_SCHEMA)


def _locate_match_spans(matches: DataFrame, templates: list[_Template]) -> DataFrame:
    """Return each match's word spans ``[start, end)`` within its document, along with their match quality metrics."""
    passthrough_columns = ["doc_id", "text_hash", "label", "family", "containment"]

    def locate_spans(batch: pa.RecordBatch) -> Columns:
        find_spans = cache(
            lambda template_index, words: _find_spans_in_block(
                templates[template_index], words
            )
        )
        match_spans = list(
            map(
                find_spans,
                batch["template"].to_pylist(),
                map(tuple, batch["words"].to_pylist()),
            )
        )
        match_indices = parent_indices(
            lengths_to_offsets([len(spans) for spans in match_spans])
        )
        columns = {
            name: [span[i] for spans in match_spans for span in spans]
            for i, name in enumerate(_MatchSpan._fields)
        }
        for name in ("start", "end"):
            columns[name] = batch["first_word"].to_numpy()[match_indices] + np.array(
                columns[name], np.int64
            )
        return columns | {
            name: batch[name].take(match_indices) for name in passthrough_columns
        }

    matches = matches.select(*passthrough_columns, "template", "first_word", "words")
    return map_partitions(
        matches, lambda batches: map(locate_spans, batches), _MATCH_SPANS_SCHEMA
    )


def _find_spans_in_block(template: _Template, words: Sequence[int]) -> list[_MatchSpan]:
    """Return the best alignments that meet the minimum overlap, falling back to one span over all shared words."""
    template_tokens = set(template.tokens)

    def build_span(start: int, end: int, scattered: bool) -> _MatchSpan:
        overlap = len(template_tokens.intersection(words[start:end]))
        return _MatchSpan(
            start, end, scattered, overlap / len(template_tokens), overlap
        )

    aligned_spans = (
        build_span(start, end, False)
        for start, end in _find_best_alignments(template.words, np.array(words))
    )
    if valid_spans := [
        span for span in aligned_spans if span.overlap >= template.needed
    ]:
        return valid_spans
    shared_positions = [i for i, word in enumerate(words) if word in template_tokens]
    return [build_span(shared_positions[0], shared_positions[-1] + 1, True)]


def _find_best_alignments(
    template_words: Sequence[int], words: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (start, end) spans of ``words`` with the lowest insertion/deletion cost against the template."""
    # The DP state for each end position is packed into one integer: ``cost * base + start``.
    base = len(words) + 1
    dp = np.arange(base)
    skip_costs = base * dp
    for word in template_words:
        next_dp = dp + _OMISSION_COST * base
        np.minimum(next_dp[1:], dp[:-1], out=next_dp[1:], where=words == word)
        dp = np.minimum.accumulate(next_dp - skip_costs) + skip_costs
    cost, start = np.divmod(dp, base)
    ends = np.flatnonzero(cost == cost.min())
    return list(zip(start[ends].tolist(), ends.tolist()))
