"""Detect and mask credentials using three fixed regex patterns and a Markov model that flags long random strings.

All logic uses built-in row-level expressions, so a scan needs no Python worker and no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from repomart.llm.expressions import bind_once, regex_match_spans
from repomart.llm.markov import ALPHABET_PATTERN, RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")
MASK = "[REDACTED]"

# Match assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"


@dataclass(frozen=True)
class RandomnessThresholds:
    """Minimum length and log-likelihood ratio (total and per character) required to flag a string as random."""

    min_length: int = 16
    min_bits: float = 24
    min_bits_per_character: float = 1


def secret_spans(
    text: Column,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``value_start``) spans, with offsets in code points.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Each covers the full match, so an assignment's span
    starts at the variable name. The secret itself runs from ``value_start`` to ``end``. Spans of different kinds may
    overlap. Null or empty text returns an empty array.
    """
    text = coalesce(text, lit(""))

    def extract_value(assignment: Column) -> Column:
        return assignment.withField(
            "value", regexp_extract(assignment["value"], _ASSIGNMENT_PATTERN, 2)
        )

    def has_min_length(assignment: Column) -> Column:
        return length(assignment["value"]) >= _MIN_ASSIGNED_VALUE_LENGTH

    def looks_random(match: Column) -> Column:
        required_bits = greatest(
            lit(thresholds.min_bits),
            _span_length(match) * thresholds.min_bits_per_character,
        )
        return match["value"].rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(match["value"]) >= required_bits
        )

    def with_kind_index(kind_index: int, spans: Column) -> Column:
        def to_sortable_span(span: Column) -> Column:
            value_start = span["end"] - length(span["value"])
            return _struct(
                start=span["start"],
                kind=lit(kind_index),
                end=span["end"],
                value_start=value_start,
            )

        return transform(spans, to_sortable_span)

    def with_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return _struct(
            kind=kind,
            start=span["start"],
            end=span["end"],
            value_start=span["value_start"],
        )

    candidate_pattern = (
        f"(?<!{ALPHABET_PATTERN}){ALPHABET_PATTERN}{{{thresholds.min_length},}}=*"
    )
    spans_by_kind = (
        F.filter(
            transform(regex_match_spans(text, _ASSIGNMENT_PATTERN), extract_value),
            has_min_length,
        ),
        regex_match_spans(text, _ACCESS_KEY_PATTERN),
        regex_match_spans(text, _HEX_PATTERN),
        F.filter(regex_match_spans(text, candidate_pattern), looks_random),
    )
    return transform(
        sort_array(
            concat(*map(with_kind_index, range(len(SECRET_KINDS)), spans_by_kind))
        ),
        with_kind_name,
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the ``secret_spans`` of each ``text``.

    All rows and other columns are preserved, including nulls and duplicates. Empty input returns no rows.
    """
    return documents.withColumn("secrets", secret_spans(col("text"), model, thresholds))


def mask_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Replace secrets in ``text`` with ``MASK``, merging adjacent or overlapping secrets into a single mask.

    Only the value of an assignment is masked. All rows and other columns are preserved. Text without secrets is
    unchanged, and null stays null.
    """
    text = col("text")
    return documents.withColumn(
        "text",
        bind_once(
            secret_spans(text, model, thresholds),
            lambda spans: _mask_spans(text, spans),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted independently, the unmasked gaps are exactly the ranges from an end to the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), lit(0).cast("long")).alias("start"),
        array_append(sort_array(spans["value_start"]), length(text).cast("long")).alias(
            "end"
        ),
    )
    unmasked_gaps = F.filter(
        gaps, lambda gap, i: (_span_length(gap) > 0) | (i == 0) | (i == size(spans))
    )
    parts = transform(
        unmasked_gaps, lambda gap: substr(text, gap["start"] + 1, _span_length(gap))
    )
    return when(size(spans) > 0, array_join(parts, MASK)).otherwise(text)


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
