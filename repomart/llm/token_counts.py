"""Count tokens per document section or field.

Tokenizing sections separately would produce different tokens than the model sees, and the counts would not sum to the
document total. Instead, each document is tokenized once, and token spans are range-joined to section spans.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    transform,
    when,
)

from repomart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from repomart.llm.batches import Columns, map_texts, sanitize_text
from repomart.llm.encoding import Vocabulary
from repomart.llm.expressions import regex_match_spans
from repomart.llm.text import TextBatch

AllocationRule = Literal["majority", "first", "last"]

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_TOKEN_COUNTS_SCHEMA = "doc_id long, section int, name string, start long, end long, n_tokens long, n_crossing long"

_LEAD_OR_PARAGRAPH_PATTERN = r"\A[^\n]*?[.!?] +|[^\n]+\n*"


def split_lead_and_paragraphs(text: Column) -> Column:
    """Split prose into sections: the first sentence as ``lead``, then each ``paragraph`` with its trailing newlines."""
    return transform(
        regex_match_spans(text, _LEAD_OR_PARAGRAPH_PATTERN),
        lambda match, i: struct(
            when(i == 0, "lead").otherwise("paragraph"), match["start"], match["end"]
        ),
    )


def concat_fields_with_sections(
    columns: Sequence[str], separator: str = "\n"
) -> dict[str, Column]:
    """Concatenate columns into ``text`` and return their spans as ``sections``. Nulls are treated as empty strings."""
    values = [coalesce(col(column).cast("string"), lit("")) for column in columns]
    sections, start = [], lit(0)
    for column, value in zip(columns, values):
        sections.append(struct(lit(column), start, start + length(value)))
        start = start + length(value) + len(separator)
    return {"text": concat_ws(separator, *values), "sections": array(*sections)}


def count_tokens_per_section(
    documents: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Return one row of token counts per section of each document (``doc_id``, ``text``), without a shuffle.

    ``sections`` is an array of (name, start, end) in code points. ``rule`` allocates a token that overlaps several
    sections to the one with the ``majority`` of its characters (the earlier on a tie), or to the ``first`` or ``last``.
    ``n_crossing`` counts tokens that lie only partly in a section, regardless of where they are allocated. ``section``
    is the array index. Each document also gets a row with a null ``section`` for tokens outside all sections, so
    ``n_tokens`` sums to the document's exact token count.

    Spans are clipped to the text, and characters in overlapping sections belong to the one that starts first. A null
    text or array is treated as empty, and a null start or end as 0. Duplicate rows and null ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"The rule must be one of {get_args(AllocationRule)}, not {rule!r}."
        )
    spans = coalesce(sections.cast(_SECTIONS_TYPE), array()).alias("sections")
    sanitized = documents.select("doc_id", sanitize_text(), spans)
    return map_texts(
        sanitized,
        lambda batch: _count_batch_tokens(batch, vocabulary, rule),
        _TOKEN_COUNTS_SCHEMA,
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, vocabulary: Vocabulary, rule: AllocationRule
) -> Columns:
    texts = TextBatch.of(batch["text"])
    sections = batch["sections"].flatten()
    section_counts = batch["sections"].value_lengths().to_numpy()
    doc_indices = parent_indices(lengths_to_offsets(section_counts))
    text_bounds = texts.character_bounds()
    names, *endpoints = sections.flatten()
    # Convert to batch-wide offsets so that a single sorted join covers all documents.
    doc_starts = text_bounds[doc_indices]
    doc_lengths = np.diff(text_bounds)[doc_indices]
    starts, ends = (
        doc_starts + np.clip(endpoint.fill_null(0).to_numpy(), 0, doc_lengths)
        for endpoint in endpoints
    )
    order = np.lexsort((starts, doc_indices))
    ends = np.maximum.accumulate(np.maximum(starts, ends)[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])

    token_starts, token_ends, token_bounds = vocabulary.offsets(texts)
    n_tokens, n_crossing = _allocate_tokens(
        starts, ends, token_starts, token_ends, rule
    )
    n_unallocated = np.diff(token_bounds) - np.bincount(
        doc_indices, n_tokens, len(texts)
    ).astype(np.int64)

    def pad_with_nulls(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([values, pa.nulls(len(texts), values.type)])

    return {
        "doc_id": pa.concat_arrays(
            [batch["doc_id"].take(doc_indices), batch["doc_id"]]
        ),
        "section": pad_with_nulls(pa.array(concat_ranges(0, section_counts)[order])),
        "name": pad_with_nulls(names.take(order)),
        "start": pad_with_nulls(pa.array(starts - doc_starts)),
        "end": pad_with_nulls(pa.array(ends - doc_starts)),
        "n_tokens": np.append(n_tokens, n_unallocated),
        "n_crossing": np.append(n_crossing, np.zeros_like(n_unallocated)),
    }


def _allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted, disjoint sections to overlapping tokens and return allocated and crossing counts per section."""
    first_token = np.searchsorted(token_ends, starts, "right")
    n_overlapping = np.where(
        ends > starts, np.searchsorted(token_starts, ends) - first_token, 0
    )
    section = parent_indices(lengths_to_offsets(n_overlapping))
    token = concat_ranges(first_token, n_overlapping)
    crosses_boundary = (token_starts[token] < starts[section]) | (
        token_ends[token] > ends[section]
    )
    section = section[crosses_boundary]
    token = token[crosses_boundary]

    overlap_length = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    sort_key = {"majority": -overlap_length, "first": section, "last": -section}[rule]
    assigned_sections = section[np.lexsort((section, sort_key, token))][
        run_offsets(token)[:-1]
    ]
    n_crossing = np.bincount(section, minlength=len(starts))
    return (
        n_overlapping
        - n_crossing
        + np.bincount(assigned_sections, minlength=len(starts)),
        n_crossing,
    )
