"""Test per-section token counts against a token-by-token reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from repomart.llm.token_counts import (
    concat_fields_with_sections,
    split_lead_and_paragraphs,
    count_tokens_per_section,
)
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.corpus import (
    documents_frame,
    make_documents,
    odd_documents,
    plain_encoding,
    prose,
    load_vocabulary,
)
from tests.samples import create_df

SECTIONED_DOC_SCHEMA = "doc_id long, text string, spans array<struct<name: string, start: long, end: long>>"


def expected_token_allocation(
    text: str, spans: list[tuple], rule: str
) -> tuple[Counter, Counter]:
    counts, crossing_counts = Counter(), Counter()
    for start, end in plain_encoding(text).offsets:
        overlaps = {
            i: n
            for i, (_, span_start, span_end) in enumerate(spans)
            if (n := min(end, span_end) - max(start, span_start)) > 0
        }
        priority_key = {
            "majority": overlaps.get,
            "first": lambda i: -i,
            "last": lambda i: i,
        }[rule]
        counts[max(overlaps, key=priority_key, default=None)] += 1
        crossing_counts.update(i for i, n in overlaps.items() if n < end - start)
    return counts, crossing_counts


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_assigns_boundary_crossing_tokens_by_rule(spark, rule):
    texts = [prose(1), prose(2, lang="cc"), "international 😀 understanding " * 20]
    spans = [
        ("part", start, start + length)
        for start, length in zip(range(2, 500, 3), [3, 3, 1, 0, 3, 2] * 99)
    ]
    documents_df = create_df(
        spark,
        [row | {"spans": spans} for row in make_documents(texts)],
        SECTIONED_DOC_SCHEMA,
    )

    counts_df = count_tokens_per_section(
        documents_df, col("spans"), load_vocabulary(), rule
    )

    assert sorted_rows(
        counts_df.select("doc_id", "section", "n_tokens", "n_crossing")
    ) == [
        (doc_id, section, counts[section], crossing_counts[section])
        for doc_id, (counts, crossing_counts) in enumerate(
            expected_token_allocation(text, spans, rule) for text in texts
        )
        for section in [None, *range(len(spans))]
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sorts_and_clips_malformed_spans(spark):
    spans = [
        ("tail", 7, 99),
        None,
        ("head", -5, 3),
        ("overlap", 2, 7),
        ("reversed", 9, 1),
    ]
    rows = [
        {"doc_id": 1, "text": "one two six ten", "spans": spans},
        {"doc_id": 2, "text": "a b"},
    ]
    counts_df = count_tokens_per_section(
        create_df(spark, rows, SECTIONED_DOC_SCHEMA), col("spans"), load_vocabulary()
    )
    assert sorted_rows(counts_df.select("doc_id", "section", "name", "n_tokens")) == [
        (1, None, None, 0),
        (1, 0, "tail", 2),
        (1, 1, None, 0),
        (1, 2, "head", 1),
        (1, 3, "overlap", 1),
        (1, 4, "reversed", 0),
        (2, None, None, 2),
    ]


def test_counts_tokens_per_field_in_concatenated_text(spark):
    schema = "doc_id long, title string, note string, body string"
    documents_df = create_df(
        spark, [{"doc_id": 1, "title": "A title", "body": "one two six"}], schema
    )
    concatenated_df = documents_df.withColumns(
        concat_fields_with_sections(["title", "note", "body"], separator=";")
    )
    counts_df = count_tokens_per_section(
        concatenated_df, col("sections"), load_vocabulary()
    )
    assert sorted_rows(counts_df.select("name", "n_tokens")) == [
        (None, 1),
        ("body", 3),
        ("note", 0),
        ("title", 2),
    ]


def test_section_counts_sum_to_document_total_for_edge_case_rows(spark):
    documents_df = documents_frame(spark, odd_documents())
    counts_df = count_tokens_per_section(
        documents_df, split_lead_and_paragraphs(col("text")), load_vocabulary()
    )
    expected = Counter()
    for row in odd_documents():
        expected[row["doc_id"]] += len(plain_encoding(row["text"]))
    assert dict(counts_df.groupBy("doc_id").sum("n_tokens").collect()) == dict(expected)


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    args = (
        documents_frame(spark, []),
        split_lead_and_paragraphs(col("text")),
        load_vocabulary(),
    )
    assert count_tokens_per_section(*args).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_tokens_per_section(*args, rule="nearest")
