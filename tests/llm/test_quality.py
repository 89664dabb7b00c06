"""Test quality metrics against a pure Python reference, and quality filtering on deliberately corrupted text."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from repomart.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from repomart.llm.queries import quality_verdicts
from tests.llm.corpus import (
    LANGUAGES,
    make_document,
    documents_frame,
    make_documents,
    odd_documents,
    prose,
)

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = r"[^\x20\x09-\x0D]+"
CLEAN_DOCS = [
    make_document(None, prose(seed, 200, lang), lang)
    for lang in LANGUAGES
    for seed in range(20)
]


def expected_measures(doc_id: int, text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return build_language_profiles(documents_frame(spark, CLEAN_DOCS))


def test_language_profile_counts_all_words(profiles):
    word_counts = Counter(
        word
        for row in CLEAN_DOCS
        if row["lang"] == "bb"
        for word in re.findall(r"\w+", row["text"])
    )
    common_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:24]
    assert profiles["bb"].common_words.to_pylist() == common_words
    assert profiles["bb"].word_counts[:-1].tolist() == [
        word_counts[word] for word in common_words
    ]
    assert profiles["bb"].word_counts.sum() == word_counts.total()


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    counts = 10**9 * np.array([[1, 1, 0], [0, 0, 1], [1, 0, 0]])
    assert jensen_shannon_distance(counts, np.array([5, 5, 0])) == pytest.approx(
        [0, 1, 0.5579], abs=1e-4
    )


def test_metrics_match_python_reference_for_edge_case_rows(spark):
    phrase = "one two three four five six seven eight"
    texts = [
        f"{phrase} {prose(1)}\n \n \n{phrase}\r\nx\nx\nx ",
        "a " * 8,
        "a " * 9,
        phrase,
        phrase,
        "#<\x0b$\x1c",
    ]
    rows = [*odd_documents(), *make_documents(texts)]
    documents_df = documents_frame(spark, rows)
    results = evaluate_quality(
        documents_df, build_language_profiles(documents_df)
    ).collect()
    expected = Counter(
        expected_measures(row["doc_id"], row["text"] or "") for row in rows
    )
    assert Counter(tuple(row[name] for name in MEASURES) for row in results) == expected
    assert not any(row.kept for row in results if row.base_failed)


def test_rejects_divergent_texts_unless_too_short_to_score(spark, profiles):
    text = prose(99, 200)
    keywords = [word for word in text.split() if len(word) > 5]
    cases = [
        (text, "aa", True),
        (prose(99, 200, "cc"), None, True),
        (prose(99, 200, "bb"), "unheard of", True),
        (prose(99, 200, "bb"), "aa", False),
        (text.upper(), "aa", False),
        (text.upper(), None, False),
        (text.replace(" ", "$$$ "), "aa", False),
        (" ".join(keywords), "aa", False),
        (" ".join(keywords[:22]), "aa", True),
    ]
    rows = [
        make_document(doc_id, text, lang)
        for doc_id, (text, lang, _) in enumerate(cases)
    ]
    results = (
        evaluate_quality(documents_frame(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in results] == [
        (False, should_keep) for *_, should_keep in cases
    ]
    assert results[-1].word_distance is None


def test_applies_only_count_rules_without_profiles(spark):
    empty_df = documents_frame(spark, [])
    assert (
        build_language_profiles(empty_df) == {}
        and evaluate_quality(empty_df, {}).isEmpty()
    )
    [row] = evaluate_quality(
        documents_frame(spark, make_documents([prose(1).upper()])), {}
    ).collect()
    assert row.kept and row.class_distance is None


def test_quality_verdicts_agree_with_sample_corpus_labels(spark, sample_dir):
    labeled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.25
