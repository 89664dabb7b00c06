"""Tests for benchmark decontamination, using injected leaks and a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repomart.llm.decontamination import (
    RetrievalConfig,
    find_leaks,
    lcs_length,
    remove_contaminated,
)
from repomart.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    fit_term_vectors,
    right_singular_vectors,
)
from repomart.llm.queries import BENCHMARK, DOCUMENTS, benchmark_leaks
from repomart.sources.literals import literal_table
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.corpus import (
    make_document,
    documents_frame,
    make_documents,
    odd_documents,
    prose,
    replace_words,
)

BENCHMARK_ITEMS = [prose(1000 + i, 14 + i % 70) for i in range(400)]


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def embed_in_prose(text: str, seed: int) -> str:
    return f"{prose(seed, 20 + seed % 40)} {text} {prose(seed + 5000, 30)}"


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, list(enumerate(items)), BENCHMARK.schema)


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_term in left:
            prev_row, row = row, [0]
            for j, right_term in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if left_term == right_term
                    else max(prev_row[j + 1], row[-1])
                )
        assert lcs_length(left, right) == row[-1]


def test_randomized_svd_recovers_leading_subspace(spark):
    rng = np.random.default_rng(1)
    terms = rng.integers(20, size=(600, PASSAGE_WORDS)) + 400 * rng.integers(
        4, size=(600, 1)
    )
    idf = rng.uniform(1, 2, 1500)
    matrix = literal_table(
        spark,
        [(row, 1.0) for row in terms.tolist()],
        "terms array<long>, weight double",
    )
    dense = np.array([np.bincount(row, minlength=1500) * idf for row in terms])
    expected = np.linalg.svd(
        dense / np.linalg.norm(dense, axis=1, keepdims=True), full_matrices=False
    ).Vh[:4]

    actual = right_singular_vectors(matrix.repartition(3), idf, rank=4, iterations=2)

    assert np.linalg.svd(expected @ actual).S == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize(
    "lengths",
    [[0, 1, 16, 32, 33, 100, 1040, 1041, 70_000], [3] * 25_000],
    ids=["long", "many"],
)
def test_term_vectors_match_exact_svd_over_all_passages(spark, lengths):
    rng = random.Random(1)
    vocabulary = list("abcdefghij")
    texts, items = (
        [
            " ".join(rng.choices([*vocabulary, "unknown"], range(1, 12), k=length))
            for length in text_lengths
        ]
        for text_lengths in (lengths, [20, 50])
    )

    def count_terms(docs: list[str]) -> np.ndarray:
        starts = (
            (text, i)
            for text in map(words, docs)
            if text
            for i in range(0, max(len(text) - STRIDE, 1), STRIDE)
        )
        return np.array(
            [
                [text[i : i + PASSAGE_WORDS].count(term) for term in vocabulary]
                for text, i in starts
            ]
        )

    corpus_tf = count_terms(texts)
    idf = np.log1p((len(corpus_tf) + 1) / ((corpus_tf > 0).sum(axis=0) + 1))
    tfidfs = corpus_tf * idf, count_terms(items) * idf
    matrix = np.vstack(
        [
            m / np.linalg.norm(m, axis=1, keepdims=True).clip(1e-9) / len(m) ** 0.5
            for m in tfidfs
        ]
    )
    expected = idf[:, None] * np.linalg.svd(matrix, full_matrices=False).Vh[:3].T
    documents = documents_frame(spark, make_documents([*texts, None])).repartition(3)

    # With so few terms, the randomized SVD is exact.
    actual = fit_term_vectors(
        documents,
        make_benchmark(spark, items),
        pa.array(vocabulary),
        rank=3,
        iterations=1,
    )

    assert actual[:-1] @ actual[:-1].T == pytest.approx(expected @ expected.T, abs=1e-5)
    assert not actual[-1].any()


def test_retrieval_matches_brute_force(spark):
    injected = [
        replace_words(item, rate).upper()
        for item, rate in zip(BENCHMARK_ITEMS, [0, 0.1, 0.2, 0.25] * 100)
    ]
    texts = [embed_in_prose(text, seed) for seed, text in enumerate(injected)] + [
        prose(seed, 150) for seed in range(400, 500)
    ]
    items = [words(item) for item in BENCHMARK_ITEMS]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(map(words, texts))
        for vocabulary in [set(text)]
        for item_id, item in enumerate(items)
        if sum(word in vocabulary for word in item)
        >= 0.7 * len(item)
        <= lcs_length(item, text)
    }

    leaks = find_leaks(
        documents_frame(spark, make_documents(texts)), make_benchmark(spark)
    )

    actual = set(sorted_rows(leaks.select("doc_id", "item_id")))
    assert (
        len(expected) == 400
        and actual <= expected
        and len(actual) >= 0.98 * len(expected)
    )
    assert {(i, i) for i in range(0, 400, 4)} <= actual
    assert "Exchange" not in get_physical_plan(leaks)


def test_flags_loose_paraphrase_only_with_answer_and_ignores_shuffled_words(spark):
    question = prose(1, 30)
    paraphrase = replace_words(prose(1, 30), 0.4)
    shuffled = " ".join(random.Random(1).sample(question.split(), 30))
    texts = [
        embed_in_prose(text, 7)
        for text in (
            f"{paraphrase} Answer: forty two",
            f"{paraphrase} forty one",
            f"{shuffled} forty two",
        )
    ]
    items = [
        (1, question, "Forty-two"),
        *(
            (item_id, item, None)
            for item_id, item in enumerate(BENCHMARK_ITEMS[:20], 2)
        ),
    ]
    items = literal_table(spark, items, "item_id long, text string, answer string")
    leaks = find_leaks(
        documents_frame(spark, make_documents([*texts, *map(prose, range(10, 60))])),
        items,
    )
    assert sorted_rows(leaks.select("doc_id", "item_id", "answer_found")) == [
        (0, 1, True)
    ]


def test_flags_excerpts_of_long_items_but_not_short_quotations(spark):
    items = [prose(2000 + i, 200) for i in range(60)]
    lengths = [20, 24, 32, 60, 12] * 60
    excerpts = [
        items[doc_id // 5].split()[doc_id % 97 :][:length]
        for doc_id, length in enumerate(lengths)
    ]
    texts = [
        embed_in_prose(" ".join(excerpt), seed) for seed, excerpt in enumerate(excerpts)
    ]

    leaks = find_leaks(
        documents_frame(spark, make_documents(texts)), make_benchmark(spark, items)
    )

    actual = set(sorted_rows(leaks.select("doc_id", "item_id", "excerpt_found")))
    expected = {
        (doc_id, doc_id // 5, True)
        for doc_id, length in enumerate(lengths)
        if length >= 20
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected)
    assert {leak for leak in expected if lengths[leak[0]] >= 32} <= actual


def test_detects_short_items_and_excerpts_in_full_benchmark_block(spark):
    short_items = [prose(10_000 + i, 8 + i % 12) for i in range(1200)]
    items = short_items + [prose(20_000 + i, 60) for i in range(1000)]
    assert (
        0.9
        < sum(len(item) + 5 for item in items) / RetrievalConfig().block_characters
        < 1
    )
    injected = [
        *(
            (f"copy of {len(item.split())}", i, item)
            for i, item in enumerate(short_items)
        ),
        *(
            ("excerpt", i, " ".join(items[i].split()[i % 41 :][:20]))
            for i in range(1200, 1800)
        ),
        *(
            ("reworded", i, replace_words(item, 0.2, i))
            for i, item in enumerate(short_items)
            if i % 12 > 1
        ),
    ]
    # Only words in the benchmark vocabulary dilute an item's similarity, so sample the surrounding words from it.
    rng = random.Random(1)
    benchmark_words = words(" ".join(items))
    texts = [
        " ".join(
            [
                *rng.choices(benchmark_words, k=rng.randrange(50)),
                text,
                *rng.choices(benchmark_words, k=rng.randrange(50)),
            ]
        )
        for _, _, text in injected
    ]

    leaks = find_leaks(
        documents_frame(spark, make_documents(texts)), make_benchmark(spark, items)
    )

    actual = set(sorted_rows(leaks.select("doc_id", "item_id")))
    expected = {
        (doc_id, item_id): kind for doc_id, (kind, item_id, _) in enumerate(injected)
    }
    missed = Counter(kind for leak, kind in expected.items() if leak not in actual)
    assert not missed, str(sorted(missed.items()))
    # An item made mostly of stop words can match a text by chance, but must still meet the same LCS threshold.
    for doc_id, item_id in actual - set(expected):
        item = words(items[item_id])
        assert lcs_length(item, words(texts[doc_id])) >= max(8, 0.7 * len(item))


def test_removes_exact_matches_regardless_of_cosine_threshold(spark):
    items = [prose(3000 + length, length) for length in range(7, 40)]
    documents = documents_frame(
        spark,
        make_documents(embed_in_prose(item, seed) for seed, item in enumerate(items)),
    )
    clean_docs = remove_contaminated(
        documents, make_benchmark(spark, items), RetrievalConfig(min_cosine=2)
    )
    assert sorted_rows(clean_docs.select("doc_id")) == [(0,)]


def test_handles_edge_case_rows_and_multiple_benchmark_blocks(spark):
    contaminated = [
        make_document(1, f"{prose(1, 100_000)} {BENCHMARK_ITEMS[3]}"),
        make_document(None, BENCHMARK_ITEMS[4]),
        *[make_document(2, BENCHMARK_ITEMS[9])] * 2,
    ]
    documents = documents_frame(spark, [*odd_documents(), *contaminated])
    items = make_benchmark(spark, [*BENCHMARK_ITEMS[:10], None, "", "the", "?!"])
    clean_docs = remove_contaminated(
        documents, items.union(items), RetrievalConfig(block_characters=800)
    )
    assert clean_docs.columns == documents.columns
    assert sorted_rows(clean_docs) == sorted_rows(
        documents_frame(spark, odd_documents())
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        documents_frame(spark, []), make_benchmark(spark, BENCHMARK_ITEMS[:3])
    ).isEmpty()
    assert find_leaks(
        documents_frame(spark, make_documents(BENCHMARK_ITEMS[:3])),
        make_benchmark(spark, []),
    ).isEmpty()


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, sample_dir):
    documents, items = (
        [
            (row[0], " ".join(words(row.text)))
            for row in table.read(spark, sample_dir).collect()
        ]
        for table in (DOCUMENTS, BENCHMARK)
    )
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    )
    assert (
        expected
        and sorted_rows(benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"))
        == expected
    )
