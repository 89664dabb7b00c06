"""Test BagMinHash signatures and near-duplicate clusters against exact pairwise similarities."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from repomart.llm.bag_minhash import ShingleBags
from repomart.llm.near_duplicates import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.compare import sorted_rows
from tests.llm.corpus import (
    documents_frame,
    make_documents,
    odd_documents,
    prose,
    replace_words,
)


def bag(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_classes(texts: list[str]) -> list[int]:
    bags, cluster_ids = [bag(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(bags[i], bags[j]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.fixture(scope="module")
def texts() -> list[str]:
    original = prose(1, 150)
    shared_passage = prose(2, 100)
    variants = [
        replace_words(original, fraction, seed)
        for seed in range(12)
        for fraction in (0.007, 0.02, 0.027, 0.035)
    ]
    distant_variant_copies = [text + " twin" for text in variants[3::4]]
    long_text = prose(3, 400).split()
    sliding_windows = [
        " ".join(long_text[start : start + 100]) for start in range(0, 100, 8)
    ]
    with_passage = [f"{shared_passage} {prose(seed, 20)}" for seed in range(100, 115)]
    repeated_shingles = ["a b c d e " * 5, "a b c d e " * 50, "A b c d e\n" * 55]
    at_threshold = [" ".join(long_text[300 : 300 + length]) for length in (44, 36, 29)]
    unrelated = [prose(seed) for seed in range(10, 30)]
    short_texts = ["two words", "Two  words", "two others"]
    related = (
        variants
        + distant_variant_copies
        + sliding_windows
        + with_passage
        + repeated_shingles
        + at_threshold
    )
    return related + unrelated + short_texts + [original] * 60


@pytest.mark.parametrize(
    "pair",
    [
        (prose(1), replace_words(prose(1), 0.05)),
        ("a b c d e " * 3, "a b c d e " * 11),
        ("x " * 5000 + prose(2, 1000), "x " * 3100 + prose(2, 500)),
        ("x " * 7, "x " * 8),
    ],
    ids=["prose", "repeats", "heavy", "single_shingle"],
)
def test_signature_match_rate_approximates_weighted_jaccard(pair):
    left, right = ShingleBags.of(pa.array(pair), 5).signatures(20_000)
    assert np.mean(left == right) == pytest.approx(
        weighted_jaccard(*map(bag, pair)), abs=0.012
    )


def test_signature_is_independent_of_batch(texts):
    batch_signatures = ShingleBags.of(pa.array(["", *texts]), 5).signatures(240)[1:]
    for i in range(0, len(texts), 7):
        assert (
            ShingleBags.of(pa.array([texts[i]]), 5).signatures(240)
            == batch_signatures[i]
        ).all()


def test_single_block_clusters_match_brute_force(texts):
    assert ShingleBags.of(pa.array(texts), 5).classes(
        0.8
    ).tolist() == brute_force_classes(texts)


@pytest.mark.parametrize("block_documents", [512, 6], ids=["one_block", "many_blocks"])
def test_clusters_match_brute_force(spark, configure, texts, block_documents):
    if block_documents < 512:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    clusters_df = cluster_near_duplicates(
        documents_frame(spark, make_documents(texts)),
        SimilarityConfig(block_documents=block_documents),
    )
    expected = brute_force_classes(texts)
    assert sorted_rows(clusters_df) == [
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_keeps_edge_case_rows_and_removes_duplicates(spark):
    rows = [*odd_documents(), *make_documents([None, "", prose(1), prose(1) + " more"])]
    documents_df = documents_frame(spark, rows)
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(deduplicated_df.toArrow()["doc_id"].to_pylist()) == Counter(
        {row["doc_id"] for row in rows} - {3}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents_frame(spark, [])).isEmpty()
