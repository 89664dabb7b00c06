"""Tests for language identification on held-out texts."""

import random
import zlib

import pyarrow as pa
import pytest

from repomart.llm.language_id import (
    filter_known_languages,
    train_bloom_filters,
    predict_language,
)
from repomart.llm.queries import DOCUMENTS, predicted_languages
from tests.compare import sorted_rows
from tests.llm.corpus import (
    LANGUAGES,
    make_document,
    documents_frame,
    make_documents,
    odd_documents,
    prose,
)
from tests.samples import add_parquet_file

TRAINING_DOCS = [
    make_document(seed, prose(seed, 100, lang), lang)
    for lang in LANGUAGES
    for seed in range(30)
]


def random_text(alphabet: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(n_words))


@pytest.fixture(scope="module")
def filters(spark):
    return train_bloom_filters(
        documents_frame(spark, [*TRAINING_DOCS, *odd_documents()]),
        documents_per_language=20,
    )


def test_identifies_language_of_short_unseen_texts(filters):
    cases = [
        (prose(seed, 5, lang).title(), lang)
        for lang in LANGUAGES
        for seed in range(100, 200)
    ]
    predictions = (
        filters.identify(pa.array([text for text, _ in cases]))
        .field("lang_pred")
        .to_pylist()
    )
    assert sum(
        lang == expected for lang, (_, expected) in zip(predictions, cases)
    ) >= 0.99 * len(cases)


def test_batch_predictions_match_individual_predictions(filters):
    texts = [prose(1, 9000), "ab", "", prose(2, 9000, "bb"), "c"]
    individual_predictions = [
        filters.identify(pa.array([text]))[0].as_py() for text in texts
    ]
    assert filters.identify(pa.array(texts)).to_pylist() == individual_predictions


def test_corrects_for_false_positives_in_full_bloom_filters_with_many_languages(spark):
    alphabets = {
        f"l{i:02}": "".join(chr(0x4E00 + 10 * i + offset) for offset in range(10))
        for i in range(11)
    }
    rows = [
        make_document(1, random_text(alphabet, 1, 2000), lang)
        for lang, alphabet in alphabets.items()
    ]
    full_filters = train_bloom_filters(
        documents_frame(spark, rows), grams_per_language=2000
    )
    known = full_filters.identify(
        pa.array([random_text(alphabet, 2, 20) for alphabet in alphabets.values()])
    )
    [unknown] = full_filters.identify(
        pa.array([random_text("".join(map(chr, range(0x6000, 0x7000))), 3, 5000)])
    ).to_pylist()
    assert known.field("lang_pred").to_pylist() == list(alphabets)
    assert (
        full_filters.false_positive_rates[:11].min() > 0.04 and unknown["score"] < 0.005
    )


def test_preserves_edge_case_rows_and_labels_only_texts_with_letters(spark, filters):
    documents = documents_frame(
        spark, [*odd_documents(), make_document(1, random_text("αβγδεζηθ", 1, 50))]
    )
    predictions = (
        predict_language(documents, filters)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert len(predictions) == documents.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(9000 + n, 0) for n in range(4)]
    filtered = filter_known_languages(documents, filters)
    assert filtered.columns == documents.columns
    assert {row.doc_id for row in filtered.select("doc_id").collect()} - {
        9004,
        9005,
    } == {2**63 - 1, -(2**63), None, 9103}


def test_empty_filters_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_filters = train_bloom_filters(documents_frame(spark, []))
    documents = documents_frame(spark, make_documents([prose(1), "12", None]))
    assert (
        sorted_rows(
            predict_language(documents, empty_filters).select("lang_pred", "score")
        )
        == [("und", 0)] * 3
    )
    assert sorted_rows(
        filter_known_languages(documents, empty_filters).select("doc_id")
    ) == [(0,)]


def test_excludes_held_out_labels_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)]
    languages = ["bb" if is_held_out else "aa" for is_held_out in held_out]
    add_parquet_file(
        tmp_path,
        DOCUMENTS,
        [
            make_document(i, prose(i, 50, lang), lang)
            for i, lang in enumerate(languages)
        ],
    )
    predictions = predicted_languages(spark, str(tmp_path)).drop("score")
    assert sorted_rows(predictions) == [
        (i, is_held_out, "aa") for i, is_held_out in enumerate(held_out)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    held_out = (
        predicted_languages(spark, sample_dir)
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
