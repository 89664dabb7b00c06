"""Test word splitting, token IDs and offsets against regular expressions and the reference tokenizer."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from repomart.llm import encoding
from repomart.llm.encoding import Vocabulary
from repomart.llm.expressions import regex_match_spans, cumulative_sums
from repomart.llm.text import SPACE, TextBatch
from repomart.sources.literals import literal_table
from tests.llm.corpus import plain_encoding, prose, load_vocabulary

FRAGMENTS = [
    *"ab Zé1.,!'\n\t\r\x1c\x85\xa0 😀地|<",
    "  ",
    "'s",
    "'ll",
    "\n\n",
    "<|endoftext|>",
    "́",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=1,
    max_size=5,
)
PROPERTY_TEST_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def as_texts(texts: list[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(["sliced off", *texts], pa.string())[1:])


@PROPERTY_TEST_SETTINGS
@given(TEXTS)
def test_splits_words_on_whitespace_and_text_boundaries(texts):
    words = as_texts(texts).words(~SPACE)
    actual = np.split(words.strings.to_numpy(False), words.bounds[1:-1])
    assert [list(text_words) for text_words in actual] == [
        (text or "").split() for text in texts
    ]


@PROPERTY_TEST_SETTINGS
@given(TEXTS)
def test_cached_tokenization_matches_reference_ids(texts):
    ids, bounds = load_vocabulary().ids(as_texts(texts), end_id=7)
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
        [*plain_encoding(text).ids, 7] for text in texts
    ]


@PROPERTY_TEST_SETTINGS
@given(TEXTS)
def test_cached_tokenization_matches_reference_offsets(texts):
    starts, ends, _ = load_vocabulary().offsets(as_texts(texts))
    text_offsets = accumulate((len(text or "") for text in texts), initial=0)
    reference_spans = (plain_encoding(text).offsets for text in texts)
    expected = [
        (offset + start, offset + end)
        for offset, spans in zip(text_offsets, reference_spans)
        for start, end in spans
    ]
    assert list(zip(starts, ends)) == expected


def test_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2_000)
    for text in (f"{prose(seed % 5)} {'long' * 30}" for seed in range(20)):
        assert load_vocabulary().ids(as_texts([text]), end_id=0)[0].tolist() == [
            *plain_encoding(text).ids,
            0,
        ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    vocabulary = load_vocabulary("word_bpe_49k.json")
    texts = [prose(1), "", "It's  A\n\ntest."]
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = [
        token_id
        for text in texts
        for token_id in [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    ]
    assert vocabulary.ids(as_texts(texts), end_id=0)[0].tolist() == expected


def test_special_tokens_can_be_encoded_as_plain_text():
    texts = as_texts(["a<|endoftext|>"])
    assert 50256 in load_vocabulary().ids(texts, 0)[0]
    assert (
        50256
        not in Vocabulary(load_vocabulary().path, specials_as_text=True).ids(texts, 0)[
            0
        ]
    )


def test_cumulative_sums_carry_across_chunk_boundaries(spark):
    df = literal_table(
        spark,
        [(list(range(n)),) for n in (0, 1, 63, 64, 65, 1000)],
        "numbers array<long>",
    )
    for numbers, sums in df.select(
        "numbers", cumulative_sums(col("numbers"))
    ).collect():
        assert sums == list(accumulate(numbers))


def test_regex_match_spans_use_code_point_offsets(spark):
    df = literal_table(
        spark, [("",), ("none",), ("12😀3é 456",), ("😀1" * 200,)], "text string"
    )
    for text, spans in df.select(
        "text", regex_match_spans(col("text"), "[0-9]+")
    ).collect():
        assert [tuple(span) for span in spans] == [
            (match[0], *match.span()) for match in re.finditer("[0-9]+", text)
        ]
