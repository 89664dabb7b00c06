"""Synthetic test documents. All prose is generated from syllables, and malformed texts are intentional."""

import os
import random
from collections.abc import Iterable, Mapping
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from repomart.llm.encoding import Vocabulary
from repomart.llm.queries import DOCUMENTS, VOCABULARY_FILE
from tests.samples import create_df

# For each synthetic language: its stop words and the syllables used to generate all other words.
LANGUAGES = {
    "aa": (
        "the of and to in is that with".split(),
        "th er on an re he in ed nd ha at en es ing ly wh".split(),
    ),
    "bb": (
        "der die und das von mit den ist".split(),
        "sch ung ei ch keit ver ge zu ü ö ß tz pf ie ber".split(),
    ),
    "cc": ("и в не на что как".split(), "ст но то на ен ов ни ра во ко ый ще".split()),
}

# Column names that the operators also use, for testing name collisions.
COLLIDING_COLUMNS = (
    "key size piece score labels class_id bucket pivot share language sections secrets row n start offset item_id "
    "sequence_id lang_pred kept phrase token"
).split()


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences and paragraphs with exactly ``n_words`` words in total."""
    rng, (stop_words, syllables) = random.Random(f"{lang}{seed}"), LANGUAGES[lang]
    words = (
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_words(text: str, fraction: float, seed: int = 0) -> str:
    """Return the text with approximately the given fraction of its words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "aa"
) -> dict:
    """Build a row for the documents table."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": "web",
        "n_chars": len(text) if text else None,
    }


def make_documents(texts: Iterable[str | None], first: int = 0) -> list[dict]:
    """Build documents with consecutive IDs starting at ``first``."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first)]


@cache
def odd_documents() -> list[dict]:
    """Return edge cases: nulls in every column, empty, long and multibyte texts, extreme IDs and a duplicate row."""
    texts = [
        None,
        "",
        " \t\r\n",
        "12 + 34 !!",
        "😀 地図 é\x00x  it's\r\n\n  <|endoftext|>",
        "x" * 30_000,
    ]
    return [
        *make_documents(texts, first=9000),
        make_document(2**63 - 1, prose(9100, 200_000)),
        make_document(-(2**63), prose(9101), lang=None) | {"source": None},
        make_document(None, prose(9102)),
        *[make_document(9103, prose(9103))] * 2,
    ]


def documents_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those used by the operators."""
    return create_df(spark, rows, DOCUMENTS.schema).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS}
    )


def load_vocabulary(file_name: str = VOCABULARY_FILE) -> Vocabulary:
    """Load a vocabulary, defaulting to the byte-level one used by the built-in queries."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files.")
    return Vocabulary.named(file_name)


@cache
def plain_encoding(text: str | None):
    """Return a reference encoding of the full text, using the tokenizers library directly."""
    return _tokenizer().encode(text or "", add_special_tokens=False)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(load_vocabulary().path)
