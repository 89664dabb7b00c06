"""Vectorized text processing on flat arrays of characters and words, avoiding per-word Python overhead."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from repomart.llm.arrays import lengths_to_offsets

_CHARACTERS = np.arange(0x110000, dtype=np.uint32).view("U1")


def character_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that is true for the given characters."""
    lookup_table = np.zeros(len(_CHARACTERS), bool)
    lookup_table[[ord(character) for character in characters]] = True
    return lookup_table


ASCII_SPACE = character_class(" \t\n\v\f\r")
NOT_ASCII = ~character_class("".join(map(chr, range(128))))
SPACE = np.strings.isspace(_CHARACTERS)
LETTER = np.strings.isalpha(_CHARACTERS)
UPPER_CASE = np.strings.isupper(_CHARACTERS)
DIGIT = np.strings.isdigit(_CHARACTERS)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts. The words of text ``i`` are ``strings[bounds[i] : bounds[i + 1]]``."""

    strings: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.strings.cast(pa.large_binary()).dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``. Out-of-vocabulary words map to ``len(vocabulary)``."""
        indices = pc.index_in(self.strings, vocabulary.cast(pa.large_string()))
        return indices.fill_null(len(vocabulary)).to_numpy()


@dataclass(frozen=True)
class TextBatch:
    """A batch of UTF-8 encoded texts. Text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Create a view of an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_string()).fill_null("")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, offsets: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive byte offsets."""
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )

    def code_points(self) -> np.ndarray:
        """Return the Unicode code points of all texts as a flat array."""
        return _decode_code_points(self.data)

    def character_bounds(self) -> np.ndarray:
        """Return the text boundaries as code point offsets."""
        return lengths_to_offsets(pc.utf8_length(self.cut(self.bounds)).to_numpy())

    def classify(self, lookup_table: np.ndarray) -> np.ndarray:
        """Classify each byte by looking up the code point of the character it belongs to."""
        classes = lookup_table.take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        classes[non_ascii] = lookup_table[_decode_code_points(self.data[non_ascii])][
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def words(self, word_characters: np.ndarray) -> WordBatch:
        """Split each text into words, defined as maximal runs of ``word_characters``."""
        in_word = np.concatenate(([False], self.classify(word_characters), [False]))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = np.flatnonzero(next_in_word[boundaries])
        return WordBatch(
            self.cut(boundaries).take(starts),
            np.searchsorted(boundaries[starts], self.bounds),
        )


def lower_case_words(strings: pa.Array, word_characters: np.ndarray) -> WordBatch:
    """Lowercase the texts and split them into words."""
    return TextBatch.of(pc.utf8_lower(strings)).words(word_characters)


def _decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")
