"""Token ids and offsets of whole texts, from a vocabulary file of the ``tokenizers`` library.

Byte-level BPE never joins a visible character to the white space after it, nor a letter to the punctuation after it.
Texts are therefore cut there, and each distinct part is encoded once and remembered. The result is exactly that of
the whole text, at a fraction of the cost. Tokenizers of any other kind get their texts uncut.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from repomart.llm.arrays import lengths_to_offsets
from repomart.llm.text import LETTER, SPACE, TextBatch, character_class

TOKEN_ID_DTYPE = np.dtype("<u4")

# What a worker process remembers. Beyond this size, it forgets all long parts and the newest quarter of the others.
_REMEMBERED_BYTES = 24 * 2**20
_LONG_PART_BYTES = 64

_PARTS_PER_CALL = 1024

_VISIBLE, _LETTER = np.uint8(1), np.uint8(2)
_CHARACTER_FLAGS = ~SPACE * _VISIBLE | LETTER * _LETTER


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, at a path that exists on every executor.

    The name of a special token inside a text becomes that token, unless ``specials_as_text`` is set.
    """

    path: str
    specials_as_text: bool = False

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> Self:
        """A file in a folder, by default the one in the environment variable ``TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))

    def largest_id(self) -> int:
        """The largest id that a text can get."""
        return _get_encoder(self, "ids").largest_id

    def ids(self, texts: TextBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the bounds of the texts among them."""
        encoder = _get_encoder(self, "ids")
        parts, part_bounds = encoder.cut(texts)
        ids, token_bounds = encoder.encode(parts)
        bounds = token_bounds[part_bounds]
        return np.insert(ids.ravel(), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def offsets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The starts and ends of all tokens, in code points from the start of the first text, and the texts' bounds."""
        encoder = _get_encoder(self, "offsets")
        parts, part_bounds = encoder.cut(texts)
        offsets, token_bounds = encoder.encode(parts)
        part_starts = np.repeat(
            lengths_to_offsets(pc.utf8_length(parts).to_numpy())[:-1],
            np.diff(token_bounds),
        )
        return (
            part_starts + offsets[:, 0],
            part_starts + offsets[:, 1],
            token_bounds[part_bounds],
        )


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of ids as binary values of little-endian unsigned 32-bit integers."""
    buffers = [None, pa.py_buffer(bounds * TOKEN_ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class _Encoder:
    """Gives one property of the tokens, as a row of numbers per token."""

    def __init__(
        self, vocabulary: Vocabulary, wanted: Literal["ids", "offsets"]
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = self._tokenizer.get_vocab()
        self.largest_id = max(ids.values())
        # A byte-level vocabulary spells each byte with one character.
        self._bytes_of_id = np.bincount(list(ids.values()), list(map(len, ids))).astype(
            np.int64
        )
        self._cuts_after = _build_safe_split_table(json.loads(self._tokenizer.to_str()))
        self._wanted = wanted
        self._width = 2 if wanted == "offsets" else 1
        self._row_bytes = self._width * TOKEN_ID_DTYPE.itemsize
        self._parts = pa.array([], pa.large_string())
        self._tokens = pa.array([], pa.large_binary())

    def cut(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and the bounds of the texts among them."""
        is_cut = np.zeros(len(texts.data) + 1, bool)
        is_cut[1:-1] = (
            self._cuts_after.take(texts.data[1:])
            & texts.classify(_CHARACTER_FLAGS)[:-1]
        )
        is_cut[texts.bounds] = True
        cuts = np.flatnonzero(is_cut)
        return texts.cut(cuts), np.searchsorted(cuts, texts.bounds)

    def encode(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all parts, and the bounds of the parts among them."""
        coded = parts.dictionary_encode()
        places = self._remember(coded.dictionary)
        _, offsets, data = self._tokens.take(places).take(coded.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(parts) + 1) // self._row_bytes
        return (
            np.frombuffer(
                data or b"", TOKEN_ID_DTYPE, bounds[-1] * self._width
            ).reshape(-1, self._width),
            bounds,
        )

    def _remember(self, distinct: pa.Array) -> np.ndarray:
        """Encode the parts that are new, and return the place of each part among the remembered ones."""
        if self._parts.nbytes + self._tokens.nbytes > _REMEMBERED_BYTES:
            # Frequent parts turn up early, so the older ones are those worth keeping.
            short = np.flatnonzero(
                pc.binary_length(self._parts).to_numpy() < _LONG_PART_BYTES
            )
            self._parts, self._tokens = (
                of.take(short[: len(short) * 3 // 4])
                for of in (self._parts, self._tokens)
            )
        wanted_as = pc.index_in(self._parts, distinct)
        places = np.full(len(distinct), -1)
        places[wanted_as.drop_null().to_numpy()] = np.flatnonzero(wanted_as.is_valid())
        is_new = places < 0
        is_word = np.zeros_like(is_new)
        if self._wanted == "ids" and self._cuts_after[ord(" ")]:
            is_word[is_new] = pc.match_substring_regex(
                distinct.filter(is_new), r"\A \pL+\z"
            )
        parts, tokens = [self._parts], [self._tokens]
        for chosen, encode in (
            (is_word, self._encode_words),
            (is_new & ~is_word, self._encode_each),
        ):
            new = distinct.filter(chosen)
            places[chosen] = sum(map(len, parts)) + np.arange(len(new))
            parts.append(new)
            tokens += (
                encode(new[at : at + _PARTS_PER_CALL])
                for at in range(0, len(new), _PARTS_PER_CALL)
            )
        self._parts, self._tokens = pa.concat_arrays(parts), pa.concat_arrays(tokens)
        return places

    def _encode_words(self, parts: pa.Array) -> pa.Array:
        """Words with a leading blank stay apart in one text, which the library encodes twice as fast."""
        words = TextBatch.of(parts)
        [encoding] = self._tokenizer.encode_batch_fast(
            [words.data.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        token_bounds = lengths_to_offsets(self._bytes_of_id[ids])
        if token_bounds[-1] != len(words.data):
            return self._encode_each(
                parts
            )  # The vocabulary lacks some byte, or marks its tokens.
        return serialize_token_ids(ids, np.searchsorted(token_bounds, words.bounds))

    def _encode_each(self, parts: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            parts.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(parts)
        )
        return serialize_token_ids(
            np.array(getattr(encoding, self._wanted), TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths * self._width),
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _build_safe_split_table(settings: dict) -> np.ndarray:
    """For each byte, the kinds of character that it can be cut off from without changing any token."""
    splitter = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    is_plain_byte_level = (
        splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not (
            settings["normalizer"]
            or settings["post_processor"]
            or settings["model"].get("dropout")
        )
        and not any(token["rstrip"] or token["single_word"] for token in added)
    )
    in_added_tokens = {character for token in added for character in token["content"]}
    blanks, marks = (
        "".join(set(characters) - in_added_tokens)
        for characters in (" \t\r\n", string.punctuation)
    )
    return (character_class(blanks) * _VISIBLE | character_class(marks) * _LETTER)[
        :256
    ] * is_plain_byte_level
