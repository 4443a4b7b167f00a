"""Tokenize texts with a `tokenizers` file, encoding each distinct word once when that yields the same ids."""

from __future__ import annotations

from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardline.llm.corpus import to_utf8_bytes
from wardline.llm.words import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit of each worker's word-to-ids cache. There is no eviction, as frequent words tend to be seen first.
_MAX_CACHE_BYTES = 20 * 2**20

# Texts per tokenizer call. Bounded because the encodings use far more memory than the ids they contain.
_ENCODE_BATCH_SIZE = 256

# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_TERMINATORS = ".,\n"


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(self._tokenizer)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as a buffer of `TOKEN_ID_DTYPE` values."""
        return (
            self._encode_by_words(to_utf8_bytes(texts))
            if self._by_words
            else self._encode_whole(to_utf8_bytes(texts))
        )

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return encoded

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_points) - 1,
            [None, pa.py_buffer(split_points), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        _, offsets, values = (
            self._look_up(words.dictionary).take(words.indices).buffers()
        )
        output_offsets = pa.py_buffer(
            np.frombuffer(offsets, np.int64)[split_points.searchsorted(text_offsets)]
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, output_offsets, values]
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words`. Cache misses are encoded and appended to the cache if they fit."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(self._encode_whole(new_words.to_pylist()), pa.large_binary()),
            ]
        )
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check that no token can span a `_find_safe_split_points` boundary, as with the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_spanning_tokens = any(
        token.lstrip
        or token.rstrip
        or not set(token.content).isdisjoint(f" {_WORD_TERMINATORS}")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return is_standard and tokenizer.normalizer is None and not has_spanning_tokens


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of positions before a word's leading space, or between a letter and a period, comma or newline."""

    def is_in(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in characters for byte in range(256))), bool
        )

    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = is_in(b" ")[:-1] & ~is_in(_WHITESPACE_LEAD_BYTES)[1:]
    is_split_point[1:-1] |= (
        is_in(ascii_letters.encode())[:-1] & is_in(_WORD_TERMINATORS.encode())[1:]
    )
    return is_split_point
