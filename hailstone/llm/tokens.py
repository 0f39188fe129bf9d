"""Tokenise texts with a byte-level BPE vocabulary, running the tokenizer once per distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hailstone.llm.batches import values

TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 2**21
_WORD_BATCH_SIZE = 256

# UTF-8 leading bytes of all non-ASCII whitespace: one for two-byte sequences and three for three-byte sequences.
_TWO_BYTE_SPACE = 0xC2
_THREE_BYTE_SPACES = (0xE1, 0xE2, 0xE3)


def read_tokenizer_json(path: str) -> str:
    """Return the JSON of a ``tokenizers`` file, validating that no token can span a word and the following space."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_space_tokens = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if (
        not splits_on_words
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_space_tokens
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    return definition


class _WordCache:
    """Fixed-size cache of token ids by word, with no eviction. Uses flat buffers of about 50 bytes per word.

    Each word hashes to a slot that holds an entry index. Unused slots point to entry 0, the empty word.
    """

    def __init__(self, capacity: int, id_dtype: np.dtype) -> None:
        self._slots = np.zeros(4 * capacity, np.int32)
        self._count = 1
        self._letters = np.zeros(12 * capacity, np.uint8)
        self._ids = np.zeros(6 * capacity, id_dtype)
        self._letter_bounds, self._id_bounds = np.zeros((2, capacity + 2), np.int32)

    def spell(
        self, words: pa.Array, tokenize: Callable[[list[bytes]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each of the distinct `words`, calling `tokenize` for cache misses."""
        buffers = [None, pa.py_buffer(self._letter_bounds), pa.py_buffer(self._letters)]
        cached_words = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        cached_ids = pa.ListArray.from_arrays(
            self._id_bounds[: self._count + 1], self._ids
        )
        slots = np.fromiter(map(hash, values(words)), np.int64) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(cached_words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        slots = slots[is_miss]
        new_ids = tokenize(values(new_words))
        is_free = self._slots[slots] == 0
        self._store(
            slots[is_free], values(new_words.filter(is_free)), new_ids.filter(is_free)
        )
        indices = np.where(
            is_miss, len(words) + np.cumsum(is_miss) - 1, np.arange(len(words))
        )
        return pa.concat_arrays([cached_ids.take(entries), new_ids]).take(indices)

    def _store(self, slots: np.ndarray, words: list[bytes], ids: pa.ListArray) -> None:
        start = self._count
        stop = self._count + len(words)
        byte_offsets = self._letter_bounds[start] + _compute_offsets(words)
        id_offsets = self._id_bounds[start] + ids.offsets.to_numpy()
        if (
            stop < len(self._id_bounds)
            and byte_offsets[-1] <= len(self._letters)
            and id_offsets[-1] <= len(self._ids)
        ):
            self._letter_bounds[start : stop + 1], self._id_bounds[start : stop + 1] = (
                byte_offsets,
                id_offsets,
            )
            self._letters[byte_offsets[0] : byte_offsets[-1]] = np.frombuffer(
                b"".join(words), np.uint8
            )
            self._ids[id_offsets[0] : id_offsets[-1]] = ids.flatten().to_numpy()
            self._slots[slots], self._count = np.arange(start, stop), stop


class WordEncoder:
    """Encodes texts using a bounded per-word cache, producing the same ids as tokenising each text whole.

    A byte-level tokenizer always splits before a space that follows a non-whitespace character. Texts are split at
    those positions, and only uncached words are passed to the tokenizer.
    """

    def __init__(self, definition: str, cache_size: int = WORD_CACHE_SIZE) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._cache = _WordCache(cache_size, self._id_type)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts and return the concatenated token ids and each text's offsets into them."""
        data = b"".join(texts)
        text_offsets = _compute_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
        is_boundary[spaces[_follows_non_whitespace(data, spaces)]] = is_boundary[
            text_offsets
        ] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        ids = self._cache.spell(dict_encoded.dictionary, self._tokenize).take(
            dict_encoded.indices
        )
        return (
            ids.values.to_numpy().astype(TOKEN_DTYPE),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_offsets)],
        )

    def _tokenize(self, words: list[bytes]) -> pa.ListArray:
        """Tokenise words, concatenating those the tokenizer is guaranteed to split again to avoid one call per word."""
        data = b"".join(words)
        byte_offsets = _compute_offsets(words)
        boundaries = byte_offsets[1:-1]
        can_concat = (
            np.frombuffer(data, np.uint8)[boundaries] == ord(" ")
        ) & _follows_non_whitespace(data, boundaries)
        can_concat[::_WORD_BATCH_SIZE] = False
        chunks = [
            data[start:stop].decode()
            for start, stop in pairwise(
                [0, *boundaries[~can_concat].tolist(), len(data)]
            )
        ]
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _compute_offsets(items: list[bytes]) -> np.ndarray:
    return np.concatenate(
        [[0], np.cumsum(np.fromiter(map(len, items), np.int64, len(items)))]
    )


def _follows_non_whitespace(data: bytes, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace."""
    padded = np.frombuffer(b"   " + data, np.uint8)
    third_last = padded[positions]
    second_last = padded[1:][positions]
    last = padded[2:][positions]
    may_be_space = (second_last == _TWO_BYTE_SPACE) | (
        third_last >= _THREE_BYTE_SPACES[0]
    ) & (third_last <= _THREE_BYTE_SPACES[-1])
    return (last > ord(" ")) & ~may_be_space
