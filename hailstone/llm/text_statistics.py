"""Document-level text counts, and the derived ratios used by quality rules and models."""

from __future__ import annotations

import string
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from hailstone.llm.batches import values
from hailstone.llm.corpus import encode_utf8

WINDOW_WORDS = 5

# The byte values included in each count. A code point is counted by its UTF-8 leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if not bytes([b]).isspace() and not 0x80 <= b < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_commas": b",;:",
    "n_exclamations": b"!",
}
_WORD_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
COUNTS = (*_WORD_COUNTS, *_BYTE_CLASSES)

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(column: str = "text") -> Column:
    """Return a struct of a text's `COUNTS` as BIGINTs, all 0 for null. Words are split on ASCII whitespace.

    ``word_chars`` is the number of code points in words, ``n_top_word`` the frequency of the most common word, and
    ``n_repeat_words`` the number of words covered by 5-grams that occur more than once. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    class_matrix = np.array(
        [
            [byte in members for members in _BYTE_CLASSES.values()]
            for byte in range(256)
        ],
        np.int64,
    )

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count_text(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(COUNTS), len(texts)), np.int64)
        for row, text in enumerate(values(texts)):
            class_counts = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ class_matrix
            )
            counts[:, row] = *_compute_word_stats(text), *class_counts
        return pa.StructArray.from_arrays(list(counts), COUNTS)

    return count_text(encode_utf8(column))


def word_count(column: str = "text") -> Column:
    """Return only the word count, which is much cheaper to compute than `text_counts`."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) for text in values(texts)], pa.int64())

    return count_words(encode_utf8(column))


def ratio(name: str) -> Column:
    """Compute one of the `RATIOS` from the columns named in `COUNTS`. The result is 0 for a text with no words."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    frequencies = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    max_frequency = max(frequencies.values(), default=0)
    return (
        len(words),
        len(frequencies),
        max_frequency,
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Only n-grams with a duplicate hash are stored and compared."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(WINDOW_WORDS)), strict=False
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    dup_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(dup_hashes):
        return 0
    first_positions: dict[tuple[bytes, ...], int] = {}
    is_repeated = np.zeros(len(hashes), bool)
    for start in np.flatnonzero(
        dup_hashes[np.searchsorted(dup_hashes, hashes) % len(dup_hashes)] == hashes
    ).tolist():
        first = first_positions.setdefault(
            tuple(words[start : start + WINDOW_WORDS]), start
        )
        if first != start:
            is_repeated[first] = is_repeated[start] = True
    return int(np.convolve(is_repeated, np.ones(WINDOW_WORDS, bool)).sum())
