"""Line normalisation, character-shingle fingerprinting and edit-distance similarity checks."""

from __future__ import annotations

import math
import os
import string
from collections.abc import Iterator, Sequence
from itertools import count, pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hailstone.llm.batches import (
    split_by_size,
    compact_indices,
    run_bounds,
    splitmix64,
    argsort_rows,
)

SKETCH_WORDS = 4
ANCHORS = 32
ANCHOR_BITS = 40
_SHINGLES_AT_ONCE = 2**15
_SEPARATORS = string.punctuation.encode() + b"\t\v\f\r"
_SEPARATORS_AS_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_MATCH_CHARS = 16
_STRIP_CHARS = 63
_WHOLE_STRIP = 2**_STRIP_CHARS - 1
_CHAR_CLASSES = 64
_CARRIES_AT_ONCE = 2**24
_CELLS_AT_ONCE = 2**21
_ROWS_AT_ONCE = 2**11
_WORDS_AT_ONCE = 2**14
_SKIPS = sorted(
    product(range(9), repeat=2), key=lambda words: 3 * max(words) - 2 * min(words)
)[1:]
_PADDING = b"\n\n\n"
_LIKELY_ANCHORS = 44


def normalise(line: bytes) -> bytes:
    """Case-fold a line, replace ASCII punctuation with spaces and collapse whitespace."""
    return b" ".join(_normalise_characters(line).split())


def normalise_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Normalise all lines in `texts` and return the text index, line number and content of each non-empty line."""
    folded = list(map(_normalise_characters, texts))
    data = np.frombuffer(b"\n".join([b"", *folded, b""]), np.uint8)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    sizes = _line_lengths(folded) + 1
    first_lines = np.searchsorted(np.flatnonzero(is_newline), np.cumsum(sizes) - sizes)
    is_extra_space = is_space[1:] & (is_space | is_newline)[:-1]
    lines = list(map(bytes.rstrip, data[1:][~is_extra_space].tobytes().split(b"\n")))
    non_empty = np.flatnonzero(_line_lengths(lines))
    rows = np.searchsorted(first_lines, non_empty, "right") - 1
    return rows, non_empty - first_lines[rows], list(filter(None, lines))


def _normalise_characters(text: bytes) -> bytes:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_SEPARATORS_AS_SPACE)
    )


def _line_lengths(lines: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64, len(lines))


def _bucket_by_size(
    sizes: np.ndarray, buckets_per_doubling: int
) -> Iterator[np.ndarray]:
    """Yield the indices of `sizes` in ascending log-scale buckets. All sizes must be positive."""
    order = argsort_rows(sizes)
    for start, stop in pairwise(
        run_bounds((buckets_per_doubling * np.log2(sizes[order])).astype(int))
    ):
        yield order[start:stop]


def line_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Return the unsigned 64-bit SimHash of each line's distinct four-byte shingles, including its padded ends."""
    return line_sketches(lines, 1).ravel()


def line_sketches(lines: list[bytes], words: int = SKETCH_WORDS) -> np.ndarray:
    """Return one row of independently seeded SimHashes per line. The first column is the line's fingerprint."""
    sizes = _line_lengths(lines) + len(_PADDING)
    sketches = np.zeros((len(lines), words), np.uint64)
    data = _PADDING.join([b"", *lines, bytes(sizes.max(initial=0) + 15)])
    starts = np.cumsum(sizes) - sizes
    for bucket in _bucket_by_size(sizes, 2):
        for batch in split_by_size(sizes[bucket], _SHINGLES_AT_ONCE):
            sketches[bucket[batch]] = _compute_simhashes(
                data, starts[bucket[batch]], sizes[bucket[batch]], words
            )
    return sketches


def _compute_simhashes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray, words: int
) -> np.ndarray:
    """Compute SimHashes from a matrix with one row of shingles per line, padded by repeating its first shingle."""
    width = 15 * math.ceil(sizes.max() / 15)
    shingles = _shingle_windows(data, width)[starts]
    np.copyto(
        shingles, shingles[:, :1].copy(), where=np.arange(width) >= sizes[:, None]
    )
    shingles.sort()
    shingles = np.ascontiguousarray(shingles.T)
    is_new = np.ones((width, len(starts)), bool)
    np.not_equal(shingles[1:], shingles[:-1], out=is_new[1:])
    keys = shingles.astype(np.uint64)
    thresholds = is_new.sum(0, np.uint32)[:, None] // 2
    votes = np.stack(
        [
            _bit_counts(splitmix64(keys | np.uint64(seed << 32)) * is_new)
            for seed in range(words)
        ]
    )
    return (
        np.packbits(votes > thresholds, bitorder="little")
        .view("<u8")
        .reshape(words, -1)
        .T
    )


def _shingle_windows(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view of the `width` consecutive four-byte shingles at each offset in `data`."""
    return np.ndarray((len(data) - width - 2, width), "<u4", data, strides=(1, 1))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each column of `hashes`. The row count must be a multiple of 15.

    Groups of three rows are summed in 2-bit fields, then five such sums in 4-bit fields, and those byte by byte.
    """
    fields = hashes.reshape(1, -1)
    for bits, mask, terms in ((1, 0x5555555555555555, 3), (2, 0x3333333333333333, 5)):
        fields = np.concatenate([fields, fields >> np.uint64(bits)])
        fields &= np.uint64(mask)
        fields = fields.reshape(len(fields), terms, -1).sum(1)
    fields = fields.view(np.uint8).reshape(4, -1, 8 * hashes.shape[1])
    counts = np.concatenate([fields & 15, fields >> 4]).sum(
        1, np.min_scalar_type(len(hashes))
    )
    return counts.T.reshape(-1, 64)


def sketch_radius(min_similarity: float) -> int:
    """Return the Hamming distance threshold for the sketches of two similar lines.

    Scattered edits are the worst case, since a shingle is preserved only if all four of its bytes are. The threshold
    is the expected distance in that case plus one standard deviation. Whole-word edits stay well below it.
    """
    bits = 64 * SKETCH_WORDS
    flip_prob = math.acos(min_similarity**4) / math.pi
    return math.ceil(bits * flip_prob + math.sqrt(bits * flip_prob * (1 - flip_prob)))


def line_anchors(
    lines: list[str], min_similarity: float, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and their anchors (bottom-k n-gram hashes). Similar lines are likely to share an anchor.

    Any placement of the allowed edits leaves some n-gram of length `step` intact. Longer lines use n-grams of up to
    four steps to reduce false positives. Each line also gets anchors at the widths used by shorter lines it could
    match. `widths` selects the n-gram widths to generate, as multiples of `step`.
    """
    step = int(np.clip(min_similarity / max(1 - min_similarity, 1e-9) + 1e-9, 1, 8))
    lengths = _line_lengths(lines)
    padding = "\n" * (step - 1)
    min_steps, max_steps = (
        np.clip(n // (4 * step), 1, 4)
        for n in (np.ceil(lengths * min_similarity - 1e-9), lengths)
    )

    def compute_keys(rows: np.ndarray, width: int, fractions: np.ndarray) -> np.ndarray:
        batches = split_by_size(lengths[rows], 2 * _SHINGLES_AT_ONCE)
        keys = [
            _lowest_passage_hashes(lines, rows[batch], width, padding, fractions[batch])
            for batch in batches
        ]
        return np.concatenate([np.zeros(0, np.uint64), *keys])

    chunks = [np.zeros(0, np.uint64)]
    for steps in widths:
        # Sort only hashes likely to be in the bottom k. Lines with too few anchors are retried with all their hashes.
        rows = np.flatnonzero((min_steps <= steps) & (steps <= max_steps))
        fractions = np.minimum(
            1, _LIKELY_ANCHORS / (lengths[rows] + 2 * len(padding) - steps * step + 1)
        )
        keys = compute_keys(rows, steps * step, fractions)
        counts = np.diff(
            np.searchsorted(keys, rows.astype(np.uint64) << ANCHOR_BITS),
            append=len(keys),
        )
        retry = (counts < ANCHORS) & (fractions < 1)
        chunks += [
            keys[np.repeat(~retry, counts)],
            compute_keys(rows[retry], steps * step, np.ones(retry.sum())),
        ]
    keys = np.concatenate(chunks)
    return (keys >> ANCHOR_BITS).view(np.int64), (keys & 2**ANCHOR_BITS - 1).view(
        np.int64
    )


def _lowest_passage_hashes(
    lines: list[str], rows: np.ndarray, width: int, padding: str, fractions: np.ndarray
) -> np.ndarray:
    """Return the bottom-k distinct n-gram hashes of each selected line, with the line index in the high bits.

    `fractions` gives each line's cutoff as a fraction of the hash range. Hashes above the cutoff are ignored.
    """
    selected = [lines[row] for row in rows.tolist()]
    sizes = _line_lengths(selected) + 2 * len(padding)
    text = "".join([padding, (2 * padding).join(selected), padding, "\n" * (width - 1)])
    hashes = splitmix64(
        _passage_hashes(
            np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), width
        )
    )
    is_candidate = hashes <= np.repeat(
        (fractions * (2**32 - 1)).astype(np.uint64) << 32 | 2**32 - 1, sizes
    )
    ends = np.cumsum(sizes)
    is_candidate[ends[:, None] - np.arange(1, width)] = False
    offsets = np.flatnonzero(is_candidate)
    keys = np.repeat(
        rows.astype(np.uint64) << ANCHOR_BITS,
        np.diff(np.searchsorted(offsets, ends), prepend=0),
    )
    keys |= hashes[offsets] >> (64 - ANCHOR_BITS)
    keys.sort()
    keys = keys[run_bounds(keys)[:-1]]
    in_bottom_k = np.ones(len(keys), bool)
    in_bottom_k[ANCHORS:] = (keys[ANCHORS:] ^ keys[:-ANCHORS]) >> ANCHOR_BITS != 0
    return keys[in_bottom_k]


def _passage_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `width` codes by recursively combining prefix and suffix hashes."""
    if width == 1:
        return codes
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = _passage_hashes(codes, width - suffix_width)
    hashes = prefix_hashes[:-suffix_width] * np.uint64(
        pow(0x9E3779B97F4A7C15, suffix_width, 2**64)
    )
    hashes += (codes if width % 2 else prefix_hashes)[width - suffix_width :]
    return hashes


def are_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether 1 - edit distance / max length is at least `min_similarity`."""
    return is_within_edit_distance(
        first, second, int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    )


def are_plainly_similar(first: str, second: str, min_similarity: float) -> bool:
    """Return whether whole-word edits alone prove that `are_similar` holds. Runs in linear time."""
    edit_budget = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    left = first.split(" ")
    right = second.split(" ")
    i = 0
    j = 0
    while i < len(left) and j < len(right) and edit_budget >= 0:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        for deleted, inserted in _SKIPS:
            if (
                left[i + deleted : i + deleted + 2]
                == right[j + inserted : j + inserted + 2]
            ):
                break
        else:
            break
        edit_budget -= _replacement_cost(left[i : i + deleted], right[j : j + inserted])
        i, j = i + deleted, j + inserted
    return _replacement_cost(left[i:], right[j:]) <= edit_budget


def _replacement_cost(old: list[str], new: list[str]) -> int:
    return max(len(" ".join(old)), len(" ".join(new))) + (bool(old) != bool(new))


def may_be_similar(
    lines: list[str], first: np.ndarray, second: np.ndarray, min_similarity: float
) -> np.ndarray:
    """Prefilter pairs of indices into `lines` in bulk, rejecting most dissimilar pairs with no false negatives.

    For any split of the shorter line, prefix matches are bounded by the longest common subsequence (LCS) of the two
    prefixes, and suffix matches by the character overlap of the two suffixes. The longer line's extra length counts
    towards both its prefix and its suffix, and any further shift costs as many edits as it saves. The split point
    advances only until this bound drops below the required number of matches.
    """
    line_ids, pairs = compact_indices(np.stack([first, second]), len(lines))
    lines = [lines[i] for i in line_ids.tolist()]
    lengths = _line_lengths(lines)
    pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
    max_edits = ((1 - min_similarity) * lengths[pairs[1]] + 1e-9).astype(np.int64)
    codes, counts = _classify_characters(
        lines, lengths, int(max_edits.max()) + _STRIP_CHARS
    )
    order = argsort_rows(max_edits)
    is_candidate = np.zeros(len(max_edits), bool)
    for batch in split_by_size(max_edits[order] + _STRIP_CHARS, _CARRIES_AT_ONCE):
        idx = order[batch]
        is_candidate[idx] = _passes_overlap_filter(
            codes, lengths, counts.copy(), pairs[:, idx], max_edits[idx]
        )
    return is_candidate


def _classify_characters(
    lines: list[str], lengths: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' concatenated character classes, followed by `pad_width` zeros, and per-line class counts."""
    codes = np.zeros(lengths.sum() + pad_width, np.uint8)
    ends = np.cumsum(lengths)
    counts = np.zeros((len(lines), _CHAR_CLASSES), np.min_scalar_type(lengths.max()))
    for batch in split_by_size(lengths + _CHAR_CLASSES, 4 * _SHINGLES_AT_ONCE):
        classes = (
            np.frombuffer("".join(lines[batch]).encode("utf-32-le"), "<u4").astype(
                np.uint8
            )
            & _CHAR_CLASSES - 1
        )
        codes[ends[batch.stop - 1] - len(classes) : ends[batch.stop - 1]] = classes
        bins = np.repeat(
            np.arange(0, counts[batch].size, _CHAR_CLASSES), lengths[batch]
        )
        bins += classes
        counts[batch] = np.bincount(bins, minlength=counts[batch].size).reshape(
            -1, _CHAR_CLASSES
        )
    return codes, counts


def _passes_overlap_filter(
    codes: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    pairs: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Filter all pairs one strip at a time, updating `counts` in place to cover each line's unprocessed suffix.

    Each strip of the shorter line is compared only with the band of the longer line reachable within `max_edits`. Its
    carries, one per LCS increment, propagate to the next strip. Pairs with similar band heights are batched together.
    """
    starts, (short, long) = np.cumsum(lengths) - lengths, pairs
    length_diff = lengths[long] - lengths[short]
    min_matches = lengths[long] - max_edits
    prefix_lcs, lcs_above_band, carry_offsets, carry_lengths = np.zeros(
        (4, len(max_edits)), np.int64
    )

    def get_edit_budget(idx: np.ndarray) -> np.ndarray:
        overlap = np.minimum(counts.take(short[idx], 0), counts.take(long[idx], 0))
        return prefix_lcs[idx] + np.einsum("ij->i", overlap) - min_matches[idx]

    active, carry_chunks = np.arange(len(max_edits)), []
    edit_budget = np.concatenate(
        [
            get_edit_budget(active[i : i + _ROWS_AT_ONCE])
            for i in active[::_ROWS_AT_ONCE]
        ]
    )
    # Each step into the band's slack costs a deletion, which cannot supply a character missing from the shorter line.
    is_candidate = edit_budget >= 0
    slack = np.minimum((max_edits - length_diff) // 2, edit_budget)
    for offset in count(0, _STRIP_CHARS):
        active = active[is_candidate[active] & (lengths[short[active]] > offset)]
        active = active[
            _should_sweep(lengths[short[active]], max_edits[active], offset)
        ]
        if not len(active):
            return is_candidate

        line_ids, rows = compact_indices(pairs.take(active, 1), len(lengths))
        char_masks = _places(
            codes, starts[line_ids] + offset, lengths[line_ids] - offset
        )
        counts[line_ids] -= np.bitwise_count(char_masks)
        band_starts = np.maximum(0, offset - slack[active])
        prefix_heights = (
            np.minimum(lengths[short[active]], offset + _STRIP_CHARS)
            + length_diff[active]
            - band_starts
        )
        heights = np.minimum(
            prefix_heights + slack[active], lengths[long[active]] - band_starts
        )
        band_shifts = np.maximum(0, offset + _STRIP_CHARS - slack[active]) - band_starts
        bands = sliding_window_view(codes, heights.max())
        carry_in = sliding_window_view(
            np.concatenate([*carry_chunks, np.zeros(heights.max(), bool)]),
            heights.max(),
        )
        carry_chunks, buffer_size = [], 0
        for batch in _batch_by_height(heights):
            idx, height = active[batch], heights[batch[-1]]
            carries = _height_mask(carry_lengths[idx], height)
            if offset:
                carries &= carry_in[carry_offsets[idx], :height].T.copy()
            _sweep(
                char_masks,
                rows[0, batch],
                bands[starts[long[idx]] + band_starts[batch], :height].T,
                carries,
            )
            prefix_lcs[idx] = lcs_above_band[idx] + _count_carries(
                carries, prefix_heights[batch]
            )
            lcs_above_band[idx] += _count_carries(
                carries[:_STRIP_CHARS], band_shifts[batch]
            )
            is_candidate[idx] = keep = get_edit_budget(idx) >= 0
            carry_offsets[idx] = (
                buffer_size + (np.cumsum(keep) - 1) * height + band_shifts[batch]
            )
            carry_lengths[idx] = heights[batch] - band_shifts[batch]
            carry_chunks.append(carries.T[keep].ravel())
            buffer_size += len(carry_chunks[-1])


def _should_sweep(
    lengths: np.ndarray, max_edits: np.ndarray, offset: int
) -> np.ndarray:
    """Return a mask of the pairs whose size bucket has enough pairs to justify a vectorised sweep.

    `lengths` holds the length of each pair's shorter line. One strip costs about as much as an exact check of one
    pair, and rejecting unrelated lines takes up to twice `max_edits` characters.
    """
    mask = np.zeros(len(max_edits), bool)
    for idx in _bucket_by_size(max_edits + _STRIP_CHARS, 1):
        expected_end = (
            lengths[idx].max()
            if offset > 2 * max_edits[idx[-1]] + _STRIP_CHARS
            else 2 * max_edits[idx[0]]
        )
        mask[idx] = len(idx) * _STRIP_CHARS >= expected_end - max(
            offset, 4 * _STRIP_CHARS
        )
    return mask


def _batch_by_height(heights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices, each sorted by height and with a minimum height of at least half its maximum."""
    order = argsort_rows(heights)
    sorted_heights, stop = heights[order], len(order)
    while stop:
        max_batch_size = min(
            _ROWS_AT_ONCE, 1 + _CELLS_AT_ONCE // sorted_heights[stop - 1]
        )
        start = max(
            stop - max_batch_size,
            np.searchsorted(sorted_heights, sorted_heights[stop - 1] // 2),
        )
        yield order[start:stop]
        stop = start


def _places(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a position bitmask per character class for the strip at each offset in `starts`."""
    char_masks = np.zeros((len(starts), _CHAR_CLASSES), np.int64)
    strips = sliding_window_view(codes, _STRIP_CHARS)
    step = min(len(starts), _SHINGLES_AT_ONCE // _CHAR_CLASSES)
    bits = np.tile(1 << np.arange(_STRIP_CHARS), step)
    rows = np.repeat(np.arange(step) * _CHAR_CLASSES, _STRIP_CHARS)
    for i in range(0, len(starts), step):
        chars = strips[starts[i : i + step]].ravel()
        batch_masks = char_masks[i : i + step]
        np.add.at(batch_masks.ravel(), rows[: len(chars)] + chars, bits[: len(chars)])
        batch_masks &= _WHOLE_STRIP >> np.maximum(
            0, _STRIP_CHARS - lengths[i : i + step, None]
        )
    return char_masks


def _sweep(
    places: np.ndarray, rows: np.ndarray, band: np.ndarray, carries: np.ndarray
) -> None:
    """Run bit-parallel LCS (Hyyro, 2004) over one strip, overwriting `carries` with the carries for the next strip."""
    unmatched, strip_mask = np.full((2, len(rows)), _WHOLE_STRIP)
    rows, step = rows * _CHAR_CLASSES, 1 + _WORDS_AT_ONCE // len(rows)
    for start in range(0, len(band), step):
        totals = band[start : start + step].astype(np.int64, order="C")
        totals += rows
        matches = places.take(totals, mode="wrap")
        totals[:] = carries[start : start + step].view(np.uint8)
        for match_bits, total in zip(matches, totals, strict=True):
            match_bits &= unmatched
            total += unmatched
            total += match_bits
            unmatched ^= match_bits
            unmatched |= total
            unmatched &= strip_mask
        np.less(totals, 0, out=carries[start : start + step])


def _count_carries(carries: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Count the carries in the first `heights[i]` rows of each column `i`."""
    return (
        (carries & _height_mask(heights, len(carries)))
        .view(np.uint8)
        .sum(0, np.min_scalar_type(len(carries)))
    )


def _height_mask(heights: np.ndarray, rows: int) -> np.ndarray:
    dtype = np.min_scalar_type(rows)
    return np.arange(rows, dtype=dtype)[:, None] < heights.clip(0, rows).astype(dtype)


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, using Myers' (1999) bit-parallel algorithm.

    Along the diagonal ending in the last cell, the distance never decreases and grows by at most 1 per step. The
    comparison therefore exits early once that diagonal exceeds `max_edits` or can no longer do so.
    """
    for _ in range(2):
        prefix_length = len(os.path.commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    short, long = sorted([first, second], key=len)
    row = distance = len(long) - len(short)
    if distance > max_edits or _edit_distance_upper_bound(short, long) <= max_edits:
        return distance <= max_edits
    codes = np.frombuffer(long.encode("utf-32-le"), "<u4")
    masks = {
        char: int.from_bytes(
            np.packbits(codes == ord(char), bitorder="little"), "little"
        )
        for char in set(short)
    }
    all_ones = (1 << len(long)) - 1
    vertical_pos, vertical_neg = all_ones, 0
    for char in short:
        matches = masks[char]
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        )
        distance += not diagonal_zero >> row & 1
        row += 1
        if distance > max_edits or distance + len(long) - row <= max_edits:
            break
        horizontal_pos = (
            vertical_neg | (diagonal_zero | vertical_pos) ^ all_ones
        ) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (
            horizontal_neg | (diagonal_zero | horizontal_pos) ^ all_ones
        ) & all_ones
        vertical_neg = horizontal_pos & diagonal_zero & all_ones
    return distance <= max_edits


def _edit_distance_upper_bound(first: str, second: str) -> int:
    """Bound the edit distance by greedy block matching, which confirms most near-duplicates in linear time."""
    cost = first_pos = second_pos = 0
    for start in range(0, len(first) - _MATCH_CHARS + 1, _MATCH_CHARS):
        search_end = second_pos + 2 * (start - first_pos) + 8 * _MATCH_CHARS
        if (
            match_start := second.find(
                first[start : start + _MATCH_CHARS], second_pos, search_end
            )
        ) >= 0:
            cost += max(start - first_pos, match_start - second_pos)
            first_pos = start + _MATCH_CHARS
            second_pos = match_start + _MATCH_CHARS
    return cost + max(len(first) - first_pos, len(second) - second_pos)
