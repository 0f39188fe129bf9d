"""External-memory suffix sorting for a string collection, column by column using sequential file I/O.

Implements the construction of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox
et al. (2016). A file stores the suffixes processed so far in sorted order, each with its Burrows-Wheeler transform
(BWT) symbol, which precedes it in the string, and its LCP with the previous row. Each iteration prepends one symbol
to every string's latest suffix and inserts the results while copying the file sequentially. Their insert positions
and LCPs with their neighbours are computed while that file is written in the previous iteration. Strings are never
compared directly, and only one block of the file is in memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

# Record for the suffix of `string` starting at `offset`. Symbol 0 is the end-of-string sentinel and never matches.
ROW = np.dtype(
    [("symbol", "<u2"), ("lcp", "<i2"), ("string", "<u2"), ("offset", "<u2")]
)
MAX_STRINGS = 2**16
MAX_LENGTH = 2**15 - 2
BLOCK_ROWS = 2**16
_UNLIMITED = MAX_LENGTH + 1


@dataclass(frozen=True)
class _Insertions:
    """One iteration's new `rows`, their ascending merged-file `positions` and LCPs with the next row (`below`)."""

    rows: np.ndarray
    positions: np.ndarray
    below: np.ndarray

    def merge(self, input_file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        """Build output block ``[start, stop)`` by merging the new rows with the next rows of `input_file`."""
        in_block = slice(*np.searchsorted(self.positions, [start, stop]))
        is_existing = np.ones(stop - start, bool)
        is_existing[self.positions[in_block] - start] = False
        block = np.empty(stop - start, np.uint64)
        if num_existing := len(block) - (in_block.stop - in_block.start):
            block[is_existing] = np.frombuffer(
                input_file.read_buffer(int(num_existing) * ROW.itemsize), np.uint64
            )
        predecessors = slice(*np.searchsorted(self.positions, [start - 1, stop - 1]))
        block.view(ROW)["lcp"][self.positions[predecessors] + 1 - start] = self.below[
            predecessors
        ]
        block[self.positions[in_block] - start] = self.rows[in_block].view(np.uint64)
        return block.view(ROW)


class _InsertionScanner:
    """Scan a file block by block to find each inserted suffix's position after its BWT symbol is prepended.

    The extended suffix sorts after all suffixes with a smaller first symbol and those extended from earlier rows with
    the same symbol (LF mapping). Its LCP with each new neighbour is that symbol plus the minimum LCP over the range
    to the previous or next row with the same symbol. A minimum of -1 means there is no such row.
    """

    def __init__(self, insertions: _Insertions, alphabet_size: int) -> None:
        self.positions = insertions.positions
        self.symbols = insertions.rows["symbol"].astype(np.int64)
        self.ranks = np.zeros(len(self.positions), np.int64)
        self.above, self.below = np.full((2, len(self.positions)), -1, np.int16)
        self.counts = np.zeros(alphabet_size, np.int64)
        self.least_since = np.full(alphabet_size, -1, np.int16)
        self.waiting = np.full(alphabet_size, -1)

    def read(self, block: np.ndarray, start: int) -> None:
        keys = block["symbol"].astype(np.uint32) << 16 | np.arange(
            len(block), dtype=np.uint32
        )
        keys.sort()
        order = keys.view(np.uint16)[::2]
        bounds = np.searchsorted(
            keys, np.arange(len(self.counts) + 1, dtype=np.uint32) << 16
        )
        lcps = np.append(block["lcp"], np.int16(_UNLIMITED))

        def get_min_lcp(
            start_exclusive: np.ndarray, end_inclusive: np.ndarray
        ) -> np.ndarray:
            ranges = (
                np.column_stack(
                    np.broadcast_arrays(start_exclusive, end_inclusive)
                ).astype(np.int64)
                + 1
            )
            return np.minimum.reduceat(lcps, ranges.ravel())[::2]

        block_symbols = np.flatnonzero(np.diff(bounds))
        lcp_to_first = self.least_since.copy()
        lcp_to_first[block_symbols] = np.minimum(
            lcp_to_first[block_symbols], get_min_lcp(-1, order[bounds[block_symbols]])
        )
        resolved = block_symbols[self.waiting[block_symbols] >= 0]
        self.below[self.waiting[resolved]], self.waiting[resolved] = (
            lcp_to_first[resolved],
            -1,
        )

        in_block = slice(*np.searchsorted(self.positions, [start, start + len(block)]))
        rows = self.positions[in_block] - start
        symbols = self.symbols[in_block]
        indices = np.searchsorted(keys, (symbols << 16 | rows).astype(np.uint32))
        is_first = indices == bounds[symbols]
        is_last = indices == bounds[symbols + 1] - 1
        self.ranks[in_block] = self.counts[symbols] + indices - bounds[symbols]
        self.above[in_block] = np.where(
            is_first,
            lcp_to_first[symbols],
            get_min_lcp(order[indices - ~is_first], rows),
        )
        self.below[in_block] = np.where(
            is_last, -1, get_min_lcp(rows, order[indices + ~is_last])
        )
        self.waiting[symbols[is_last]] = in_block.start + np.flatnonzero(is_last)

        self.counts += np.diff(bounds)
        self.least_since = np.minimum(self.least_since, lcps.min())
        self.least_since[block_symbols] = get_min_lcp(
            order[bounds[block_symbols + 1] - 1], len(block) - 1
        )

    def places(self) -> np.ndarray:
        """Return each extended suffix's rank among all non-empty suffixes."""
        return (np.cumsum(self.counts) - self.counts)[self.symbols] + self.ranks


def iter_sorted_suffixes(
    strings: np.ndarray,
    file_system: fs.FileSystem,
    scratch_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[np.ndarray]:
    """Yield all suffixes in sorted order as blocks of `ROW` records, breaking ties by string index.

    `strings` has one zero-padded row of positive symbols per string, sorted by descending length. Columns are
    processed from last to first, so a string is included once its end is reached. Temporary files are written to a
    new subdirectory of `scratch_dir`, and that subdirectory is deleted afterwards.
    """
    lengths = np.count_nonzero(strings, axis=1)
    if (
        len(strings) > MAX_STRINGS
        or strings.shape[1] > MAX_LENGTH
        or (np.diff(lengths) > 0).any()
    ):
        raise ValueError(
            "A collection must be within the size limits, and list its longest strings first."
        )
    alphabet_size = int(strings.max(initial=0)) + 1
    temp_dir = f"{scratch_dir}/{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        file_system.open_output_stream(f"{temp_dir}/{strings.shape[1] + 1}").close()
        string_ids = ranks = prev_lcps = next_lcps = np.zeros(0, np.int64)
        total_rows = 0
        for column in range(strings.shape[1], -1, -1):
            new_ids = np.flatnonzero(lengths == column)
            string_ids, zeros = np.concatenate([new_ids, string_ids]), np.zeros_like(
                new_ids
            )
            rows = np.zeros(len(string_ids), ROW)
            rows["symbol"] = strings[string_ids, column - 1] if column else 0
            rows["lcp"], rows["string"], rows["offset"] = (
                np.concatenate([zeros, prev_lcps]),
                string_ids,
                column,
            )
            insertions = _Insertions(
                rows,
                np.concatenate([new_ids, len(rows) + ranks]),
                np.concatenate([zeros, next_lcps]),
            )
            scanner, total_rows = _InsertionScanner(
                insertions, alphabet_size
            ), total_rows + len(rows)
            with (
                file_system.open_input_stream(f"{temp_dir}/{column + 1}") as input_file,
                file_system.open_output_stream(f"{temp_dir}/{column}") as output_file,
            ):
                for start in range(0, total_rows, block_rows):
                    block = insertions.merge(
                        input_file, start, min(total_rows, start + block_rows)
                    )
                    output_file.write(block.view(np.uint8))
                    scanner.read(block, start)
            file_system.delete_file(f"{temp_dir}/{column + 1}")
            order = np.argsort(rows["symbol"], kind="stable")
            string_ids, ranks = string_ids[order], scanner.places()[order]
            prev_lcps, next_lcps = scanner.above[order] + 1, scanner.below[order] + 1
        with file_system.open_input_stream(f"{temp_dir}/0") as result_file:
            while data := result_file.read(block_rows * ROW.itemsize):
                yield np.frombuffer(data, ROW)
    finally:
        file_system.delete_dir(temp_dir)
