"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Among the examples that still fit,
each step selects the one whose demand vector has the largest dot product with the remaining capacity, both normalised
by the limits. A sequence with few loss tokens (tokens included in the loss) therefore favours examples with many.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hailstone.llm.batches import split_by_size, values
from hailstone.llm.corpus import prepare_for_python_udf, encode_utf8
from hailstone.llm.tokens import TOKEN_DTYPE, WordEncoder, read_tokenizer_json

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["example_id", "example_number", "example_tokens", "start", "length"],
            pa.int64(),
        ),
        **dict.fromkeys(["loss_tokens", "sequence_id", "offset"], pa.int64()),
        **dict.fromkeys(["ids", "loss_mask"], pa.binary()),
    }
)
_TEXT_BATCH_BYTES = 2**21
# Example numbers and sequence ids use this many low bits for a per-task counter; the high bits hold the partition id.
_NUMBER_BITS = 33


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024


@dataclass(slots=True)
class Piece:
    """A contiguous slice of an example's token ids and loss mask, beginning at offset `start`."""

    example_id: int | None
    example_number: int
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix that fits both limits and the remainder."""
        size = int(
            np.searchsorted(
                self.bears_loss[:max_tokens].cumsum(), max_loss_tokens, "right"
            )
        )
        head = replace(self, ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        return head, replace(
            self,
            start=self.start + size,
            ids=self.ids[size:],
            bears_loss=self.bears_loss[size:],
        )


def documents_to_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to a single-part example with every token included in the loss."""
    return docs.selectExpr(
        "doc_id AS example_id", "array(struct(text, true AS bears_loss)) AS parts"
    )


def conversations_to_examples(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Build one example per ``conv_id``, with a "role: text" line for each ``turn``.

    Only messages from `trained_roles` are included in the loss. Turns with a null conversation id are dropped,
    duplicate turns are removed, and ties in turn order are broken by role, then text.
    """

    def turn_to_parts(turn: Column) -> Column:
        role_prefix = concat(turn.role, lit(": "))
        message = concat_ws("", turn.text, lit("\n"))
        parts = (role_prefix, lit(False)), (message, turn.role.isin(*trained_roles))
        return array(
            *(
                struct(text.alias("text"), flag.alias("bears_loss"))
                for text, flag in parts
            )
        )

    grouped_turns = turns.where("conv_id IS NOT NULL").groupBy(
        col("conv_id").alias("example_id")
    )
    sorted_turns = array_sort(collect_set(struct("turn", "role", "text")))
    return grouped_turns.agg(
        flatten(transform(sorted_turns, turn_to_parts)).alias("parts")
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    *,
    end_id: int = 0,
    cut_to_fill: bool = False,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenise examples and pack them into sequences.

    Each input row has an ``example_id`` and ``parts``, an array of structs with ``text`` and ``bears_loss`` fields.
    An example is encoded as the token ids of its parts followed by `end_id`, which inherits the last part's loss
    flag. It is split only if it exceeds the limits on its own or, with `cut_to_fill`, to fill capacity that no whole
    piece fits into. Each task packs its own partition, `pool_size` examples at a time, so tokens are never shuffled.
    Partitions are sorted first to make task retries deterministic. The tokenizer file is read once and broadcast.

    Returns one row per piece: ``example_id``, a unique ``example_number``, ``example_tokens``, the piece's ``start``
    within the example, ``length``, ``loss_tokens``, ``sequence_id``, ``offset`` within the sequence (pieces are
    contiguous), ``ids`` as little-endian 32-bit integers, and ``loss_mask`` with one bit per token, most significant
    bit first.

    Null texts and null parts are treated as empty, and an empty example contains only `end_id`. A null loss flag is
    treated as false. Every row is packed, including duplicates and rows with a null id. Ties are broken by the
    smaller id. Other columns are ignored, and empty input produces empty output.
    """
    if min(*astuple(limits), pool_size) < 1:
        raise ValueError("Every limit, and the pool size, must be at least 1.")
    # Workers reuse broadcast values across tasks, so the encoder stored here and its cache are reused too.
    tokenizer_bc = examples.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_json(tokenizer_path)}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = WordEncoder(
                tokenizer_bc.value["definition"]
            )
        base_id = TaskContext.get().partitionId() << _NUMBER_BITS
        sequence_ids, pool = count(base_id), []
        for remainder in _tokenize_examples(
            batches, tokenizer_bc.value["encoder"], end_id, count(base_id)
        ):
            while len(remainder.ids):
                piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                pool.append(piece)
                if len(pool) >= pool_size + limits.segments:
                    *completed, pool = fill_sequences(pool, limits, cut_to_fill)
                    yield _sequences_to_batch(completed, sequence_ids)
        if pool:
            yield _sequences_to_batch(
                fill_sequences(pool, limits, cut_to_fill), sequence_ids
            )

    parts = coalesce("parts", array())
    input_df = examples.select(
        col("example_id").cast("long"),
        transform(parts, lambda part: encode_utf8(make_valid_utf8(part.text))).alias(
            "texts"
        ),
        transform(parts, lambda part: part.bears_loss.eqNullSafe(True)).alias("flags"),
    )
    sorted_df = prepare_for_python_udf(input_df).sortWithinPartitions(
        "example_id", "texts", "flags"
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def fill_sequences(
    pool: Sequence[Piece], limits: SequenceLimits, cut_to_fill: bool
) -> list[list[Piece]]:
    """Pack pieces into sequences using the dot-product heuristic. Each piece must already fit within `limits`."""
    sequences = [[piece] for piece in pool if len(piece.ids) == limits.tokens]
    pool = [piece for piece in pool if len(piece.ids) < limits.tokens]
    capacity = np.array(astuple(limits), float)
    demands = (
        np.array([piece.demand() for piece in pool], float).reshape(-1, 3).T.copy()
    )
    pending = np.ones(len(pool), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and pending.any():
            scores = (remaining / capacity**2) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                piece, pending[best] = pool[best], False
            elif cut_to_fill and remaining[2]:
                best = scores.argmax()
                piece, pool[best] = pool[best].cut(int(remaining[0]), int(remaining[2]))
                demands[:, best] = pool[best].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        sequences.append(sequence)
    return sequences


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    end_id: int,
    example_numbers: Iterator[int],
) -> Iterator[Piece]:
    """Tokenise each example, append `end_id` and yield the result as a single piece."""
    for batch in batches:
        batch_offsets = batch["texts"].offsets.to_numpy()
        byte_offsets = np.cumsum([0, *map(len, values(batch["texts"].values))])
        for chunk in split_by_size(
            np.diff(byte_offsets[batch_offsets]), _TEXT_BATCH_BYTES
        ):
            rows = batch[chunk]
            ids, token_offsets = encoder.encode(values(rows["texts"].flatten()))
            part_offsets = (
                batch_offsets[chunk.start : chunk.stop + 1] - batch_offsets[chunk.start]
            )
            loss_flags = rows["flags"].flatten().to_numpy(zero_copy_only=False)
            end_flags = np.append(False, loss_flags)[part_offsets[1:]] & (
                np.diff(part_offsets) > 0
            )
            end_positions = token_offsets[part_offsets[1:]]
            ids = np.insert(ids, end_positions, end_id)
            loss_mask = np.insert(
                np.repeat(loss_flags, np.diff(token_offsets)), end_positions, end_flags
            )
            stops = (end_positions + np.arange(1, len(end_positions) + 1)).tolist()
            for example_id, start, stop in zip(
                rows["example_id"].to_pylist(), [0, *stops], stops, strict=False
            ):
                yield Piece(
                    example_id,
                    next(example_numbers),
                    stop - start,
                    0,
                    ids[start:stop],
                    loss_mask[start:stop],
                )


def _sequences_to_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in sequence:
            length, _, loss_tokens = piece.demand()
            example_fields = (
                piece.example_id,
                piece.example_number,
                piece.example_tokens,
            )
            payload = (
                piece.ids.astype(TOKEN_DTYPE, copy=False).tobytes(),
                np.packbits(piece.bears_loss).tobytes(),
            )
            rows.append(
                (
                    *example_fields,
                    piece.start,
                    length,
                    loss_tokens,
                    sequence_id,
                    offset,
                    *payload,
                )
            )
            offset += length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))
