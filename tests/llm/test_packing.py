import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailstone.llm.packing import (
    SequenceLimits,
    Piece,
    conversations_to_examples,
    documents_to_examples,
    fill_sequences,
    pack_examples,
)
from hailstone.llm.tokens import WordEncoder, read_tokenizer_json
from hailstone.sources.literal import create_literal_df
from tests.compare import assert_same_rows, records
from tests.llm.samples import documents, random_text, with_clashing_columns

TEXT_FRAGMENTS = [
    *" \n\t\x85\xa0 　\x1c\x00'.aZ7é😀—",
    "  ",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[8, 100_000], ids=["full cache", "roomy cache"])
def encoder(path, request):
    return WordEncoder(read_tokenizer_json(path), request.param)


def validate_and_unpack(pieces, limits):
    """Validate the packed sequences and yield each example's ID, token IDs and loss mask."""
    sequences = defaultdict(list)
    examples = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
        examples[piece["example_number"]].append(piece)
    for groups, position_key in ((sequences, "offset"), (examples, "start")):
        for group in groups.values():
            group.sort(key=lambda piece: piece[position_key])
            assert [piece[position_key] for piece in group] == [
                0,
                *accumulate(piece["length"] for piece in group),
            ][:-1]
    for group in sequences.values():
        assert (
            len(group) <= limits.segments
            and sum(piece["length"] for piece in group) <= limits.tokens
        )
        assert sum(piece["loss_tokens"] for piece in group) <= limits.loss_tokens
    for group in examples.values():
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in group), "<u4"
        ).tolist()
        masks = [
            np.unpackbits(
                np.frombuffer(piece["loss_mask"], np.uint8), count=piece["length"]
            )
            for piece in group
        ]
        assert [mask.sum() for mask in masks] == [
            piece["loss_tokens"] for piece in group
        ]
        assert {piece["example_tokens"] for piece in group} == {len(token_ids)}
        yield group[0]["example_id"], token_ids, np.concatenate(masks).tolist()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, plain_ids, texts):
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(token_ids, offsets)[1:-1]] == list(
        map(plain_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_dot_product_heuristic_pairs_examples_with_complementary_demands():
    demands = [(50, 5), (50, 5), (50, 45), (50, 45)]
    pool = [
        Piece(n, n, size, 0, np.zeros(size), np.arange(size) < loss_tokens)
        for n, (size, loss_tokens) in enumerate(demands)
    ]
    sequences = fill_sequences(pool, SequenceLimits(100, 4, 50), cut_to_fill=False)
    assert [[piece.example_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


def test_edge_case_documents_are_packed_losslessly_with_little_padding(
    spark, path, plain_ids
):
    rng = random.Random(0)
    rows = [(n, random_text(n, rng.randint(1, 60))) for n in range(400)]
    rows += [
        (400, None, None, None),
        (401, ""),
        (None, "no id"),
        (5, random_text(5, 9)),
        rows[0],
    ]
    rows.append((402, random_text("long", 20_000)))
    limits = SequenceLimits(128, 16, 128)
    examples_df = with_clashing_columns(
        documents_to_examples(with_clashing_columns(documents(spark, rows)))
    )
    pieces = records(
        pack_examples(examples_df, path, limits, cut_to_fill=True, pool_size=20)
    )
    expected = [
        (row[0], [*plain_ids(row[1]), 0], [1] * (len(plain_ids(row[1])) + 1))
        for row in rows
    ]
    assert_same_rows(validate_and_unpack(pieces, limits), expected)
    assert sum(piece["length"] for piece in pieces) > 0.98 * 128 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_conversations_are_not_split_and_loss_covers_only_assistant_replies(
    spark, path, plain_ids
):
    # These chat turns are synthetic test data.
    conversations = {
        n: (random_text(("ask", n), 1 + n % 9), random_text(("say", n), 1 + n % 7))
        for n in range(80)
    }
    turns = [
        (n, turn, ("user", "assistant")[turn], texts[turn])
        for n, texts in conversations.items()
        for turn in (1, 0)
    ]
    turns += [turns[0], (None, 0, "user", "lost"), (80, None, None, None)]
    turns_df = create_literal_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    limits = SequenceLimits(200, 3, 60)
    pieces = records(
        pack_examples(conversations_to_examples(turns_df), path, limits, end_id=50256)
    )
    expected = [(80, [*plain_ids("\n"), 50256], [0, 0])]
    for n, (question, answer) in conversations.items():
        prompt = (
            plain_ids("user: ") + plain_ids(question + "\n") + plain_ids("assistant: ")
        )
        reply = [*plain_ids(answer + "\n"), 50256]
        expected.append((n, prompt + reply, [0] * len(prompt) + [1] * len(reply)))
    assert len(pieces) == len(expected)
    assert_same_rows(validate_and_unpack(pieces, limits), expected)


def test_packs_empty_examples_and_examples_over_loss_token_limit(
    spark, path, plain_ids
):
    rows = [(1, None), (2, []), (3, [None]), (4, [(random_text(4, 30), True)])]
    examples_df = create_literal_df(
        spark,
        rows,
        "example_id long, parts array<struct<text: string, bears_loss: boolean>>",
    )
    long_example_tokens = [*plain_ids(random_text(4, 30)), 0]
    expected = [
        (1, [0], [0]),
        (2, [0], [0]),
        (3, [0], [0]),
        (4, long_example_tokens, [1] * len(long_example_tokens)),
    ]
    assert_same_rows(
        validate_and_unpack(
            records(pack_examples(examples_df, path, SequenceLimits(64, 2, 10))),
            SequenceLimits(64, 2, 10),
        ),
        expected,
    )
