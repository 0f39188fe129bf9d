import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hailstone.llm.quality_model import fit_boosted_trees, score_quality
from hailstone.llm.quality_rules import (
    TextRule,
    binomial_upper_bound,
    drop_rejected,
    screen_documents,
)
from hailstone.llm.text_statistics import text_counts, word_count
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.samples import (
    documents,
    labels,
    random_text,
    with_clashing_columns,
    split_words,
)

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_spam_text(seed):
    """Return synthetic, symbol-heavy spam text."""
    return random_text(seed, 30).replace(" ", "$$$ ")


def test_text_counts_match_reference(spark):
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a a",
        "x\r\nx\nx\n x\n\n",
        "😀 é <b>\x0bc\x1c",
        "1 2 3 4 5 x 1 2 3 4 5 y",
    ]
    texts.append(random_text(1, 40_000) + "\n" + random_text(1, 700))
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", word_count().alias("size"), text_counts().alias("c")
    )
    actual = to_sorted_tuples(
        counts_df.select(
            "doc_id", "size", *(f"c.{name}" for name in BASE_COUNT_COLUMNS)
        )
    )
    assert actual == [
        (n, len(split_words(text)), *compute_reference_counts(text))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 40), (25, 1000)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail_prob = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail_prob == pytest.approx(0.05)
    assert (
        binomial_upper_bound(0, 0, 0.05)
        == binomial_upper_bound(trials, trials, 0.05)
        == 1
    )


def test_false_rejection_rate_on_unlabelled_documents_is_bounded_per_stratum(spark):
    rng, rows, true_labels = random.Random(3), [], {}
    for doc_id in range(8000):
        lang, true_labels[doc_id] = rng.choice(["plain", "markup"]), int(
            rng.random() < 0.6
        )
        symbol_count = rng.gauss(
            {"plain": 8, "markup": 22}[lang] if true_labels[doc_id] else 32, 5
        )
        rows.append(
            (doc_id, random_text(doc_id, 12) + "#" * max(0, round(symbol_count)), lang)
        )
    labels_df = labels(
        spark, "quality", [row for row in true_labels.items() if row[0] < 4000]
    )
    screening = screen_documents(
        documents(spark, rows), labels_df, rules=[TextRule("symbols_per_word")]
    )
    kept_by_id = dict(screening.verdicts.select("doc_id", "kept").collect())
    certificates = {row["stratum"]: row for row in records(screening.certificates)}
    for lang, certificate in certificates.items():
        good_docs_kept = [
            kept_by_id[doc_id]
            for doc_id, _, doc_lang in rows[4000:]
            if doc_lang == lang and true_labels[doc_id]
        ]
        assert 1 - np.mean(good_docs_kept) <= 0.05
        bonferroni_bound = binomial_upper_bound(
            certificate["lost"], certificate["good"], 0.05 / 2
        )
        assert certificate["risk_bound"] == pytest.approx(bonferroni_bound)
    assert (
        certificates["plain"]["cutoffs"][0][1] < certificates["markup"]["cutoffs"][0][1]
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, _, doc_lang in rows
                if doc_lang == "plain" and not true_labels[doc_id]
            ]
        )
        < 0.2
    )


EDGE_CASES = [
    ((1000, None), False),
    ((1001, ""), False),
    ((1002, random_text("nine", 9)), False),
    ((1003, random_text("ten", 10)), True),
    (
        (
            1004,
            " ".join(
                [
                    random_text("twice", 5),
                    random_text("fill", 40),
                    random_text("twice", 5),
                ]
            ),
        ),
        True,
    ),
    (
        (
            1005,
            " ".join(
                [
                    random_text("twice", 5),
                    random_text("fill", 39),
                    random_text("twice", 5),
                ]
            ),
        ),
        False,
    ),
    ((1006, random_text("long", 30_000), None, None), True),
    ((1007, make_spam_text(1), None), False),
    ((1007, make_spam_text(1), None), False),
    ((1007, make_spam_text(1), "unlabelled"), True),
    ((None, make_spam_text(2), None), False),
    ((None, random_text("unnamed", 30), None), True),
]


@pytest.fixture(scope="module")
def odd_corpus(spark):
    rows = [
        (n, random_text(n, 30) if n % 5 else make_spam_text(n), None)
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (None, 1),
        (1, 1),
        (2, 0),
        (1000, None),
    ]
    rows += [row for row, _ in EDGE_CASES]
    return with_clashing_columns(documents(spark, rows)), labels(
        spark, "quality", label_rows
    )


def test_quality_rules_handle_edge_case_rows(odd_corpus, no_broadcasts):
    docs, labels_df = odd_corpus
    accepted_df = drop_rejected(docs, screen_documents(docs, labels_df))
    assert accepted_df.columns == docs.columns
    expected = [(n, random_text(n, 30)) for n in range(400) if n % 5] + [
        row[:2] for row, is_accepted in EDGE_CASES if is_accepted
    ]
    assert_same_rows(to_sorted_tuples(accepted_df.select("doc_id", "text")), expected)


def test_boosted_trees_learn_feature_interaction_and_match_manual_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    true_labels = ((features[:, 0] > 0.3) != (features[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(features[:2000], true_labels[:2000], trees=30, depth=3)
    probs = model.probabilities(features[2000:])
    assert np.mean((probs > 0.5) == true_labels[2000:]) > 0.97
    for row, prob in zip(features[2000:2020], probs, strict=False):
        margin = model.base
        for columns, thresholds, leaves in zip(
            model.columns, model.thresholds, model.leaves, strict=True
        ):
            node = 0
            while node < len(columns):
                node = 2 * node + (2 if row[columns[node]] > thresholds[node] else 1)
            margin += leaves[node - len(columns)]
        assert prob == pytest.approx(1 / (1 + math.exp(-margin)))


def test_score_quality_handles_edge_case_rows(odd_corpus):
    docs, labels_df = odd_corpus
    scores = score_quality(docs, labels_df, max_training_rows=200).collect()
    assert len(scores) == 400 + len(EDGE_CASES) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 5 > 0)
        for row in scores
        if row.doc_id in range(400)
    )
    assert len({row.score for row in scores if row.doc_id == 1007}) == 1
    assert len({row.score for row in scores if row.doc_id in (1000, 1001)}) == 1


def test_score_quality_without_labels_or_documents(spark):
    empty_labels_df = labels(spark, "quality", [])
    assert [
        row.score
        for row in score_quality(
            documents(spark, [(1, "some text")]), empty_labels_df
        ).collect()
    ] == [0.5]
    assert score_quality(documents(spark, []), empty_labels_df).collect() == []
