"""Tests for toxicity scoring. All insults and threats in this file are synthetic test data."""

import pytest

from hailstone.llm.abuse_grammar import DEFAULT_COSTS, ClauseMatcher, Grammar
from hailstone.llm.toxicity import fit_grammar, score_toxicity
from hailstone.llm.transducers import Arc, Transducer
from tests.llm.samples import documents, labels, random_text, with_clashing_columns


def test_composed_transducer_finds_lowest_cost_path():
    rewriter = Transducer.explore(
        "ab", 0, lambda state, symbol: [Arc(0, symbol), Arc(0, "b", 1.0, ("changed",))]
    )
    scorer = Transducer.explore(
        "ab",
        0,
        lambda parity, symbol: [
            Arc(1 - parity, symbol, 3.0 * parity * (symbol == "a"))
        ],
        bool,
    )
    assert rewriter.compose(scorer).best_path("aaa") == (1.0, ("changed",))
    assert rewriter.compose(scorer).best_path("aa") is None


@pytest.mark.parametrize(
    ("text", "patterns", "is_toxic"),
    [
        ("You are an IDIOT!", {"insult"}, True),
        ("What a moron you are", {"insult"}, True),
        ("I’ll find and hurt you", {"threat"}, True),
        ("It is not far, you idiot", {"insult"}, True),
        ('He said "hello" to you fool', {"insult"}, True),
        ("you zorblings", {"insult"}, True),
        ("You are not an idiot.", {"insult", "negated"}, False),
        ("I will never hurt you", {"threat", "negated"}, False),
        ("She called him an idiot.", {"insult", "reported"}, False),
        ('The note read: "Go away, you idiot."', {"insult", "reported"}, False),
        ("A stupid mistake. You fixed it.", {"insult", "untargeted"}, False),
        ("Kill the process", {"violence", "untargeted"}, False),
    ],
)
def test_clauses_are_scored_by_matched_patterns(text, patterns, is_toxic):
    [(_, matched_patterns, score)] = ClauseMatcher(
        Grammar({"zorb*": "insult"})
    ).matches(text)
    assert (set(matched_patterns), score >= 0.5) == (patterns, is_toxic)


def test_matcher_respects_word_boundaries():
    assert not list(
        ClauseMatcher(Grammar({"zorb*": "insult"})).matches(
            "Your skill is foolproof, you azorb."
        )
    )


def test_learned_insults_and_costs_generalize_to_unlabelled_documents(spark):
    def make_text(n):
        # "grawl" is harmless, but most documents that contain it are toxic for another reason.
        remark = {
            0: f"quux{random_text(n, 1)} grawl",
            1: "snerg grawl",
            2: "they said you are a fool",
        }.get(n % 5, "fine")
        return f"{random_text(n, 20)}. {remark}{' grawl' * (n % 25 == 4)}. {random_text(-n, 20)}"

    docs = with_clashing_columns(
        documents(
            spark,
            [(n, make_text(n)) for n in range(500)] + [(0, make_text(0)), (None, None)],
        )
    )
    labels_df = labels(
        spark,
        "toxic",
        [(n, int(n % 5 < 2)) for n in range(400)] + [(3, 1), (None, 1), (401, None)],
    )
    grammar = fit_grammar(docs, labels_df, max_training_rows=300)
    assert grammar.insults["quux*"] == grammar.insults["snerg"] == "likely_insult"
    assert grammar.insults["grawl"] == "possible_insult"
    assert grammar.costs["untargeted"] < DEFAULT_COSTS["untargeted"]
    assert grammar.costs["reported"] > DEFAULT_COSTS["reported"]
    scores = score_toxicity(docs.filter("doc_id >= 400"), grammar).collect()
    assert [row.score >= 0.5 for row in scores] == [
        row.doc_id % 5 < 2 for row in scores
    ]


def test_learns_all_predictive_terms_without_vocabulary_limit(spark):
    # Synthetic insults that appear only in the toxic documents.
    insults = set(random_text("insults", 12_000, "bcgjkqvwxz").split())
    docs = documents(
        spark,
        [
            (n, " ".join(sorted(insults)) if n < 6 else random_text(n, 20))
            for n in range(12)
        ],
    )
    grammar = fit_grammar(
        docs, labels(spark, "toxic", [(n, int(n < 6)) for n in range(12)])
    )
    assert len(insults & grammar.insults.keys()) == len(insults) > 10_000


def test_scores_edge_case_rows_without_labels(spark):
    rows = [
        (1, None, None, None),
        (2, ""),
        (None, "you fool"),
        (3, "you fool"),
        (3, "you fool"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, random_text(4, 30_000, "xyz") + " you fool")])
    )
    grammar = fit_grammar(docs, labels(spark, "toxic", []))
    assert grammar == Grammar()
    scores = sorted(
        round(row.score, 2) for row in score_toxicity(docs, grammar).collect()
    )
    assert scores == [0.01, 0.01, 0.91, 0.91, 0.91, 0.91]


def test_only_non_toxic_labels_or_no_documents(spark):
    labels_df = labels(spark, "toxic", [(1, 0)])
    grammar = fit_grammar(documents(spark, [(1, None)]), labels_df)
    assert grammar.insults == {} and grammar.costs == pytest.approx(DEFAULT_COSTS)
    assert (
        score_toxicity(
            documents(spark, []), fit_grammar(documents(spark, []), labels_df)
        ).collect()
        == []
    )
