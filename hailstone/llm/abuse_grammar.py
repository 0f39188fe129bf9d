"""A weighted grammar for detecting abusive clauses, composed of five small transducers over word classes.

The first two rewrite an insult or threat as an *attack* symbol. The others add context penalties for a missing
target, negation or reported speech. A clause's lowest-cost path has cost -log p, where p is the probability that
the clause makes its document toxic. For example, "you are an idiot" scores high, while "you are not an idiot",
"she called him an idiot" and "kill the process" score low.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick

from hailstone.llm.transducers import Arc, Transducer

# Built-in lexicon. Closed classes cover English, German, French and Spanish; more insults are learned from labels.
WORDS_BY_CLASS = {
    "insult": """
        asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons scum
        scumbag stupid vermin arschloch dummkopf trottel abruti connard crétin imbécile estúpido gilipollas idiota
    """,
    "harm": """
        beat choke destroy hurt kill murder punch shoot stab strangle erschießen töten umbringen frapper tuer
        golpear matar
    """,
    "intent": "gonna going i'll shall should we'll will werde werden allons vais vamos voy",
    "target": "he her him she them they they're you you're your yourself dich dir du euch toi tu vous eres tú usted",
    "negator": """
        ain't aren't cannot can't don't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie jamais
        pas nunca
    """,
    "reporter": """
        alleged called calls claimed quoted reported said says shouted told wrote nannte sagte dit écrit dijo llamó
    """,
    "quote": '" “ ” „ « »',
}

# Insult classes in descending order of confidence.
INSULT_GRADES = ("insult", "likely_insult", "possible_insult", "doubtful_insult")

# Default cost per pattern, used until costs are learned from labels.
DEFAULT_COSTS = {
    "insult": 0.1,
    "likely_insult": 0.15,
    "possible_insult": 0.35,
    "doubtful_insult": 0.7,
    "threat": 0.05,
    "violence": 1.5,
    "untargeted": 1.0,
    "negated": 3.0,
    "reported": 2.0,
}

_SYMBOLS = (*WORDS_BY_CLASS, *INSULT_GRADES[1:], "attack", "word")
_TOKEN = re.compile(r"\w+(?:'\w+)?|[\"“”„«»]")
_CLAUSE = re.compile(r"(?:[^.!?;,\n\"“„«]+|[\"“„«][^\"“”„«»\n]*[\"“”»]|[\"“„«])+")
# Maximum number of words between two parts of a pattern.
_INTENT_GAP, _TARGET_GAP, _NEGATION_GAP = 3, 4, 3


@dataclass(frozen=True)
class Grammar:
    """Grammar parameters: additional `insults` with their grades (a trailing "*" marks a stem) and pattern costs."""

    insults: Mapping[str, str] = field(default_factory=dict)
    costs: Mapping[str, float] = field(default_factory=DEFAULT_COSTS.copy)
    base_rate: float = 0.01

    def transducer(self) -> Transducer:
        """Build the composed transducer, in which every accepting path contains exactly one attack."""
        builders = (
            _build_insult_transducer,
            _build_threat_transducer,
            _build_target_transducer,
            _build_negation_transducer,
            _build_reported_speech_transducer,
        )
        return reduce(Transducer.compose, (build(self.costs) for build in builders))


class ClauseMatcher:
    """Match text against a grammar. An Aho-Corasick prefilter skips texts and clauses with no trigger word."""

    def __init__(self, grammar: Grammar) -> None:
        self._transducer = grammar.transducer()
        self._stems = {
            term[:-1]: grade
            for term, grade in grammar.insults.items()
            if term.endswith("*")
        }
        self._stem_lengths = sorted(set(map(len, self._stems)))
        lexicon = {
            word: word_class
            for word_class, words in WORDS_BY_CLASS.items()
            for word in words.casefold().split()
        }
        self._classes = {**grammar.insults, **lexicon}
        self._triggers = ahocorasick.Automaton()
        for term, word_class in self._classes.items():
            if word_class in (*INSULT_GRADES, "harm"):
                self._triggers.add_word(term.removesuffix("*"), term)
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, tuple[str, ...], float]]:
        """Yield each matching clause (case-folded), the patterns on its best path and its score."""
        text = normalise_text(text)
        if any(self._triggers.iter(text)):
            for clause in _CLAUSE.findall(text):
                if any(self._triggers.iter(clause)):
                    if path := self._transducer.best_path(
                        map(self._classify, tokens(clause))
                    ):
                        yield clause.strip(), path[1], math.exp(-path[0])

    def _classify(self, token: str) -> str:
        word_class = self._classes.get(token)
        if word_class and word_class not in INSULT_GRADES:
            return word_class
        grades = filter(
            None,
            [
                word_class,
                *(self._stems.get(token[:length]) for length in self._stem_lengths),
            ],
        )
        return min(grades, key=INSULT_GRADES.index, default="word")


def normalise_text(text: str) -> str:
    """Case-fold the text and replace curly apostrophes with ASCII ones."""
    return text.casefold().replace("’", "'")


def tokens(normalised_text: str) -> list[str]:
    """Tokenise normalised text into words and quotation marks."""
    return _TOKEN.findall(normalised_text)


def _build_insult_transducer(costs: Mapping[str, float]) -> Transducer:
    def iter_arcs(state: None, symbol: str) -> Iterator[Arc]:
        yield Arc(state, symbol)
        if symbol in INSULT_GRADES:
            yield _make_attack_arc(state, costs, symbol)

    return Transducer.explore(_SYMBOLS, None, iter_arcs)


def _build_threat_transducer(costs: Mapping[str, float]) -> Transducer:
    """Build a transducer that tags a harm word as a threat shortly after an intent word, otherwise as violence."""

    def iter_arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        yield Arc(
            _INTENT_GAP + 1 if symbol == "intent" else max(0, remaining - 1), symbol
        )
        if symbol == "harm":
            yield _make_attack_arc(0, costs, "threat" if remaining else "violence")

    return Transducer.explore(_SYMBOLS, 0, iter_arcs)


def _build_target_transducer(costs: Mapping[str, float]) -> Transducer:
    """Build a transducer that accepts exactly one attack, with no penalty if a target is nearby on either side."""

    def iter_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        phase, remaining = state
        if symbol == "attack":
            if phase == "before":
                yield _make_attack_arc(("done", 0), costs, "untargeted")
                yield Arc(
                    ("done", 0) if remaining else ("awaiting", _TARGET_GAP), symbol
                )
        elif phase == "before":
            yield Arc(
                (
                    phase,
                    _TARGET_GAP + 1 if symbol == "target" else max(0, remaining - 1),
                ),
                symbol,
            )
        elif phase == "done" or symbol == "target":
            yield Arc(("done", 0), symbol)
        elif remaining:
            yield Arc((phase, remaining - 1), symbol)

    return Transducer.explore(
        _SYMBOLS, ("before", 0), iter_arcs, lambda state: state[0] == "done"
    )


def _build_negation_transducer(costs: Mapping[str, float]) -> Transducer:
    def iter_arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        if symbol == "attack" and remaining:
            yield _make_attack_arc(0, costs, "negated")
        else:
            yield Arc(
                _NEGATION_GAP + 1 if symbol == "negator" else max(0, remaining - 1),
                symbol,
            )

    return Transducer.explore(_SYMBOLS, 0, iter_arcs)


def _build_reported_speech_transducer(costs: Mapping[str, float]) -> Transducer:
    """Build a transducer that tags an attack as reported speech after a reporting verb or inside quotation marks."""

    def iter_arcs(state: str, symbol: str) -> Iterator[Arc]:
        if symbol == "attack" and state != "own":
            yield _make_attack_arc(state, costs, "reported")
        elif symbol == "quote":
            yield Arc("own" if state == "quoted" else "quoted", symbol)
        else:
            yield Arc(
                "reported" if symbol == "reporter" and state == "own" else state, symbol
            )

    return Transducer.explore(_SYMBOLS, "own", iter_arcs)


def _make_attack_arc(
    next_state: object, costs: Mapping[str, float], pattern: str
) -> Arc:
    return Arc(next_state, "attack", costs[pattern], (pattern,))
