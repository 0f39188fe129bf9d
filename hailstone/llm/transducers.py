"""Weighted finite-state transducers that emit one output symbol per input symbol. Costs are summed along a path."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to state `target` that emits `output`. `marks` holds the names of the patterns it represents."""

    target: Hashable
    output: str
    cost: float = 0.0
    marks: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state ids, where 0 is the start state. `arcs` is keyed by state and input symbol."""

    alphabet: Sequence[str]
    arcs: dict[tuple[int, str], list[Arc]]
    accepting: frozenset[int]

    @staticmethod
    def explore(
        alphabet: Sequence[str],
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        is_accepting: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer by breadth-first search over the states reachable from `start` via `get_arcs`."""
        states = [start]
        state_ids = {start: 0}
        arcs = defaultdict(list)
        for state in states:
            for symbol in alphabet:
                for arc in get_arcs(state, symbol):
                    if state_ids.setdefault(arc.target, len(states)) == len(states):
                        states.append(arc.target)
                    arcs[state_ids[state], symbol].append(
                        arc._replace(target=state_ids[arc.target])
                    )
        return Transducer(
            alphabet,
            dict(arcs),
            frozenset(state_ids[state] for state in states if is_accepting(state)),
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that applies this transducer and feeds its output into `other`."""

        def get_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for left in self.arcs.get((state[0], symbol), ()):
                for right in other.arcs.get((state[1], left.output), ()):
                    yield Arc(
                        (left.target, right.target),
                        right.output,
                        left.cost + right.cost,
                        left.marks + right.marks,
                    )

        accepting_pairs = set(product(self.accepting, other.accepting))
        return Transducer.explore(
            self.alphabet, (0, 0), get_arcs, accepting_pairs.__contains__
        )

    def best_path(self, symbols: Iterable[str]) -> tuple[float, tuple[str, ...]] | None:
        """Return the cost and marks of the lowest-cost path that accepts `symbols` (Viterbi), or None if there is none."""
        paths = {0: (0.0, ())}
        for symbol in symbols:
            next_paths = {}
            for state, (cost, marks) in paths.items():
                for arc in self.arcs.get((state, symbol), ()):
                    path = cost + arc.cost, marks + arc.marks
                    next_paths[arc.target] = min(path, next_paths.get(arc.target, path))
            paths = next_paths
        return min(
            (path for state, path in paths.items() if state in self.accepting),
            default=None,
        )
