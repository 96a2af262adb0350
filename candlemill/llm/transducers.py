"""Weighted finite-state transducers that consume and emit one symbol per transition.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple, Self

State = Hashable


class Arc(NamedTuple):
    """A weighted transition to ``target`` that emits ``output``."""

    target: State
    output: str
    weight: float = 1.0


class Transducer:
    """Transition tables for all states reachable from ``starts`` via ``transition`` over ``alphabet``.

    ``final_weight`` returns the weight of ending in a state; zero marks a non-accepting state.
    """

    def __init__(
        self,
        alphabet: Iterable[str],
        starts: Iterable[State],
        transition: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda _state: 1.0,
    ) -> None:
        self.alphabet = tuple(alphabet)
        self.starts = tuple(starts)
        self.arcs: dict[State, dict[str, tuple[Arc, ...]]] = {}
        stack = list(self.starts)
        while stack:
            state = stack.pop()
            if state not in self.arcs:
                self.arcs[state] = {
                    symbol: tuple(transition(state, symbol)) for symbol in self.alphabet
                }
                stack += [
                    arc.target for arcs in self.arcs[state].values() for arc in arcs
                ]
        self.finals = {state: float(final_weight(state)) for state in self.arcs}

    def union(self, other: Self) -> Self:
        """Return a transducer with the paths of both this transducer and ``other``."""
        transducers = (self, other)

        def transition(state: tuple[int, State], symbol: str) -> list[Arc]:
            index, inner_state = state
            return [
                arc._replace(target=(index, arc.target))
                for arc in transducers[index].arcs[inner_state][symbol]
            ]

        starts = [
            (index, start)
            for index, transducer in enumerate(transducers)
            for start in transducer.starts
        ]
        return type(self)(
            self.alphabet,
            starts,
            transition,
            lambda state: transducers[state[0]].finals[state[1]],
        )

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[State, State], symbol: str) -> list[Arc]:
            return [
                Arc(
                    (first.target, second.target),
                    second.output,
                    first.weight * second.weight,
                )
                for first in self.arcs[state[0]][symbol]
                for second in other.arcs[state[1]][first.output]
            ]

        starts = [(first, second) for first in self.starts for second in other.starts]
        return type(self)(
            self.alphabet,
            starts,
            transition,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def weights_of(self, output: str, symbols: Sequence[str]) -> dict[int, float]:
        """Map positions in ``symbols`` to the total weight of the accepting paths that emit ``output`` there.

        Uses the forward-backward algorithm, so it runs in linear time regardless of the number of paths.
        """
        forward = [dict.fromkeys(self.starts, 1.0)]
        for symbol in symbols:
            next_forward = defaultdict(float)
            for state, weight in forward[-1].items():
                for arc in self.arcs[state][symbol]:
                    next_forward[arc.target] += weight * arc.weight
            forward.append(next_forward)

        output_weights = defaultdict(float)
        backward = self.finals
        for position in reversed(range(len(symbols))):
            current_backward = dict.fromkeys(forward[position], 0.0)
            for state, weight in forward[position].items():
                for arc in self.arcs[state][symbols[position]]:
                    suffix_weight = arc.weight * backward[arc.target]
                    current_backward[state] += suffix_weight
                    if suffix_weight and arc.output == output:
                        output_weights[position] += weight * suffix_weight
            backward = current_backward
        return dict(output_weights)
