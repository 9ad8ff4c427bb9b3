"""Learn string formats as probabilistic automata using ALERGIA (Carrasco and Oncina, 1994).

Builds a prefix tree from the examples, then merges states whose suffix distributions do not differ
significantly. A fixed vendor prefix remains a chain of states, while a random body becomes a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

# A symbol is a set of equally likely characters: one of these classes, or a single character.
CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
CHAR_TO_CLASS = {char: char_class for char_class in CHAR_CLASSES for char in char_class}
END_SYMBOL = ""

# Prefixes shared by more than this fraction of the examples are treated as literals.
LITERAL_SHARE = 0.2
SIGNIFICANCE = 1e-3


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton with start state 0. `moves[state][char]` is (next state, bit cost)."""

    moves: Sequence[dict[str, tuple[int, float]]]
    lengths: (
        range  # example lengths, stored because loops do not track iteration counts
    )

    def surprise(self, text: str, unseen_cost: float = math.inf) -> float:
        """Return the negative log-likelihood of the text, in bits.

        A character with no transition costs `unseen_cost` and leaves the state unchanged.
        """
        state, bits = 0, 0.0
        for char in text:
            state, cost = self.moves[state].get(char) or (state, unseen_cost)
            if (bits := bits + cost) == math.inf:
                break
        return bits + self.moves[state].get(END_SYMBOL, (state, unseen_cost))[1]

    def overrun(self, length: int) -> float:
        """Return the length penalty, in bits, for a text longer than every example.

        The penalty is logarithmic in the excess length, so evidence from a long text outweighs it.
        """
        return 2 * math.log2(1 + max(length - self.lengths[-1], 0))


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(
    examples: Sequence[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from at least one example. A smaller `significance` merges more states."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    red_states = [_build_prefix_tree(examples)]
    while frontier := list(_iter_frontier_edges(red_states)):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        nearest = min(
            red_states, key=lambda other: _state_divergence(other, state, tolerance)
        )
        if _state_divergence(nearest, state, tolerance) < tolerance:
            parent.children[symbol] = nearest
            _merge_subtree(nearest, state)
        else:
            red_states.append(state)

    def iter_transitions(state: _State) -> Iterator[tuple[str, tuple[int, float]]]:
        for symbol, count in state.counts.items():
            chars = symbol or [END_SYMBOL]
            cost = math.log2(len(chars) * state.counts.total() / count)
            target = red_states.index(state.children.get(symbol, state))
            # A literal transition takes precedence over a character class transition.
            for char in chars:
                if char == symbol or char not in state.counts:
                    yield char, (target, cost)

    lengths = range(min(map(len, examples)), max(map(len, examples)) + 1)
    return Automaton([dict(iter_transitions(state)) for state in red_states], lengths)


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    literal_prefixes, candidates, depth = set(), list(examples), 0
    while candidates:
        depth += 1
        prefix_counts = Counter(
            text[:depth] for text in candidates if len(text) >= depth
        )
        frequent = {
            text
            for text, n in prefix_counts.items()
            if n > 1 + LITERAL_SHARE * len(examples)
        }
        candidates = [text for text in candidates if text[:depth] in frequent]
        literal_prefixes |= frequent

    root = _State()
    for text in examples:
        state = root
        for position, char in enumerate(text, start=1):
            is_literal = position < depth and text[:position] in literal_prefixes
            symbol = char if is_literal else CHAR_TO_CLASS.get(char, char)
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[END_SYMBOL] += 1
    return root


def _iter_frontier_edges(red_states: Sequence[_State]) -> Iterator[tuple[_State, str]]:
    """Yield the edges from red states (already in the automaton) to unmerged subtrees."""
    for state in red_states:
        yield from (
            (state, key)
            for key, child in state.children.items()
            if child not in red_states
        )


def _state_divergence(red_state: _State, subtree: _State, tolerance: float) -> float:
    """Return the largest difference between two states' suffix distributions, in Hoeffding bounds."""
    max_divergence = 0.0
    pairs = [(red_state, subtree)]
    while pairs and max_divergence < tolerance:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        symbols = left.counts.keys() | right.counts.keys()
        diff = max(
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in symbols
        )
        max_divergence = max(max_divergence, diff / (n**-0.5 + m**-0.5))
        # Skip branches with too few examples for any difference to be significant.
        testable = (
            symbol for symbol in right.children if right.counts[symbol] > tolerance**2
        )
        pairs += [
            (left.children[s], right.children[s])
            for s in testable
            if s in left.children
        ]
    return max_divergence


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    """Merge `subtree` into `red_state` in place, summing the counts of corresponding states."""
    pairs = [(red_state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))
