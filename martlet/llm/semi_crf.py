"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

The model splits a token sequence into labelled segments of bounded length. Each segment is scored
using segment-level features, and each label transition is scored too. Label 0 marks a single token
outside any entity.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, count
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
IMPOSSIBLE_SCORE = -1e9

EPOCHS = 4
BATCH_EXAMPLES = 32
LEARNING_RATE = 0.6
WEIGHT_DECAY = 1e-3
MIN_EXAMPLES_PER_FEATURE = 3

# Features of the candidate segments ending at one token, keyed by segment length in tokens.
# Every segment has the same number of features.
Candidates = dict[int, Sequence[str]]


class Segment(NamedTuple):
    start: int
    stop: int
    label: int


class Example(NamedTuple):
    """A training sequence: the candidate segments at each token and the gold entities among them."""

    candidates: Sequence[Candidates]
    entities: Sequence[Segment]


@dataclass(frozen=True)
class SemiMarkovCrf:
    features: dict[
        str, int
    ]  # name -> row of `weights`; a rare nth feature falls back to row n
    weights: np.ndarray  # indexed by [feature, entity label - 1]
    transitions: np.ndarray  # indexed by [previous label, next label]

    def segment(self, tokens: Iterable[Candidates]) -> list[Segment]:
        """Return the entities on the Viterbi path, decoding boundaries and labels jointly."""
        labels = np.arange(len(self.transitions))
        entry_scores = [self.transitions[OUTSIDE]]
        backpointers = [0 * labels]
        lengths = []
        end_scores = entry_scores[0]
        for candidates in tokens:
            end_scores = np.full(len(labels), IMPOSSIBLE_SCORE)
            best_lengths = np.ones(len(labels), int)
            end_scores[OUTSIDE] = entry_scores[-1][OUTSIDE]
            if candidates:
                scores = self.weights[self._rows(candidates.values())].sum(axis=1)
                scores += [entry_scores[-size][1:] for size in candidates]
                end_scores[1:] = scores.max(axis=0)
                best_lengths[1:] = np.take(list(candidates), scores.argmax(axis=0))
            next_scores = end_scores[:, None] + self.transitions
            backpointers.append(next_scores.argmax(axis=0))
            entry_scores.append(next_scores[backpointers[-1], labels])
            lengths.append(best_lengths)

        entities = []
        stop = len(lengths)
        label = int(end_scores.argmax())
        while stop:
            start = stop - int(lengths[stop - 1][label])
            if label != OUTSIDE:
                entities.append(Segment(start, stop, label))
            stop = start
            label = int(backpointers[start][label])
        return entities[::-1]

    def _rows(self, segments: Iterable[Sequence[str]]) -> np.ndarray:
        return np.array(
            [list(map(self.features.get, names, count())) for names in segments]
        )


class _Lattice(NamedTuple):
    """An example encoded as arrays with one entry per candidate, plus gold transition counts."""

    tokens: int
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    changes: np.ndarray


def fit(examples: Sequence[Example], label_count: int, seed: int = 0) -> SemiMarkovCrf:
    """Fit the model by maximum likelihood using AdaGrad. `label_count` includes label 0."""
    examples = [example for example in examples if any(example.candidates)]
    feature_counts, features_per_segment = Counter(), 0
    for example in examples:
        segments = [names for token in example.candidates for names in token.values()]
        feature_counts.update({name for names in segments for name in names})
        features_per_segment = len(segments[0])
    vocabulary = sorted(
        name
        for name, freq in feature_counts.items()
        if freq >= MIN_EXAMPLES_PER_FEATURE
    )
    model = SemiMarkovCrf(
        features={
            name: row for row, name in enumerate(vocabulary, start=features_per_segment)
        },
        weights=np.zeros((features_per_segment + len(vocabulary), label_count - 1)),
        transitions=np.zeros((label_count, label_count)),
    )
    lattices = [_build_lattice(model, example) for example in examples]
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for batch in batched(rng.permutation(len(lattices)), BATCH_EXAMPLES):
            gradients = _gradients(model, [lattices[idx] for idx in batch])
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient -= WEIGHT_DECAY * param
                accumulator += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _build_lattice(model: SemiMarkovCrf, example: Example) -> _Lattice:
    num_tokens = len(example.candidates)
    spans = [
        (stop - n, stop)
        for stop, sizes in enumerate(example.candidates, 1)
        for n in sizes
    ]
    gold_labels = {(start, stop): label for start, stop, label in example.entities}
    entities_by_start = {entity.start: entity for entity in example.entities}
    transition_counts = np.zeros_like(model.transitions)
    previous = Segment(0, 0, OUTSIDE)
    while (start := previous.stop) < num_tokens:
        current = entities_by_start.get(start, Segment(start, start + 1, OUTSIDE))
        transition_counts[previous.label, current.label] += 1
        previous = current
    starts, stops = np.array(spans).T
    feature_idx = model._rows(
        names for token in example.candidates for names in token.values()
    )
    labels = np.array([gold_labels.get(span, OUTSIDE) for span in spans])
    return _Lattice(
        num_tokens, starts, stops - starts, feature_idx, labels, transition_counts
    )


def _gradients(
    model: SemiMarkovCrf, batch: Sequence[_Lattice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute observed minus expected feature and transition counts using forward-backward."""
    token_counts, *candidate_arrays, transition_counts = zip(*batch, strict=True)
    starts, lengths, feature_idx, labels = map(np.concatenate, candidate_arrays)
    batch_idx = np.arange(len(batch))
    token_counts = np.array(token_counts)
    example_idx = np.repeat(batch_idx, [len(lattice.starts) for lattice in batch])
    max_tokens = token_counts.max()
    max_segment_len = lengths.max()
    label_count = len(model.transitions)

    # Segment scores, indexed by [start token, length - 1, example, label].
    scores = np.full(
        (max_tokens, max_segment_len, len(batch), label_count), IMPOSSIBLE_SCORE
    )
    scores[:, 0, :, OUTSIDE] = 0
    scores[starts, lengths - 1, example_idx, 1:] = model.weights[feature_idx].sum(
        axis=1
    )

    # Forward and backward log scores at segment ends and starts, by [boundary, example, label].
    alpha_end, alpha_start, beta_end, beta_start = np.full(
        (4, max_tokens + 1, *scores.shape[2:]), IMPOSSIBLE_SCORE
    )
    alpha_end[0, :, OUTSIDE] = 0
    for pos in range(max_tokens):
        alpha_start[pos] = _logsumexp(
            alpha_end[pos][:, :, None] + model.transitions, axis=1
        )
        lookback = np.arange(min(max_segment_len, pos + 1))
        alpha_end[pos + 1] = _logsumexp(
            alpha_start[pos - lookback] + scores[pos - lookback, lookback], axis=0
        )
    beta_end[token_counts, batch_idx] = 0
    for pos in reversed(range(max_tokens)):
        lookahead = np.arange(min(max_segment_len, max_tokens - pos))
        beta_start[pos] = _logsumexp(
            scores[pos, lookahead] + beta_end[pos + 1 + lookahead], axis=0
        )
        next_scores = _logsumexp(
            beta_start[pos][:, None, :] + model.transitions, axis=2
        )
        beta_end[pos, pos < token_counts] = next_scores[pos < token_counts]
    log_z = _logsumexp(alpha_end[token_counts, batch_idx], axis=1)[:, None]

    prefix_scores = (
        alpha_start[starts, example_idx] + scores[starts, lengths - 1, example_idx]
    )
    marginals = np.exp(
        prefix_scores + beta_end[starts + lengths, example_idx] - log_z[example_idx]
    )
    weight_gradient = np.zeros_like(model.weights)
    np.add.at(
        weight_gradient,
        feature_idx,
        (np.eye(label_count)[labels] - marginals)[:, None, 1:],
    )
    transition_log_probs = (
        (alpha_end - log_z)[..., None] + model.transitions + beta_start[:, :, None, :]
    )
    return weight_gradient, sum(transition_counts) - np.exp(transition_log_probs).sum(
        axis=(0, 1)
    )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    maxima = values.max(axis, keepdims=True)
    return np.log(np.exp(np.maximum(values - maxima, -50)).sum(axis)) + maxima.squeeze(
        axis
    )
