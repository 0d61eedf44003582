"""A character-level BiLSTM tagger with a linear-chain CRF, implemented in NumPy.

The network processes every character of a corpus, so it is optimized for throughput: few hidden
units, clipped activations instead of sigmoid and tanh, and hundreds of windows per batch. Arrays
have the batch of windows on the last axis and the two directions on the first.

Tags follow the BIO scheme. Tag 0 is "outside" and its score is fixed at zero. Kind k has begin tag
2k + 1 and inside tag 2k + 2. Every text is assumed to start and end in the "outside" state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from partlife.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

_EMBEDDING = 6
_CORE, _MARGIN = 400, 24
_WINDOWS_AT_ONCE = 1024
# Approximate characters per training step, split into windows that fit the longest span.
_TRAINING_CHARACTERS = 4096
_LEAST_WINDOW, _LEAST_WINDOWS = 64, 8
_LEARNING_RATE = 0.02
_OUTSIDE_PENALTY = 0.3
# Fraction of the gradient propagated through saturated gates, so they can recover.
_LEAK = 0.02

# Symbols are ASCII codes. Letters are lowercased, digits map to "0", and all non-ASCII characters
# share one symbol.
_NOTHING, _NON_ASCII = 0, 128
_SYMBOL_TABLE = np.array(
    [
        ord("0" if chr(code).isdigit() else chr(code).lower())
        for code in range(_NON_ASCII + 1)
    ],
    "u1",
)


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @property
    def units(self) -> int:
        return self.gates.shape[1] // 4


@dataclass(frozen=True)
class Tagger:
    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in each text's highest-scoring tag sequence.

        Texts are scored in overlapping windows. Each character uses the scores from the window
        whose core contains it. Decoding runs across windows, so spans are never truncated.
        """
        predictions = [[] for _ in texts]
        if not predictions:
            return predictions
        lengths = np.array([len(text) for text in texts])
        window_counts = lengths // _CORE + 1
        offsets = _CORE * lengths_to_offsets(window_counts)
        windows = _build_windows(texts, window_counts)
        scores = [
            _compute_core_scores(self.weights, windows[i : i + _WINDOWS_AT_ONCE])
            for i in range(0, len(windows), _WINDOWS_AT_ONCE)
        ]
        is_candidate = _in_gainful_stretch(scores, self.weights.transitions)
        is_candidate[
            concat_ranges(offsets[:-1] + lengths, np.diff(offsets) - lengths)
        ] = False
        starts, ends = find_true_runs(is_candidate)
        positions = concat_ranges(starts, ends - starts)
        tags = viterbi_decode(
            _gather_scores(scores, positions), ends - starts, self.weights.transitions
        )

        positions = positions[tags > 0]
        tags = tags[tags > 0]
        kinds, is_begin = (tags - 1) // 2, tags % 2 == 1
        is_begin |= (np.diff(positions, prepend=-2) > 1) | (
            np.diff(kinds, prepend=-1) != 0
        )
        text_indices = np.searchsorted(offsets, positions[is_begin], "right") - 1
        starts = positions[is_begin] - offsets[text_indices]
        ends = positions[np.roll(is_begin, -1)] + 1 - offsets[text_indices]
        for index, kind, start, end in zip(
            text_indices, kinds[is_begin], starts.tolist(), ends.tolist()
        ):
            predictions[index].append(Span(self.kinds[kind], start, end))
        return predictions


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    steps: int = 700,
    seed: int = 0,
    units: int = 9,
) -> Tagger:
    """Train a tagger with Adam on random windows, maximizing the likelihood of the labelled spans.

    Windows are 20% longer than the longest span, so spans of any length can be learned. More hidden
    `units` per direction can distinguish more kinds, at a higher compute cost per character.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    if not kinds:
        raise ValueError("There are no labelled spans to learn from")
    rng = np.random.default_rng(seed)
    symbols, tags = _build_training_stream(examples, kinds)
    max_span = max(span.end - span.start for _, spans in examples for span in spans)
    batches = _sample_training_windows(
        symbols, tags, max(_LEAST_WINDOW, max_span * 6 // 5), rng
    )
    weights = _init_weights(2 * len(kinds), rng, units)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = compute_loss_and_gradients(weights, *next(batches))[1]
        clip_scale = 1 / max(1.0, np.sqrt(sum(np.sum(grad**2) for grad in gradients)))
        learning_rate = _LEARNING_RATE * min(1, step / 20, 2 * (1 - step / steps))
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (clip_scale * gradient - m)
            v += 0.02 * ((clip_scale * gradient) ** 2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return Tagger(kinds, weights)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of concatenated sequences, returning one tag per row of `scores`."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best = np.full((len(lengths), len(transitions)), -np.inf)
    best[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for step, count in enumerate(active_counts):
        rows = starts[:count] + step
        candidates = best[:count, :, None] + transitions
        backpointers[rows], best[:count] = (
            candidates.argmax(axis=1),
            candidates.max(axis=1) + scores[rows],
        )
    tags = np.empty(len(scores), np.int64)
    current = (best + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        rows = starts[:count] + step
        tags[rows] = current[:count]
        current[:count] = backpointers[rows, tags[rows]]
    return tags


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray, leak: float = _LEAK
) -> tuple[float, Weights]:
    """Compute the loss and its gradients using backpropagation through time.

    The loss is the negative log-likelihood of `tags` plus a penalty on high scores outside spans.
    The CRF alone would allow such scores wherever its transitions outweigh them, which would
    prevent the decoder from cheaply pruning plain text.
    """
    history = [
        tuple(buf.copy() for buf in state)
        for state in _iter_lstm_steps(weights, symbols)
    ]
    states, gates, cells, _ = map(np.stack, zip(*history))
    logits = weights.output @ states[:, :, _EMBEDDING:]
    scores = np.pad(logits[:, 0] + logits[::-1, 1], ((0, 0), (1, 0), (0, 0)))
    loss, d_scores, d_transitions = _compute_crf_gradients(
        scores, tags, weights.transitions
    )
    odds = np.exp(scores[:, 1:], dtype=np.float64) * (tags == 0)[:, None]
    loss += _OUTSIDE_PENALTY * np.log1p(odds).sum()
    d_scores[:, 1:] += _OUTSIDE_PENALTY * odds / (1 + odds)

    inputs, units = states.copy(), weights.units
    inputs[:, :, _EMBEDDING:-1] = _shift_states(states[:, :, _EMBEDDING:-1])
    d_logits = np.stack([d_scores, d_scores[::-1]], axis=1)[:, :, 1:].astype(
        cells.dtype
    )
    d_hidden = weights.output[:, :, :-1].mT @ d_logits
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    is_unsaturated = (gates < 1) & (gates > np.repeat([0, 0, 0, -1], units)[:, None])
    d_gates = np.concatenate(
        [candidate, _shift_states(cells), cells, input_gate], axis=2
    )
    d_gates *= np.maximum(is_unsaturated, leak, dtype=cells.dtype)
    cell_slopes = np.maximum(np.abs(cells) < 1, leak, dtype=cells.dtype)

    d_inputs = np.empty_like(inputs)
    d_cell = 0
    d_hidden_next = 0
    for step in reversed(range(len(symbols))):
        d_output = d_hidden[step] + d_hidden_next
        d_cell = (d_cell + d_output * output_gate[step]) * cell_slopes[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_output, d_cell], axis=1)
        d_inputs[step] = weights.gates.mT @ d_gates[step]
        d_cell = d_cell * forget_gate[step]
        d_hidden_next = d_inputs[step, :, _EMBEDDING:-1]

    d_embedded = d_inputs[:, 0, :_EMBEDDING] + d_inputs[::-1, 1, :_EMBEDDING]
    d_embedding = [
        np.bincount(symbols.ravel(), d_embedded[:, row].ravel(), len(_SYMBOL_TABLE))
        for row in range(_EMBEDDING)
    ]
    d_output = (d_logits @ states[:, :, _EMBEDDING:].mT).sum(axis=0)
    d_gate_weights = (d_gates @ inputs.mT).sum(axis=0)
    return loss, Weights(np.array(d_embedding), d_gate_weights, d_output, d_transitions)


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


def _build_windows(texts: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Split texts into windows with non-overlapping cores and a context margin on each side."""
    offsets = lengths_to_offsets(counts * _CORE + 2 * _MARGIN)
    stream = np.full(offsets[-1], _NOTHING, np.uint8)
    for start, text in zip(offsets + _MARGIN, texts):
        stream[start : start + len(text)] = _symbols(text)
    starts = np.repeat(offsets[:-1], counts) + _CORE * concat_ranges(0, counts)
    return sliding_window_view(stream, _CORE + 2 * _MARGIN)[starts]


def _iter_lstm_steps(
    weights: Weights, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both LSTM directions one character at a time, yielding buffers the next step overwrites.

    Yields the state (character embedding, new hidden state, and a constant 1 for the bias), the
    gate activations, the cell states, and the previous character's tag logits, which are computed
    in the same matrix multiplication as the gates.
    """
    batch_size = symbols.shape[1]
    dtype = weights.gates.dtype
    units = weights.units
    output_weights = np.pad(weights.output, ((0, 0), (0, 0), (_EMBEDDING, 0)))
    fused_weights = np.concatenate([weights.gates, output_weights], axis=1)
    projections = np.empty((2, fused_weights.shape[1], batch_size), dtype)
    cells = np.zeros((2, units, batch_size), dtype)
    state = np.zeros((2, _EMBEDDING + units + 1, batch_size), dtype)
    state[:, -1] = 1
    gates, logits = np.split(projections, [4 * units], axis=1)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    control_gates = gates[:, : 3 * units]
    hidden = state[:, _EMBEDDING:-1]
    for forward, backward in zip(symbols, symbols[::-1]):
        weights.embedding.take(forward, axis=1, out=state[0, :_EMBEDDING], mode="clip")
        weights.embedding.take(backward, axis=1, out=state[1, :_EMBEDDING], mode="clip")
        np.matmul(fused_weights, state, out=projections)
        control_gates.clip(0, 1, out=control_gates)
        candidate.clip(-1, 1, out=candidate)
        cells *= forget_gate
        cells += np.multiply(input_gate, candidate, out=hidden)
        cells.clip(-1, 1, out=cells)
        np.multiply(output_gate, cells, out=hidden)
        yield state, gates, cells, logits


def _compute_core_scores(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return emission scores for all tags except "outside", shaped (core position, tag, window)."""
    symbols = np.ascontiguousarray(windows.T, np.intp)
    scores = np.zeros((len(symbols), weights.output.shape[1], len(windows)), np.float32)
    for position, (*_, (forward, backward)) in enumerate(
        _iter_lstm_steps(weights, symbols), -1
    ):
        scores[position] += forward
        scores[-1 - position] += backward
    return scores[_MARGIN:-_MARGIN]


def _gather_scores(scores: list[np.ndarray], positions: np.ndarray) -> np.ndarray:
    """Gather all tag scores at `positions`, which are ascending offsets into the joined cores."""
    batch, window = np.divmod(positions // _CORE, _WINDOWS_AT_ONCE)
    splits = np.split(
        np.arange(len(positions)), np.searchsorted(batch, range(1, len(scores)))
    )
    rows = [
        batch_scores[positions[idx] % _CORE, :, window[idx]]
        for batch_scores, idx in zip(scores, splits)
    ]
    return np.pad(np.concatenate(rows), ((0, 0), (1, 0)))


def _in_gainful_stretch(
    scores: list[np.ndarray], transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of positions that could belong to a span and therefore need decoding.

    A position's gain over "outside" is bounded by its best emission score plus the maximum
    transition gain per position. If no range containing it has a non-negative total gain, the best
    path is provably "outside" there and Viterbi can skip it.
    """
    transition_gain = _max_gain_per_position(transitions - transitions[0, 0])
    gains = [
        (batch_scores.max(axis=1) + transition_gain).T.ravel()
        for batch_scores in scores
    ]
    totals = np.concatenate([[0], *gains], dtype=np.float64)
    np.cumsum(totals, out=totals)
    return np.maximum.accumulate(totals[:0:-1])[::-1] >= np.minimum.accumulate(
        totals[:-1]
    )


def _max_gain_per_position(transitions: np.ndarray) -> float:
    """Return an upper bound on the mean transition score per position.

    Any path decomposes into simple cycles and segments that leave and return to "outside", so the
    bound is the maximum mean over those.
    """
    entering = transitions[0, 1:, None]
    inner = transitions[1:, 1:]
    leaving = transitions[1:, 0]
    path_scores = np.where(np.eye(len(inner)), 0, -np.inf)
    means = []
    for path_length in range(1, len(inner) + 1):
        means.append((entering + path_scores + leaving).max() / path_length)
        path_scores = (path_scores[:, :, None] + inner).max(axis=1)
        means.append(path_scores.diagonal().max() / path_length)
    return float(max(means))


def _shift_states(states: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(states[:1]), states[:-1]])


def _compute_crf_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    tag_count, batch_size = scores.shape[1:]
    outside = np.eye(tag_count)[:, [0] * batch_size]
    emissions = np.concatenate([[outside], np.exp(scores, dtype=np.float64), [outside]])
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    scales = np.ones((len(emissions), 1, batch_size))
    for step in range(1, len(emissions)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    emissions /= scales
    for step in range(len(emissions) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (emissions[step] * beta[step])

    targets = np.eye(tag_count)[np.pad(tags, ((1, 1), (0, 0)))].mT
    true_counts = (targets[:-1] @ targets[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (alpha[:-1] @ (emissions * beta)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - np.sum(targets[1:-1] * scores)
        - np.sum(true_counts * transitions)
    )
    return loss, (alpha * beta - targets)[1:-1], expected_counts - true_counts


def _init_weights(tag_count: int, rng: np.random.Generator, units: int = 9) -> Weights:
    embedding = rng.normal(0, 0.7, (_EMBEDDING, len(_SYMBOL_TABLE)))
    # Initialize letters with similar embeddings so that training generalizes across them.
    letters = [*range(ord("a"), ord("z") + 1), _NON_ASCII]
    embedding[:, letters] = embedding[:, [_NON_ASCII]] + 0.1 * embedding[:, letters]
    gates = rng.normal(0, 0.08, (2, 4 * units, _EMBEDDING + units + 1))
    gates[:, 3 * units :] *= 3
    forget_bias = np.linspace(0.3, 0.9, units)
    gates[:, :, -1] = np.concatenate(
        [1 - forget_bias, forget_bias, [0.7] * units, [0] * units]
    )
    output = rng.normal(0, 0.3, (2, tag_count, units + 1))
    output[:, :, -1] = -1
    # An inside tag should only follow a begin or inside tag of the same kind.
    transitions = np.zeros((tag_count + 1, tag_count + 1))
    transitions[:, 2::2] = -8
    for inside in range(2, tag_count + 1, 2):
        transitions[inside - 1 : inside + 1, inside] = 0
    return Weights(
        *(param.astype(np.float32) for param in (embedding, gates, output, transitions))
    )


def _build_training_stream(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples into symbol and tag arrays, separated by variable-length padding."""
    gaps = [chr(_NOTHING) * (1 + i % 5) ** 2 for i in range(len(examples))]
    texts = [text + gap for (text, _), gap in zip(examples, gaps)]
    symbols = _symbols("".join(texts).ljust(_LEAST_WINDOW + 1, chr(_NOTHING)))
    tags = np.zeros(len(symbols), np.intp)
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) for text in texts]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] = 2 * kinds.index(kind) + 1
    return symbols, tags


def _sample_training_windows(
    symbols: np.ndarray, tags: np.ndarray, length: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, masking truncated spans since they cannot be recognized.

    Random sampling would rarely capture all of a span that nearly fills a window, so any window
    overlapping a long span is shifted to contain it entirely.
    """
    is_inside = (tags > 0) & (tags % 2 == 0)
    inside_starts, ends = find_true_runs(is_inside)
    is_long = (ends - inside_starts) * 6 // 5 >= _LEAST_WINDOW
    span_starts = np.append(inside_starts[is_long] - 1, len(tags) + length)
    ends = ends[is_long]
    while True:
        batch_size = max(_LEAST_WINDOWS, _TRAINING_CHARACTERS // length)
        starts = rng.integers(len(symbols), size=batch_size)
        next_span = np.searchsorted(ends, starts, "right")
        if (overlaps := span_starts[next_span] < starts + length).any():
            starts[overlaps] = rng.integers(
                ends[next_span[overlaps]] - length, span_starts[next_span[overlaps]] + 1
            )
        positions = (starts + np.arange(length + 1)[:, None]) % len(symbols)
        inside = is_inside[positions]
        is_valid = ~(
            np.minimum.accumulate(inside[:-1])
            | np.minimum.accumulate(inside[:0:-1])[::-1]
        )
        yield (symbols[positions[:-1]] * is_valid).astype(np.intp), tags[
            positions[:-1]
        ] * is_valid
