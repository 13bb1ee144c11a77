"""A character-level BiLSTM-CRF sequence tagger implemented in numpy (Lample et al., NAACL 2016).

Tags follow the BIO scheme: 0 is O, and entity type `k` uses `2k + 1` for B and `2k + 2` for I. Gates and
cell state use clipping instead of sigmoid/tanh, which is several times cheaper and keeps the state bounded
on any text. Arrays have shape (position, feature, window), so each time step is vectorized across windows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillworks.llm.ragged import concat_ranges

WINDOW_SIZE = 320
WINDOW_OVERLAP = 48

_WINDOW_BATCH_SIZE = 1024
_INVALID_TRANSITION_SCORE = -1e4
# Non-ASCII characters are represented only by their shape class.
_SHAPE_PREDICATES = (str.isupper, str.isalpha, str.isdigit, str.isspace, bool)
_ASCII_SIZE = 128

Weights = dict[str, np.ndarray]


class Span(NamedTuple):
    """An entity of type `kind` covering code points `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    kinds: tuple[str, ...]
    weights: Weights

    def find(
        self,
        texts: Sequence[str],
        window_size: int = WINDOW_SIZE,
        overlap: int = WINDOW_OVERLAP,
    ) -> list[list[Span]]:
        """Predict the spans in each text by decoding overlapping windows and merging their tag paths."""
        spans: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not texts:
            return spans
        stride = window_size - overlap
        window_counts = np.array(
            [max(-(-(len(text) - overlap) // stride), 1) for text in texts]
        )
        padded_lengths = window_counts * stride + overlap
        symbols = _encode_chars(
            "".join(
                text.ljust(length)
                for text, length in zip(texts, padded_lengths.tolist())
            )
        )
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
        starts = (np.cumsum(padded_lengths) - padded_lengths)[
            text_indices
        ] + window_indices * stride

        paths: dict[int, dict[int, np.ndarray]] = {}
        windows = np.lib.stride_tricks.sliding_window_view(symbols, window_size)
        for batch_indices in np.array_split(
            np.arange(len(starts)), -(-len(starts) // _WINDOW_BATCH_SIZE)
        ):
            emissions, _ = _compute_emissions(
                self.weights, np.ascontiguousarray(windows[starts[batch_indices]].T)
            )
            tagged_indices, tags = viterbi_decode(
                emissions, _compute_transitions(self.weights)
            )
            for i, path in zip(batch_indices[tagged_indices], tags.T):
                paths.setdefault(text_indices[i], {})[window_indices[i]] = path
        for text_idx, window_paths in paths.items():
            spans[text_idx] = self._spans(
                _merge_window_paths(
                    window_paths, window_counts[text_idx], window_size, overlap
                )[: len(texts[text_idx])]
            )
        return spans

    def _spans(self, tags: np.ndarray) -> list[Span]:
        kind_ids = np.append((tags + 1) // 2, 0)
        boundaries = np.flatnonzero(
            (np.diff(kind_ids, prepend=0) != 0) | np.append(tags % 2 == 1, False)
        ).tolist()
        return [
            Span(self.kinds[kind_ids[start] - 1], start, end)
            for start, end in pairwise(boundaries)
            if kind_ids[start]
        ]


def fit(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    steps: int = 400,
    batch_size: int = 48,
    units: int = 8,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on short texts with Adam, maximising the likelihood of their labelled spans.

    If there are no labelled spans, the returned tagger predicts none.
    """
    kinds = tuple(sorted({span.kind for text_spans in spans for span in text_spans}))
    if not kinds:
        return Tagger(kinds, {})
    max_length = max(map(len, texts))
    symbols = _encode_chars("".join(text.ljust(max_length) for text in texts)).reshape(
        -1, max_length
    )
    tags = np.zeros(symbols.shape, np.intp)
    for row, text_spans in zip(tags, spans):
        for kind, start, end in text_spans:
            row[max(start, 0) : end] = 2 * kinds.index(kind) + 2
            row[max(start, 0)] -= start >= 0

    rng = np.random.default_rng(seed)
    weights = init_weights(len(kinds), units, rng)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, grads = compute_loss_and_gradients(
            weights, symbols[batch_indices].T, tags[batch_indices].T
        )
        grad_scale = max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads.values())), batch_size
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad / grad_scale - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(grad / grad_scale) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-3)
            )
    return Tagger(kinds, weights)


def init_weights(num_kinds: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize the model weights.

    Each character starts with only its shape embedding, so unseen characters behave like others of that shape.
    """
    num_tags = 2 * num_kinds + 1
    embedding_dim = units - 1
    gates = rng.normal(0, 0.1, (2, 4 * units, units + embedding_dim + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0], units)
    weights = {
        "shapes": rng.normal(0, 0.5, (embedding_dim, len(_SHAPE_PREDICATES))),
        "characters": np.zeros((embedding_dim, _ASCII_SIZE + len(_SHAPE_PREDICATES))),
        "gates": gates,
        "output": rng.normal(0, 0.3, (num_tags, 2 * units)),
        "transitions": np.zeros((num_tags, num_tags)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and Viterbi paths of windows that contain a span. Overwrites `emissions` in place."""
    scores = emissions
    no_span_scores = emissions[0, 0].copy()
    for step in range(1, len(scores)):
        no_span_scores = no_span_scores + transitions[0, 0] + scores[step, 0]
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tagged_indices = np.flatnonzero(scores[-1].max(axis=0) > no_span_scores)

    scores = scores[:, :, tagged_indices]
    paths = np.empty((len(scores), len(tagged_indices)), np.int16)
    paths[-1] = scores[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        paths[step] = (scores[step] + transitions[:, paths[step + 1]]).argmax(axis=0)
    return tagged_indices, paths


def compute_loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of `tags` and its gradients using backpropagation through time."""
    activations: list[tuple[np.ndarray, ...]] = []
    emissions, hidden = _compute_emissions(weights, symbols, activations)
    loss, grad_emissions, grad_transitions = _compute_crf_loss(
        emissions, _compute_transitions(weights), tags
    )
    grad_emissions = grad_emissions.astype(hidden.dtype)
    units = hidden.shape[1] // 2
    grad_hidden = weights["output"].T @ grad_emissions
    grad_outputs = np.stack([grad_hidden[:, :units], grad_hidden[::-1, units:]], axis=1)

    states, gates, prev_cells, cells = map(np.stack, zip(*activations))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    gate_mask = (gates < 1) & (gates > np.repeat([0, 0, 0, -1], units)[:, None])
    gate_derivatives = (
        np.concatenate([candidate, prev_cells, cells, input_gate], axis=2) * gate_mask
    )
    cell_mask = np.abs(cells) < 1
    grad_gates = np.empty_like(gates)
    grad_states = np.empty_like(states)
    gate_weights_t = weights["gates"].transpose(0, 2, 1)
    grad_output_next = 0
    grad_cell_next = 0
    for step in reversed(range(len(symbols))):
        grad_output = grad_outputs[step] + grad_output_next
        grad_cell = (grad_output * output_gate[step] + grad_cell_next) * cell_mask[step]
        grad_gates[step] = (
            np.concatenate([grad_cell, grad_cell, grad_output, grad_cell], axis=1)
            * gate_derivatives[step]
        )
        grad_states[step] = gate_weights_t @ grad_gates[step]
        grad_output_next = grad_states[step, :, :units]
        grad_cell_next = grad_cell * forget_gate[step]

    grad_inputs = (
        grad_states[:, 0, units:-1] + grad_states[::-1, 1, units:-1]
    ).transpose(1, 0, 2)
    shapes = _get_symbol_shapes()
    grad_characters = np.stack(
        [np.bincount(symbols.ravel(), row.ravel(), len(shapes)) for row in grad_inputs]
    )
    return loss, {
        "shapes": grad_characters @ np.eye(len(_SHAPE_PREDICATES))[shapes],
        "characters": grad_characters,
        "gates": (grad_gates @ states.swapaxes(2, 3)).sum(axis=0),
        "output": (grad_emissions @ hidden.swapaxes(1, 2)).sum(axis=0),
        "transitions": grad_transitions,
    }


def _compute_emissions(
    weights: Weights, symbols: np.ndarray, activations: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission scores and hidden state at each position. Both LSTM directions run in the same loop."""
    (seq_len, num_windows), units = symbols.shape, weights["gates"].shape[1] // 4
    inputs = (weights["shapes"][:, _get_symbol_shapes()] + weights["characters"]).take(
        symbols, axis=1
    )
    state = np.zeros((2, weights["gates"].shape[2], num_windows), inputs.dtype)
    state[:, -1] = 1
    cell = np.zeros((2, units, num_windows), inputs.dtype)
    hidden = np.empty((seq_len, 2 * units, num_windows), inputs.dtype)
    for step in range(seq_len):
        state[0, units:-1], state[1, units:-1] = inputs[:, step], inputs[:, ~step]
        gates = weights["gates"] @ state
        ifo_gates = gates[:, : 3 * units]
        candidate = gates[:, 3 * units :]
        ifo_gates.clip(0, 1, out=ifo_gates)
        candidate.clip(-1, 1, out=candidate)
        prev_cell = cell
        cell = (
            ifo_gates[:, :units] * candidate + ifo_gates[:, units : 2 * units] * cell
        ).clip(-1, 1)
        if activations is not None:
            activations.append((state.copy(), gates, prev_cell, cell))
        np.multiply(ifo_gates[:, 2 * units :], cell, out=state[:, :units])
        hidden[step, :units], hidden[~step, units:] = state[:, :units]
    return weights["output"] @ hidden, hidden


def _compute_transitions(weights: Weights) -> np.ndarray:
    """Return the transition matrix, masked so that an I tag can only follow a tag of the same entity type."""
    from_tag, to_tag = np.indices(weights["transitions"].shape)
    allowed = (to_tag == 0) | (to_tag % 2 == 1) | ((from_tag + 1) // 2 == to_tag // 2)
    return np.where(allowed, weights["transitions"], _INVALID_TRANSITION_SCORE)


def _compute_crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients using the forward-backward algorithm."""
    emissions = (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
    exp_emissions = np.exp(emissions)
    exp_transitions = np.exp(transitions.astype(float))
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scales = np.empty_like(exp_emissions[:, :1])
    for step in range(len(exp_emissions)):
        unnormalized = exp_emissions[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scales[step]
    exp_emissions /= scales
    for step in reversed(range(len(exp_emissions) - 1)):
        backward[step] = exp_transitions @ (
            exp_emissions[step + 1] * backward[step + 1]
        )

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    return loss, forward * backward - one_hot_tags, expected_counts - observed_counts


def _merge_window_paths(
    paths: dict[int, np.ndarray], num_windows: int, window_size: int, overlap: int
) -> np.ndarray:
    """Merge per-window paths into one tag sequence for the whole text.

    Switches windows where both paths agree, as close to the middle of the overlap as possible.
    """
    stride = window_size - overlap
    tags = np.zeros(num_windows * stride + overlap, np.int16)
    midpoint_distance = np.abs(np.arange(overlap) - overlap // 2)
    for i in range(num_windows):
        path = paths.get(i, np.zeros(window_size, np.int16))
        segment = tags[i * stride :][:window_size]
        switch_idx = (
            (
                midpoint_distance + overlap * (segment[:overlap] != path[:overlap])
            ).argmin()
            if i
            else 0
        )
        segment[switch_idx:] = path[switch_idx:]
    return tags


def _get_char_shape(character: str) -> int:
    return next(
        shape_id
        for shape_id, predicate in enumerate(_SHAPE_PREDICATES)
        if predicate(character)
    )


@cache
def _get_symbol_shapes() -> np.ndarray:
    return np.array(
        [
            *[_get_char_shape(chr(code_point)) for code_point in range(_ASCII_SIZE)],
            *range(len(_SHAPE_PREDICATES)),
        ]
    )


def _encode_chars(text: str) -> np.ndarray:
    """Encode ASCII characters by code point, normalizing digits to "0", and all other characters by shape class."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    lookup[:_ASCII_SIZE] = np.arange(_ASCII_SIZE)
    lookup[ord("0") : ord("9") + 1] = ord("0")
    for code_point in np.unique(code_points[code_points >= _ASCII_SIZE]).tolist():
        lookup[code_point] = _ASCII_SIZE + _get_char_shape(chr(code_point))
    return lookup[code_points]
