"""A GRU language model (Cho et al., 2014) over symbols, with a class-factored softmax.

Symbol s is member s % members of class s // members. Its probability is P(class) times
P(member | class), so each step needs two small softmaxes instead of one large one. Symbol 0 marks
the end of a document. It is also each document's first input, where it resets the hidden state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from jobloom.llm.arrays import lengths_to_offsets
from jobloom.llm.descent import Adam, sigmoid

END = 0
# Symbols per window and maximum batch size, chosen so that the arrays fit in the CPU cache.
_WINDOW_SYMBOLS, _MAX_LANES = 8192, 512


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: hidden size, number of output classes and symbols per class."""

    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each parameter array. Gates are ordered reset, update, candidate."""
        return {
            "embedding": (self.symbols, self.hidden),
            "from_input": (3, self.hidden, self.hidden),
            "from_state": (3, self.hidden, self.hidden),
            "gate_bias": (3, 1, self.hidden),
            "to_class": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "to_member": (self.classes, self.members, self.hidden),
            "member_bias": (self.classes, self.members, 1),
        }

    def views(self, flat: np.ndarray) -> SimpleNamespace:
        """Return the named parameter arrays as views that share memory with `flat`."""
        layout = self.layout()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in layout.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(layout.items(), parts)
            }
        )


def init_weights(
    shape: NetworkShape, unigram_freqs: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Initialise the weights so the network predicts the unigram distribution in any context."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(
        sum(math.prod(size) for size in shape.layout().values()), np.float32
    )
    weights = shape.views(flat)
    for name in ("embedding", "from_input", "from_state"):
        param = getattr(weights, name)
        param[:] = rng.normal(0, shape.hidden**-0.5, param.shape)
    # Vary the update gate bias so that units start with a mix of short and long memory.
    weights.gate_bias[1] = np.linspace(-1, 3, shape.hidden)
    freqs_by_class = unigram_freqs.reshape(shape.classes, shape.members, 1) + 1e-6
    weights.class_bias[:] = np.log(freqs_by_class.sum(axis=1) / freqs_by_class.sum())
    weights.member_bias[:] = np.log(
        freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
    )
    return flat


class RecurrentNetwork:
    """A GRU backed by a single flat weight array, which training updates in place."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray):
        self.shape = shape
        self.flat = flat
        self.weights = shape.views(flat)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying hidden state across windows."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        inputs = np.concatenate(
            [[END], symbols[:-1]], dtype=symbols.dtype, casting="unsafe"
        )
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _MAX_LANES):
            active_docs = longest_first[batch_start : batch_start + _MAX_LANES]
            state = np.zeros((len(active_docs), self.shape.hidden), self.flat.dtype)
            steps_done = 0
            while len(active_docs):
                steps = min(
                    _WINDOW_SYMBOLS // len(active_docs),
                    lengths[active_docs[0]] - steps_done,
                )
                positions = steps_done + np.arange(steps)[:, None]
                indices = offsets[active_docs] + np.minimum(
                    positions, lengths[active_docs] - 1
                )
                log_probs, state = self.window(inputs[indices], symbols[indices], state)
                totals[active_docs] += (
                    log_probs * (positions < lengths[active_docs])
                ).sum(axis=0, dtype=np.float64)
                steps_done += steps
                active_docs = active_docs[lengths[active_docs] > steps_done]
                state = state[: len(active_docs)]
        return totals

    def train(
        self,
        symbols: np.ndarray,
        optimizer: Adam,
        steps: int,
        min_updates: int,
        lr_range: tuple,
    ) -> None:
        """Train for one epoch on concatenated documents using truncated backpropagation.

        The symbols are split into parallel streams that advance `steps` at a time, using as many
        streams as still allow `min_updates` windows. The hidden state carries across windows, but
        the gradient does not. The learning rate moves linearly from `lr_range[0]` to `lr_range[1]`.
        """
        batch_size = int(np.clip(len(symbols) // (steps * min_updates), 1, _MAX_LANES))
        # Pad the last stream by wrapping around to the start of the data.
        targets = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size)))
        inputs = np.roll(targets, 1).T.copy()
        targets = targets.T.copy()
        state = np.zeros((batch_size, self.shape.hidden), self.flat.dtype)
        for start in range(0, len(targets), steps):
            gradient = np.zeros_like(self.flat)
            window = slice(start, start + steps)
            _, state = self.window(inputs[window], targets[window], state, gradient)
            learning_rate = lr_range[0] + (lr_range[1] - lr_range[0]) * start / len(
                targets
            )
            optimizer.step(gradient / (steps * batch_size), learning_rate)

    def window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a (steps, batch) window and return the target log probabilities and the next state.

        If given, `gradient` receives the gradient of the summed negative log-likelihood.
        """
        weights, hidden = self.weights, self.shape.hidden
        input_proj = weights.embedding @ weights.from_input + weights.gate_bias
        gates = input_proj.take(inputs, axis=1)
        prev_states, states, candidate_proj = np.empty(
            (3, *inputs.shape, hidden), self.flat.dtype
        )
        is_doc_start = inputs == END
        for step in range(len(inputs)):
            prev_states[step] = state
            prev_states[step, is_doc_start[step]] = 0
            state_proj = prev_states[step] @ weights.from_state
            candidate_proj[step] = state_proj[2]
            reset, update = gates[:2, step] = sigmoid(gates[:2, step] + state_proj[:2])
            candidate = gates[2, step] = np.tanh(gates[2, step] + reset * state_proj[2])
            state = states[step] = candidate + update * (prev_states[step] - candidate)

        grads = None if gradient is None else self.shape.views(gradient)
        log_probs, d_states = self._output(
            states.reshape(-1, hidden), targets.ravel(), grads
        )
        if grads is not None:
            self._back_in_time(
                inputs,
                gates,
                prev_states,
                candidate_proj,
                d_states.reshape(states.shape),
                grads,
            )
        return log_probs.reshape(targets.shape), state

    def _output(
        self, states: np.ndarray, targets: np.ndarray, grads: SimpleNamespace | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities and, given `grads`, the loss gradient w.r.t. `states`."""
        weights = self.weights
        order = np.argsort(targets, kind="stable")
        states = states.take(order, axis=0)
        classes, members = np.divmod(targets[order].astype(np.intp), self.shape.members)
        spans = pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        groups = [
            (class_id, slice(*span))
            for class_id, span in enumerate(spans)
            if span[0] < span[1]
        ]

        class_logits = weights.to_class @ states.T + weights.class_bias
        member_logits = np.empty((self.shape.members, len(targets)), self.flat.dtype)
        for class_id, group in groups:
            logits = weights.to_member[class_id] @ states[group].T
            np.add(logits, weights.member_bias[class_id], out=member_logits[:, group])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = (
            _log_softmax(class_logits, classes) + _log_softmax(member_logits, members)
        )[inverse_order]
        if grads is None:
            return log_probs, None

        grads.to_class[:] = class_logits @ states
        grads.class_bias[:, 0] = class_logits.sum(axis=1)
        d_states = class_logits.T @ weights.to_class
        for class_id, group in groups:
            grads.to_member[class_id] = member_logits[:, group] @ states[group]
            grads.member_bias[class_id, :, 0] = member_logits[:, group].sum(axis=1)
            d_states[group] += member_logits[:, group].T @ weights.to_member[class_id]
        return log_probs, d_states.take(inverse_order, axis=0)

    def _back_in_time(
        self,
        inputs: np.ndarray,
        gates: np.ndarray,
        before: np.ndarray,
        candidate_proj: np.ndarray,
        d_states: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        """Backpropagate through one window, overwriting `gates` with pre-activation gradients.

        `before` holds the hidden state at the start of each step.
        """
        weights, hidden = self.weights, self.shape.hidden
        recurrent_weights_t = weights.from_state.transpose(0, 2, 1).copy()
        d_prev_state = np.zeros_like(d_states[0])
        for step in reversed(range(len(inputs))):
            reset, update, candidate = gates[:, step]
            d_state = d_states[step] + d_prev_state
            d_prev_state = d_state * update
            d_candidate = d_state - d_prev_state
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            update *= d_candidate * (before[step] - candidate)
            np.multiply(d_candidate_preact, reset, out=candidate)
            reset[:] = candidate * candidate_proj[step] * (1 - reset)
            grads.from_state += before[step].T @ gates[:, step]
            d_prev_state += (gates[:, step] @ recurrent_weights_t).sum(axis=0)
            d_prev_state[inputs[step] == END] = 0
            candidate[:] = d_candidate_preact

        inputs = inputs.ravel().astype(np.intp)
        gates = gates.reshape(3, -1, hidden)
        grads.gate_bias[:] = np.ones((1, len(inputs)), gates.dtype) @ gates
        grads.from_input[:] = weights.embedding.take(inputs, axis=0).T @ gates
        d_embeddings = (weights.from_input @ gates.transpose(0, 2, 1)).sum(axis=0)
        for unit, unit_grads in enumerate(d_embeddings):
            grads.embedding[:, unit] = np.bincount(
                inputs, unit_grads, self.shape.symbols
            )


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability, overwriting `logits` with the loss gradient."""
    target_indices = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)
