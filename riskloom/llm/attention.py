"""A small causal self-attention network: forward pass, backpropagation and sliding windows over token sequences.

Token and position embeddings feed one masked attention head and a ReLU layer. With a single head, the query and key
projections are fused into one matrix, and the value projection is absorbed into the ReLU layer. The output is a
two-level hierarchical softmax over ``branching`` groups of ``branching`` leaves each. The last leaf routes to a second
two-level softmax over all rarer tokens (the tail), which is evaluated only when the target is a tail token.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskloom.llm.batches import lengths_to_offsets, offsets_to_segment_ids

_WINDOWS_PER_STEP = 200
_PREDICTIONS_PER_STEP = 2_400


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. A window holds ``context`` tokens and predicts the next token at its last ``stride``.

    Each prediction attends to between ``context - stride + 1`` and ``context`` tokens, depending on its position.
    ``embeddings`` is the vocabulary size for both input and output. Training sets it from the corpus.
    """

    context: int = 20
    stride: int = 10
    embeddings: int = 576
    width: int = 16
    hidden: int = 16
    branching: int = 24

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must lie between 1 and the context")

    @property
    def tail_start(self) -> int:
        """The index of the leaf that routes to the tail, which equals the number of head tokens."""
        return self.branching**2 - 1

    def layers(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight matrix, keyed by name."""
        tail_size = self.embeddings - self.tail_start
        return {
            "token": (self.embeddings, self.width),
            "position": (self.context, self.width),
            "query": (self.width, self.width),
            "own": (self.width, self.hidden),
            "attended": (self.width, self.hidden),
            "group": (self.branching, self.hidden),
            "leaf": (self.branching**2, self.hidden),
            "tail_group": (math.isqrt(tail_size), self.hidden),
            "tail_leaf": (tail_size, self.hidden),
        }

    def unpack(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Return the weight matrices as views into the flat parameter vector."""
        return {name: flat[span].reshape(shape) for name, shape, span in self._layout}

    @functools.cached_property
    def _layout(self) -> list[tuple[str, tuple[int, ...], slice]]:
        layers = self.layers()
        layer_bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in layers.values()]).tolist()
        )
        return [
            (name, shape, slice(*bounds))
            for (name, shape), bounds in zip(layers.items(), layer_bounds)
        ]

    def initial_weights(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict the unigram distribution regardless of context."""
        size = sum(map(math.prod, self.layers().values()))
        flat = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        weights, (head_probs, tail_probs) = self.unpack(flat), np.split(
            unigram_probs, [self.tail_start]
        )
        for prefix, probs in (
            ("", np.append(head_probs, tail_probs.sum())),
            ("tail_", tail_probs),
        ):
            group = weights[f"{prefix}group"]
            leaf = weights[f"{prefix}leaf"]
            group[:], leaf[:] = 0, 0
            group[:, 0] = np.log(
                np.bincount(np.arange(len(leaf)) // _group_size(group, leaf), probs)
            )
            leaf[:, 0] = np.log(probs)
        return flat


@dataclass(frozen=True)
class Windows:
    """Sliding windows in which every token, and the end of each text, is a prediction target exactly once.

    Each row of ``tokens`` holds ``context + 1`` tokens, of which the last ``stride`` are targets. ``counted`` is the
    loss mask and is false for padding. Texts are padded at both ends with the boundary token, so no window spans two.
    """

    tokens: np.ndarray
    counted: np.ndarray
    texts: np.ndarray

    @classmethod
    def over(
        cls, ids: np.ndarray, offsets: np.ndarray, boundary_id: int, shape: NetworkShape
    ) -> Windows:
        lengths = np.diff(offsets)
        left_pad = shape.context + 1 - shape.stride
        window_offsets = lengths_to_offsets(lengths // shape.stride + 1)
        padded_offsets = lengths_to_offsets(
            left_pad + np.diff(window_offsets) * shape.stride
        )
        padded = np.full(padded_offsets[-1], boundary_id, ids.dtype)
        for padded_start, (start, end) in zip(
            padded_offsets + left_pad, pairwise(offsets)
        ):
            padded[padded_start : padded_start + end - start] = ids[start:end]
        text_ids = offsets_to_segment_ids(window_offsets)
        starts = (np.arange(len(text_ids)) - window_offsets[text_ids]) * shape.stride
        tokens = np.lib.stride_tricks.sliding_window_view(padded, shape.context + 1)[
            padded_offsets[text_ids] + starts
        ]
        return cls(
            tokens,
            np.arange(shape.stride) <= (lengths[text_ids] - starts)[:, None],
            text_ids,
        )


class _TwoLevelSoftmax:
    """Hierarchical softmax over groups, then leaves. ``leaves`` must be sorted, so each group needs only one matmul.

    ``outputs`` stay unnormalized, with their sums in ``totals``, because scoring reads only two entries per column.
    """

    def __init__(
        self,
        group_weights: np.ndarray,
        leaf_weights: np.ndarray,
        hidden: np.ndarray,
        leaves: np.ndarray,
    ):
        self.group_weights = group_weights
        self.leaf_weights = leaf_weights
        self.hidden = hidden
        n_groups = len(group_weights)
        size = _group_size(group_weights, leaf_weights)
        groups = leaves // size
        group_offsets = groups.searchsorted(np.arange(n_groups + 1)).tolist()
        group_ranges = zip(
            _group_slices(n_groups, size), group_offsets, group_offsets[1:]
        )
        self.spans = [
            (leaf_slice, slice(start, end))
            for leaf_slice, start, end in group_ranges
            if start < end
        ]
        self.outputs = np.empty((n_groups + size, len(leaves)), hidden.dtype)
        self.of_groups, self.of_leaves = (
            self.outputs[:n_groups],
            self.outputs[n_groups:],
        )
        hidden_t = _contiguous_transpose(hidden)
        np.matmul(group_weights, hidden_t, out=self.of_groups)
        # Mask unused logits, since the last group may have fewer leaves than the others.
        self.of_leaves[:, group_offsets[-2] :] = -np.inf
        for leaf_slice, span in self.spans:
            weights = leaf_weights[leaf_slice]
            np.matmul(
                weights, hidden_t[:, span], out=self.of_leaves[: len(weights), span]
            )
        self.totals = np.array(
            [_exponentiate(self.of_groups), _exponentiate(self.of_leaves)]
        )
        self.targets = np.array([groups, leaves - groups * size + n_groups]) * len(
            leaves
        ) + np.arange(len(leaves))

    def log_probabilities(self) -> np.ndarray:
        probs = self.outputs.take(self.targets) * (1 / self.totals)
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).sum(axis=0)

    def backward(self, d_group: np.ndarray, d_leaf: np.ndarray) -> np.ndarray:
        """Write the weight gradients to ``d_group`` and ``d_leaf``, and return the hidden-state gradient."""
        self.of_groups *= 1 / self.totals[0]
        self.of_leaves *= 1 / self.totals[1]
        self.outputs.ravel()[self.targets] -= 1
        np.matmul(self.of_groups, self.hidden, out=d_group)
        d_hidden = np.empty_like(self.hidden)
        for leaf_slice, span in self.spans:
            weights = self.leaf_weights[leaf_slice]
            d_logits = self.of_leaves[: len(weights), span]
            np.matmul(d_logits, self.hidden[span], out=d_leaf[leaf_slice])
            np.matmul(d_logits.T, weights, out=d_hidden[span])
        d_hidden += self.of_groups.T @ self.group_weights
        return d_hidden


class _EncoderPass:
    """Computes the hidden states for a batch of windows, given their embedding indices in ``rows``."""

    def __init__(self, shape: NetworkShape, flat_weights: np.ndarray, rows: np.ndarray):
        self.shape = shape
        self.flat_weights = flat_weights
        self.rows = rows
        self.weights = weights = shape.unpack(flat_weights)
        batch = len(rows)
        context = shape.context
        stride = shape.stride

        self.embedded = weights["token"].take(rows, axis=0)
        self.embedded += weights["position"]
        self.own = self.embedded[:, -stride:].reshape(batch * stride, -1)
        queries = (weights["query"] @ _contiguous_transpose(self.own)).reshape(
            -1, batch, stride
        )
        # Softmax is fastest along the first axis, so attention uses a (key, window, query) layout.
        self.attention = np.empty((context, batch, stride), flat_weights.dtype)
        np.matmul(
            self.embedded,
            queries.transpose(1, 0, 2),
            out=self.attention.transpose(1, 0, 2),
        )
        scores = self.attention.reshape(context, -1)
        scores[context - stride + 1 :] += _causal_mask(stride, batch)
        scores *= 1 / _exponentiate(scores)
        self.attended = (self.attention.transpose(1, 2, 0) @ self.embedded).reshape(
            batch * stride, -1
        )

        self.units = hidden = self.own @ weights["own"]
        hidden += self.attended @ weights["attended"]
        np.maximum(hidden, _zeros(hidden.shape), out=hidden)
        # Fix the first hidden unit at 1 so that its weights act as the output biases.
        hidden[:, 0] = 1


class ForwardPass(_EncoderPass):
    """A full forward pass over a batch of windows, with embedding indices in ``rows`` and targets in ``leaves``."""

    def __init__(
        self,
        shape: NetworkShape,
        flat_weights: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
    ):
        super().__init__(shape, flat_weights, rows)
        weights = self.weights
        # From here on, predictions are sorted by target leaf, which puts tail targets last.
        self.order = leaves.ravel().argsort(kind="stable")
        self.hidden = self.units.take(self.order, axis=0)
        leaves = leaves.ravel()[self.order].astype(np.intp)
        tail_start = shape.tail_start
        self.rare = tail_slice = slice(leaves.searchsorted(tail_start), None)
        self.head = _TwoLevelSoftmax(
            weights["group"],
            weights["leaf"],
            self.hidden,
            np.minimum(leaves, tail_start),
        )
        self.tail = _TwoLevelSoftmax(
            weights["tail_group"],
            weights["tail_leaf"],
            self.hidden[tail_slice],
            leaves[tail_slice] - tail_start,
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target leaf, with one row per window."""
        log_probs = self.head.log_probabilities()
        log_probs[self.rare] += self.tail.log_probabilities()
        result = np.empty_like(log_probs)
        result[self.order] = log_probs
        return result.reshape(len(self.rows), -1)

    def gradient(self, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over the targets selected by ``loss_mask``.

        This overwrites the cached activations, so the pass cannot be reused afterwards.
        """
        flat_grads = np.zeros_like(self.flat_weights)
        weights = self.weights
        grads = self.shape.unpack(flat_grads)
        (batch, context), stride, width = (
            self.rows.shape,
            self.shape.stride,
            self.shape.width,
        )

        self.hidden[~loss_mask.ravel()[self.order]] = 0
        d_hidden = self.head.backward(grads["group"], grads["leaf"])
        d_hidden[self.rare] += self.tail.backward(
            grads["tail_group"], grads["tail_leaf"]
        )
        d_hidden *= self.hidden > 0
        d_hidden[:, 0] = 0
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(self.order))
        d_hidden = d_hidden.take(inverse_order, axis=0)
        grads["own"][:], grads["attended"][:] = (
            self.own.T @ d_hidden,
            self.attended.T @ d_hidden,
        )

        d_attended = (weights["attended"] @ _contiguous_transpose(d_hidden)).reshape(
            width, batch, stride
        )
        d_scores = np.empty_like(self.attention)
        np.matmul(
            self.embedded,
            d_attended.transpose(1, 0, 2),
            out=d_scores.transpose(1, 0, 2),
        )
        d_scores -= np.einsum("kbq,kbq->bq", d_scores, self.attention)
        d_scores *= self.attention
        d_queries = (d_scores.transpose(1, 2, 0) @ self.embedded).reshape(
            batch * stride, width
        )
        grads["query"][:] = d_queries.T @ self.own

        d_attended = (d_hidden @ _contiguous_transpose(weights["attended"])).reshape(
            batch, stride, width
        )
        queries = (self.own @ _contiguous_transpose(weights["query"])).reshape(
            batch, stride, width
        )
        d_embedded = self.attention.transpose(1, 0, 2) @ d_attended
        d_embedded += d_scores.transpose(1, 0, 2) @ queries
        d_query_inputs = d_hidden @ _contiguous_transpose(weights["own"])
        d_query_inputs += d_queries @ weights["query"]
        d_embedded[:, -stride:] += d_query_inputs.reshape(batch, stride, width)
        grads["position"][:] = d_embedded.sum(axis=0)
        _scatter_add_rows(grads["token"], self.rows, d_embedded)
        return flat_grads


def log_probabilities(
    shape: NetworkShape, flat_weights: np.ndarray, rows: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute ``ForwardPass.log_probabilities`` for many windows without retaining activations for backpropagation.

    Chunks are sized to fit the CPU cache. Predictions are sorted by leaf globally, so each chunk touches few groups.
    """
    starts = range(0, len(rows), _WINDOWS_PER_STEP)
    hidden = np.concatenate(
        [
            _EncoderPass(shape, flat_weights, rows[i : i + _WINDOWS_PER_STEP]).units
            for i in starts
        ]
    )
    order = leaves.ravel().argsort(kind="stable")
    leaves = leaves.take(order).astype(np.intp)
    cutoff = shape.tail_start
    weights = shape.unpack(flat_weights)
    logp = np.zeros(len(order), hidden.dtype)
    split = leaves.searchsorted(cutoff)
    for prefix, idx, ids in (
        ("", order, np.minimum(leaves, cutoff)),
        ("tail_", order[split:], leaves[split:] - cutoff),
    ):
        group = weights[f"{prefix}group"]
        leaf = weights[f"{prefix}leaf"]
        for start in range(0, len(ids), _PREDICTIONS_PER_STEP):
            chunk = slice(start, start + _PREDICTIONS_PER_STEP)
            softmax = _TwoLevelSoftmax(
                group, leaf, hidden.take(idx[chunk], axis=0), ids[chunk]
            )
            logp[idx[chunk]] += softmax.log_probabilities()
    return logp.reshape(len(rows), -1)


def _group_size(group_weights: np.ndarray, leaf_weights: np.ndarray) -> int:
    return math.ceil(len(leaf_weights) / len(group_weights))


def _contiguous_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return the transpose as a contiguous array.

    A matmul with a small inner dimension is much slower when its right operand is a transposed view.
    """
    return np.ascontiguousarray(matrix.T)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Scatter-add updates into possibly repeated rows. Even widths use a complex view to add two cells at once."""
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    np.add.at(
        table.ravel(),
        _flat_indices(table.shape).take(rows, axis=0).ravel(),
        updates.ravel(),
    )


@functools.lru_cache(4)
def _flat_indices(shape: tuple[int, int]) -> np.ndarray:
    return np.arange(math.prod(shape)).reshape(shape)


@functools.lru_cache(4)
def _group_slices(n_groups: int, size: int) -> list[slice]:
    return [slice(i * size, (i + 1) * size) for i in range(n_groups)]


@functools.lru_cache(4)
def _zeros(shape: tuple[int, int]) -> np.ndarray:
    """Return a cached zero array. ``np.maximum`` is several times faster against an array than against a scalar."""
    return np.zeros(shape, np.float32)


@functools.lru_cache(4)
def _causal_mask(stride: int, batch: int) -> np.ndarray:
    """Return the additive causal mask for a window's last ``stride - 1`` keys. All queries can see the earlier keys."""
    is_future = np.arange(1, stride)[:, None] > np.arange(stride)
    return np.tile(np.where(is_future, -np.inf, 0).astype(np.float32), batch)


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Replace each column with its unnormalized softmax in place, and return the column sums."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    return logits.sum(axis=0)
