"""A single causal self-attention layer in NumPy: forward pass, gradients and Adam optimizer.

The layer predicts the class of the next token. A window has ``context`` inputs and makes a
prediction at each of its last ``stride`` positions. With a single head, the key projection is
absorbed into the query projection, and the value projection can follow the weighted average.

Activations have one row per feature and one column per prediction position, so reductions and
scaling run along long contiguous rows. Windows are processed in small blocks to fit in CPU cache.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

# Embedding index for left padding, which is masked out of attention.
PADDING_ROW = 0
# Scores are in log base 2, because exp2 is the cheapest exponential.
_LOG2_E = 1 / math.log(2)
# Stabilize softmax by clipping scores to this magnitude; subtracting the maximum costs far more.
_SCORE_LIMIT = 40 * _LOG2_E
# An odd block size avoids cache conflict misses between the rows of a block.
_WINDOWS_PER_BLOCK = 65
_CACHE_LINE_BYTES = 64


class ModelConfig(NamedTuple):
    """Model dimensions. Windows overlap by ``context - stride`` tokens; ``width`` must be even."""

    context: int = 32
    stride: int = 16
    width: int = 16
    classes: int = 64
    embedded_tokens: int = 2000


class _Weights(NamedTuple):
    """Model parameters, transposed and scaled for the forward and backward matrix products."""

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    to_queries: np.ndarray
    to_hidden: np.ndarray
    to_logits: np.ndarray
    from_logits: np.ndarray
    # Exponentiated class biases (prior) and distance biases (mask, zero for future positions).
    prior: np.ndarray
    mask: np.ndarray
    clips_logits: bool


def init_parameters(
    config: ModelConfig, vocab_size: int, class_priors: np.ndarray
) -> Parameters:
    """Initialize small random weights so that predictions start close to the class priors."""
    normal = np.random.default_rng(0).normal
    parameters = {
        "embedding": normal(0, 0.3, (vocab_size, config.width)),
        "query": normal(0, 0.1, (config.width, config.width)),
        "value": normal(0, 0.1, (config.width, config.width)),
        "distance_bias": -np.log1p(np.arange(config.context)),
        "output": normal(0, 0.1, (config.width, len(class_priors))),
        "output_bias": np.log(class_priors),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


class AttentionLayer:
    """Causal self-attention over windows of embedding indices.

    ``parameters`` may be updated in place between calls. Buffers are reused across calls, so each
    task needs its own instance.
    """

    def __init__(self, parameters: Parameters, stride: int):
        self._parameters, self._blocks = parameters, {}
        context = len(parameters["distance_bias"])
        # Relative distance from each input to each prediction position; negative for future inputs.
        distances = np.arange(context - stride, context) - np.arange(context)[:, None]
        self._distances = distances.clip(0)
        self._is_past = distances >= 0

    def log_probabilities(
        self, input_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target class."""
        weights = self._weights()
        prob_ratios = np.empty(targets.shape, weights.prior.dtype)
        for block_slice, block in self._in_blocks(len(input_ids)):
            block.forward(weights, input_ids[block_slice])
            prob_ratios[block_slice] = block.chances(targets[block_slice])
        return np.log(prob_ratios) + self._parameters["output_bias"].take(targets)

    def gradients(
        self, input_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Parameters:
        """Return negative log-likelihood gradients, summed over the targets in ``loss_mask``."""
        weights, block_grads = self._weights(), []
        # View embeddings as complex numbers to accumulate two features per scatter-add.
        pair_dtype = np.result_type(weights.embedding, np.complex64)
        d_embedding = np.zeros(weights.embedding.view(pair_dtype).T.shape, pair_dtype)
        for block_slice, block in self._in_blocks(len(input_ids)):
            block.forward(weights, input_ids[block_slice])
            d_inputs, *grads = block.backward(
                weights, targets[block_slice], loss_mask[block_slice]
            )
            block_grads.append(grads)
            ids = input_ids[block_slice].ravel().astype(np.intp)
            for sums, values in zip(
                d_embedding, d_inputs.view(pair_dtype).reshape(len(ids), -1).T
            ):
                np.add.at(sums, ids, values)
        d_query, d_value, d_scores, d_output, d_output_bias = map(
            sum, zip(*block_grads)
        )
        return {
            "embedding": np.ascontiguousarray(d_embedding.T).view(
                weights.embedding.dtype
            ),
            "query": d_query,
            "value": d_value,
            "distance_bias": np.bincount(self._distances.ravel(), d_scores.ravel()),
            "output": d_output * weights.prior,
            "output_bias": d_output_bias * weights.prior,
        }

    def _weights(self) -> _Weights:
        parameters = self._parameters
        prior = np.exp(parameters["output_bias"])
        to_logits = parameters["output"].T * _LOG2_E
        mask = np.exp(parameters["distance_bias"]).take(self._distances) * self._is_past
        return _Weights(
            embedding=parameters["embedding"],
            query=parameters["query"],
            value=parameters["value"],
            to_queries=parameters["query"].T * _LOG2_E,
            to_hidden=parameters["value"].T.copy(),
            to_logits=to_logits,
            from_logits=parameters["output"] * prior,
            prior=prior,
            mask=np.tile(mask, _WINDOWS_PER_BLOCK),
            # Hidden activations are in [-1, 1], so logits need no clipping when weights are small.
            clips_logits=np.abs(to_logits).sum(axis=1).max() > _SCORE_LIMIT,
        )

    def _in_blocks(self, n_windows: int) -> Iterator[tuple[slice, "_Block"]]:
        output = self._parameters["output"]
        for start in range(0, n_windows, _WINDOWS_PER_BLOCK):
            size = min(_WINDOWS_PER_BLOCK, n_windows - start)
            if size not in self._blocks:
                self._blocks[size] = _Block(size, *self._distances.shape, output)
            yield slice(start, start + size), self._blocks[size]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) over a flattened parameter vector."""

    MEAN_RATE, SQUARE_RATE, FLOOR = 0.1, 0.01, 0.01

    def __init__(self, parameters: Parameters, learning_rate: float):
        self.vector = flatten(parameters)
        self.parameters = unflatten(self.vector, parameters)
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros_like(self.vector), np.zeros_like(
            self.vector
        )
        self._steps = 0

    def step(self, gradients: Parameters) -> None:
        # The epsilon keeps the moments of unused embeddings out of the slow subnormal range.
        grad = flatten(gradients) + 1e-12
        self._steps += 1
        self._mean += max(self.MEAN_RATE, 1 / self._steps) * (grad - self._mean)
        self._square += max(self.SQUARE_RATE, 1 / self._steps) * (
            grad * grad - self._square
        )
        self.vector -= (
            self._learning_rate * self._mean / (np.sqrt(self._square) + self.FLOOR)
        )


def flatten(parameters: Parameters) -> np.ndarray:
    return np.concatenate(
        [values.ravel() for values in parameters.values()], dtype=np.float32
    )


def unflatten(vector: np.ndarray, template: Parameters) -> Parameters:
    """Return views into ``vector`` with the names and shapes of ``template``."""
    parts = np.split(vector, np.cumsum([values.size for values in template.values()]))
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }


class _Block:
    """Preallocated buffers and the forward and backward passes for a fixed number of windows."""

    def __init__(self, n_windows: int, context: int, stride: int, output: np.ndarray):
        (width, n_classes), n_targets, dtype = (
            output.shape,
            n_windows * stride,
            output.dtype,
        )
        # One matrix per window, with an embedding in each row.
        self.inputs, self.d_inputs = _empty_aligned(
            (2, n_windows, context, width), dtype
        )
        self.latest, self.spare = _empty_aligned((2, n_windows, stride, width), dtype)
        # One column per prediction position.
        self.current, self.queries, self.mixed = _empty_aligned(
            (3, width, n_targets), dtype
        )
        self.hidden, self.d_sum = _empty_aligned((2, width, n_targets), dtype)
        self.attention, self.d_scores = _empty_aligned((2, context, n_targets), dtype)
        # Exponentiated logits without the class biases, and softmax denominators with them.
        self.odds = _empty_aligned((n_classes, n_targets), dtype)
        self.totals = _empty_aligned((n_targets,), dtype)

        self.stride = stride
        self.columns = np.arange(n_targets)
        # On small matrices, transposing and summing via matmul is faster than NumPy's own loops.
        self.identity = np.eye(width, dtype=dtype)
        self.ones = np.ones(max(n_windows, context, width), dtype)

    def forward(self, weights: _Weights, input_ids: np.ndarray) -> None:
        inputs = self.inputs
        attention = self.attention
        hidden = self.hidden
        logits = self.odds
        weights.embedding.take(input_ids, axis=0, out=inputs, mode="clip")
        self.latest[...] = inputs[:, -self.stride :]
        np.matmul(self.identity.T, _flatten_to_2d(self.latest).T, out=self.current)
        np.matmul(weights.to_queries, self.current, out=self.queries)

        scores = np.matmul(
            inputs, self._by_window(self.queries), out=self._by_window(attention)
        )
        np.exp2(_clip_scores(attention), out=attention)
        attention *= weights.mask[:, : len(self.columns)]
        (padded_windows,) = (input_ids[:, 0] == PADDING_ROW).nonzero()
        if len(padded_windows):
            scores[padded_windows] *= input_ids[padded_windows, :, None] != PADDING_ROW
        attention *= 1 / self._column_sums(attention)
        np.matmul(inputs.mT, scores, out=self._by_window(self.mixed))

        np.matmul(weights.to_hidden, self.mixed, out=hidden)
        hidden += self.current
        np.matmul(weights.to_logits, np.tanh(hidden, out=hidden), out=logits)
        np.exp2(_clip_scores(logits) if weights.clips_logits else logits, out=logits)
        np.matmul(weights.prior, logits, out=self.totals)

    def chances(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's probability divided by its prior. Call after :meth:`forward`."""
        return (self.odds.take(self._places(targets)) / self.totals).reshape(
            targets.shape
        )

    def backward(
        self, weights: _Weights, targets: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the inputs, query, value, scores, output and output bias.

        The activations from :meth:`forward` are overwritten as soon as they have been used.
        """
        by_window = self._by_window
        inputs = self.inputs
        errors = self.odds
        hidden = self.hidden
        d_sum = self.d_sum
        d_scores = self.d_scores
        d_inputs = self.d_inputs
        # The logit gradient is errors * scale * prior. Apply scale and prior to smaller matrices.
        scaled_one_hot = self.totals / weights.prior.take(targets.ravel())
        np.subtract.at(errors.ravel(), self._places(targets), scaled_one_hot)
        scale = loss_mask.ravel() / self.totals
        scaled_hidden = np.multiply(hidden, scale, out=self.queries)
        d_output = scaled_hidden @ errors.T
        d_output_bias = errors @ scale

        np.matmul(weights.from_logits, errors, out=d_sum)
        hidden *= scaled_hidden
        d_sum *= np.subtract(scale, hidden, out=hidden)
        d_mixed = np.matmul(weights.value, d_sum, out=hidden)
        d_value = self.mixed @ d_sum.T

        np.matmul(inputs, by_window(d_mixed), out=by_window(d_scores))
        d_mixed *= self.mixed
        d_scores -= self._column_sums(d_mixed)
        d_scores *= self.attention
        d_scores = by_window(d_scores)
        d_queries = self.queries
        np.matmul(inputs.mT, d_scores, out=by_window(d_queries))

        np.matmul(
            by_window(self.attention),
            self._times(d_sum.T, weights.to_hidden),
            out=d_inputs,
        )
        queries = self._times(_flatten_to_2d(self.latest), weights.query)
        d_inputs += np.matmul(d_scores, queries, out=inputs)
        d_sum += np.matmul(weights.query, d_queries, out=hidden)
        d_inputs[:, -self.stride :] += self._times(d_sum.T, self.identity)
        d_query = self.current @ d_queries.T
        d_pair_bias = self._column_sums(d_scores.swapaxes(0, 1))
        return d_inputs, d_query, d_value, d_pair_bias, d_output, d_output_bias

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        """Return a view of the activations with shape (windows, features, stride)."""
        return activations.reshape(len(activations), -1, self.stride).swapaxes(0, 1)

    def _times(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return ``left @ right`` as one matrix per window. The next call overwrites the result."""
        np.matmul(left, right, out=_flatten_to_2d(self.spare))
        return self.spare

    def _column_sums(self, matrices: np.ndarray) -> np.ndarray:
        return self.ones[: matrices.shape[-2]] @ matrices

    def _places(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's flat index into ``self.odds``."""
        return targets.ravel() * targets.size + self.columns


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so vector loads never span two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


def _flatten_to_2d(matrices: np.ndarray) -> np.ndarray:
    return matrices.reshape(-1, matrices.shape[-1])


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    if scores.max() > _SCORE_LIMIT or scores.min() < -_SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return scores
