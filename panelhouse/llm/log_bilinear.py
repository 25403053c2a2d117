"""Log-bilinear language model trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the context embeddings, each scaled by its position weights. A
symbol's logit is the dot product of its output embedding with that vector, plus its log frequency
(Mnih and Hinton, 2007; Mnih and Teh, 2012). Training only discriminates between the target and a
few noise samples.

Scoring is normalised exactly with a two-level softmax (Goodman, 2001): first over groups of symbols
with similar embeddings, each represented by its centroid, then within the target's group. This
needs far fewer logits per token than the vocabulary size. Until the outputs are grouped, each
symbol is its own group, which is equivalent to a full softmax.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from panelhouse.llm.network import sigmoid

_TRAINING_BATCH = 1024
_NOISE_SYMBOLS = 16
_LEARNING_RATE = 0.1
_GROUPING_STEPS = 20
# Small enough to fit in the CPU cache.
_MAX_LOGITS_PER_BATCH = 1 << 16


class LogBilinear:
    """Log-bilinear model whose weight tables are views of one array, for easy model averaging."""

    def __init__(
        self,
        frequencies: np.ndarray,
        n_inputs: int,
        order: int,
        dimensions: int,
        seed: int,
    ) -> None:
        self.frequencies = frequencies / frequencies.sum()
        self.order = order
        self.n_inputs = n_inputs
        # NumPy sorts integers of up to 16 bits in linear time.
        self.groups = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self.weights = np.zeros(
            (n_inputs + order + len(frequencies), dimensions), np.float32
        )
        # Output embeddings start at zero, so an untrained model predicts the unigram distribution.
        inputs, positions, _ = self.tables()
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = 1

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the targets' natural log-probabilities. ``contexts[j]`` is at lag ``j + 1``."""
        inputs, positions, outputs = self.tables()
        group_priors, centroids = _weighted_centroids(
            outputs, self.frequencies, self.groups
        )
        target_groups = self.groups.take(targets)
        mixing = _build_mixing_matrix(positions)
        by_group = np.argsort(target_groups, kind="stable")
        scores = np.empty(len(targets))
        for group, rows in enumerate(
            np.split(by_group, np.cumsum(np.bincount(target_groups))[:-1])
        ):
            members = np.flatnonzero(self.groups == group)
            vectors = outputs[members]
            member_priors = self.frequencies[members] / group_priors[group]
            batch_size = max(
                _MAX_LOGITS_PER_BATCH // max(len(centroids), len(members)), 1
            )
            for start in range(0, len(rows), batch_size):
                batch = rows[start : start + batch_size]
                predicted = (
                    _concat_context_vectors(inputs, contexts.take(batch, 1)) @ mixing
                )
                target_vectors = outputs.take(targets.take(batch), 0) + centroids[group]
                scores[batch] = (
                    np.einsum("bd,bd->b", predicted, target_vectors)
                    - _weighted_logsumexp(centroids @ predicted.T, group_priors)
                    - _weighted_logsumexp(vectors @ predicted.T, member_priors)
                )
        return scores + np.log(self.frequencies).take(targets)

    def group_outputs(self, n_groups: int) -> None:
        """Cluster the symbols into at most ``n_groups`` using frequency-weighted k-means.

        Centroids are initialised from the most frequent symbols. Distance ties go to the first
        centroid.
        """
        outputs = self.tables()[2]
        centroids = outputs[np.argsort(-self.frequencies, kind="stable")[:n_groups]]
        for _ in range(_GROUPING_STEPS if n_groups < len(outputs) else 0):
            nearest = (
                (centroids * centroids).sum(axis=1) - 2 * outputs @ centroids.T
            ).argmin(axis=1)
            self.groups[:] = np.unique(nearest, return_inverse=True)[1]
            _, centroids = _weighted_centroids(outputs, self.frequencies, self.groups)

    def tables(self, array: np.ndarray | None = None) -> list[np.ndarray]:
        """Split the weights, or a same-shaped ``array``, into input, position and output views."""
        return _split(
            self.weights if array is None else array, self.n_inputs, self.order
        )


class NoiseContrastiveTrainer:
    """Trains a model in place with Adagrad, sharing unigram noise samples within each batch."""

    def __init__(
        self, model: LogBilinear, squared_grads: np.ndarray, seed: list[int]
    ) -> None:
        self.model = model
        self.squares = squared_grads
        self._random = np.random.default_rng(seed)
        self._noise_bounds = np.cumsum(model.frequencies)[:-1]

    def train(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch over the shuffled examples."""
        order = self._random.permutation(len(targets))
        contexts = contexts.T.take(order, axis=0).astype(np.intp)
        targets = targets.take(order)
        n_inputs = self.model.n_inputs
        lookup = np.empty(len(self.model.weights), np.intp)
        positions = n_inputs + np.arange(self.model.order)
        for start in range(0, len(targets), _TRAINING_BATCH):
            batch = slice(start, start + _TRAINING_BATCH)
            noise = np.searchsorted(
                self._noise_bounds, self._random.random(_NOISE_SYMBOLS)
            )
            # Sparse update: touch only the rows this batch uses, regardless of model size.
            input_ids, input_codes = _factorize_symbols(contexts[batch], lookup)
            output_ids, output_codes = _factorize_symbols(
                np.concatenate([noise, targets[batch]]), lookup
            )
            rows = np.concatenate(
                [input_ids, positions, n_inputs + len(positions) + output_ids]
            )
            weights = self.model.weights.take(rows, 0)
            squared_grads = self.squares.take(rows, 0)
            noise_codes = output_codes[: len(noise)]
            target_codes = output_codes[len(noise) :]
            step = self.gradient(
                input_codes.T, target_codes, noise_codes, (weights, len(input_ids))
            )
            squared_grads += step * step
            _put_rows(self.squares, rows, squared_grads)
            step /= np.sqrt(squared_grads, out=squared_grads)
            step *= _LEARNING_RATE
            weights -= step
            _put_rows(self.model.weights, rows, weights)

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        weight_subset: tuple[np.ndarray, int] | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying targets against noise samples.

        If given, ``weight_subset`` is used instead of the full model weights. It holds the
        selected rows and the number of them that are input embeddings.
        """
        weights, n_inputs = weight_subset or (self.model.weights, self.model.n_inputs)
        inputs, positions, outputs = _split(weights, n_inputs, self.model.order)
        context_vectors = _concat_context_vectors(inputs, contexts)
        mixing = _build_mixing_matrix(positions)
        target_vectors = outputs.take(targets, 0)
        noise_vectors = outputs.take(noise, 0)
        predicted = context_vectors @ mixing
        # The logit's log-frequency term cancels with the noise distribution's, leaving log k.
        log_k = np.float32(np.log(len(noise)))
        target_errors = (
            sigmoid(np.einsum("bd,bd->b", predicted, target_vectors) - log_k)[:, None]
            - 1
        )
        noise_errors = sigmoid(predicted @ noise_vectors.T.copy() - log_k)
        grad_predicted = target_errors * target_vectors + noise_errors @ noise_vectors

        gradient = np.zeros_like(weights)
        grad_inputs, grad_positions, grad_outputs = _split(
            gradient, n_inputs, self.model.order
        )
        _scatter_add_rows(grad_inputs, contexts.T, grad_predicted @ mixing.T.copy())
        grad_positions[:] = (
            (context_vectors.T @ grad_predicted)
            .reshape(*positions.shape, -1)
            .diagonal(0, 1, 2)
        )
        _scatter_add_rows(grad_outputs, targets, target_errors * predicted)
        _scatter_add_rows(grad_outputs, noise, noise_errors.T @ predicted)
        return gradient


def _split(weights: np.ndarray, n_inputs: int, order: int) -> list[np.ndarray]:
    return [
        weights[:n_inputs],
        weights[n_inputs : n_inputs + order],
        weights[n_inputs + order :],
    ]


def _weighted_centroids(
    vectors: np.ndarray, frequencies: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's total frequency and frequency-weighted centroid."""
    group_frequencies = np.bincount(groups, frequencies)
    sums = np.stack(
        [np.bincount(groups, frequencies * column) for column in vectors.T], axis=1
    )
    return group_frequencies, (sums / group_frequencies[:, None]).astype(vectors.dtype)


def _weighted_logsumexp(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``log(weights @ exp(logits))`` per column without overflow. Overwrites ``logits``."""
    max_logits = logits.max(axis=0)
    logits -= max_logits
    return max_logits + np.log(
        weights.astype(logits.dtype) @ np.exp(logits, out=logits)
    )


def _concat_context_vectors(inputs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Concatenate the context embeddings into one row per example."""
    return inputs.take(contexts.T, axis=0).reshape(contexts.shape[1], -1)


def _build_mixing_matrix(positions: np.ndarray) -> np.ndarray:
    """Stack the position weights as diagonal matrices, so one matmul scales and sums a context."""
    identity = np.eye(positions.shape[1], dtype=positions.dtype)
    return (positions[:, :, None] * identity).reshape(-1, len(identity))


def _factorize_symbols(
    symbols: np.ndarray, lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct symbols and inverse indices. The ``lookup`` buffer avoids a sort."""
    flat = symbols.ravel()
    indices = np.arange(symbols.size)
    lookup[flat] = indices
    distinct = flat.compress(lookup.take(flat) == indices)
    lookup[distinct] = indices[: len(distinct)]
    return distinct, lookup.take(symbols)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, viewing each row as a single element for speed."""
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype)[:, 0][rows] = values.view(row_dtype)[:, 0]


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate row indices.

    ``np.add.at`` is only fast in one dimension, and twice as fast on float pairs viewed as complex.
    """
    view_dtype = np.result_type(table, 1j) if table.shape[1] % 2 == 0 else table.dtype
    table = table.view(view_dtype)
    values = values.view(view_dtype)
    indices = _flat_indices(1 << len(table).bit_length(), table.shape[1]).take(
        rows, axis=0
    )
    np.add.at(table.reshape(-1), indices.reshape(-1), values.reshape(-1))


@lru_cache(maxsize=8)
def _flat_indices(n_rows: int, n_columns: int) -> np.ndarray:
    return np.arange(n_rows * n_columns).reshape(n_rows, n_columns)
