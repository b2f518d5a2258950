"""A second-order factorization machine (Rendle, 2010) for rows that are bags of hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lineweave.llm.batches import flatten_lists, to_list_array


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    ``max_terms`` terms get dedicated parameters: a ``frequent_share`` fraction is selected by frequency, and
    the rest by association with the label. All other terms are hashed into ``shared_buckets`` buckets, so
    every term contributes while the model size stays fixed. ``sparsity`` is the L1 penalty on weights, and
    ``shrinkages`` are the candidate L2 penalties on factors. Both are scaled by the gradient noise of an
    uninformative term with the same frequency, so they adapt to the data.
    The noise is estimated from the current error, with a floor of ``least_error``. There are so many rare terms
    that some always fit by chance, so frequencies have a floor of ``least_frequency`` when computing penalties.
    A row hits hundreds of buckets, whose updates add up, so their learning rate is scaled by ``shared_pace``.
    """

    max_terms: int = 4096
    frequent_share: float = 0.25
    rank: int = 8
    epochs: int = 12
    least_steps: int = 800
    batch_rows: int = 256
    learning_rate: float = 0.1
    sparsity: float = 1.5
    shrinkages: tuple[float, ...] = (16.0, 4.0)
    least_error: float = 0.1
    least_frequency: int = 30
    seed: int = 0
    shared_buckets: int = 16_384
    shared_pace: float = 0.1


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose logit sums the ``bias``, term ``weights`` and pairwise dot products of ``factors``.

    The interactions are divided by the square root of the term count so that they don't dominate long rows.
    The parameters for ``terms`` come first, followed by those of the hash buckets shared by all other terms.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: pa.ListArray) -> np.ndarray:
        """Predict the probability of label 1 for each list of terms. Every term contributes, once per occurrence."""
        indices, offsets = flatten_lists(
            _get_feature_indices(rows, self.terms, len(self.weights) - len(self.terms))
        )
        scores, _ = _forward_pass(
            self.weights, self.factors.T, indices.astype(np.intp), offsets
        )
        return _sigmoid(self.bias + scores)

    @classmethod
    def fit(
        cls,
        rows: pa.ListArray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorizationMachine:
        """Fit with the strongest L2 penalty whose error on a 20% holdout set is within tolerance of the best.

        Weakly regularized factors overfit small datasets. Unless both classes occur, only the base rate is learned.
        """
        is_holdout = np.arange(len(labels)) % 5 == 0
        errors = {}
        for l2_penalty in config.shrinkages:
            candidate = cls._descend(
                rows.filter(~is_holdout), labels[~is_holdout], config, l2_penalty
            )
            errors[l2_penalty] = (
                (candidate.probabilities(rows.filter(is_holdout)) - labels[is_holdout])
                ** 2
            ).sum()
        # The squared error approximates a misclassification count, whose standard deviation is about its square root.
        max_error = min(errors.values()) + np.sqrt(min(errors.values()) + 1)
        return cls._descend(
            rows,
            labels,
            config,
            max(penalty for penalty, error in errors.items() if error <= max_error),
        )

    @classmethod
    def _descend(
        cls,
        rows: pa.ListArray,
        labels: np.ndarray,
        config: TrainingConfig,
        l2_penalty: float,
    ) -> FactorizationMachine:
        """Minimize the regularized logistic loss with Adam."""
        bias = float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 1)))
        if labels.all() or not labels.any():
            return cls(
                np.empty(0, np.int32), bias, np.zeros(1), np.zeros((1, config.rank))
            )

        terms = _select_terms(rows, labels, config)
        rng = np.random.default_rng(config.seed)
        rows = _get_feature_indices(rows, terms, config.shared_buckets)
        frequencies = np.zeros(len(terms) + config.shared_buckets, np.int64)
        np.add.at(frequencies, flatten_lists(rows)[0], 1)
        # One column per term or bucket, plus a final bias column. Row 0 holds the weights; the rest hold the factors.
        params = rng.normal(0, 0.01, (1 + config.rank, len(frequencies) + 1)).astype(
            np.float32
        )
        # Zero out buckets unseen in training so they don't affect predictions.
        params *= np.append(frequencies > 0, False)
        params[0], params[0, -1] = 0, bias
        noise_scale = np.append(
            np.sqrt(frequencies.clip(config.least_frequency)) / len(labels), 0
        ).astype(np.float32)
        # Lower the learning rate for frequent terms: they co-occur, so their updates add up within a row.
        base_lr = config.learning_rate / np.append(
            1 + 10 * frequencies / len(labels), 1
        ).astype(np.float32)
        base_lr[len(terms) : -1] *= config.shared_pace
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        running_mse = 0.0
        n_updates = np.zeros((len(params), 1), np.float32)

        n_steps = max(
            config.least_steps, config.epochs * len(labels) // config.batch_rows
        )
        for step in range(1, n_steps + 1):
            batch_indices = rng.choice(
                len(labels), min(len(labels), config.batch_rows), replace=False
            )
            # Freeze the factors for the first third of training, so they learn only what the linear terms can't explain.
            trainable = slice(None if step > n_steps / 3 else 1)
            gradient, batch_mse = _compute_gradient(
                params[trainable], rows.take(batch_indices), labels[batch_indices]
            )
            running_mse += (batch_mse - running_mse) / min(step, 20)
            noise = noise_scale * max(running_mse**0.5, config.least_error)
            gradient[1:] += l2_penalty * noise * params[trainable][1:]
            n_updates[trainable] += 1
            first_moment[trainable] += (
                gradient - first_moment[trainable]
            ) / np.minimum(n_updates[trainable], 10)
            second_moment[trainable] += (
                gradient**2 - second_moment[trainable]
            ) / np.minimum(n_updates[trainable], 200)
            step_sizes = (
                base_lr
                * min(step / 20, 1 - step / n_steps)
                / (np.sqrt(second_moment[trainable]) + 1e-7)
            )
            params[trainable] -= step_sizes * first_moment[trainable]
            threshold = step_sizes[0] * config.sparsity * noise
            params[0] -= np.clip(params[0], -threshold, threshold)
            # Flush tiny values to zero before they become subnormal, which makes arithmetic very slow.
            params[trainable] *= np.abs(params[trainable]) >= 1e-12
        return cls(
            terms,
            float(params[0, -1]),
            params[0, :-1].astype(float),
            params[1:, :-1].astype(float).T,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _get_feature_indices(
    rows: pa.ListArray, terms: np.ndarray, n_buckets: int
) -> pa.ListArray:
    """Map each term to its feature index: its position in ``terms``, or else a hash bucket offset by ``len(terms)``."""
    values, offsets = flatten_lists(rows)
    bucket_indices = pa.array(values % n_buckets + len(terms), pa.int32())
    return to_list_array(
        pc.index_in(values, pa.array(terms)).fill_null(bucket_indices), offsets
    )


def _select_terms(
    rows: pa.ListArray, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the terms that get dedicated parameters."""
    terms, frequencies = np.unique(flatten_lists(rows)[0], return_counts=True)
    terms = terms[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    positive_terms = np.sort(flatten_lists(rows.filter(labels))[0])
    residuals = (
        np.searchsorted(positive_terms, terms, "right")
        - np.searchsorted(positive_terms, terms)
        - frequencies * labels.mean()
    )
    scores = np.abs(residuals) / np.sqrt(frequencies)
    scores[
        np.argsort(-frequencies, kind="stable")[
            : int(config.max_terms * config.frequent_share)
        ]
    ] = np.inf
    return terms[np.argsort(-scores, kind="stable")[: config.max_terms]]


def _forward_pass(
    weights: np.ndarray, factors: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit excluding the bias, and the sum of each factor over the row's terms."""
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    totals = np.zeros((2 + len(factors), len(sizes)))
    for total, per_feature in zip(
        totals, [weights, np.einsum("fc,fc->c", factors, factors), *factors]
    ):
        total[non_empty] = np.add.reduceat(
            per_feature.take(indices), offsets[non_empty]
        )
    linear = totals[0]
    squares = totals[1]
    factor_sums = totals[2:]
    return (
        linear
        + ((factor_sums**2).sum(axis=0) - squares)
        / (2 * np.sqrt(np.maximum(sizes, 1))),
        factor_sums,
    )


def _compute_gradient(
    params: np.ndarray, rows: pa.ListArray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the gradient of the mean logistic loss and the mean squared error for a mini-batch."""
    indices, offsets = flatten_lists(rows)
    indices = indices.astype(np.intp)
    sizes = np.diff(offsets)
    scores, factor_sums = _forward_pass(params[0], params[1:], indices, offsets)
    errors = (_sigmoid(np.clip(params[0, -1] + scores, -20, 20)) - labels) / len(labels)
    scaled_errors = errors / np.sqrt(np.maximum(sizes, 1))

    gradient_sums = np.zeros((len(params) + 1, params.shape[1]), np.float32)
    for per_feature, per_row in zip(
        gradient_sums,
        np.float32([errors, *(scaled_errors * factor_sums), scaled_errors]),
    ):
        np.add.at(per_feature, indices, np.repeat(per_row, sizes))
    gradient = gradient_sums[:-1]
    gradient[0, -1] = errors.sum()
    gradient[1:] -= gradient_sums[-1] * params[1:]
    return gradient, float(errors @ errors) * len(labels)
