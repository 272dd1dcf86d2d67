"""A second-order factorization machine (Rendle, 2010) for binary features."""

from dataclasses import dataclass

import numpy as np

from clickweave.llm.arrays import Lists


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of the ``bias``, feature ``weights`` and pairwise dot products of ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: Lists) -> np.ndarray:
        """Predict the probability of label 1 for each list of distinct feature indices."""
        return self.evaluate(examples)[0]

    def evaluate(self, examples: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's probability and factor sum, whose square gives the pairwise terms in linear time."""
        factor_sums = examples.sums(self.factors[examples.values])
        unary_terms = examples.sums(
            (self.weights - (self.factors**2).sum(axis=1) / 2)[examples.values]
        )
        return (
            1
            + np.tanh((self.bias + unary_terms + (factor_sums**2).sum(axis=1) / 2) / 2)
        ) / 2, factor_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on the logistic loss, with proximal updates that induce sparsity.

    Sparsity keeps noise from accumulating over long texts. Both penalties are in nats per unit of weight or factor
    norm, relative to the loss summed over all examples. ``dropout`` is the fraction of features dropped at each step,
    so that features which co-occur in training are each learned.
    """

    rank: int = 4
    steps: int = 600
    batch_size: int = 2048
    learning_rate: float = 0.1
    weight_penalty: float = 0.01
    factor_penalty: float = 2.0
    dropout: float = 0.3
    seed: int = 0

    def fit(
        self,
        examples: Lists,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        penalty_scales: np.ndarray,
    ) -> FactorizationMachine:
        """Fit a model to weighted examples. ``penalty_scales`` holds each feature's regularization multiplier."""
        rng = np.random.default_rng(self.seed)
        num_features = len(penalty_scales)
        odds = (sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 0.5)
        model = FactorizationMachine(
            np.log([odds]),
            np.zeros(num_features),
            rng.normal(0, 0.1, (num_features, self.rank)),
        )
        parameters = (model.bias[:, None], model.weights[:, None], model.factors)
        penalties = (
            0,
            self.weight_penalty * penalty_scales[:, None],
            self.factor_penalty * penalty_scales[:, None],
        )
        moments = [
            (np.zeros_like(param), np.zeros((len(param), 1))) for param in parameters
        ]
        for step in range(1, self.steps + 1 if num_features else 0):
            rows = rng.choice(
                len(examples), min(self.batch_size, len(examples)), replace=False
            )
            batch = examples.take(rows)
            batch = batch.where(rng.random(len(batch.values)) >= self.dropout)
            gradients = _gradients(
                model,
                batch,
                labels[rows],
                sample_weights[rows] * len(examples) / len(rows),
            )
            learning_rate = self.learning_rate * min(
                1.0, 2 * (1 - (step - 1) / self.steps)
            )
            for param, penalty, (exp_avg, exp_avg_sq), gradient in zip(
                parameters, penalties, moments, gradients
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.02 * (
                    (gradient**2).sum(axis=1, keepdims=True) - exp_avg_sq
                )
                step_size = learning_rate / (
                    np.sqrt(exp_avg_sq / (1 - 0.98**step)) + penalty + 1e-9
                )
                param -= step_size * exp_avg / (1 - 0.9**step)
                param *= np.maximum(
                    1
                    - step_size
                    * penalty
                    / (np.linalg.norm(param, axis=1, keepdims=True) + 1e-12),
                    0,
                )
        return model


def _gradients(
    model: FactorizationMachine,
    batch: Lists,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple:
    """Compute gradients of the summed loss for the bias, weights and factors, with one row per parameter group."""
    probabilities, factor_sums = model.evaluate(batch)
    errors = (probabilities - labels) * sample_weights
    example_idx = batch.owners
    terms = np.column_stack([errors, errors[:, None] * factor_sums])
    sums = np.column_stack(
        [
            np.bincount(batch.values, term[example_idx], len(model.weights))
            for term in terms.T
        ]
    )
    return (
        errors.sum().reshape(1, 1),
        sums[:, :1],
        sums[:, 1:] - sums[:, :1] * model.factors,
    )
