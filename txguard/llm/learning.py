"""Small in-memory models, fitted on aggregated or size-bounded data."""

import numpy as np

_ADAM_DECAYS = (0.9, 0.99)


def softmax(logits: np.ndarray) -> np.ndarray:
    exponentials = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exponentials / exponentials.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = _ADAM_DECAYS
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        # Keep the moving averages of unused parameters out of the slow subnormal range.
        self._mean[np.abs(self._mean) < 1e-20] = 0
        self._square += (1 - beta2) * (gradient * gradient + 1e-16 - self._square)
        step_size = (
            self._rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        self._parameters -= step_size * self._mean / np.sqrt(self._square)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 1e-4,
    num_steps: int = 300,
) -> np.ndarray:
    """Fit L2-regularised multinomial logistic regression; return one coefficient row per feature.

    ``targets`` holds a probability per class, so soft labels are supported. Empty input yields
    all-zero coefficients.
    """
    coefficients = np.zeros((features.shape[1], targets.shape[1]), features.dtype)
    norm_weights = (sample_weights / max(sample_weights.sum(), 1e-12)).astype(
        features.dtype
    )[:, None]
    optimiser = Adam(coefficients, rate=0.1)
    for _ in range(num_steps):
        errors = (
            softmax(features @ coefficients) - targets.astype(features.dtype)
        ) * norm_weights
        optimiser.step(features.T @ errors + l2_penalty * coefficients)
    return coefficients


def fit_sparse_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalties: np.ndarray,
    bias: float,
    num_steps: int = 200,
) -> np.ndarray:
    """Fit binary logistic regression with soft ``targets`` and a fixed ``bias``.

    Each row of ``features`` holds one example's feature indices, padded with 0. Takes one L2
    penalty and returns one weight per feature. The padding index and unseen features get weight 0.
    """
    active_ids, inverse = np.unique(features.ravel(), return_inverse=True)
    active_weights = np.zeros(len(active_ids))
    weights = np.zeros(len(l2_penalties), np.float32)
    optimiser = Adam(active_weights, rate=0.2)
    l2_penalties = l2_penalties[active_ids]
    for _ in range(num_steps):
        errors = (
            sigmoid(bias + active_weights[inverse].reshape(features.shape).sum(axis=1))
            - targets
        )
        gradient = np.bincount(
            inverse, np.repeat(errors, features.shape[1]), len(active_ids)
        )
        optimiser.step(gradient * (active_ids > 0) + l2_penalties * active_weights)
    weights[active_ids] = active_weights
    return weights


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: float = 0.85,
    strength: np.ndarray | float = 20.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's posterior, without ground truth.

    ``votes`` has one row per pattern with +1, -1 or 0 (abstain) per labeler, and ``counts`` holds
    the pattern frequencies. Uses expectation-maximisation for the one-coin model of Dawid and
    Skene (1979). Each accuracy starts at ``prior_accuracy``, weighted as ``strength``
    pseudo-counts, and is clipped to stay better than chance.
    """
    accuracy = np.full(votes.shape[1], prior_accuracy)
    for _ in range(100):
        posterior = sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
        num_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        num_votes = counts @ (votes != 0)
        accuracy = np.clip(
            (num_correct + strength * prior_accuracy) / (num_votes + strength),
            0.55,
            0.99,
        )
    return accuracy, sigmoid(votes @ np.log(accuracy / (1 - accuracy)))
