"""NumPy implementation of a log-bilinear trigram model (Mnih and Hinton, 2007) over a fixed number of units.

The embeddings of the two preceding units are multiplied by their position matrices and summed into a predicted
vector. A unit's logit is the dot product of that vector and its target embedding, plus its bias. Training uses
noise-contrastive estimation (Mnih and Teh, 2012) to avoid summing over all units; scoring normalises exactly.
"""

import numpy as np

from gleanery.llm.averaging import Parameters

_BATCH_TOKENS = 2048
_NOISE_SAMPLES = 32
_LEARNING_RATE = 0.04


def initial_parameters(unigram_probs: np.ndarray, dimension: int) -> Parameters:
    """Initialise the model to predict the unigram distribution over units, regardless of context."""
    parameters = {
        "context": np.random.default_rng(0).normal(
            0, 0.1, (len(unigram_probs), dimension)
        ),
        "position": np.vstack([np.eye(dimension), np.eye(dimension) / 2]),
        "target": np.zeros((len(unigram_probs), dimension)),
        "bias": np.log(unigram_probs),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


class Trainer:
    """Adagrad trainer for noise-contrastive estimation, with noise sampled from the unigram distribution."""

    def __init__(self, parameters: Parameters, unigram_probs: np.ndarray):
        self.parameters = parameters
        self.unit_shares = unigram_probs
        self.squares = {
            name: np.ones_like(values) for name, values in parameters.items()
        }

    def learn(self, trigrams: np.ndarray) -> None:
        """Run one shuffled training pass over rows of (unit at t, unit at t-1, unit at t-2)."""
        rng = np.random.default_rng(int(trigrams.sum()))
        batches = np.array_split(
            trigrams[rng.permutation(len(trigrams))], -(-len(trigrams) // _BATCH_TOKENS)
        )
        noise_samples = rng.choice(
            len(self.unit_shares), (len(batches), _NOISE_SAMPLES), p=self.unit_shares
        )
        log_noise_counts = np.log(_NOISE_SAMPLES * self.unit_shares).astype(np.float32)
        for batch, noise in zip(batches, noise_samples):
            for name, gradient in contrastive_gradients(
                self.parameters, batch, noise, log_noise_counts
            ).items():
                self.squares[name] += gradient * gradient
                self.parameters[name] -= (
                    _LEARNING_RATE * gradient / np.sqrt(self.squares[name])
                )


def contrastive_gradients(
    parameters: Parameters,
    trigrams: np.ndarray,
    noise: np.ndarray,
    log_noise_counts: np.ndarray,
) -> Parameters:
    """Compute gradients of the noise-contrastive logistic loss, sharing the ``noise`` samples across the batch.

    ``log_noise_counts`` is the log of each unit's expected count among the noise samples.
    """
    units = trigrams[:, 0]
    context_units = trigrams[:, 1:]
    context = parameters["context"]
    position = parameters["position"]
    target = parameters["target"]
    contexts = context.take(context_units, axis=0).reshape(len(units), -1)
    targets = target.take(units, axis=0)
    predicted = contexts @ position
    offsets = parameters["bias"] - log_noise_counts
    token_errors = (
        _sigmoid(np.einsum("ij,ij->i", predicted, targets) + offsets[units])[:, None]
        - 1
    )
    noise_errors = _sigmoid(predicted @ target[noise].T + offsets[noise])
    grad_predicted = token_errors * targets + noise_errors @ target[noise]

    scored_units = np.concatenate([units, noise])
    return {
        "context": _scatter_add(
            context, context_units.ravel(), grad_predicted @ position.T
        ),
        "position": contexts.T @ grad_predicted,
        "target": _scatter_add(
            target,
            scored_units,
            np.vstack([token_errors * predicted, noise_errors.T @ predicted]),
        ),
        "bias": _scatter_add(
            offsets, scored_units, np.append(token_errors, noise_errors.sum(axis=0))
        ),
    }


def log_normalisers(parameters: Parameters) -> np.ndarray:
    """Compute the log-sum-exp of all units' logits for every context (unit at t-1, unit at t-2).

    A logit is a sum of one term per position, so its exponential factorises and the sums for all contexts
    reduce to a single matrix product.
    """
    factors, max_logits = [], []
    for position in np.split(parameters["position"], 2):
        logits = (
            parameters["context"] @ position @ parameters["target"].T
            + parameters["bias"] / 2
        ).astype(float)
        max_logits.append(logits.max(axis=1, keepdims=True))
        factors.append(np.exp(logits - max_logits[-1], out=logits))
    return (np.log(factors[0] @ factors[1].T) + max_logits[0] + max_logits[1].T).astype(
        np.float32
    )


def log_probabilities(
    parameters: Parameters, normalisers: np.ndarray, trigrams: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each row's unit given the two preceding units."""

    def score_batch(batch: np.ndarray) -> np.ndarray:
        units, prev_units, prev2_units = batch.T
        predicted = (
            parameters["context"].take(batch[:, 1:], axis=0).reshape(len(batch), -1)
            @ parameters["position"]
        )
        dot_products = np.einsum(
            "ij,ij->i", predicted, parameters["target"].take(units, axis=0)
        )
        return (
            dot_products
            + parameters["bias"][units]
            - normalisers[prev_units, prev2_units]
        )

    return np.concatenate(
        [
            score_batch(batch)
            for batch in np.array_split(trigrams, -(-len(trigrams) // _BATCH_TOKENS))
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _scatter_add(
    like: np.ndarray, row_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Accumulate ``values`` into rows ``row_idx`` of a zero array with the same shape as ``like``."""
    flat_idx = row_idx[:, None] * like[0].size + np.arange(like[0].size)
    return (
        np.bincount(flat_idx.ravel(), values.ravel(), like.size)
        .astype(like.dtype)
        .reshape(like.shape)
    )
