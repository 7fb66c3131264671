"""A linear-chain conditional random field (CRF) with binary tags (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywick.llm.ragged import RaggedArray

_MAX_STEP_SIZE = 2.0
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class BinaryChainCRF:
    """A binary linear-chain CRF in which the all-zero tag sequence scores 0. Each word tagged 1 adds a bias and its
    feature weights, and each pair of adjacent words tagged 1 adds a transition weight.

    ``weights`` holds one weight per feature in ``vocabulary``, followed by the bias and the transition weight.
    Out-of-vocabulary features have weight 0. Texts are passed as a ``RaggedArray`` with one row of feature hashes
    per word.
    """

    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        words: RaggedArray,
        tags: np.ndarray,
        penalty: float = 0.02,
        max_steps: int = 200,
    ) -> BinaryChainCRF:
        """Maximise the L2-regularised conditional log-likelihood of ``tags``.

        Only features observed with tag 1 get a weight. Raises ``ArithmeticError`` if the optimiser does not converge.
        """
        model = cls(np.unique(words.values[tags]), np.empty(0))
        feature_ids = model._slots(words)
        has_previous = _has_previous_word(words)
        vocab_size = len(model.vocabulary)

        def count_features(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
            feature_counts = sum(
                np.bincount(ids, unary, vocab_size)[:vocab_size] for ids in feature_ids
            )
            return np.append(feature_counts, [unary.sum(), pairwise.sum()])

        observed = count_features(tags, tags & np.roll(tags, 1) & has_previous)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            unary, pairwise, log_partition = replace(
                model, weights=weights
            )._forward_backward(feature_ids, has_previous)
            loss = log_partition - weights @ observed + penalty * weights @ weights / 2
            gradient = count_features(unary, pairwise) - observed + penalty * weights
            return (
                loss,
                gradient,
                count_features(unary * (1 - unary), pairwise * (1 - pairwise))
                + penalty,
            )

        # Initialise each feature weight to its share of the empirical log odds.
        bias = np.log((tags.sum() + 0.1) / (len(tags) - tags.sum() + 0.1))
        negatives = (
            np.bincount(feature_ids.ravel(), minlength=vocab_size)[:vocab_size]
            - observed[:vocab_size]
        )
        initial_weights = np.append(
            (np.log((observed[:vocab_size] + 0.1) / (negatives + 0.1)) - bias)
            / len(feature_ids),
            [bias, 0.0],
        )
        return replace(
            model, weights=_minimise_lbfgs(objective, initial_weights, max_steps)
        )

    def marginals(self, words: RaggedArray) -> np.ndarray:
        """Return each word's marginal probability of tag 1, conditioned on its full text."""
        return self._forward_backward(self._slots(words), _has_previous_word(words))[0]

    def _slots(self, words: RaggedArray) -> np.ndarray:
        """Return the weight index for each feature type and word."""
        indices = pc.index_in(
            pa.array(words.values.T.ravel()), pa.array(self.vocabulary)
        )
        return (
            indices.fill_null(len(self.vocabulary))
            .to_numpy()
            .astype(np.intp)
            .reshape(words.values.T.shape)
        )

    def _forward_backward(
        self, feature_ids: np.ndarray, has_previous: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals P(tag = 1) and P(previous tag = 1, tag = 1) per word, and the log partition function.

        All texts are concatenated into one chain. Omitting the transition weight at each text's first word keeps them
        independent.
        """
        *_, bias, transition = self.weights
        potentials = np.ones((2, 2, len(has_previous)))
        potentials[0, 1] = np.exp(bias) * np.append(np.exp(self.weights[:-2]), 1.0)[
            feature_ids
        ].prod(axis=0)
        potentials[1, 1] = potentials[0, 1] * np.where(
            has_previous, np.exp(transition), 1.0
        )
        forward = _propagate_messages(potentials)
        backward = _propagate_messages(potentials.transpose(1, 0, 2)[..., ::-1])[
            :, ::-1
        ]
        odds_from_positive = forward[1] * potentials[1, 1]
        odds = forward[0] * potentials[0, 1] + odds_from_positive
        scale = backward[1] / (backward[0] + odds * backward[1])
        return (
            odds * scale,
            odds_from_positive * scale * has_previous,
            float(np.log1p(odds).sum()),
        )


def _has_previous_word(words: RaggedArray) -> np.ndarray:
    """Return a mask that is true for every word except the first in each text."""
    has_previous = np.ones(len(words.values) + 1, dtype=bool)
    has_previous[words.offsets] = False
    return has_previous[:-1]


def _propagate_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised incoming message for each 2 x 2 potential in a chain.

    Uses a parallel prefix scan (Blelloch, 1990): multiply adjacent potentials in pairs and recurse on the half-length
    chain. Total work is linear, but only a logarithmic number of array operations is needed.
    """
    messages = np.full((2, potentials.shape[2]), 0.5)
    if potentials.shape[2] > 1:
        odd = potentials[..., 1::2]
        even = potentials[..., 0::2][..., : odd.shape[2]]
        pairs = np.ones((2, 2, (potentials.shape[2] + 1) // 2))
        pairs[..., : odd.shape[2]] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        pairs /= pairs[0, 0] + pairs[1, 1]
        messages[:, 0::2] = even_messages = _propagate_messages(pairs)
        odd_messages = (
            even_messages[0, : odd.shape[2]] * even[0]
            + even_messages[1, : odd.shape[2]] * even[1]
        )
        messages[:, 1::2] = odd_messages / (odd_messages[0] + odd_messages[1])
    return messages


def _minimise_lbfgs(objective, x: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, using the diagonal curvature it returns as each step's initial Hessian."""
    loss, gradient, hessian_diag = objective(x)
    history = []
    for _ in range(max_steps):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction /= hessian_diag
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        if direction @ gradient < 1e-3 * (1 + loss):
            return x
        direction *= min(1.0, _MAX_STEP_SIZE / np.abs(direction).max())
        while (trial := objective(x - direction))[0] > loss:
            direction /= 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (-direction, trial[1] - gradient),
        ]
        x, (loss, gradient, hessian_diag) = x - direction, trial
    raise ArithmeticError(f"the chain did not converge in {max_steps} steps")
