"""A linear-chain conditional random field with two tags, inside and outside a span.

A tag sequence's score is the sum of the ``emissions`` of its inside tokens, plus ``coupling`` for
each adjacent pair of them. With two tags, this single transition weight is sufficient. Sequences
are concatenated, and ``linked`` marks tokens in the same sequence as the previous token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_EMISSION = 30.0


def marginals(
    emissions: np.ndarray, coupling: float, linked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probability that each token and adjacent pair is inside."""
    unary = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    pairwise = np.where(linked, np.exp(coupling), 1.0)
    forward = _forward_odds(unary, pairwise)
    backward = _forward_odds(unary[::-1], np.append(pairwise, 1.0)[:0:-1])[::-1]
    odds = forward * backward / unary
    both_inside = forward[:-1] * backward[1:] * pairwise[1:]
    return odds / (1 + odds), both_inside / (
        1 + forward[:-1] + backward[1:] + both_inside
    )


def _forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the forward odds: r[t] = unary[t] * (pairwise[t] * r[t-1] + 1) / (r[t-1] + 1)."""
    return _solve_recurrence(unary * pairwise, unary, np.ones(len(unary)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute every step of r = (a * r + b) / (c * r + 1) from r = 0 with a vectorised scan.

    Two steps compose into one of the same form, so odd-indexed values solve a half-size problem.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


@dataclass(frozen=True)
class TokenSequences:
    """Tokens as vocabulary indices, with a row of feature indices per word (-1 if absent)."""

    words: np.ndarray
    features: np.ndarray
    linked: np.ndarray


@dataclass(frozen=True)
class Field:
    """CRF parameters: feature weights, then the bias, coupling, and a zero for absent features."""

    parameters: np.ndarray

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and pair marginals of ``sequences`` under these weights."""
        bias, coupling = self.parameters[-3:-1]
        emissions = self.parameters[sequences.features].sum(axis=1) + bias
        return marginals(emissions[sequences.words], coupling, sequences.linked)

    def gradient(self, sequences: TokenSequences, tags: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for ``tags``: observed minus expected counts."""
        token_probs, pair_probs = self.marginals(sequences)
        word_residuals = np.bincount(
            sequences.words, tags - token_probs, len(sequences.features)
        )
        word, slot = np.nonzero(sequences.features >= 0)
        gradient = np.zeros(len(self.parameters))
        np.add.at(gradient, sequences.features[word, slot], word_residuals[word])
        gradient[-3] = word_residuals.sum()
        gradient[-2] = ((tags[:-1] & tags[1:]) - pair_probs)[sequences.linked[1:]].sum()
        return gradient

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        n_features: int,
        steps: int = 200,
        learning_rate: float = 0.7,
        l2_penalty: float = 0.01,
    ) -> "Field":
        """Maximise the L2-penalised log likelihood with AdaGrad, using one batch per step."""
        model = cls(np.zeros(n_features + 3))
        n_inside = sum(int(tags.sum()) for _, tags in batches)
        n_tokens = sum(len(tags) for _, tags in batches)
        if not n_inside:
            model.parameters[-3] = -_MAX_EMISSION
            return model
        model.parameters[-3] = np.log(n_inside / n_tokens)
        shrinkage = np.append(
            np.full(n_features, l2_penalty), [0, l2_penalty, 0]
        ) / len(batches)
        squared_grad_sum = np.full(len(model.parameters), 1e-2)
        order = np.random.default_rng(0).permutation(len(batches))
        for index in np.resize(order, max(steps, len(order))):
            gradient = model.gradient(*batches[index]) - shrinkage * model.parameters
            squared_grad_sum += gradient**2
            model.parameters[:] += learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model
