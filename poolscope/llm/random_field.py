"""A linear-chain conditional random field with two labels, trained and decoded with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """One labelled sequence: the features of each item, whether its parent is that of the item before, and its labels."""

    features: list[list[str]]
    joined: list[bool]
    labels: list[int]


class RandomField(NamedTuple):
    #: The weight of each feature for label 1 over label 0.
    weights: dict[str, float]
    #: Scores of moving from one label to the next: for items of different parents, then of the same one.
    moves: np.ndarray

    def decode(self, features: list[list[str]], joined: list[bool]) -> np.ndarray:
        """The likeliest labels of a sequence, by the Viterbi algorithm."""
        gain = [sum(self.weights.get(f, 0.0) for f in item) for item in features]
        moves = self.moves.tolist()
        low, high, back = 0.0, 0.0, []
        for k, g in enumerate(gain):
            if k:
                (a, b), (c, d) = moves[joined[k]]
                back.append((low + a < high + c, low + b < high + d))
                low, high = max(low + a, high + c), max(low + b, high + d)
            high += g
        labels = np.zeros(len(gain), np.int8)
        if len(gain):
            labels[-1] = high > low
            for k in range(len(gain) - 1, 0, -1):
                labels[k - 1] = back[k - 1][labels[k]]
        return labels


def fit_field(chains: list[Chain], steps: int = 250, rate: float = 0.2, penalty: float = 3e-5) -> RandomField:
    """Fit all weights to the chains' likelihood, less ``penalty`` times their squares, by Adam.

    All chains are handled at once, padded to the longest. Without chains every weight is 0.
    """
    chains = [c for c in chains if c.labels]
    if not chains:
        return RandomField({}, np.zeros((2, 2, 2)))
    names = {f: k for k, f in enumerate(sorted({f for c in chains for item in c.features for f in item}))}
    n, longest = len(chains), max(len(c.labels) for c in chains)
    there, joined, labels = (np.zeros((longest, n), t) for t in (bool, np.int8, np.int8))
    item, column = [], []
    for i, chain in enumerate(chains):
        size = len(chain.labels)
        there[:size, i], joined[:size, i], labels[:size, i] = True, chain.joined, chain.labels
        for k, features in enumerate(chain.features):
            item += [k * n + i] * len(features)
            column += [names[f] for f in features]
    item, column = np.array(item), np.array(column)
    follows, kind = there[1:], joined[1:]
    observed = np.bincount(4 * kind[follows] + 2 * labels[:-1][follows] + labels[1:][follows], minlength=8)
    stay = np.array([[0.0, -1e9], [-1e9, 0.0]])  # padding keeps the last label
    weights = np.zeros(len(names) + 8)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        moves = np.where(follows[..., None, None], weights[len(names):].reshape(2, 2, 2)[kind], stay)
        gain = np.zeros((longest, n, 2))
        gain[..., 1] = np.bincount(item, weights[column], n * longest).reshape(longest, n)
        ahead, behind = gain.copy(), np.zeros_like(gain)
        for k in range(1, longest):
            ahead[k] += np.logaddexp(ahead[k - 1, :, :1] + moves[k - 1, :, 0], ahead[k - 1, :, 1:] + moves[k - 1, :, 1])
        for k in range(longest - 2, -1, -1):
            on = moves[k] + (gain[k + 1] + behind[k + 1])[:, None]
            behind[k] = np.logaddexp(on[..., 0], on[..., 1])
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        error = np.where(there, labels - np.exp(ahead[..., 1] + behind[..., 1] - total), 0).ravel()
        both = np.exp(ahead[:-1, ..., None] + moves + (gain + behind)[1:, :, None] - total[:, None, None])
        expected = np.stack([both[follows & (kind == j)].sum(0) for j in (0, 1)]).ravel()
        slope = np.concatenate([np.bincount(column, error[item], len(names)), observed - expected]) / there.sum() - penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return RandomField({f: float(weights[k]) for f, k in names.items()}, weights[len(names):].reshape(2, 2, 2))
