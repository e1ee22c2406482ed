"""A linear-chain conditional random field with two labels, for whole arrays of tokens.

Texts stand one after another in a single chain whose links are cut at each text's start, so
one pass of numpy operations serves many texts of any length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class ChainField:
    """Weights: of features, of label pairs (before, after), of a text's first label, and of what
    makes a whole document score."""

    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    first: np.ndarray = field(default_factory=lambda: np.zeros(2))
    document: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0]))


def _links(scores: np.ndarray, starts: np.ndarray, model: ChainField) -> np.ndarray:
    """For each token the factors of (label before, own label); at a start any label before."""
    links = np.repeat(np.exp(model.pairs)[None], len(scores), axis=0)
    links[starts] = np.exp(model.first)
    links[:, :, 1] *= np.exp(np.clip(scores, -30, 30))[:, None]
    return links / links.max(axis=(1, 2), keepdims=True)


def forward_backward(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward factors of every token, each pair scaled to sum to one.

    The chain is cut into rows of equal length. All rows multiply up their links at once, the
    few row products are chained in order, and a second pass over the rows fills in the rest.
    """
    n = len(links)
    across = max(1, int(np.sqrt(n)))
    deep = -(-n // across)
    grid = np.concatenate([links, np.broadcast_to(np.eye(2), (across * deep - n, 2, 2))])
    grid = np.ascontiguousarray(grid.reshape(across, deep, 2, 2).transpose(1, 0, 2, 3))
    scaled = lambda x: x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300)

    product = np.broadcast_to(np.eye(2), (across, 2, 2))
    for step in grid:
        product = product @ step
        product = product / product.max(axis=(1, 2), keepdims=True)
    into, out = np.full((across, 2), 0.5), np.full((across, 2), 0.5)
    for row in range(1, across):
        into[row] = scaled(into[row - 1] @ product[row - 1])
        out[-row - 1] = scaled(product[-row] @ out[-row])

    ahead, behind = np.empty((2, deep, across, 2))
    for k in range(deep):
        into = scaled((into[:, None] @ grid[k])[:, 0])
        ahead[k] = into
    for k in range(deep - 1, -1, -1):
        behind[k] = out
        out = scaled((grid[k] @ out[:, :, None])[:, :, 0])
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, 2)[:n]
    return flat(ahead), flat(behind)


def marginals(scores: np.ndarray, starts: np.ndarray, model: ChainField) -> np.ndarray:
    """The probability of label 1 at every token; ``scores`` are its summed feature weights."""
    if not len(scores):
        return scores
    ahead, behind = forward_backward(_links(scores, starts, model))
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1)


def fit(features: dict[str, int], owner: np.ndarray, feature: np.ndarray, codes: np.ndarray,
        starts: np.ndarray, labels: np.ndarray, rounds: int = 30, rate: float = 0.5,
        decay: float = 1e-6) -> ChainField:
    """Maximise the likelihood of 0/1 ``labels`` by gradient steps scaled per weight.

    ``codes`` gives each token's word, word ``owner[i]`` has ``feature[i]``, and texts begin at
    ``starts``.
    """
    model = ChainField(features, np.zeros(len(features)))
    words = int(owner.max()) + 1
    before, after = labels[:-1], labels[1:]
    inside = np.ones(len(labels) - 1, bool)
    inside[starts[starts > 0] - 1] = False
    seen = np.bincount((2 * before + after)[inside], minlength=4).reshape(2, 2)
    seen_first = np.bincount(labels[starts], minlength=2)
    # Label frequencies are a start close to the best weights.
    model.pairs = np.log((seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True))
    model.first = np.log((seen_first + 0.5) / (seen_first + 0.5).sum())
    squares = [np.full(w.shape, 1e-8) for w in (model.weights, model.pairs, model.first)]
    for _ in range(rounds):
        scores = np.bincount(owner, model.weights[feature], words)[codes]
        links = _links(scores, starts, model)
        ahead, behind = forward_backward(links)
        both = ahead * behind
        chance = both / both.sum(axis=1, keepdims=True)
        joint = ahead[:-1, :, None] * links[1:] * behind[1:, None, :]
        joint = (joint / joint.sum(axis=(1, 2), keepdims=True))[inside].sum(axis=0)
        error = np.bincount(codes, labels - chance[:, 1], words)
        slopes = [np.bincount(feature, error[owner], len(features)) 
                  - decay * len(labels) * model.weights, seen - joint, seen_first - chance[starts].sum(axis=0)]
        for weight, slope, square in zip((model.weights, model.pairs, model.first), slopes, squares):
            square += slope ** 2
            weight += rate * slope / np.sqrt(square)
    return model
