"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads a window of ids; the next id is drawn in two steps, first a group
of 64 ids, then one of its members, so no step is as wide as the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Ids in a window, and how many of them repeat the end of the window before.
WINDOW, OVERLAP = 64, 8
WIDTH, HIDDEN, GROUP = 32, 64, 64
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))
#: Exponentials of numbers up to this size, and sums of them, are far from the limits of 32-bit floats.
_SAFE = 40

Weights = dict[str, np.ndarray]


def new_weights(ids: int) -> Weights:
    """Starting weights for a vocabulary of ``ids`` ids, the same on every machine.

    The last row of "in", "group" and each "member" is a bias.
    """
    random, groups = np.random.default_rng(7), -(-ids // GROUP)

    def normal(*shape: int, scale: float, bias: int = 0) -> np.ndarray:
        drawn = (random.normal(size=shape) * scale).astype(np.float32)
        return np.concatenate([drawn, np.zeros((*shape[:-2], bias, shape[-1]), np.float32)], -2)

    return {
        "own": normal(ids, WIDTH, scale=0.5), "before": normal(ids, WIDTH, scale=0.5), "place": normal(WINDOW, WIDTH, scale=0.1),
        "query": normal(WIDTH, WIDTH, scale=0.2), "key": normal(WIDTH, WIDTH, scale=0.2), "value": normal(WIDTH, WIDTH, scale=0.2),
        "in": normal(WIDTH, HIDDEN, scale=0.25, bias=1), "out": normal(HIDDEN, WIDTH, scale=0.1),
        "group": normal(WIDTH, groups, scale=0.1, bias=1), "member": normal(groups, WIDTH, GROUP, scale=0.1, bias=1),
    }


def keep_memory() -> None:
    """Let this process reuse freed memory.

    The C library hands freed blocks back to the system and fetches them anew, which costs up
    to a fifth of the time of a step, unless a block of this size was freed before.
    """
    np.empty(31 << 20, np.uint8)


def _shift(x: np.ndarray) -> None:
    """Lower each row by its greatest number, if exponentials might leave the range of 32-bit floats."""
    if not (x.max() < _SAFE and x.min() > -_SAFE):
        x -= x.max(-1, keepdims=True)


def _sums(x: np.ndarray) -> np.ndarray:
    """The sum of each row, kept as a column; a product is faster than ``sum`` for short rows."""
    return x @ np.ones((x.shape[-1], 1), x.dtype)


def _with_one(x: np.ndarray, axis: int = -1) -> np.ndarray:
    """A copy with a one after the last number along an axis; in products it meets a bias."""
    shape = list(x.shape)
    shape[axis] += 1
    out = np.ones(shape, x.dtype)
    np.moveaxis(out, axis, -1)[..., :-1] = np.moveaxis(x, axis, -1)
    return out


def _attend(w: Weights, ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """What is known of each id of a batch of windows, the mean of that by attention, and what the gradient needs."""
    x = w["own"].take(ids, 0)
    x += w["before"].take(before, 0)
    x += w["place"][:ids.shape[1]]
    across = _with_one(x.transpose(0, 2, 1), 1)
    asked = x @ (w["query"] @ w["key"].T * x.dtype.type(WIDTH ** -0.5))
    seen, past = asked @ across[:, :-1], _PAST[:ids.shape[1], :ids.shape[1]]
    if not (seen.max() < _SAFE and seen.min() > -_SAFE):
        seen -= np.where(past, seen, -np.inf).max(-1, keepdims=True)
        np.minimum(seen, 0, out=seen)
    np.exp(seen, out=seen)
    seen *= past
    total = _sums(seen)
    mean = seen @ x
    mean /= total
    return x, mean, across, asked, seen, total


def _think(w: Weights, x: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The state after each id, from what ``_attend`` found, with its hidden layer."""
    h = _with_one(x)
    h[:, :-1] += mean @ w["value"]
    u = h @ w["in"]
    np.maximum(u, 0, out=u)
    o = h.copy()
    o[:, :-1] += u @ w["out"]
    return o, u, h


def _by_group(targets: np.ndarray, counts: np.ndarray | bool) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """The places of all targets that count, ordered by group, their targets, and each group's part of them."""
    places = np.flatnonzero(counts) if np.shape(counts) else np.arange(targets.size)
    flat = targets.reshape(-1).take(places)
    groups = (flat // GROUP).astype(np.int16)
    order = np.argsort(groups, kind="stable")
    ends = np.cumsum(np.bincount(groups)).tolist()
    parts = [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)) if a < b]
    return places.take(order), flat.take(order), parts


def _products(x: np.ndarray, by: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """Each group's rows times that group's matrix."""
    out = np.empty((len(x), by.shape[-1]), x.dtype)
    for g, part in parts:
        np.matmul(x[part], by[g], out=out[part])
    return out


def _log_share(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row at its chosen place; ``x`` becomes exponentials."""
    _shift(x)
    own = x[np.arange(len(x)), chosen]
    return own - np.log(_sums(np.exp(x, out=x))[:, 0])


def log_probabilities(w: Weights, ids: np.ndarray, before: np.ndarray, targets: np.ndarray, first: int = 1,
                      counts: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each target after the ids of its window up to its place.

    The second result is that of any id of the ``first`` groups at the same place. Both are 0
    where targets don't count.
    """
    places, flat, parts = _by_group(targets, counts)
    o = _think(w, *(x.reshape(-1, WIDTH).take(places, 0) for x in _attend(w, ids, before)[:2]))[0]
    out, among = np.zeros((2, targets.size), o.dtype)
    groups = o @ w["group"]
    share = _log_share(groups, flat // GROUP)
    out[places] = share + _log_share(_products(o, w["member"], parts), flat % GROUP)
    among[places] = np.log(_sums(groups[:, :first])[:, 0] / _sums(groups)[:, 0])
    return out.reshape(targets.shape), among.reshape(targets.shape)


def _errors(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log of the softmax of each row at its chosen place."""
    _shift(x)
    np.exp(x, out=x)
    x *= 1 / (_sums(x) * len(x))
    x.reshape(-1)[np.arange(0, x.size, x.shape[1]) + chosen] -= 1 / len(x)
    return x


def _add_rows(to: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to that of its index. Pairs of numbers are added as one complex number, which is faster."""
    pair = np.dtype(f"c{2 * rows.itemsize}")
    pairs = rows.shape[1] // 2
    cells = np.arange(len(to) * pairs).reshape(-1, pairs).take(index, 0)
    np.add.at(to.reshape(-1).view(pair), cells.reshape(-1), rows.reshape(-1).view(pair))


def gradient(w: Weights, ids: np.ndarray, before: np.ndarray, targets: np.ndarray,
             counts: np.ndarray | bool = True) -> Weights:
    """Gradient of the mean negative log probability of the targets that count."""
    places, flat, parts = _by_group(targets, counts)
    x, mean, across, asked, seen, total = _attend(w, ids, before)
    known = mean.reshape(-1, WIDTH).take(places, 0)
    o, u, h = _think(w, x.reshape(-1, WIDTH).take(places, 0), known)
    g = {name: np.zeros_like(w[name]) for name in ("own", "before", "place", "member")}
    error = _errors(o @ w["group"], flat // GROUP)
    g["group"], do = o.T @ error, error @ w["group"][:-1].T
    error = _errors(_products(o, w["member"], parts), flat % GROUP)
    for j, part in parts:
        np.matmul(o[part].T, error[part], out=g["member"][j])
    do += _products(error, np.ascontiguousarray(w["member"][:, :-1].transpose(0, 2, 1)), parts)
    g["out"], du = u.T @ do, do @ w["out"].T
    du *= u > 0
    g["in"] = h.T @ du
    do += du @ w["in"][:-1].T
    g["value"] = known.T @ do
    dx, dmean = np.zeros((2, *x.shape), x.dtype)
    dx.reshape(-1, WIDTH)[places], dmean.reshape(-1, WIDTH)[places] = do, do @ w["value"].T
    dmean /= total
    less = _with_one(dmean)
    np.negative(np.einsum("bij,bij->bi", dmean, mean), out=less[:, :, -1])
    dseen = less @ across
    dseen *= seen
    dasked = dseen @ x
    dx += seen.transpose(0, 2, 1) @ dmean
    dx += dseen.transpose(0, 2, 1) @ asked
    scale = x.dtype.type(WIDTH ** -0.5)
    dx += dasked @ (w["key"] @ w["query"].T * scale)
    both = x.reshape(-1, WIDTH).T @ dasked.reshape(-1, WIDTH) * scale
    g["query"], g["key"] = both @ w["key"], both.T @ w["query"]
    g["place"][:ids.shape[1]] = dx.sum(0)
    for name, index in (("own", ids), ("before", before)):
        _add_rows(g[name], index.reshape(-1), dx.reshape(-1, WIDTH))
    return g


def windows(stream: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over a text's ids: ids read, ids before these, targets, and which targets count.

    The text is read after an ``end`` id. Each target counts in one window only: the first
    ``OVERLAP`` places of later windows just give context. The last window is filled up.
    """
    step = WINDOW - OVERLAP
    count = max(1, -(-(len(stream) - OVERLAP) // step))
    size = (count - 1) * step + WINDOW
    padded = np.full(size + 2, end, np.int64)
    padded[2:len(stream) + 2] = stream
    at = np.arange(count)[:, None] * step + np.arange(WINDOW)
    counts = (at < len(stream)) & ((np.arange(WINDOW) >= OVERLAP) | (np.arange(count)[:, None] == 0))
    return padded[at + 1], padded[at], padded[at + 2], counts


def train(w: Weights, batches: Iterable[tuple[np.ndarray, ...]], rate: float) -> Weights:
    """Adam steps, one for each batch (what ``windows`` returns), on a copy of the weights."""
    keep_memory()
    w = {n: a.copy() for n, a in w.items()}
    m, s = ({n: np.zeros_like(a) for n, a in w.items()} for _ in range(2))
    for t, batch in enumerate(batches, 1):
        pace = np.float32(rate * min(1, t / 10) * np.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t))
        for n, g in gradient(w, *batch).items():
            # running sums in place of means: ten times the mean slope and a hundred times the mean square
            m[n] *= 0.9
            m[n] += g
            g *= g
            s[n] *= 0.99
            s[n] += g
            np.sqrt(s[n], out=g)
            g += 1e-7
            np.divide(m[n], g, out=g)
            g *= pace
            w[n] -= g
    return w
