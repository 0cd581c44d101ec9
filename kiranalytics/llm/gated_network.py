"""A gated recurrent network over word numbers, trained by truncated backpropagation in numpy.

The output is factored: first the class of the next word, then the word within
its class. Words after the first ``heads`` classes of ``CLASS_WORDS`` words have a
class of their own and no learned distribution within it.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
CLASS_WORDS = 64
STEPS = 32
STREAMS = 128
RATE = 0.01

#: Words whose probabilities are computed at a time; their logits should fit a processor's cache.
SCORED_TOGETHER = 1 << 14


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Computed in place, like ``_softmax``: fresh memory costs more than the arithmetic."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _row_sums(x: np.ndarray) -> np.ndarray:
    return x @ np.ones(x.shape[1], x.dtype)


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x, out=x)
    x /= _row_sums(x)[:, None]
    return x


def initial_weights(frequency: np.ndarray, heads: int) -> dict[str, np.ndarray]:
    """Weights that predict words by their ``frequency`` (one per word number) whatever came before."""
    rng = np.random.default_rng(5)
    words, n = heads * CLASS_WORDS, len(frequency)
    within = frequency[:words].reshape(heads, CLASS_WORDS) + 0.5
    classes = np.concatenate([within.sum(axis=1), frequency[words:] + 0.5])
    to_class = np.zeros((HIDDEN + 1, len(classes)))
    to_class[-1] = np.log(classes / classes.sum())
    to_word = np.zeros((heads, HIDDEN + 1, CLASS_WORDS))
    to_word[:, -1] = np.log(within / within.sum(axis=1, keepdims=True))
    weights = {
        "inputs": rng.normal(size=(n, 3 * HIDDEN)) * 0.3,
        "recurrent": rng.normal(size=(HIDDEN, 3 * HIDDEN)) / np.sqrt(HIDDEN),
        "to_class": to_class,
        "to_word": to_word,
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def pack_weights(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()]).astype(np.float64)


def unpack_weights(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    return {k: part.reshape(like[k].shape).astype(np.float32) for k, part in zip(like, np.split(flat, cuts))}


def _advance(weights, inputs: np.ndarray, state: np.ndarray, new: np.ndarray):
    """One step with the words' rows of ``inputs``; writes the state to ``new``.

    Returns what backpropagation needs: both gates, the fresh state, and what the old one pushed into it.
    These have memory of their own, because tanh is many times slower on part of a wider array.
    """
    u = state @ weights["recurrent"]
    pushed = u[:, 2 * HIDDEN :]
    gates = _sigmoid(inputs[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    fresh = gates[:, HIDDEN:] * pushed
    fresh += inputs[:, 2 * HIDDEN :]
    np.tanh(fresh, out=fresh)
    np.subtract(state, fresh, out=new)
    new *= gates[:, :HIDDEN]
    new += fresh
    return gates, fresh, pushed


def _by_class(targets: np.ndarray, heads: int):
    """Class of every target, an order that sorts them by class, and the slice of each class that has a learned distribution."""
    classes = np.where(targets < heads * CLASS_WORDS, targets // CLASS_WORDS, targets - heads * (CLASS_WORDS - 1)).astype(np.uint16)
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(heads + 1)).tolist()
    return classes, order[: edges[-1]], [(c, slice(a, b)) for c, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]


def _word_logits(weights, hidden: np.ndarray, groups: list) -> np.ndarray:
    """Logits of the words in each target's class; ``hidden`` is sorted by class."""
    logits = np.empty((len(hidden), CLASS_WORDS), np.float32)
    for c, rows in groups:
        np.matmul(hidden[rows], weights["to_word"][c], out=logits[rows])
    return logits


def log_probabilities(weights, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target's probability (of its class alone, if that has no distribution).

    ``hidden`` has the states before the targets, each followed by a one.
    """
    classes, order, groups = _by_class(targets, len(weights["to_word"]))

    def log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        own = logits[np.arange(len(logits)), chosen]
        return own - np.log(_row_sums(np.exp(logits, out=logits)))

    out = log_share(hidden @ weights["to_class"], classes)
    out[order] += log_share(_word_logits(weights, hidden[order], groups), targets[order] % CLASS_WORDS)
    return out


def score_texts(weights, words: np.ndarray, bounds: np.ndarray, opening: int) -> np.ndarray:
    """Log probability of each text ``words[bounds[i]:bounds[i + 1]]``, its state carried from start to end.

    The state starts as it is after the word ``opening``.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    total = np.zeros(len(lengths))
    state = np.zeros((len(lengths), HIDDEN), np.float32)
    _advance(weights, weights["inputs"][np.full(len(lengths), opening)], state.copy(), state)
    at, end = 0, int(lengths.max(initial=0))
    while at < end:
        active = int(np.searchsorted(-lengths, -at, "left"))
        steps = np.arange(at, min(at + int(np.clip(SCORED_TOGETHER // active, 8, 256)), end))
        sizes = np.searchsorted(-lengths, -steps, "left")
        firsts = np.append(0, np.cumsum(sizes))
        rows = np.arange(firsts[-1]) - np.repeat(firsts[:-1], sizes)
        targets = words[starts[rows] + np.repeat(steps, sizes)]
        inputs = weights["inputs"][targets]
        hidden = np.ones((len(rows), HIDDEN + 1), np.float32)
        for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
            before = hidden[a:b, :HIDDEN]
            before[:] = state[: b - a]
            _advance(weights, inputs[a:b], before, state[: b - a])
        total += np.bincount(rows, log_probabilities(weights, hidden, targets), len(total))
        at += len(steps)
    out = np.zeros(len(total))
    out[order] = total
    return out


def _sums_by_word(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and the sum of each one's rows: most words have few, which are added for all words at once."""
    order = np.argsort(words, kind="stable")
    present, first, counts = np.unique(words[order], return_index=True, return_counts=True)
    sums = rows[order[first]]
    for turn in range(1, 8):
        more = np.flatnonzero(counts > turn)
        sums[more] += rows[order[first[more] + turn]]
    for i in np.flatnonzero(counts > 8):
        sums[i] += rows[order[first[i] + 8 : first[i] + counts[i]]].sum(axis=0)
    return present, sums


def _gradients(weights, words: np.ndarray, state: np.ndarray):
    """Gradients of a window (streams by steps + 1) for predicting each next word, and the state after it."""
    seen, targets, heads = words[:, :-1].T, words[:, 1:].T.ravel(), len(weights["to_word"])
    steps, streams = seen.shape
    inputs, (keep, reset, fresh, pushed) = weights["inputs"][seen], np.empty((4, steps, streams, HIDDEN), np.float32)
    states = np.ones((steps + 1, streams, HIDDEN + 1), np.float32)
    states[0, :, :HIDDEN] = state
    for t in range(steps):
        gates, fresh[t], pushed[t] = _advance(weights, inputs[t], states[t, :, :HIDDEN], states[t + 1, :, :HIDDEN])
        keep[t], reset[t] = gates[:, :HIDDEN], gates[:, HIDDEN:]
    hidden, n = states[1:].reshape(-1, HIDDEN + 1), len(targets)

    classes, order, groups = _by_class(targets, heads)
    error = _softmax(hidden @ weights["to_class"])
    error[np.arange(n), classes] -= 1
    grads = {"to_class": hidden.T @ error / n, "to_word": np.zeros_like(weights["to_word"])}
    back = error @ weights["to_class"][:-1].T
    ordered = hidden[order]
    error = _softmax(_word_logits(weights, ordered, groups))
    error[np.arange(len(order)), targets[order] % CLASS_WORDS] -= 1
    more = np.empty((len(order), HIDDEN), np.float32)
    for c, rows in groups:
        np.matmul(ordered[rows].T, error[rows], out=grads["to_word"][c])
        np.matmul(error[rows], weights["to_word"][c][:-1].T, out=more[rows])
    grads["to_word"] /= n
    back[order] += more
    back /= n

    back = back.reshape(steps, streams, HIDDEN)
    before = np.ascontiguousarray(states[:-1, :, :HIDDEN])
    forget = 1 - keep
    to_fresh = forget * (1 - fresh * fresh)
    slopes = np.empty((steps, streams, 3, HIDDEN), np.float32)
    to_pushed = to_fresh * reset
    slopes[:, :, 0] = (before - fresh) * keep * forget
    slopes[:, :, 1] = to_pushed * pushed * (1 - reset)
    slopes[:, :, 2] = to_pushed
    pushes = slopes.reshape(steps, streams, 3 * HIDDEN)
    flow, returned = np.zeros_like(back[0]), np.ascontiguousarray(weights["recurrent"].T)
    for t in range(steps - 1, -1, -1):
        back[t] += flow
        slopes[t] *= back[t][:, None]
        np.multiply(back[t], keep[t], out=flow)
        flow += pushes[t] @ returned
    grads["recurrent"] = before.reshape(-1, HIDDEN).T @ pushes.reshape(-1, 3 * HIDDEN)
    np.multiply(back, to_fresh, out=slopes[:, :, 2])
    grads["inputs"] = np.zeros_like(weights["inputs"])
    present, sums = _sums_by_word(seen.ravel(), pushes.reshape(-1, 3 * HIDDEN))
    grads["inputs"][present] = sums
    return grads, states[-1, :, :HIDDEN]


class Trainer:
    """Adam updates from every window of parallel streams of words."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {k: w.copy() for k, w in weights.items()}
        self.first = {k: np.zeros_like(w) for k, w in weights.items()}
        self.second = {k: np.zeros_like(w) for k, w in weights.items()}
        self.updates = 0

    def learn(self, words: np.ndarray, streams: int | None = None) -> np.ndarray:
        """Go through ``words`` once, cut into parallel streams; returns the last few, which fill no row of them."""
        streams = min(streams or STREAMS, max(1, len(words) // (STEPS + 1)))
        length = len(words) // streams
        table = words[: streams * length].reshape(streams, length)
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length - 1, STEPS):
            grads, state = _gradients(self.weights, table[:, at : at + STEPS + 1], state)
            self._update(grads)
        return words[streams * length :]

    def _update(self, grads: dict[str, np.ndarray]) -> None:
        self.updates += 1
        size = float(np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values())))
        for k, g in grads.items():
            g *= min(1.0, 1.0 / max(size, 1e-9))
            first, second = self.first[k], self.second[k]
            step = g - first
            step *= 0.1
            first += step
            g *= g
            g -= second
            g *= 0.01
            second += g
            np.divide(second, 1 - 0.99**self.updates, out=step)
            np.sqrt(step, out=step)
            step += 1e-6
            np.divide(first, step, out=step)
            step *= RATE / (1 - 0.9**self.updates)
            self.weights[k] -= step
