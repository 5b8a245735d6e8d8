"""A small causal self-attention model over subword ids, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Width of the vectors, and tokens in a window; each window but the first repeats the last ``OVERLAP`` tokens as context.
WIDTH, WINDOW, OVERLAP = 16, 32, 8
SHAPES = ("embed", "place", "query", "key", "value", "out", "top", "top_bias", "head", "bias")


def powers(x: np.ndarray) -> np.ndarray:
    """About e to the x (within 4 %), rising and never 0; overwrites ``x``, 32-bit floats.

    A number's bits grow nearly as its logarithm does, so the exponent is
    written as bits: numpy's own function takes nine times as long on some
    processors.  Shares of a sum of these are still exact probabilities.
    """
    np.clip(x, -60, 60, out=x)
    x *= np.float32((1 << 23) / np.log(2))
    x += np.float32((127 << 23) - 366_000)  # the offset that halves the largest error
    return x.astype(np.int32).view(np.float32)


@dataclass
class Attention:
    """One attention layer with a residual path: predicts each next token from those before it.

    Tokens lie in groups, one after the other between ``bounds``.  The model
    predicts the group first, then the token among those of the group, so its
    work grows with the size of a group and not with the number of tokens.
    """

    weights: dict[str, np.ndarray]
    bounds: np.ndarray

    @classmethod
    def new(cls, prior: np.ndarray, bounds: np.ndarray, seed: int = 0) -> Attention:
        """Random weights whose first guess is the token frequencies ``prior``."""
        draw = np.random.default_rng(seed)
        classes, groups = len(prior), len(bounds) - 1
        sizes = {"embed": (classes, WIDTH), "place": (WINDOW, WIDTH), **dict.fromkeys(("query", "key", "value", "out"), (WIDTH, WIDTH)),
                 "top": (WIDTH, groups), "head": (WIDTH, classes)}
        weights = {name: (0.2 * draw.standard_normal(size)).astype(np.float32) for name, size in sizes.items()}
        sums = np.diff(np.concatenate([[0], np.cumsum(prior)])[bounds])
        return cls(weights | {"top_bias": np.log(np.maximum(sums, 1e-9)).astype(np.float32), "bias": np.log(prior).astype(np.float32)}, bounds)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in SHAPES])

    def with_flat(self, values: np.ndarray) -> Attention:
        ends = np.cumsum([self.weights[name].size for name in SHAPES])[:-1]
        parts = np.split(values.astype(np.float32), ends)
        return Attention({name: part.reshape(self.weights[name].shape) for name, part in zip(SHAPES, parts)}, self.bounds)

    def hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Vectors after attention for windows of tokens, and what the gradient needs."""
        w = self.weights
        x = w["embed"].take(inputs, axis=0) + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        weight = powers(q @ k.transpose(0, 2, 1) * np.float32(WIDTH**-0.5))
        weight *= _EARLIER
        sums = weight @ np.ones((WINDOW, 1), np.float32)
        mixed = weight @ v / sums
        return x + mixed @ w["out"], x, q, k, v, weight, sums, mixed

    def choices(self, h: np.ndarray, targets: np.ndarray) -> Iterator[tuple[str, slice, slice, np.ndarray, np.ndarray, np.ndarray]]:
        """The choice of a group for all rows, then that of a token for each group's rows.

        ``targets`` rise.  Yields the weights' name, the rows, the columns of
        the weights, the odds of each column, their sums and the right columns.
        """
        w, ends = self.weights, np.searchsorted(targets, self.bounds)

        def odds(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = powers(logits)
            return found, found @ np.ones(found.shape[1], np.float32)

        yield "top", slice(None), slice(None), *odds(h @ w["top"] + w["top_bias"]), np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        for group in np.flatnonzero(np.diff(ends)):
            rows, part = slice(ends[group], ends[group + 1]), slice(self.bounds[group], self.bounds[group + 1])
            yield "head", rows, part, *odds(h[rows] @ w["head"][:, part] + w["bias"][part]), targets[rows] - part.start

    def log_probability(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log probability of the target token at each position that ``scored`` marks."""
        right = targets[scored]
        order = np.argsort(right, kind="stable")
        share = np.ones(len(right))
        for _, rows, _, odds, sums, own in self.choices(self.hidden(inputs)[0][scored][order], right[order]):
            share[rows] *= odds[np.arange(len(own)), own] / sums
        found = np.empty(len(right))
        found[order] = np.log(share)
        return found

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log probability."""
        w = self.weights
        h, x, q, k, v, weight, sums, mixed = self.hidden(inputs)
        weight /= sums
        right = targets[scored]
        order = np.argsort(right, kind="stable")
        ends, back = h[scored][order], np.zeros((len(right), WIDTH), np.float32)
        slopes = {name: np.zeros(w[name].shape, np.float32) for name in ("embed", "top", "top_bias", "head", "bias")}
        for name, rows, part, shares, total, own in self.choices(ends, right[order]):
            shares /= total[:, None]
            shares[np.arange(len(own)), own] -= 1
            shares /= np.float32(len(right))
            back[rows] += shares @ w[name][:, part].T
            slopes[name][:, part] = ends[rows].T @ shares
            slopes["top_bias" if name == "top" else "bias"][part] = shares.sum(axis=0)
        dh, unsorted = np.zeros_like(h), np.empty_like(back)
        unsorted[order] = back
        dh[scored] = unsorted

        def through(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])

        dmixed = dh @ w["out"].T
        dweight = dmixed @ v.transpose(0, 2, 1)
        dv = weight.transpose(0, 2, 1) @ dmixed
        dweight = weight * (dweight - (dweight * weight).sum(axis=2, keepdims=True)) * np.float32(WIDTH**-0.5)
        dq, dk = dweight @ k, dweight.transpose(0, 2, 1) @ q
        dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        order = np.argsort(inputs, axis=None, kind="stable")
        token, first = np.unique(inputs.ravel()[order], return_index=True)
        slopes["embed"][token] = np.add.reduceat(dx.reshape(-1, WIDTH)[order], first, axis=0)
        return slopes | {
            "place": dx.sum(axis=0), "query": through(x, dq), "key": through(x, dk), "value": through(x, dv), "out": through(mixed, dh),
        }

    def fit(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray, rate: float = 0.01, batch: int = 64) -> Attention:
        """One pass of Adam over the windows; returns a new model.

        A step changes the vectors of its own tokens and the outputs of its
        own groups only: all others have no slope.
        """
        model = Attention({name: value.copy() for name, value in self.weights.items()}, self.bounds)
        first = {name: np.zeros(value.shape, np.float32) for name, value in self.weights.items()}
        second = {name: np.zeros(value.shape, np.float32) for name, value in self.weights.items()}
        for step, start in enumerate(range(0, len(inputs), batch), 1):
            part = slice(start, start + batch)
            if not scored[part].any():
                continue
            hit = np.zeros(len(self.bounds) - 1, bool)
            hit[np.searchsorted(self.bounds, targets[part][scored[part]], side="right") - 1] = True
            outputs = np.flatnonzero(np.repeat(hit, np.diff(self.bounds)))
            own = {"embed": np.unique(inputs[part]), "head": (slice(None), outputs), "bias": outputs}
            for name, slope in model.gradient(inputs[part], targets[part], scored[part]).items():
                at = own.get(name, ...)
                slope, mean, square = slope[at], first[name][at], second[name][at]
                first[name][at] = mean = mean + np.float32(0.1) * (slope - mean)
                second[name][at] = square = square + np.float32(0.01) * (slope**2 - square)
                scale = np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-8)
                model.weights[name][at] -= np.float32(rate / (1 - 0.9**step)) * mean / scale
        return model


#: Keeps a position from seeing later ones.
_EARLIER = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))


def windows(bounds: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over sequences that lie one after the other between ``bounds``; each repeats ``overlap`` tokens of the last.

    Each sequence begins with a start mark.  Returns for each window its
    sequence, the places of its tokens (one more than ``WINDOW``, so that each
    has a next one; past the end, the last), and which next tokens it scores:
    every one is scored by exactly one window.
    """
    steps = np.diff(bounds) - 1
    fresh = WINDOW - overlap
    count = np.where(steps > 0, 1 + np.maximum(0, -(-(steps - WINDOW) // fresh)), 0)
    sequence = np.repeat(np.arange(len(steps)), count)
    number = np.arange(len(sequence)) - np.repeat(np.cumsum(count) - count, count)
    places = (bounds[sequence] + number * fresh)[:, None] + np.arange(WINDOW + 1)
    last = bounds[sequence + 1, None] - 1
    scored = (places[:, 1:] <= last) & ((number == 0)[:, None] | (np.arange(WINDOW) >= overlap))
    return sequence, np.minimum(places, last), scored
