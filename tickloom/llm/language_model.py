"""Log-likelihood of whole documents under a gated recurrent language model, in numpy.

Words are counted over the whole training corpus.  The most frequent ones, the
head, are symbols of their own; all others share a symbol with words of similar
count, and unseen words share one with those seen once.  The output softmax is
factored: the network predicts the class of the next word, then, for the head,
the word within its class; below the head a word's share of its class is its
share of the class's counts.  So the model is a distribution over the counted
words and one unseen word.

The network learns by truncated backpropagation; networks that went on from the
same weights over different parts of a corpus can be averaged.  Scoring reads every document to its end: the state is carried
from window to window and cleared only where a document begins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HEAD_CLASSES = 16
CLASS_WORDS = 32
HEAD = HEAD_CLASSES * CLASS_WORDS
TIERS = 40
SYMBOLS = HEAD + TIERS
CLASSES = HEAD_CLASSES + TIERS
HIDDEN = 24
WINDOW = 16


def tier_of(counts: np.ndarray) -> np.ndarray:
    """The class below the head of words with these counts: 0 for at most one occurrence, then one for each doubling."""
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), TIERS - 1)


class Lanes(NamedTuple):
    """Documents laid one after another in parallel lanes, the longest lane first."""

    order: np.ndarray  # place of each token, step by step; a step holds one token of every lane still running
    active: np.ndarray  # lanes running at each step
    fresh: np.ndarray  # whether a token begins its document


def lanes(first: np.ndarray, width: int) -> Lanes:
    """Deal the documents ``first[i]:first[i + 1]`` (none empty) into at most ``width`` lanes of similar length."""
    import heapq

    lengths = np.diff(first)
    loads = [(0, k) for k in range(min(width, len(lengths)))]
    members: list[list[int]] = [[] for _ in loads]
    for i in np.argsort(-lengths, kind="stable").tolist():
        load, k = heapq.heappop(loads)
        members[k].append(i)
        heapq.heappush(loads, (load + int(lengths[i]), k))
    totals = np.zeros(len(members), np.int64)
    for load, k in loads:
        totals[k] = load
    steps, tracks, places = [], [], []
    for track, k in enumerate(np.argsort(-totals, kind="stable").tolist()):
        places.append(np.concatenate([np.arange(first[i], first[i + 1]) for i in members[k]]))
        steps.append(np.arange(totals[k]))
        tracks.append(np.full(totals[k], track))
    step, track, place = np.concatenate(steps), np.concatenate(tracks), np.concatenate(places)
    order = place[np.lexsort((track, step))]
    begins = np.zeros(int(first[-1]), bool)
    begins[first[:-1]] = True
    return Lanes(order, np.bincount(step), begins[order])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in the place of ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def by_symbol(symbols: np.ndarray) -> np.ndarray:
    """The order that sorts ``symbols``; narrow numbers are sorted by their digits."""
    return np.argsort(symbols.astype(np.int16), kind="stable")


class RecurrentModel:
    """A gated recurrent unit over word symbols with a two-level output."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {"enter": normal(SYMBOLS, 3 * HIDDEN), "carry": normal(HIDDEN, 3 * HIDDEN),
                        "classes": normal(HIDDEN, CLASSES), "class_bias": np.zeros(CLASSES, np.float32),
                        "words": normal(HEAD_CLASSES, HIDDEN, CLASS_WORDS), "word_bias": np.zeros((HEAD_CLASSES, CLASS_WORDS), np.float32)}

    def _step(self, entered: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        carried = self.weights["carry"].T @ state
        gates = _sigmoid(entered[:2 * HIDDEN] + carried[:2 * HIDDEN])
        stay, reset, inner = gates[:HIDDEN], gates[HIDDEN:], carried[2 * HIDDEN:]
        fresh = reset * inner
        fresh += entered[2 * HIDDEN:]
        np.tanh(fresh, out=fresh)
        return fresh + stay * (state - fresh), stay, reset, inner, fresh

    def _outputs(self, states: np.ndarray, symbols: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each of the sorted ``symbols``, given the column of ``states`` before it.

        With ``slopes``, adds the loss's derivatives and returns those of the states.
        """
        w, size = self.weights, np.float32(len(symbols))

        def chances(states: np.ndarray, wanted: np.ndarray, weights: str, bias: str, part) -> tuple[np.ndarray, np.ndarray | None]:
            scores = w[weights][part].T @ states
            scores += w[bias][part][:, None]
            scores -= scores.max(axis=0)
            at = wanted, np.arange(len(wanted))
            out = scores[at]
            np.exp(scores, out=scores)
            total = scores.sum(axis=0)
            out -= np.log(total)
            if slopes is None:
                return out, None
            scores *= 1 / (total * size)
            scores[at] -= 1 / size
            slopes[weights][part] += states @ scores.T
            slopes[bias][part] += scores.sum(axis=1)
            return out, w[weights][part] @ scores

        group = np.where(symbols < HEAD, symbols // CLASS_WORDS, symbols - HEAD + HEAD_CLASSES)
        out, back = chances(states, group, "classes", "class_bias", ...)
        bounds = np.searchsorted(group, np.arange(HEAD_CLASSES + 1)).tolist()
        for g, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if lo < hi:
                more, slope = chances(states[:, lo:hi], symbols[lo:hi] - g * CLASS_WORDS, "words", "word_bias", g)
                out[lo:hi] += more
                if slopes is not None:
                    back[:, lo:hi] += slope
        return out, back

    def start_from(self, seen: np.ndarray) -> None:
        """Expect each class as often as it was ``seen``."""
        self.weights["class_bias"][:] = np.log((seen + 0.5) / (seen.sum() + 0.5 * CLASSES))

    def packed(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()]).astype(np.float64)

    def _parts(self, row: np.ndarray) -> dict[str, np.ndarray]:
        """A row of the order that ``packed`` uses, as one view for each kind of weights."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        return {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(row, ends[:-1]), strict=True)}

    def unpack(self, row: np.ndarray) -> None:
        """Take the weights from a row that ``packed`` made."""
        for k, part in self._parts(row).items():
            self.weights[k][...] = part

    def fit(self, symbols: np.ndarray, first: np.ndarray, epochs: int = 4, width: int = 64, rate: float = 0.01,
            go_on: bool = False) -> RecurrentModel:
        """Adam over windows of ``WINDOW`` steps; the state runs on between windows, derivatives stop there.

        With ``go_on`` the class frequencies learned before are kept as they are.
        """
        if not go_on:
            self.start_from(np.bincount(np.where(symbols < HEAD, symbols // CLASS_WORDS, symbols - HEAD + HEAD_CLASSES), minlength=CLASSES))
        row = self.packed().astype(np.float32)
        mean, square, slope = (np.zeros_like(row) for _ in range(3))
        w, slopes = self._parts(row), self._parts(slope)
        self.weights = w
        laid, turn = lanes(first, width), 0
        ends = np.concatenate([[0], np.cumsum(laid.active)])
        for epoch in range(epochs):
            state = np.zeros((HIDDEN, laid.active[0]), np.float32)
            for at in range(0, len(laid.active), WINDOW):
                tape, span = [], range(at, min(at + WINDOW, len(laid.active)))
                own = slice(ends[at], ends[span[-1] + 1])
                now, goes_on = symbols[laid.order[own]], ~laid.fresh[own]
                enter = np.ascontiguousarray(w["enter"].T)
                steps = [slice(ends[t] - ends[at], ends[t + 1] - ends[at]) for t in span]
                for step in steps:
                    state = state[:, :step.stop - step.start] * goes_on[step]
                    after, *gates = self._step(enter.take(now[step], axis=1), state)
                    tape.append((state, *gates))
                    state = after
                slope[:] = 0
                order, before = by_symbol(now), np.concatenate([x[0] for x in tape], axis=1)
                met, place = now[order], np.empty_like(order)
                place[order] = np.arange(len(order))
                back = self._outputs(before.take(order, axis=1), met, slopes)[1]
                later, carried, entered = np.zeros((HIDDEN, 0), np.float32), [], []
                for step, (held, stay, reset, inner, fresh) in zip(reversed(steps), reversed(tape), strict=True):
                    down = np.zeros_like(held)
                    down[:, :later.shape[1]] = later
                    moved = down * stay
                    into = np.empty((3 * HIDDEN, down.shape[1]), np.float32)
                    into_fresh = (down - moved) * (1 - fresh * fresh)
                    np.multiply(moved * (held - fresh), 1 - stay, out=into[:HIDDEN])
                    np.multiply(into_fresh, reset, out=into[2 * HIDDEN:])
                    np.multiply(into[2 * HIDDEN:] * inner, 1 - reset, out=into[HIDDEN:2 * HIDDEN])
                    carried.append(into)
                    entered.append(into_fresh)
                    later = w["carry"] @ into
                    later += moved
                    later += back.take(place[step], axis=1)
                    later *= goes_on[step]
                into = np.concatenate(carried[::-1], axis=1)
                slopes["carry"] += before @ into.T
                into[2 * HIDDEN:] = np.concatenate(entered[::-1], axis=1)
                begins = np.flatnonzero(np.diff(met, prepend=-1))
                slopes["enter"][met[begins]] = np.add.reduceat(np.ascontiguousarray(into.T).take(order, axis=0), begins)
                turn += 1
                pace = rate * (1 - epoch / epochs)
                np.clip(slope, -1, 1, out=slope)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                row -= pace * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)
        return self

    def log_likelihood(self, symbols: np.ndarray, first: np.ndarray, width: int = 1024) -> np.ndarray:
        """Natural log-probability of each token's symbol given all earlier tokens of its document."""
        laid, out = lanes(first, width), np.zeros(len(symbols))
        ends = np.concatenate([[0], np.cumsum(laid.active)])
        state, enter = np.zeros((HIDDEN, laid.active[0]), np.float32), np.ascontiguousarray(self.weights["enter"].T)
        states, since = [], 0
        for t, count in enumerate(laid.active):
            step = slice(ends[t], ends[t + 1])
            state = state[:, :count] * ~laid.fresh[step]
            states.append(state)
            if ends[t + 1] - ends[since] >= 16 * width or t + 1 == len(laid.active):
                own = laid.order[ends[since]:ends[t + 1]]
                order = by_symbol(symbols[own])
                out[own[order]] = self._outputs(np.concatenate(states, axis=1).take(order, axis=1), symbols[own[order]])[0]
                states, since = [], t + 1
            state = self._step(enter.take(symbols[laid.order[step]], axis=1), state)[0]
        return out
