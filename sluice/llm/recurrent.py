"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  The vector of a word is the sum of one embedding for the
whole word and the mean of embeddings for its character sequences, so inflected and
unseen forms of a word resemble it.  Both are looked up by hash.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

BUCKETS = 1 << 15
WIDTH = 8  # of a word's vector
HIDDEN = 8  # of the state in each direction
GRAM = 4  # bytes in a character sequence
WINDOW, STRIDE = 32, 24
HARD = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FOLDED = bytes(48 if chr(b).isdigit() and b < 0x80 else b for b in bytes(range(256)).lower())
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _FACTOR) >> np.uint64(49)).astype(np.int32)


@dataclass
class Words:
    """Hashed words of some texts.

    ``word`` has a bucket for each word and ``grams`` those of all character sequences,
    the ones of word i from ``begin[i]``.  ``count`` has the number of words in each text.
    """

    word: np.ndarray
    grams: np.ndarray
    begin: np.ndarray
    count: np.ndarray


def hashed_words(texts: list[bytes]) -> Words:
    """The words of UTF-8 texts, A-Z in lower case and digits as 0: runs of ASCII letters and digits and of other characters.

    A word that follows itself is left out; a long run of it would drown the rest.
    """
    codes = np.frombuffer((b"   " + b"   ".join(texts) + b"   ").translate(_FOLDED), np.uint8)
    inside = _WORD_BYTE[codes]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, size = edge[::2], edge[1::2] - edge[::2]
    text_end = np.cumsum([len(t) + 3 for t in texts])
    if not len(start):
        none = np.zeros(0, np.int32)
        return Words(none, none, none, np.zeros(len(texts), np.int64))
    codes = np.where(inside, codes, 32).astype(np.uint64)
    place, at, first = _ranges(start, size)
    mixed = (codes[at] + np.uint64(1)) * _FACTOR
    mixed = (mixed ^ mixed >> np.uint64(29)) * (2 * place + 1).astype(np.uint64)
    word, text = np.add.reduceat(mixed, first), np.searchsorted(text_end, start, "right")
    new = np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))
    start, size, word = start[new], size[new], word[new]
    # Sequences begin at the space before a word and end at the one after it.
    _, at, begin = _ranges(start - 1, np.maximum(size + 3 - GRAM, 1))
    gram = codes[at]
    for i in range(1, GRAM):
        gram = gram << np.uint64(8) | codes[at + i]
    return Words(_bucket(word), _bucket(gram), begin, np.bincount(text[new], minlength=len(texts)))


def _ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ranges of numbers, all in a row: the place in the range, the number, and where each range begins."""
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begin, size)
    return place, place + np.repeat(start, size), begin


def windows_of(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``count`` words: word numbers, a row each, and each text's first row.

    Every word is in a window.  -1 fills up a text's last window; a text without words
    has one such window.
    """
    n = np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1
    nth, _, first = _ranges(np.zeros(len(n), np.int64), n)
    text = np.repeat(np.arange(len(n)), n)
    inner = (nth * STRIDE)[:, None] + np.arange(WINDOW)
    before = np.cumsum(count) - count
    return np.where(inner < count[text, None], inner + before[text, None], -1), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """The weights; ``forward`` and ``backward`` name what belongs to a reading direction."""

    word: np.ndarray
    gram: np.ndarray
    forward_in: np.ndarray
    forward_state: np.ndarray
    forward_bias: np.ndarray
    backward_in: np.ndarray
    backward_state: np.ndarray
    backward_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, seed: int = 0) -> Network:
        draw = np.random.default_rng(seed)
        shape = {
            "word": (BUCKETS, WIDTH), "gram": (BUCKETS, WIDTH), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,),
            "output_bias": (1,),
        }
        for way in ("forward", "backward"):
            shape |= {f"{way}_in": (WIDTH, 3 * HIDDEN), f"{way}_state": (HIDDEN, 3 * HIDDEN), f"{way}_bias": (3 * HIDDEN,)}
        scale = {"word": 0.1, "gram": 0.1, "output_bias": 0.0, "forward_bias": 0.0, "backward_bias": 0.0}
        return cls(**{f.name: draw.normal(0, scale.get(f.name, 0.4), shape[f.name]).astype(np.float32) for f in fields(cls)})

    def vectors(self, words: Words) -> np.ndarray:
        """A vector for each word, and a row of zeros for word number -1."""
        out = np.zeros((len(words.word) + 1, WIDTH), np.float32)
        if len(words.word):
            size = np.diff(np.append(words.begin, len(words.grams)))
            out[:-1] = np.add.reduceat(self.gram[words.grams], words.begin) / size[:, None] + self.word[words.word]
        return out

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States (time, window, HIDDEN) of one direction for the vectors ``x`` (time, window, WIDTH)."""
        state_weights, h = getattr(self, f"{way}_state"), np.zeros((x.shape[1], HIDDEN), np.float32)
        given = x @ getattr(self, f"{way}_in") + getattr(self, f"{way}_bias")
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "forward" else reversed(range(len(x))):
            own = h @ state_weights
            gates = _sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, update, reset, new, own[:, 2 * HIDDEN :]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def scores(self, x: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows: vectors ``x`` (time, window, WIDTH) and which of them are words."""
        steps = {way: [] if keep is not None else None for way in ("forward", "backward")}
        states = np.concatenate([self._read(x, way, steps[way]) for way in steps], axis=2)
        weight = np.where(there, states @ self.attention, -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(x=x, steps=steps, states=states, weight=weight, pooled=pooled)
        return pooled @ self.output + self.output_bias[0]

    def gradients(self, error: np.ndarray, keep: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights but the embeddings, and of ``x``, for the loss's slope by logit."""
        states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
        out = {"output": error @ pooled, "output_bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * self.output
        by_weight = np.einsum("bh,tbh->tb", by_pooled, states)
        by_logit = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["attention"] = np.einsum("tb,tbh->h", by_logit, states)
        by_states = weight[:, :, None] * by_pooled + by_logit[:, :, None] * self.attention
        by_x = np.zeros_like(keep["x"])
        for way, part in (("forward", slice(0, HIDDEN)), ("backward", slice(HIDDEN, None))):
            state_weights, by_h = getattr(self, f"{way}_state"), np.float32(0)
            by_given = np.zeros((*by_x.shape[:2], 3 * HIDDEN), np.float32)
            by_state_weights = np.zeros_like(state_weights)
            for t, h, update, reset, new, own_new in reversed(keep["steps"][way]):
                by_h = by_h + by_states[t, :, part]
                by_new = by_h * (1 - update) * (1 - new * new)
                by_update = by_h * (h - new) * update * (1 - update)
                by_reset = by_new * own_new * reset * (1 - reset)
                by_given[t] = np.concatenate([by_update, by_reset, by_new], axis=1)
                by_own = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
                by_state_weights += h.T @ by_own
                by_h = by_h * update + by_own @ state_weights.T
            out[f"{way}_state"] = by_state_weights
            out[f"{way}_bias"] = by_given.sum(axis=(0, 1))
            out[f"{way}_in"] = np.einsum("tbd,tbg->dg", keep["x"], by_given)
            by_x += by_given @ getattr(self, f"{way}_in").T
        return out, by_x

    def text_scores(self, texts: list[bytes], block: int = 4096) -> np.ndarray:
        """For each text the probability of its highest window."""
        words = hashed_words(texts)
        vectors = self.vectors(words)
        at, first = windows_of(words.count)
        parts = [at[i : i + block].T for i in range(0, len(at), block)]
        logits = np.concatenate([self.scores(vectors[p], p >= 0) for p in parts])
        return _sigmoid(np.maximum.reduceat(logits, first))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 256, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to texts that are labelled as a whole.

    The first epoch gives all windows their text's label.  A positive text has few
    telling windows, though, and a negative one few that mislead, so later epochs take
    only the highest window of a positive text and the HARD highest of a negative one.
    """
    net, draw = Network.random(seed), np.random.default_rng(seed)
    if len(np.unique(labels)) < 2:  # nothing to tell apart
        net.output[:], net.output_bias[:] = 0, 5 if len(labels) and labels[0] else -5
        return net
    words = hashed_words(texts)
    at, first = windows_of(words.count)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(at))))
    positive = labels[text] == 1
    moments = {f.name: (np.zeros_like(w := getattr(net, f.name)), np.zeros_like(w)) for f in fields(net)}
    step, chosen = 0, np.arange(len(at))
    for epoch in range(epochs):
        if epoch:
            vectors = net.vectors(words)
            parts = [at[i : i + 4096].T for i in range(0, len(at), 4096)]
            order = np.lexsort((-np.concatenate([net.scores(vectors[p], p >= 0) for p in parts]), text))
            place = np.arange(len(at)) - first[text]  # of a window by score within its text
            chosen = order[place < np.where(positive, 1, HARD)]
        share = (~positive[chosen]).sum() / max(2 * positive[chosen].sum(), 1)  # positives weigh a third
        chosen = draw.permutation(chosen)
        for i in range(0, len(chosen), batch):
            rows, step = chosen[i : i + batch], step + 1
            _learn(net, words, at[rows].T, positive[rows], share, rate, step, moments)
    return net


def _learn(net: Network, words: Words, at: np.ndarray, positive: np.ndarray, share: float, rate: float, step: int, moments: dict) -> None:
    """One step of the Adam method on the windows ``at`` (time, window)."""
    used = np.unique(at[at >= 0])
    size = np.diff(np.append(words.begin, len(words.grams)))[used]
    _, gram_at, begin = _ranges(words.begin[used], size)
    own = Words(words.word[used], words.grams[gram_at], begin, np.array([len(used)]))
    local = np.where(at >= 0, np.searchsorted(used, at), -1)
    keep: dict = {}
    guess = _sigmoid(net.scores(net.vectors(own)[local], at >= 0, keep))
    weight = np.where(positive, share, 1.0)
    error = ((guess - positive) * weight / weight.sum()).astype(np.float32)
    by, by_x = net.gradients(error, keep)
    by_word = np.zeros((len(used) + 1, WIDTH), np.float32)
    np.add.at(by_word, local.ravel(), by_x.reshape(-1, WIDTH))
    for name, rows, value in (
        ("word", own.word, by_word[:-1]), ("gram", own.grams, np.repeat(by_word[:-1] / size[:, None], size, axis=0))
    ):
        by[name] = np.stack([np.bincount(rows, value[:, d], BUCKETS) for d in range(WIDTH)], axis=1).astype(np.float32)
    for name, slope in by.items():
        mean, square = moments[name]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        getattr(net, name)[...] -= rate * change
