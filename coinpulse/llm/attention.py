"""A small causal self-attention model over token classes, trained and run in numpy.

A text is cut into blocks.  The tokens of a block attend to themselves, to earlier tokens
of the block and to the whole block before, so context windows overlap by half while each
token is scored once.  Positions that a token may not see are masked.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BLOCK = 16
HIDDEN = -1e9


class Buffers:
    """Large arrays that every step uses again, as getting new memory takes longer than filling it."""

    def __init__(self):
        self.held: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self.held or self.held[name].size < size:
            self.held[name] = np.empty(size, np.float32)
        return self.held[name][:size].reshape(shape)


@dataclass
class AttentionModel:
    """Tables per class for query, key, value and the token's own part; distances; output."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def end(self) -> int:
        """Class of the end token, which also starts a text.  The class after it is padding."""
        return len(self.bias) - 1

    def parts(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.own, self.distance, self.output, self.bias]

    def with_weights(self, weights: np.ndarray) -> AttentionModel:
        """A model of this shape whose parts are views of ``weights``, one after another."""
        ends = np.cumsum([p.size for p in self.parts()])
        return AttentionModel(*(w.reshape(p.shape) for w, p in zip(np.split(weights, ends[:-1]), self.parts(), strict=True)))

    def attend(self, inputs: np.ndarray, before: np.ndarray, room: Buffers) -> tuple[np.ndarray, ...]:
        """Attention of blocks, given the blocks before them.

        Returns queries, keys, values, weights, their sums, means of the values and hidden
        states.  Weights are not yet divided by their sums.  Values and hidden states have a
        last component of 1, which yields the sums and carries the bias; for padding, which
        is never attended to, values and that component are 0."""
        n, width = len(inputs), len(self.output)
        tables = np.zeros((2 * width + 1, len(self.key)), np.float32)
        tables[:width], tables[width:-1, :-1], tables[-1, :-1] = self.key.T, self.value[:-1].T, 1
        seen = tables.take(np.concatenate([before, inputs], axis=1), 1, out=room("seen", len(tables), n, 2 * BLOCK), mode="clip")
        keys, values, queries = seen[:width].transpose(1, 0, 2), seen[width:].transpose(1, 0, 2), self.query.take(inputs, 0)
        weights = np.matmul(queries, keys, out=room("weights", n, BLOCK, 2 * BLOCK))
        weights += np.where(VISIBLE, self.distance[DISTANCE], np.float32(HIDDEN))
        _exp(weights)
        hidden = room("hidden", width + 1, n, BLOCK)
        np.matmul(values, weights.transpose(0, 2, 1), out=hidden.transpose(1, 0, 2))
        sums = hidden[width].copy()
        hidden /= sums
        means = hidden[:width].reshape(width, -1).copy()
        hidden[:width] += np.ascontiguousarray(self.own.T).take(inputs, 1, mode="clip")
        return queries, keys, values, weights, sums, means, hidden.reshape(width + 1, -1)

    def shares(self, hidden: np.ndarray, room: Buffers) -> np.ndarray:
        """Shares of the classes, not yet divided by their sum, at each place."""
        output = np.concatenate([self.output.T, self.bias[:, None]], axis=1)
        return _exp(np.matmul(output, hidden, out=room("shares", len(output), hidden.shape[1])))

    def log_probabilities(self, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray, room: Buffers) -> np.ndarray:
        """Natural log probability of each target; 0 where the target is padding."""
        shares = self.shares(self.attend(inputs, before, room)[-1], room)
        wanted = targets.ravel()
        found = shares.ravel().take(_places(wanted, self.end))
        return np.where(wanted <= self.end, np.log(found / (np.ones(len(shares), np.float32) @ shares)), np.float32(0))


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentials in place, of scores up to 60."""
    if scores.max(initial=0) > 60:
        np.minimum(scores, 60, out=scores)
    return np.exp(scores, out=scores)


def _places(wanted: np.ndarray, end: int) -> np.ndarray:
    """Places of the wanted classes in a flat table of shares; padding counts as the end."""
    return np.minimum(wanted, end) * np.int64(len(wanted)) + np.arange(len(wanted))


_place = np.arange(2 * BLOCK)[None, :] - np.arange(BLOCK)[:, None]
VISIBLE = _place <= BLOCK
DISTANCE = np.clip(BLOCK - _place, 0, 2 * BLOCK - 1)
#: Which distance each visible pair of places has.
AT_DISTANCE = ((DISTANCE[..., None] == np.arange(2 * BLOCK)) & VISIBLE[..., None]).reshape(-1, 2 * BLOCK).astype(np.float32)


def blocks(texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, blocks before and targets.  Texts are classes as bytes."""
    stop, pad = bytes([end]), bytes([end + 1])
    fill = [pad * (-(len(t) + 1) % BLOCK) for t in texts]
    inputs = np.frombuffer(b"".join(stop + t + f for t, f in zip(texts, fill, strict=True)), np.uint8).reshape(-1, BLOCK)
    targets = np.frombuffer(b"".join(t + stop + f for t, f in zip(texts, fill, strict=True)), np.uint8).reshape(-1, BLOCK)
    first = np.cumsum([0, *((len(t) + BLOCK) // BLOCK for t in texts)])[:-1]
    before = np.concatenate([np.full((1, BLOCK), end + 1, np.uint8), inputs[:-1]])
    before[first] = end + 1
    return inputs, before, targets


def score_tokens(model: AttentionModel, texts: list[bytes], at_once: int = 128) -> np.ndarray:
    """Natural log probability of each token of the texts, one after another, each text with its end."""
    if not texts:
        return np.zeros(0, np.float32)
    inputs, before, targets = blocks(texts, model.end)
    room = Buffers()
    found = np.concatenate([model.log_probabilities(inputs[i : i + at_once], before[i : i + at_once], targets[i : i + at_once], room)
                            for i in range(0, len(inputs), at_once)])
    return found[targets.ravel() <= model.end]


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Natural logs of the classes' smoothed shares, with which the output starts."""
    return np.log((counts + 1.0) / (counts + 1.0).sum())


def train(texts: list[bytes], classes: int, width: int = 8, epochs: int = 1, at_once: int = 256, rate: float = 0.01,
          seed: int = 5, start: AttentionModel | None = None) -> AttentionModel:
    """Fit the model by Adam, each block once an epoch.  ``classes`` counts the end token,
    which is the last one.  With ``start``, a copy of that model learns on."""
    random = np.random.default_rng(seed)
    table = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    model = AttentionModel(table(classes + 1, width), table(classes + 1, width), table(classes + 1, width), table(classes + 1, width),
                           np.zeros(2 * BLOCK, np.float32), table(width, classes), np.zeros(classes, np.float32))
    if start:
        model = AttentionModel(*(p.copy() for p in start.parts()))
    if not texts:
        return model
    inputs, before, targets = blocks(texts, model.end)
    if not start:
        model.bias[:] = log_shares(np.bincount(targets.ravel(), minlength=classes + 1)[:classes])
    weights = np.concatenate([p.ravel() for p in model.parts()])
    model, first, second, room = model.with_weights(weights), np.zeros_like(weights), np.zeros_like(weights), Buffers()
    order = np.concatenate([random.permutation(len(inputs)) for _ in range(epochs)])
    steps = -(-len(order) // at_once)
    for step, chosen in enumerate(np.array_split(order, steps), 1):
        now = rate * (1 - 0.9 * step / steps)
        slope = np.concatenate([s.ravel() for s in _slopes(model, inputs[chosen], before[chosen], targets[chosen], room)])
        first += 0.1 * (slope - first)
        second += 0.01 * (np.square(slope) - second)
        weights -= now * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(model: AttentionModel, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray, room: Buffers) -> list[np.ndarray]:
    """Gradient of the mean log loss for each part of the model."""
    queries, keys, values, weights, sums, means, hidden = model.attend(inputs, before, room)
    n, width = len(inputs), len(model.output)
    shares, wanted = model.shares(hidden, room), targets.ravel()
    total = np.ones(len(shares), np.float32) @ shares
    shares.reshape(-1)[_places(wanted, model.end)] -= total
    real = wanted <= model.end
    scale = real / (total * np.float32(max(1, np.count_nonzero(real))))
    to_output = (hidden * scale) @ shares.T
    to_hidden = (model.output @ shares) * scale

    # A score's slope is its weight times what its value adds beyond the mean of all values.
    to_values = np.empty_like(hidden)
    to_values[:width] = to_hidden
    to_values[width] = -(means * to_hidden).sum(axis=0)
    to_values /= sums.ravel()
    to_values = to_values.reshape(-1, n, BLOCK).transpose(1, 0, 2)
    to_scores = np.matmul(to_values.transpose(0, 2, 1), values, out=room("scores", n, BLOCK, 2 * BLOCK))
    to_scores *= weights

    to_seen, to_inputs = room("to_seen", 2 * width, n, 2 * BLOCK), room("to_inputs", 2 * width, n, BLOCK)
    np.matmul(queries.transpose(0, 2, 1), to_scores, out=to_seen[:width].transpose(1, 0, 2))
    np.matmul(to_values[:, :width], weights, out=to_seen[width:].transpose(1, 0, 2))
    np.matmul(keys, to_scores.transpose(0, 2, 1), out=to_inputs[:width].transpose(1, 0, 2))
    to_inputs[width:] = to_hidden.reshape(width, n, BLOCK)
    seen = _by_class(np.concatenate([before, inputs], axis=1), to_seen, len(model.query))
    seen[-1] = 0
    own = _by_class(inputs, to_inputs, len(model.query))
    return [own[:, :width], seen[:, :width], seen[:, width:], own[:, width:],
            to_scores.sum(axis=0).ravel() @ AT_DISTANCE, to_output[:width], to_output[width]]


def _by_class(classes: np.ndarray, slopes: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the slopes of each class."""
    classes = classes.ravel().astype(np.intp)
    return np.array([np.bincount(classes, part, rows) for part in slopes.reshape(len(slopes), -1)], np.float32).T
