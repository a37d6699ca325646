"""A small causal self-attention model in numpy, for sequences of up to a few hundred classes."""

from __future__ import annotations

import numpy as np

CLASSES = 128
WIDTH = 16
SPAN = 16  # a window scores SPAN positions and sees as many before them
STEP = 1024  # positions at a time, so that their numbers stay in the processor's cache
LEARNING_RATE = 0.03
SHAPES = {"embed": (CLASSES, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
          "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
SCALE = np.float32(WIDTH ** -0.5)
ONES = np.ones(CLASSES, "f4")  # a product with it adds up rows faster than a sum


def initial(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that predicts classes by their ``counts``, whatever comes before."""
    shares = (counts + 0.5) / (counts + 0.5).sum()
    rng = np.random.default_rng(0)
    model = {n: rng.normal(0, 0.3, shape).astype("f4") for n, shape in SHAPES.items()}
    return model | {"out": model["out"] * np.float32(0.1), "bias": np.log(shares).astype("f4")}


def flatten(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([model[n].ravel() for n in SHAPES])


def unflatten(values: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
    return {n: part.reshape(s).astype("f4") for (n, s), part in zip(SHAPES.items(), np.split(values, ends[:-1]))}


def lookups(model: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """What attention needs of each class, which has the same query, key and value wherever it stands.

    Queries, keys and values; how heavily a class (row) weighs each other one before it; the output
    layer over its bias.
    """
    query, key, value = (model["embed"] @ model[n] for n in ("query", "key", "value"))
    pull = np.exp(np.clip(query @ key.T * SCALE, -30, 30)).astype("f4")
    return query, key, value.astype("f4"), pull, np.vstack([model["out"], model["bias"]]).astype("f4")


def attended(embed: np.ndarray, at: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Input of the output layer: embedded classes ``at`` plus what they have ``seen``, and a 1 for the bias."""
    h = np.ones((at.size, WIDTH + 1), "f4")
    np.add(embed.take(at.ravel(), axis=0), seen, out=h[:, :WIDTH])
    return h


def gradients(model: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over windows (rows); a target below 0 doesn't count.

    They are added up by class, and by pair of classes for ``pull``, before they go back to the weights.
    """
    width = inputs.shape[1]
    share = ((targets >= 0) / max((targets >= 0).sum(), 1)).astype("f4")
    query, key, value, pull, head = lookups(model)
    embed, causal = model["embed"].astype("f4"), np.tri(width, dtype="f4")
    d_pull, d_both, d_head = np.zeros(CLASSES * CLASSES), np.zeros(CLASSES * 2 * WIDTH), np.zeros(head.T.shape, "f4")
    cells = np.arange(CLASSES * 2 * WIDTH).reshape(CLASSES, -1)  # of d_both: a class's part of embed, then of value
    size = max(1, STEP // width)
    room = np.empty((size * width, CLASSES), "f4")
    for i in range(0, len(inputs), size):
        at, part = inputs[i:i + size].astype("i8"), share[i:i + size].ravel()
        pair, v = at[:, :, None] * CLASSES + at[:, None], value.take(at, axis=0)
        weight = pull.take(pair, mode="clip")
        weight *= causal
        whole = (weight.reshape(-1, width) @ ONES[:width])[:, None]
        seen = (weight @ v).reshape(-1, WIDTH)
        seen /= whole
        h = attended(embed, at, seen)
        p = np.matmul(h, head, out=room[:at.size])
        np.exp(p, out=p)
        total = p @ ONES
        p.ravel()[np.arange(0, p.size, CLASSES) + np.maximum(targets[i:i + size].ravel(), 0)] -= total
        part = (part / total)[:, None]
        h *= part
        d_head += p.T @ h
        both = np.empty((at.size, 2 * WIDTH), "f4")
        d_h = np.multiply(p @ head[:WIDTH].T, part, out=both[:, :WIDTH])
        d_seen = d_h / whole
        d_weight = d_seen.reshape(v.shape) @ v.transpose(0, 2, 1)
        d_weight -= ((d_seen * seen) @ ONES[:WIDTH]).reshape(*at.shape, 1)
        both[:, WIDTH:] = (weight.transpose(0, 2, 1) @ d_seen.reshape(v.shape)).reshape(-1, WIDTH)
        d_weight *= weight
        d_pull += np.bincount(pair.ravel(), d_weight.ravel(), len(d_pull))
        d_both += np.bincount(cells.take(at.ravel(), axis=0).ravel(), both.ravel(), len(d_both))
    d_score = d_pull.reshape(CLASSES, CLASSES) * SCALE
    d_embed, d_value = np.hsplit(d_both.reshape(CLASSES, -1), 2)
    parts = {"query": d_score @ key, "key": d_score.T @ query, "value": d_value}
    found = {n: model["embed"].T @ d for n, d in parts.items()} | {"out": d_head.T[:WIDTH], "bias": d_head.T[WIDTH]}
    found["embed"] = d_embed + sum(d @ model[n].T for n, d in parts.items())
    return {n: found[n].astype("f4") for n in SHAPES}


class Trainer:
    """Adam steps on a model, which they replace."""

    def __init__(self, model: dict[str, np.ndarray]):
        self.model, self.steps = model, 0
        self.mean, self.square = np.zeros((2, len(flatten(model))), "f4")

    def step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        self.steps += 1
        g = flatten(gradients(self.model, inputs, targets))
        self.mean += np.float32(0.1) * (g - self.mean)
        self.square += np.float32(0.02) * (g * g - self.square)
        mean, square = self.mean / np.float32(1 - 0.9 ** self.steps), self.square / np.float32(1 - 0.98 ** self.steps)
        self.model = unflatten(flatten(self.model) - np.float32(LEARNING_RATE) * mean / (np.sqrt(square) + np.float32(1e-8)))


def log_probabilities(model: dict[str, np.ndarray], targets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each class of a stream of sequences, given those before it.

    ``first`` is the place where a position's own sequence begins. Each sequence ends with class 0,
    which also stands before the first one. Windows overlap by half, and a position is scored once.
    """
    n = len(targets)
    blocks = -(-n // SPAN)
    stream = np.zeros((blocks + 1) * SPAN, targets.dtype)
    stream[SPAN + 1:SPAN + n] = targets[:-1]
    start = np.full(blocks * SPAN, n, "i8")
    start[:n] = first
    wanted = np.zeros(blocks * SPAN, "i8")
    wanted[:n] = targets
    _, _, value, pull, head = lookups(model)
    embed, ahead, own = model["embed"].astype("f4"), np.arange(2 * SPAN) - SPAN, np.arange(SPAN)
    causal = (ahead <= own[:, None]).astype("f4")
    out, size = np.zeros(blocks * SPAN, "f4"), STEP // SPAN
    room = np.empty((STEP, CLASSES), "f4")
    windows = np.lib.stride_tricks.sliding_window_view(stream, 2 * SPAN)[::SPAN]
    for b in range(0, blocks, size):
        e = min(blocks, b + size)
        near, at = windows[b:e].astype("i8"), slice(b * SPAN, e * SPAN)
        mine = near[:, SPAN:]
        weight = pull.take(mine[:, :, None] * CLASSES + near[:, None], mode="clip")
        weight *= causal
        begin = start[at].reshape(-1, SPAN) - np.arange(b, e)[:, None] * SPAN
        cut = np.flatnonzero(begin.max(axis=1) > -SPAN)  # windows that hold parts of several sequences
        weight[cut] *= ahead >= np.minimum(begin[cut], own)[:, :, None]
        seen = (weight @ value.take(near, axis=0)).reshape(-1, WIDTH)
        seen /= (weight.reshape(-1, 2 * SPAN) @ ONES[:2 * SPAN])[:, None]
        logits = np.matmul(attended(embed, mine, seen), head, out=room[:mine.size])
        found = logits[np.arange(len(logits)), wanted[at]]
        out[at] = found - np.log(np.exp(logits, out=logits) @ ONES)
    return out[:n]
