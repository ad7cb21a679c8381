"""A small bidirectional gated recurrent network over bytes, in numpy.

Texts are read as pieces: words, cut into at most ``PIECE`` bytes.  One recurrent
layer runs over a piece from the left and one from the right; every byte gets class
probabilities from both states.  Equal pieces have equal outputs, so each distinct
piece is computed once.
"""

from __future__ import annotations

import numpy as np

PIECE = 16
HIDDEN = 12
_CHUNK = 4096
_ONE_HOT = np.eye(256, dtype=np.float32)


def _fold_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


FOLD = _fold_case()


def cut_pieces(data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the pieces of ``data``; texts begin at ``firsts`` (sorted)."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = firsts[firsts < len(data)]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    ends = np.minimum(np.append(at, len(data))[1:], np.append(np.flatnonzero(~inside), len(data))[
        np.searchsorted(np.flatnonzero(~inside), at)])
    parts = (ends - at + PIECE - 1) // PIECE
    begin = np.repeat(at, parts) + PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return begin, np.minimum(np.repeat(ends, parts) - begin, PIECE)


def piece_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces as rows of ``PIECE`` bytes, A-Z in lower case and 0 after the end."""
    place = np.arange(PIECE)
    rows = FOLD[data[np.minimum(starts[:, None] + place, len(data) - 1)]]
    rows[place >= lengths[:, None]] = 0
    return rows


def new_network(classes: int, seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {f"{side}{name}": shape for side in "lr" for name, shape in (
        ("_in", (256, 3 * HIDDEN)), ("_state", (HIDDEN, 3 * HIDDEN)))}
    shapes["out"] = (2 * HIDDEN + 1, classes)
    return {k: random.normal(0, 0.3, v).astype(np.float32) for k, v in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(rows: np.ndarray, into: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states after each byte (bytes, rows, HIDDEN)."""
    h = np.zeros((len(rows), HIDDEN), np.float32)
    out = np.empty((rows.shape[1], *h.shape), np.float32)
    for t in range(rows.shape[1]):
        x, s = into[rows[:, t]], h @ state
        gates = _sigmoid(x[:, :2 * HIDDEN] + s[:, :2 * HIDDEN])
        keep, reset, past = gates[:, :HIDDEN], gates[:, HIDDEN:], s[:, 2 * HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * past)
        if trace is not None:
            trace.append((h, keep, reset, past, new))
        h = new + keep * (h - new)
        out[t] = h
    return out


def _mirror(lengths: np.ndarray, width: int) -> np.ndarray:
    """For each place in a piece, the same byte's place when read from the right."""
    return np.maximum(lengths - 1 - np.arange(width)[:, None], 0)


def _forward(net: dict, rows: np.ndarray, lengths: np.ndarray, traces: tuple = (None, None)):
    each, mirror = np.arange(len(rows)), _mirror(lengths, rows.shape[1])
    reverse = rows[each, mirror].T
    left = _run(rows, net["l_in"], net["l_state"], traces[0])
    right = _run(reverse, net["r_in"], net["r_state"], traces[1])[mirror, each]
    states = np.concatenate([left, right, np.ones((*left.shape[:2], 1), np.float32)], axis=2)
    scores = states @ net["out"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return reverse, mirror, states, scores / scores.sum(axis=2, keepdims=True)


def class_sums(net: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """For each piece, the class probabilities of its bytes, summed."""
    lengths = (rows != 0).sum(axis=1)
    sums = np.zeros((len(rows), net["out"].shape[1]), np.float32)
    order = np.argsort(lengths, kind="stable")  # pieces of like length share a chunk
    for part in np.split(order, range(_CHUNK, len(order), _CHUNK)):
        if len(part) and (width := lengths[part].max()):
            odds = _forward(net, rows[part, :width], lengths[part])[3]
            odds[np.arange(width)[:, None] >= lengths[part]] = 0
            sums[part] = odds.sum(axis=0)
    return sums


def _back(rows, state, trace, flow):
    """Gradients of a layer from those of its states, from the last byte to the first."""
    d_in, d_state = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(state)
    carried = np.zeros_like(flow[0])
    for t in range(len(trace) - 1, -1, -1):
        h, keep, reset, past, new = trace[t]
        d = flow[t] + carried
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (h - new) * keep * (1 - keep)
        d_reset = d_new * past * reset * (1 - reset)
        d_in += _ONE_HOT[:, rows[:, t]] @ np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_sum = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        d_state += h.T @ d_sum
        carried = d * keep + d_sum @ state.T
    return d_in, d_state


def gradients(net: dict[str, np.ndarray], rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean loss per byte and its gradients, by backpropagation through time."""
    lengths = (rows != 0).sum(axis=1)
    traces: tuple[list, list] = ([], [])
    reverse, mirror, states, odds = _forward(net, rows, lengths, traces)
    each, real = np.arange(len(rows)), np.arange(rows.shape[1])[:, None] < lengths
    total = max(1, real.sum())
    loss = -np.log(odds[:, each, labels] + 1e-9)[real].sum() / total
    odds[:, each, labels] -= 1
    odds *= real[:, :, None] / np.float32(total)
    flow = odds @ net["out"].T
    right = flow[mirror, each, HIDDEN:2 * HIDDEN] * real[:, :, None]
    found = {"out": np.tensordot(states, odds, axes=((0, 1), (0, 1)))}
    found["l_in"], found["l_state"] = _back(rows, net["l_state"], traces[0], flow[:, :, :HIDDEN])
    found["r_in"], found["r_state"] = _back(reverse, net["r_state"], traces[1], right)
    return float(loss), found


def train(rows: np.ndarray, labels: np.ndarray, classes: int, steps: int = 800, batch: int = 256,
          rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a network to pieces and their classes with Adam; classes are drawn equally often."""
    net, random = new_network(classes, seed), np.random.default_rng(seed)
    groups = [np.flatnonzero(labels == k) for k in range(classes)]
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(g, batch // classes + 1) for g in groups])
        _, found = gradients(net, rows[chosen], labels[chosen])
        for k, g in found.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net[k] -= (rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step))
                       / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net
