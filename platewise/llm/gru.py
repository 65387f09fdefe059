"""A gated recurrent layer in NumPy: forward pass, backpropagation through time, Adam steps.

Inputs are symbol numbers; the table ``inputs`` holds each symbol's share of the
three gates. Many sequences of one length run side by side.
"""

from __future__ import annotations

import numpy as np

from platewise.functions.workers import ship_by_value

Params = dict[str, np.ndarray]


def new_layer(rng: np.random.Generator, symbols: int, hidden: int) -> Params:
    return {
        "inputs": (rng.standard_normal((symbols, 3 * hidden)) * 0.3).astype(np.float32),
        "state": (rng.standard_normal((hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32),
    }


def forward(layer: Params, symbols: np.ndarray, start: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step, shaped (steps, sequences, hidden). ``trace`` receives what ``backward`` needs."""
    size = start.shape[1]
    # a gate is (1 + tanh(x / 2)) / 2; halving the weights once spares halving every sum
    half = np.repeat(np.array([0.5, 1], np.float32), [2 * size, size])
    inputs, weights = layer["inputs"] * half, layer["state"] * half
    states = np.empty((len(symbols) + 1, *start.shape), np.float32)
    states[0] = start
    kept = len(symbols) if trace is not None else 1
    all_gates, all_new, all_pulls = (np.empty((kept, len(start), n * size), np.float32) for n in (2, 1, 1))
    pulls = np.empty((len(start), 3 * size), np.float32)
    for t, now in enumerate(symbols):
        gates, new, h = all_gates[t % kept], all_new[t % kept], states[t]
        a = inputs.take(now, 0)
        np.matmul(h, weights, out=pulls)
        np.add(a[:, : 2 * size], pulls[:, : 2 * size], out=gates)
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        np.multiply(gates[:, size:], pulls[:, 2 * size :], out=new)
        new += a[:, 2 * size :]
        np.tanh(new, out=new)
        ahead = np.subtract(h, new, out=states[t + 1])
        ahead *= gates[:, :size]
        ahead += new
        if trace is not None:
            all_pulls[t] = pulls[:, 2 * size :]
    if trace is not None:
        trace += [states[:-1], all_gates[..., :size].copy(), all_gates[..., size:].copy(), all_new, all_pulls]
    return states[1:]


def backward(layer: Params, symbols: np.ndarray, trace: list, d_states: np.ndarray) -> Params:
    """Gradients of ``layer`` for the gradients of its states; nothing flows past the first step."""
    before, keep, reset, new, pulls = trace
    size = new.shape[2]
    # what each step's gradient is multiplied by depends on the forward pass alone
    rest = 1 - keep
    to_new = rest * (1 - new * new)
    factors = np.concatenate([(before - new) * keep * rest, to_new * pulls * reset * (1 - reset), to_new * reset], 2)
    factors = factors.reshape(*new.shape[:2], 3, size)
    back = np.ascontiguousarray(layer["state"].T)
    total, inner = np.empty_like(new), np.empty_like(factors)
    flowing = np.zeros_like(new[0])
    for t in range(len(symbols) - 1, -1, -1):
        d = np.add(d_states[t], flowing, out=total[t])
        np.multiply(factors[t], d[:, None], out=inner[t])
        np.matmul(inner[t].reshape(len(d), -1), back, out=flowing)
        flowing += d * keep[t]
    inner = inner.reshape(-1, 3 * size)
    grads = {"inputs": np.zeros_like(layer["inputs"]), "state": before.reshape(-1, size).T @ inner}
    inner[:, 2 * size :] = (total * to_new).reshape(-1, size)
    order = np.argsort(symbols.ravel(), kind="stable")
    met, firsts = np.unique(symbols.ravel()[order], return_index=True)
    grads["inputs"][met] = np.add.reduceat(inner[order], firsts)
    return grads


def softmax(scores: np.ndarray) -> np.ndarray:
    e = scores - scores.max(-1, keepdims=True)
    np.exp(e, out=e)
    e /= e.sum(-1, keepdims=True)
    return e


class Adam:
    """Adam steps on a list of parameter tables, gradients clipped to a norm of one."""

    def __init__(self, params: list[Params], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.first = [{k: np.zeros_like(v) for k, v in p.items()} for p in params]
        self.second = [{k: np.zeros_like(v) for k, v in p.items()} for p in params]

    def update(self, grads: list[Params], rate_share: float = 1.0) -> None:
        self.step += 1
        norm = np.sqrt(sum(float((g * g).sum()) for table in grads for g in table.values()))
        scale = np.float32(1 / max(norm, 1.0))
        rate = np.float32(self.rate * rate_share * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step))
        for p, g, m, v in zip(self.params, grads, self.first, self.second):
            for k in p:
                d = g[k] * scale
                m[k] += np.float32(0.1) * (d - m[k])
                v[k] += np.float32(0.001) * (d * d - v[k])
                p[k] -= rate * m[k] / (np.sqrt(v[k]) + np.float32(1e-8))


ship_by_value(__name__)
