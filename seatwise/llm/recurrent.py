"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentiveNetwork:
    """Scores windows of word vectors.

    Two gated recurrent layers read a window forwards and backwards. Attention
    weighs their states, and the weighted mean gives the window's logit.
    """

    def __init__(self, inputs: int, hidden: int, seed: int):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {"input": draw(2, inputs, 3 * hidden), "state": draw(2, hidden, 3 * hidden), "bias": np.zeros((2, 3 * hidden), np.float32),
                        "attention": draw(2 * hidden), "output": draw(2 * hidden), "base": np.zeros(1, np.float32)}

    def project(self, words: np.ndarray) -> np.ndarray:
        """What each word vector adds to the gates of both layers."""
        return np.stack([words @ weights + bias for weights, bias in zip(self.weights["input"], self.weights["bias"])])

    def _read(self, gates: np.ndarray, windows: np.ndarray, layer: int, keep: list | None) -> np.ndarray:
        """States of one layer, by place in the window. ``windows`` holds rows of ``gates``."""
        n, (count, length) = self.hidden, windows.shape
        states, state, weights = np.empty((length, count, n), np.float32), np.zeros((count, n), np.float32), self.weights["state"][layer]
        for t in range(length) if layer == 0 else reversed(range(length)):
            given, own = gates.take(windows[:, t], axis=0), state @ weights
            gate = _sigmoid(given[:, :2 * n] + own[:, :2 * n])
            stay, reset = gate[:, :n], gate[:, n:]
            new = np.tanh(given[:, 2 * n:] + reset * own[:, 2 * n:])
            if keep is not None:
                keep.append((t, state, stay, reset, new, own[:, 2 * n:]))
            state = new + stay * (state - new)
            states[t] = state
        return states

    def logits(self, gates: np.ndarray, windows: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        states = np.concatenate([self._read(gates[i], windows, i, keep and keep[i]) for i in (0, 1)], axis=2)
        share = np.exp(np.clip(states @ self.weights["attention"], -30, 30))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep[2].extend((states, share, pooled))
        return pooled @ self.weights["output"] + self.weights["base"][0]

    def gradients(self, words: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over labelled windows."""
        words, windows = words[windows.ravel()], np.arange(windows.size).reshape(windows.shape)
        keep: tuple[list, list, list] = ([], [], [])
        error = (_sigmoid(self.logits(self.project(words), windows, keep)) - labels) / len(labels)
        states, share, pooled = keep[2]
        n, out = self.hidden, {"base": error.sum(keepdims=True), "output": error @ pooled}
        to_pooled = error[:, None] * self.weights["output"]
        by_place = np.einsum("tbh,bh->tb", states, to_pooled)
        to_share = share * (by_place - (share * by_place).sum(axis=0))
        out["attention"] = np.einsum("tb,tbh->h", to_share, states)
        to_states = share[..., None] * to_pooled + to_share[..., None] * self.weights["attention"]
        for name in ("input", "state", "bias"):
            out[name] = np.zeros_like(self.weights[name])
        for layer in (0, 1):
            back, weights = np.zeros((len(labels), n), np.float32), self.weights["state"][layer]
            for t, before, stay, reset, new, own in reversed(keep[layer]):
                back = back + to_states[t][:, layer * n:(layer + 1) * n]
                to_new = back * (1 - stay) * (1 - new * new)
                given = np.concatenate([back * (before - new) * stay * (1 - stay), to_new * own * reset * (1 - reset), to_new], axis=1)
                own_given = given.copy()
                own_given[:, 2 * n:] *= reset
                out["input"][layer] += words[windows[:, t]].T @ given
                out["state"][layer] += before.T @ own_given
                out["bias"][layer] += given.sum(axis=0)
                back = back * stay + own_given @ weights.T
        return out


class Adam:
    """Adam steps for a network's weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= self.rate * self.mean[k] / (1 - 0.9 ** self.steps) / (np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-8)
