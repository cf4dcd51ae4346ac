"""A bidirectional gated recurrent network over bytes that labels every position, in NumPy.

One network reads a window forwards, another backwards; from both states each position gets a
probability for every label. Training runs backpropagation through time with the Adam rule.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]

_SIDES = ("f", "b")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def new_network(labels: int, hidden: int, rng: np.random.Generator) -> Params:
    out: Params = {"out": rng.normal(0, 0.1, (2 * hidden, labels)), "bias": np.zeros(labels)}
    for s in _SIDES:
        out[f"in_{s}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        out[f"gate_{s}"] = rng.normal(0, hidden**-0.5, (hidden, 2 * hidden))
        out[f"state_{s}"] = rng.normal(0, hidden**-0.5, (hidden, hidden))
    return {k: v.astype(np.float32) for k, v in out.items()}


def _read(p: Params, side: str, data: np.ndarray, inside: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """One pass over the columns of ``data``; a step outside its window leaves the state as it is."""
    n = p[f"state_{side}"].shape[0]
    h = np.zeros((len(data), n), dtype=np.float32)
    steps = []
    for t in range(data.shape[1]) if side == "f" else reversed(range(data.shape[1])):
        x = p[f"in_{side}"][data[:, t]]
        gates = _sigmoid(x[:, : 2 * n] + h @ p[f"gate_{side}"])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + (reset * h) @ p[f"state_{side}"])
        on = inside[:, t, None]
        after = np.where(on, h + update * (new - h), h)
        steps.append((t, h, gates, new, on, after))
        h = after
    return steps


def label_positions(p: Params, data: np.ndarray, inside: np.ndarray):
    """Probabilities of shape (windows, positions, labels), and what training needs to go back."""
    reads = {s: _read(p, s, data, inside) for s in _SIDES}
    states = np.concatenate([np.stack([x[5] for x in (reads[s] if s == "f" else reads[s][::-1])], axis=1) for s in _SIDES], axis=2)
    score = states @ p["out"] + p["bias"]
    score = np.exp(score - score.max(axis=2, keepdims=True))
    return score / score.sum(axis=2, keepdims=True), states, reads


def gradients(p: Params, data: np.ndarray, inside: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> Params:
    """Gradient of the weighted cross-entropy over all positions inside their windows."""
    found, states, reads = label_positions(p, data, inside)
    error = found
    error[np.arange(len(data)), :, wanted] -= 1
    error *= (inside * weight[:, None])[:, :, None] / max(1.0, float((inside * weight[:, None]).sum()))
    n = states.shape[2] // 2
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["out"], grads["bias"] = np.einsum("bth,btl->hl", states, error), error.sum(axis=(0, 1))
    back = error @ p["out"].T
    for i, s in enumerate(_SIDES):
        dh = np.zeros((len(data), n), dtype=np.float32)
        for t, h, gates, new, on, _ in reversed(reads[s]):
            dh = dh + back[:, t, i * n : (i + 1) * n]
            update, reset = gates[:, :n], gates[:, n:]
            inner = on * dh
            dnew = inner * update * (1 - new**2)
            through = dnew @ p[f"state_{s}"].T
            dgates = np.concatenate([inner * (new - h), through * h], axis=1) * gates * (1 - gates)
            np.add.at(grads[f"in_{s}"], data[:, t], np.concatenate([dgates, dnew], axis=1))
            grads[f"gate_{s}"] += h.T @ dgates
            grads[f"state_{s}"] += (reset * h).T @ dnew
            dh = dh - inner * update + through * reset + dgates @ p[f"gate_{s}"].T
    return grads


def train(data: np.ndarray, inside: np.ndarray, wanted: np.ndarray, chance: np.ndarray, labels: int, hidden: int = 16,
          steps: int = 300, batch: int = 384, rate: float = 0.01, seed: int = 1) -> Params:
    """Fit a network to windows drawn with probability ``chance``."""
    rng = np.random.default_rng(seed)
    p = new_network(labels, hidden, rng)
    mean, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.choice(len(data), batch, p=chance)
        width = int(inside[some].sum(axis=1).max())
        grads = gradients(p, data[some, :width], inside[some, :width], wanted[some], np.ones(batch, dtype=np.float32))
        now = rate * (1 - step / (steps + 1))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.001 * (g * g - spread[k])
            p[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return p
