"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

#: Character classes: 0 pads; letters, digits, white space and non-ASCII characters share a class, other signs have their own.
SIGNS = "@.-+()_%:/,='\"|"
SYMBOLS = 6 + len(SIGNS) + 1


def symbols(text: str) -> np.ndarray:
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4"), 128)
    return _CLASSES[codes]


_CLASSES = np.full(129, SYMBOLS - 1, dtype=np.int64)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58], _CLASSES[[9, 10, 11, 12, 13, 32]], _CLASSES[128] = 1, 2, 3, 4, 5
_CLASSES[[ord(c) for c in SIGNS]] = np.arange(6, 6 + len(SIGNS))


def _sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of fixed-length windows. The first axis of the recurrent weights is the reading direction."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {"input": draw(2, SYMBOLS, 4 * hidden), "state": draw(2, hidden, 4 * hidden), "out": draw(2, hidden, tags), "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}

    def scores(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Emission scores (windows, characters, tags). `keep` collects what `_backward` needs."""
        w, both = self.weights, np.stack([windows, windows[:, ::-1]])
        size = w["state"].shape[1]
        h = c = np.zeros((2, len(windows), size), np.float32)
        states, way = [], np.arange(2)[:, None]
        for t in range(windows.shape[1]):
            z = w["input"][way, both[:, :, t]] + h @ w["state"]
            gates, new = 1 / (1 + np.exp(-z[..., : 3 * size])), np.tanh(z[..., 3 * size :])
            i, f, o = np.split(gates, 3, axis=-1)
            before, last = c, h
            c = f * c + i * new
            h = o * np.tanh(c)
            states.append(h)
            if keep is not None:
                keep.append((i, f, o, new, before, c, last))
        read = np.stack(states)
        return np.swapaxes(read[:, 0] @ w["out"][0] + read[::-1, 1] @ w["out"][1], 0, 1) + w["bias"]

    def _backward(self, windows: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        w, out = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        both, way = np.stack([windows, windows[:, ::-1]]), np.arange(2)[:, None]
        slopes = np.stack([slope, slope[:, ::-1]])
        out["bias"] = slope.sum(axis=(0, 1))
        dh = dc = np.zeros_like(kept[0][0])
        for t in reversed(range(windows.shape[1])):
            i, f, o, new, before, c, last = kept[t]
            bent = np.tanh(c)
            out["out"] += np.swapaxes(o * bent, 1, 2) @ slopes[:, :, t]
            dh = dh + slopes[:, :, t] @ np.swapaxes(w["out"], 1, 2)
            dc = dc + dh * o * (1 - bent**2)
            z = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=-1)
            np.add.at(out["input"], (way, both[:, :, t]), z)
            out["state"] += np.swapaxes(last, 1, 2) @ z
            dh, dc = z @ np.swapaxes(w["state"], 1, 2), dc * f
        return out

    def _crf_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the negative log-likelihood by emissions and by transitions, from forward and backward sums."""
        moves, (count, length, kinds) = self.weights["moves"], scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _sum_exp(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            back[:, -t - 1] = _sum_exp(moves + (back[:, -t] + scores[:, -t])[:, None, :], 2)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        slope = np.exp(ahead + back - total)
        np.subtract.at(slope, (np.arange(count)[:, None], np.arange(length), tags), 1)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        return slope, pairs

    def train(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 96, rate: float = 0.02) -> None:
        """Adam on random batches; the result depends on the data alone."""
        rng = np.random.default_rng(3)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen, kept = rng.integers(0, len(windows), batch), []
            scores = self.scores(windows[chosen], kept)
            slope, pairs = self._crf_slopes(scores, tags[chosen])
            slopes = self._backward(windows[chosen], kept, (slope / batch).astype(np.float32))
            slopes["moves"] = pairs / batch
            for k, g in slopes.items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                pace = rate * (1 - 0.9 * step / steps)
                self.weights[k] = (self.weights[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Most likely tags of sequences (sequences, characters, tags) of one length."""
        moves, best, came = self.weights["moves"], scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + moves
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
