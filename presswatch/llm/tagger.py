"""A character tagger: bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

#: Characters that matter one by one; others are known by their kind.
_SINGLE = "@.+-()_ \n,:=\"'/"
PAD, DIGIT, LOWER, UPPER, LETTER, OTHER = range(6)
CLASSES = 6 + len(_SINGLE)


def _classes_of(codes: np.ndarray) -> np.ndarray:
    return np.array([_class_of(chr(c)) for c in codes], np.uint8)


def _class_of(char: str) -> int:
    if char in _SINGLE:
        return 6 + _SINGLE.index(char)
    if "0" <= char <= "9":
        return DIGIT
    if char.isascii() and char.isalpha():
        return LOWER if char.islower() else UPPER
    return LETTER if char.isalpha() else OTHER


_ASCII = _classes_of(np.arange(128))


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = _ASCII[np.minimum(codes, 127)]
    wide = np.flatnonzero(codes > 127)
    if len(wide):
        values, inverse = np.unique(codes[wide], return_inverse=True)
        classes[wide] = _classes_of(values)[inverse]
    return classes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Scores a tag for every character of windows of equal length.

    Windows are arrays of character classes with time first: ``(length,
    windows)``."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden

        def normal(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(hidden)).astype(np.float32)

        self.weights = {
            "input_right": normal(CLASSES, 4 * hidden), "state_right": normal(hidden, 4 * hidden),
            "input_left": normal(CLASSES, 4 * hidden), "state_left": normal(hidden, 4 * hidden),
            "output": normal(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }

    def _read(self, x: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """The LSTM states after each character, in reading order."""
        n, inputs, states = self.hidden, self.weights[f"input_{way}"], self.weights[f"state_{way}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((len(x), x.shape[1], n), np.float32)
        for t, now in enumerate(x):
            z = inputs[now] + h @ states
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, last = c, h
            c = f * before + i * new
            squashed = np.tanh(c)
            h = out[t] = o * squashed
            if trace is not None:
                trace.append((last, before, i, f, o, new, squashed))
        return out

    def _read_back(self, x: np.ndarray, way: str, trace: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the LSTM's weights from those of its states."""
        states = self.weights[f"state_{way}"]
        dh = dc = np.zeros_like(slope[0])
        every = []
        for t in range(len(x) - 1, -1, -1):
            _, before, i, f, o, new, squashed = trace[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1
            )
            dh, dc = dz @ states.T, dc * f
            every.append(dz)
        slopes = np.concatenate(every[::-1])
        given = np.eye(CLASSES, dtype=slopes.dtype)[x.ravel()]
        lasts = np.concatenate([step[0] for step in trace])
        return {f"input_{way}": given.T @ slopes, f"state_{way}": lasts.T @ slopes}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """What each character says for each tag: ``(length, windows, tags)``."""
        both = np.concatenate([self._read(x, "right"), self._read(x[::-1], "left")[::-1]], 2)
        return both @ self.weights["output"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of each window as a whole (Viterbi)."""
        scores, moves = self.scores(x), self.weights["moves"]
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + moves
            came.append(ways.argmax(1))
            best = ways.max(1) + now
        tags = np.empty(x.shape, np.int8)
        tags[-1] = last = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            tags[t] = last = came[t][np.arange(len(last)), last]
        return tags

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of tags ``y`` and its gradients."""
        right, left = [], []
        both = np.concatenate([self._read(x, "right", right), self._read(x[::-1], "left", left)[::-1]], 2)
        scores, moves = both @ self.weights["output"] + self.weights["bias"], self.weights["moves"]
        steps, n = x.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        at = np.ogrid[:steps, :n]
        given = scores[at[0], at[1], y].sum() + moves[y[:-1], y[1:]].sum()
        slope[at[0], at[1], y] -= 1
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        slope, pairs = slope / n, pairs / n
        d_both = slope @ self.weights["output"].T
        found = {"moves": pairs, "bias": slope.sum((0, 1)), "output": np.einsum("tbh,tbk->hk", both, slope)}
        found |= self._read_back(x, "right", right, d_both[:, :, : self.hidden])
        found |= self._read_back(x[::-1], "left", left, d_both[::-1, :, self.hidden :])
        return float(total.sum() - given) / n, found

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 360, batch: int = 32, rate: float = 0.015, seed: int = 0) -> Tagger:
        """Learn from windows ``x`` and their tags ``y`` with Adam, in
        ``steps`` steps over batches of shuffled windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        order = np.empty(0, np.int64)
        for step in range(1, steps + 1):
            if not len(order):
                order = rng.permutation(x.shape[1])
            some, order = order[:batch], order[batch:]
            _, slopes = self.slopes(x[:, some], y[:, some])
            for k, g in slopes.items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                size = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6
                change = rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9**step) / size
                self.weights[k] = (self.weights[k] - change).astype(np.float32)
        return self
