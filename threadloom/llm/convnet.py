"""A small convolutional network over raw bytes, in numpy.

A text is cut into windows of a fixed number of bytes that overlap and together cover
all of it. Filters of several widths slide over each window; a filter's response at a
position is a sum of one table entry per byte (a convolution over one-hot bytes), and
its largest response in the window is its feature. A hidden layer and a softmax turn a
window's features into class scores; a text's scores are the mean over its windows.
"""

from collections.abc import Sequence

import numpy as np

SLAB_BYTES = 1 << 16


def cut_windows(texts: Sequence[bytes], length: int, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes covering every text, and the index of each one's text.

    The last window of a text ends where the text ends. A text shorter than a window
    is padded with zero bytes; an empty text is one window of padding.
    """
    parts, owners = [], []
    step = length - overlap
    for i, text in enumerate(texts):
        data = np.frombuffer(text, dtype=np.uint8)
        if len(data) <= length:
            window = np.zeros((1, length), dtype=np.uint8)
            window[0, : len(data)] = data
        else:
            starts = np.append(np.arange(0, len(data) - length, step), len(data) - length)
            window = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
        parts.append(window)
        owners.append(np.full(len(window), i))
    if not parts:
        return np.zeros((0, length), dtype=np.uint8), np.zeros(0, dtype=np.int64)
    return np.concatenate(parts), np.concatenate(owners)


class ByteConvNet:
    """Multi-width byte filters, max pooling, one hidden layer and a softmax.

    ``widths`` are even, so that two neighbouring bytes are looked up at once.
    """

    def __init__(self, classes: Sequence[str], window: int = 256, widths: Sequence[int] = (2, 4, 6),
                 filters: int = 16, hidden: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes, self.window, self.widths, self.filters = list(classes), window, tuple(widths), filters
        features = filters * len(self.widths)
        self.weights = {f"conv{w}": rng.normal(0, 0.5 / np.sqrt(w), (w, 256, filters)) for w in self.widths}
        self.weights |= {
            "bias": np.zeros(features),
            "w1": rng.normal(0, np.sqrt(2 / features), (features, hidden)),
            "b1": np.zeros(hidden),
            "w2": rng.normal(0, np.sqrt(1 / hidden), (hidden, len(self.classes))),
            "b2": np.zeros(len(self.classes)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self._pairs: dict[int, list[np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pairs": {}}

    def _pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Per width, tables indexed by two bytes: the sum of their two entries."""
        if not self._pairs:
            for w in self.widths:
                table = self.weights[f"conv{w}"]
                self._pairs[w] = [
                    (table[j][:, None, :] + table[j + 1][None, :, :]).reshape(65536, self.filters)
                    for j in range(0, w, 2)
                ]
        return self._pairs

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter of ``width`` at each position of each window."""
        codes = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        n = self.window - width + 1
        tables = self._pair_tables()[width]
        total = tables[0].take(codes[:, :n], axis=0)
        for k, table in enumerate(tables[1:], 1):
            total += table.take(codes[:, 2 * k : 2 * k + n], axis=0)
        return total

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["bias"], 0)
        hidden = np.maximum(features @ self.weights["w1"] + self.weights["b1"], 0)
        return features, hidden, hidden @ self.weights["w2"] + self.weights["b2"]

    def window_logits(self, windows: np.ndarray) -> np.ndarray:
        """Class scores of each window, computed in slabs that fit the processor cache."""
        rows = max(1, SLAB_BYTES // self.window)
        out = [np.zeros((0, len(self.classes)), dtype=np.float32)]
        for start in range(0, len(windows), rows):
            slab = windows[start : start + rows]
            pooled = np.concatenate([self._responses(slab, w).max(axis=1) for w in self.widths], axis=1)
            out.append(self._head(pooled)[2])
        return np.concatenate(out)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Class probabilities of each text: softmax of its mean window scores."""
        total = np.zeros((len(texts), len(self.classes)))
        count = np.zeros(len(texts))
        # A few texts at a time, so that the windows of long texts do not pile up.
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) < 1 << 22):
                size += len(texts[end])
                end += 1
            windows, owner = cut_windows(texts[start:end], self.window, max(self.widths) - 1)
            np.add.at(total, owner + start, self.window_logits(windows))
            count[start:end] = np.bincount(owner, minlength=end - start)
            start = end
        return _softmax(total / np.maximum(count, 1)[:, None])

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 800, batch: int = 128,
            rate: float = 0.003, seed: int = 11) -> "ByteConvNet":
        """Train on labelled windows with Adam; ``labels`` index ``classes``.

        Each of the ``steps`` takes a fresh random ``batch``, however many windows there are.
        """
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            now = rate * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in self._gradients(windows[chosen], labels[chosen]).items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                self.weights[k] -= (now * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
        self._pairs = {}
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        rows, pooled, places = np.arange(len(windows)), [], []
        for w in self.widths:
            table, n = self.weights[f"conv{w}"], self.window - w + 1
            total = table[0].take(windows[:, :n], axis=0)
            for j in range(1, w):
                total += table[j].take(windows[:, j : j + n], axis=0)
            at = total.argmax(axis=1)
            places.append(at)
            pooled.append(np.take_along_axis(total, at[:, None, :], axis=1)[:, 0])
        features, hidden, logits = self._head(np.concatenate(pooled, axis=1))
        error = _softmax(logits)
        error[rows, labels] -= 1
        error /= len(windows)
        back = (error @ self.weights["w2"].T) * (hidden > 0)
        down = (back @ self.weights["w1"].T) * (features > 0)
        out = {"w2": hidden.T @ error, "b2": error.sum(0), "w1": features.T @ back, "b1": back.sum(0), "bias": down.sum(0)}
        column = np.arange(self.filters)[None, :]
        for k, w in enumerate(self.widths):
            part = down[:, k * self.filters : (k + 1) * self.filters]
            grad = np.zeros_like(self.weights[f"conv{w}"])
            for j in range(w):
                np.add.at(grad[j], (windows[rows[:, None], places[k] + j], column), part)
            out[f"conv{w}"] = grad
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
