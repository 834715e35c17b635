"""Document quality scored by a byte-level convolutional network written in numpy.

Every byte becomes one of 512 symbols: its value, and whether the four bytes
that start there repeat others just before them. Each filter spans
``WINDOW`` bytes and has learned weights per symbol for each eighth byte; it
slides over the whole document in steps of ``BLOCK`` bytes, so the windows
overlap and no byte is left out. The highest response of each filter is kept
(max pooling), and a logistic layer combines these into one probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column, as_bytes
from oleaje.llm.samples import labelled_sample

BLOCK, TAPS, FILTERS = 8, 4, 8
WINDOW = BLOCK * TAPS
PAD = 512  # a symbol without weight
LAGS = range(2, 25)
SAMPLE_PER_CLASS = 300
SAMPLE_MAX_BYTES = 20_000
SLICE = 1 << 16


def symbols(text: bytes) -> np.ndarray:
    """The symbols of a text, followed by padding up to whole blocks and a full window."""
    n = len(text)
    out = np.full(-(-n // BLOCK) * BLOCK + WINDOW - BLOCK, PAD, np.int16)
    out[:n] = np.frombuffer(text, np.uint8)
    if n > 4:
        quads = np.ndarray((n - 3,), "<u4", text, strides=(1,))
        repeat = np.zeros(n - 3, bool)
        for lag in LAGS:
            if lag < n - 3:
                repeat[lag:] |= quads[lag:] == quads[:-lag]
        out[:n - 3][repeat] += 256
    return out if n else np.full(WINDOW, PAD, np.int16)


class ByteConvNet:
    """The network: ``table`` holds the filters' weights by symbol and tap, ``out`` and ``bias`` the last layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.3, (PAD + 1, TAPS, FILTERS)).astype(np.float32)
        self.table[PAD] = 0
        self.out = np.where(np.arange(FILTERS) % 2, 1.0, -1.0).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each filter's response to each window; windows that run past a document's end give minus infinity."""
        sums = self.table.reshape(PAD + 1, -1)[codes].reshape(-1, BLOCK, TAPS * FILTERS).sum(1).reshape(-1, TAPS, FILTERS)
        out = np.full((len(sums), FILTERS), -np.inf, np.float32)
        whole = len(sums) - TAPS + 1
        out[:whole] = sum(sums[k:whole + k, k] for k in range(TAPS)) / WINDOW
        for k in range(1, TAPS):
            out[ends // BLOCK - k] = -np.inf
        return out

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """The highest response of each filter over each whole text."""
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        batch, owners, size = [], [], 0

        def flush() -> None:
            ends = np.cumsum([len(b) for b in batch])
            highest = np.maximum.reduceat(self.responses(np.concatenate(batch), ends), np.r_[0, ends[:-1]] // BLOCK)
            np.maximum.at(best, owners, highest)

        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text) - WINDOW + BLOCK), SLICE):  # slices overlap by a window
                batch.append(symbols(text[at:at + SLICE + WINDOW]))
                owners.append(i)
                size += len(batch[-1])
                if size >= SLICE:
                    flush()
                    batch, owners, size = [], [], 0
        if batch:
            flush()
        return best

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        z = self.pooled(texts) @ self.out + self.bias if texts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(z.astype(float), -30, 30)))

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 12, batch: int = 24, rate: float = 0.05) -> "ByteConvNet":
        """Minimise the log loss by Adam; a filter learns from the window where it responds most."""
        coded, y = [symbols(t) for t in texts], np.array(labels, np.float32)
        weight = np.where(y == 1, len(y) / 2 / max(1, y.sum()), len(y) / 2 / max(1, (1 - y).sum()))
        params = [self.table, self.out, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        rng, step = np.random.default_rng(11), 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for rows in (order[k:k + batch] for k in range(0, len(order), batch)):
                codes = np.concatenate([coded[i] for i in rows])
                ends = np.cumsum([len(coded[i]) for i in rows])
                starts = np.r_[0, ends[:-1]] // BLOCK
                response = self.responses(codes, ends)
                peak = np.array([a + response[a:b].argmax(0) for a, b in zip(starts, ends // BLOCK)])
                pooled = response[peak, np.arange(FILTERS)]
                error = (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30))) - y[rows]) * weight[rows]
                grads = [np.zeros_like(self.table), pooled.T @ error, error.sum(keepdims=True)]
                seen = codes[(peak * BLOCK)[..., None] + np.arange(WINDOW)]  # text, filter, byte of the window
                share = (error[:, None] * self.out / WINDOW)[..., None]
                np.add.at(grads[0], (seen, np.arange(WINDOW) // BLOCK, np.arange(FILTERS)[None, :, None]), np.broadcast_to(share, seen.shape))
                grads[0][PAD] = 0
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    g = g / len(rows)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text",
                  per_class: int = SAMPLE_PER_CLASS) -> ByteConvNet | None:
    """Fit the network on at most ``per_class`` documents of each label; None unless both labels occur."""
    sample = labelled_sample(docs, labels, label, per_class, SAMPLE_MAX_BYTES, id, text)
    if len({y for _, y in sample}) < 2:
        return None
    return ByteConvNet().fit([t.encode() for t, _ in sample], [y for _, y in sample])


def quality_score(text: Column | str, model: ByteConvNet | None) -> Column:
    """The probability that a text is good, over its whole length.

    A null text counts as empty. Without a model (no labelled examples of both
    kinds) every text scores 1, so that nothing is rejected.
    """
    if model is None:
        return F.lit(1.0)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(as_bytes(texts)), pa.float64())

    return arrow_column(scored, "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop the documents that score under ``threshold``; the others keep all their columns, repeated rows included."""
    return docs.filter(quality_score(text, train_quality(docs, labels, id=id, text=text)) >= threshold)
