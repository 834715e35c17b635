"""Toxic documents found by a support vector machine with a subsequence string kernel.

The kernel compares words by the character triples they share in order, gaps
allowed and discounted, so an insult with characters put in or left out still
resembles the insult. Kernel values against a set of landmark words (the
Nyström method) turn words into vectors for a linear machine. Since the kernel
is a sum over triples, the trained machine folds into one weight per triple,
and scoring a word is a few table lookups.

Labels belong to documents, so training finds the words that earn them: it
starts from words that only toxic documents use, then in turns refits the
machine and lets it choose again. A document scores by its two worst words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column, as_bytes
from oleaje.llm.samples import labelled_sample

SPAN = 6  # characters that a triple may stretch over
DECAY = 0.6  # discount for each character of the stretch
LONGEST = 24  # longer words are looked at in overlapping parts
LANDMARKS = 96
SAMPLE_PER_CLASS = 500
SAMPLE_MAX_BYTES = 20_000
REMEMBERED = 500_000
GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and discounts of every word's triples, one row per word; each row of discounts has length 1."""
    width = LONGEST + 2
    chars = np.frombuffer(b"".join((b"^" + w + b"$").ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.int32)
    codes, weights = [], []
    folded = chars % 64
    for a, b in GAPS:
        n = width - b
        codes.append(folded[:, :n] << 12 | folded[:, a:n + a] << 6 | folded[:, b:])
        weights.append(np.where(chars[:, b:] > 0, DECAY ** b, 0))
    codes, weights = np.concatenate(codes, 1), np.concatenate(weights, 1).astype(np.float32)
    return codes, weights / np.maximum(np.sqrt((weights ** 2).sum(1, keepdims=True)), 1e-6)


class InsultMachine:
    """Scores words by ``table``, the weight of each triple, and documents by their two worst words."""

    def __init__(self):
        self.table = np.zeros(1 << 18, np.float32)
        self.bias, self.slope, self.shift = -1.0, 1.0, 0.0
        self.known: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def margins(self, words: list[bytes]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        parts, owners = [], []
        for i, w in enumerate(words):
            for k in range(0, max(1, len(w) - LONGEST // 2), LONGEST // 2):
                parts.append(w[k:k + LONGEST])
                owners.append(i)
        out = np.full(len(words), -np.inf, np.float32)
        for k in range(0, len(parts), 4096):
            codes, weights = triples(parts[k:k + 4096])
            np.maximum.at(out, owners[k:k + 4096], (self.table[codes] * weights).sum(1) + self.bias)
        return out

    def worst_two(self, texts: list[bytes]) -> np.ndarray:
        """The mean margin of each text's two worst words, repeats counted; -2 stands for a missing word."""
        out = np.full(len(texts), -2.0)
        for i, text in enumerate(texts):
            words = text.lower().split()
            new = [w for w in set(words) if w not in self.known]
            if new:
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                    new = list(set(words))
                self.known.update(zip(new, self.margins(new).tolist()))
            if words:
                found = np.fromiter(map(self.known.__getitem__, words), np.float32, len(words))
                out[i] = np.partition(np.append(found, [-2, -2]), -2)[-2:].mean()
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.worst_two(texts) - self.shift), -30, 30)))

    def fit(self, texts: list[bytes], labels: list[int], rounds: int = 4) -> "InsultMachine":
        bags = [sorted(set(t.lower().split())) for t in texts]
        use = [Counter(w for b, y in zip(bags, labels) if y == k for w in b) for k in (0, 1)]
        clean = sorted(use[0])
        rng = np.random.default_rng(3)
        value = {w: n / (1 + 20 * use[0][w]) for w, n in use[1].items()}
        against = [clean[i] for i in rng.permutation(len(clean))[:3000]]
        for _ in range(rounds):
            # Each toxic text names its two worst words; clean texts add the words that come closest.
            named = Counter(w for b, y in zip(bags, labels) if y for w in sorted(b, key=lambda w: (-value[w], w))[:2])
            toxic = [w for w, _ in sorted(named.items(), key=lambda x: (-x[1], x[0])) if not use[0][w]][:1500]
            if not toxic or not clean:
                return self
            self._train(toxic, [named[w] for w in toxic], against)
            words = sorted(use[1])
            value = dict(zip(words, (self.margins(words) - 4.0 * np.array([use[0][w] > 0 for w in words])).tolist()))
            near = self.margins(clean)
            against = sorted({*against[:3000], *(clean[i] for i in np.argsort(-near)[:1500])})
        self.known.clear()
        worst, y = self.worst_two(texts), np.array(labels)
        low, high = np.quantile(worst[y == 0], 0.995), np.quantile(worst[y == 1], 0.05)
        self.shift, self.slope = (low + high) / 2, 6 / max(high - low, 0.2)
        self.known.clear()
        return self

    def _train(self, toxic: list[bytes], counts: list[int], clean: list[bytes]) -> None:
        """Fit the linear machine on kernel values against landmarks, then fold it into one weight per triple."""
        cut = [w[:LONGEST] for w in toxic + clean]
        step = max(1, len(clean) // (LANDMARKS // 2))
        landmarks = cut[:LANDMARKS // 2] + cut[len(toxic)::step][:LANDMARKS // 2]
        codes, weights = triples(cut)
        kernel = np.empty((len(cut), len(landmarks)), np.float32)
        spread = []
        for k, (c, w) in enumerate(zip(*triples(landmarks))):
            table = np.bincount(c, w, 1 << 18).astype(np.float32)
            spread.append((c, w))
            kernel[:, k] = (table[codes] * weights).sum(1)
        at = {w: i for i, w in reversed(list(enumerate(cut)))}
        values, vectors = np.linalg.eigh(kernel[[at[w] for w in landmarks]].astype(float) + 1e-3 * np.eye(len(landmarks)))
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        x = np.c_[kernel @ root, np.ones(len(cut))]
        y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
        share = np.r_[np.sqrt(counts) / np.sqrt(counts).sum(), np.full(len(clean), 1 / len(clean))]
        v, speed = np.zeros(x.shape[1]), 0
        for k in range(400):  # squared hinge loss, by gradient steps with momentum
            slack = np.maximum(0, 1 - y * (x @ v))
            speed = 0.9 * speed - 0.2 * (1e-4 * v - x.T @ (share * y * slack))
            v = v + speed
        self.table[:] = 0
        for (c, w), a in zip(spread, root @ v[:-1]):
            np.add.at(self.table, c, (a * w).astype(np.float32))
        self.bias = float(v[-1])
        self.known.clear()


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text",
                   per_class: int = SAMPLE_PER_CLASS) -> InsultMachine | None:
    """Fit the machine on at most ``per_class`` documents of each label; None unless both labels occur."""
    sample = labelled_sample(docs, labels, label, per_class, SAMPLE_MAX_BYTES, id, text)
    if len({y for _, y in sample}) < 2:
        return None
    return InsultMachine().fit([t.encode() for t, _ in sample], [y for _, y in sample])


def toxicity_score(text: Column | str, model: InsultMachine | None) -> Column:
    """The probability that a text is toxic, over its whole length.

    A null or empty text has no toxic words and scores near 0. Without a model
    (no labelled examples of both kinds) every text scores 0.
    """
    if model is None:
        return F.lit(0.0)
    return arrow_column(lambda texts: pa.array(model.score(as_bytes(texts)), pa.float64()), "double")(text)
