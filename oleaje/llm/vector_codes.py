"""Compress vectors into short codes: one byte per part, the nearest entry of that part's codebook.

Components become whole numbers, so distances and ties are exact. Each codebook
is searched through a tree over its entries: a node holds a few split entries
and, for every pair of a split entry and a subtree, the lowest and highest
distance between them. A query's distances to the split entries then rule out
whole subtrees. Square roots are rounded away from a wrong exclusion, and what
remains is compared by whole squared distances, ties to the lower index.

Codebooks hold a fixed number of entries, so they travel with the tasks; sums
for their next round are added up within tasks first. No vector is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.operators.skew import spread_join
from oleaje.workspace import cut_lineage

SCALE = 256
PARTS, ENTRIES, ROUNDS = 16, 64, 2
SPLITS = 6
ROUNDING = 2.0 ** -48
LARGEST = 2 ** 28  # squared distances of parts of up to 64 components stay below 2**63


@dataclass
class _Node:
    ids: np.ndarray       # indexes of the split entries
    points: np.ndarray    # the split entries themselves
    low: np.ndarray       # low[i, j]: smallest distance of split entry i to subtree j, rounded down
    high: np.ndarray      # high[i, j]: largest distance of split entry i to subtree j, rounded up
    children: list


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def _down(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 - ROUNDING)


def _up(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(float)) * (1 + ROUNDING)


def _grow(entries: np.ndarray, ids: np.ndarray) -> _Node | None:
    if not len(ids):
        return None
    chosen = [0]
    apart = _squared(entries[ids], entries[ids[:1]])[:, 0]
    while len(chosen) < min(SPLITS, len(ids)):  # the entry farthest from all split entries so far
        apart[chosen] = -1
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, _squared(entries[ids], entries[ids[chosen[-1:]]])[:, 0])
    points, rest = entries[ids[chosen]], np.delete(ids, chosen)
    distance = _squared(points, entries[rest])
    nearest = distance.argmin(axis=0) if len(rest) else np.empty(0, int)
    own = [nearest == j for j in range(len(chosen))]
    low = np.array([[_down(d[o]).min() if o.any() else 0 for o in own] for d in distance])
    high = np.array([[_up(d[o]).max() if o.any() else 0 for o in own] for d in distance])
    return _Node(ids[chosen], points, low, high, [_grow(entries, rest[o]) for o in own])


class EntryTree:
    """Finds the nearest of a codebook's entries for many vectors at once."""

    def __init__(self, entries: np.ndarray):
        self.root = _grow(entries, np.arange(len(entries)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each vector's nearest entry, ties to the lower index."""
        index = np.full(len(vectors), np.iinfo(np.int64).max)
        error = np.full(len(vectors), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(vectors)), vectors, index, error)
        return index, error

    def _visit(self, node: _Node | None, rows: np.ndarray, vectors: np.ndarray, index: np.ndarray, error: np.ndarray) -> None:
        if node is None or not len(rows):
            return
        distance = _squared(vectors[rows], node.points)
        for d, i in zip(distance.T, node.ids):
            better = (d < error[rows]) | (d == error[rows]) & (i < index[rows])
            index[rows[better]], error[rows[better]] = i, d[better]
        near, far = _down(distance), _up(distance)
        for j, child in enumerate(node.children):
            if child is not None:
                reach = _up(error[rows])[:, None]
                out = ((near - reach > node.high[:, j]) | (far + reach < node.low[:, j])).any(axis=1)
                self._visit(child, rows[~out], vectors, index, error)


@dataclass
class Codebooks:
    """The entries of every part: an array of parts x entries x components."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries' components as decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors x parts x components; shorter vectors are filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = flat
    return out.reshape(len(vectors), parts, width)


def whole_components(df: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``df`` with ``vector`` as whole numbers: each component times ``scale``, rounded down.

    Rows whose vector is null or holds null, infinite or undefined components are left out.
    """
    usable = F.forall("_x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    others = [F.col(f"`{c}`") for c in df.columns if c != vector]
    return (df.select(*others, F.col(f"`{vector}`").cast("array<double>").alias("_x")).filter(F.col("_x").isNotNull() & usable)
            .select(*others, F.transform("_x", lambda c: F.floor(c * scale)).alias(vector)))


def train_codebooks(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks of whole-number vectors, started from those with the smallest ids and moved to the mean of what they attract.

    Means are rounded down, and entries that attract nothing stay. All vectors
    count in every round. Vectors are cut into ``parts`` equal parts of the
    longest vector's length. With fewer vectors than ``entries``, each is an
    entry; without any, the codebooks are empty. Components of 2**28 and more
    raise ``ValueError``, because squared distances would no longer be exact.
    """
    v = vectors.select(F.col(id).alias("i"), F.col(vector).alias("v"))
    longest, largest = v.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    if (largest or 0) >= LARGEST:
        raise ValueError(f"a component is {largest}; whole numbers below {LARGEST} are needed")
    width = -(-(longest or 0) // parts)
    first = [r.v for r in v.orderBy(F.asc_nulls_last("i"), "v").limit(entries).collect()]
    books = _parts(pa.array(first, pa.list_(pa.int64())), parts, width).transpose(1, 0, 2).copy()

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, total, count = [EntryTree(b) for b in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            x = _parts(batch.column(0), parts, width)
            for p, tree in enumerate(trees):
                nearest, _ = tree.nearest(x[:, p])
                np.add.at(total[p], nearest, x[:, p])
                count[p] += np.bincount(nearest, minlength=books.shape[1])
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count.ravel(), width)[used])],
                                         ["place", "total", "n"])

    for _ in range(rounds if books.size else 0):
        sums = v.select("v").mapInArrow(moved, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
        books = books.copy()
        for place, total, n in sums:
            books.reshape(-1)[place] = total // n
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding", name: str = "code") -> DataFrame:
    """Replace ``vector`` by column ``name``: a struct of ``code`` (two hex digits a part) and ``error`` (squared distance)."""
    parts, _, width = books.entries.shape

    def encoded(x: pa.Array) -> pa.Array:
        x = _parts(x, parts, width)
        codes, errors = np.zeros(x.shape[:2], np.uint8), np.zeros(len(x), np.int64)
        for p, entries in enumerate(books.entries):
            codes[:, p], error = EntryTree(entries).nearest(x[:, p]) if width else (0, 0)
            errors += error
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])

    coded = F.arrow_udf(encoded, "struct<code: string, error: long>")(F.col(f"`{vector}`"))
    return vectors.select(*[F.col(f"`{c}`") for c in vectors.columns if c not in (vector, name)], coded.alias(name))


def compressed_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Code and error of every usable vector, with the error summed over its label and the digest of the codebooks.

    Returns ``id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.
    Null labels count as one label. Rows with equal or null ids are coded each; an empty table gives no rows.
    """
    whole = whole_components(df.select(F.col(id), F.col(label), F.col(vector)), vector)
    books = train_codebooks(whole, id, vector)
    coded = cut_lineage(encode_vectors(whole, books, vector).select(F.col(id), F.struct(label).alias("of"), "code.*"))
    by_label = coded.groupBy("of").agg(F.sum("error").alias("label_error"))
    return (spread_join(coded, by_label, "of", "code")
            .select(id, "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
