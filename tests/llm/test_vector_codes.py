"""Vector codes against plain nearest-entry search, on small vectors made up for the tests."""

import hashlib
from math import floor

import numpy as np
import pytest

from oleaje.llm.vector_codes import EntryTree, compressed_vectors


@pytest.mark.parametrize("spread", [1, 3, 40, 2 ** 27])
def test_tree_finds_the_nearest_entry_with_ties_to_the_lower_index(spread):
    r = np.random.default_rng(spread)
    for n in (1, 2, 7, 64, 200):
        entries, vectors = r.integers(-spread, spread + 1, (n, 4)), r.integers(-spread, spread + 1, (500, 4))
        squared = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        index, error = EntryTree(entries).nearest(vectors)
        assert (index == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()


def plain_codes(rows: list[tuple], parts=16, entries=64, rounds=2) -> dict:
    """Codes, errors and codebook digest by the definition, one vector at a time."""
    kept = [(i, [floor(256 * x) for x in v], l) for i, v, l in rows
            if v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    width = max(-(-len(v) // parts) for _, v, _ in kept)
    cut = [(i, [(v + [0] * parts * width)[p * width:(p + 1) * width] for p in range(parts)], l) for i, v, l in kept]
    cut.sort(key=lambda x: x[0])
    books = [[v[p] for _, v, _ in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            own = {}
            for _, v, _ in cut:
                own.setdefault(nearest(p, v[p])[1], []).append(v[p])
            moved.append([[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else e for k, e in enumerate(books[p])])
        books = moved
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    found = {i: ([nearest(p, v[p]) for p in range(parts)], l) for i, v, l in cut}
    errors = {i: sum(e for e, _ in f) for i, (f, _) in found.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), errors[i], sum(errors[j] for j, (_, m) in found.items() if m == l), digest)
            for i, (f, l) in found.items()}


SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def test_codes_equal_the_plain_definition(spark):
    r = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(r.normal(0, 0.2, 32))], int(i) % 3 or None) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 2) for i in range(20)]  # repeated vectors
    rows += [(2000, None, 1), (2001, [None] * 32, 1), (2002, [float("nan")] * 32, 1), (2003, [float("inf")] * 32, None), (2004, [0.5, -0.25], 1)]
    df = spark.createDataFrame([(*x, None) for x in rows], SCHEMA).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in compressed_vectors(df).collect()}
    assert found == plain_codes(rows)


def test_few_vectors_and_none(spark):
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    one = compressed_vectors(spark.createDataFrame([(1, [0.1] * 16, None, "x")], SCHEMA)).first()
    assert (one.code, one.error, one.label_error) == ("00" * 16, 0, 0)
    empty = compressed_vectors(spark.createDataFrame([(1, [], 3, "x")], SCHEMA)).first()
    assert (empty.code, empty.error) == ("00" * 16, 0)
