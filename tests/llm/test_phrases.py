"""Phrase counts and scores against a plain count, on small texts made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from oleaje.llm import phrases


def plain_counts(docs: list[tuple]) -> Counter:
    n = Counter()
    for lang, text in docs:
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", folded):
            words = [w for w in re.split("[ \t]", piece) if w]
            for k in range(1, 6):
                n.update(("und" if lang is None else lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    return n


def plain_collocations(docs: list[tuple], at_least: int, best: int) -> list[tuple]:
    f, found = plain_counts(docs), []
    total = Counter()
    for (lang, w), c in f.items():
        total[lang] += c * (len(w) == 1)
    candidates = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= at_least}
    hidden = {(lang, w[i:j]) for (lang, w), a in candidates.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
              if j - i < len(w) and a >= f[lang, w[i:j]]}
    for (lang, w), a in candidates.items():
        if (lang, w) not in hidden:
            score, k = min((1000 * a * total[lang] // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            found.append((lang, -score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]], total[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


def made_up(seed: int) -> list[tuple]:
    r = random.Random(seed)
    words = ["the", "The", "río", "of", "a", "b\x00", "é", "new", "york", "x" * 50]
    docs = [(r.choice(["en", "es", None, ""]), "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(r.randrange(80))))
            for _ in range(300)]
    return docs + [("en", "new york city hall is open"), ("en", "new york city hall is open,")] * 20 + [("en", None), (None, ""), ("en", " .,\r")]


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_a_plain_count(spark, seed):
    docs = made_up(seed)
    df = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(3)
    found = [tuple(r) for r in phrases.collocations(df, at_least=15, best=40).orderBy("lang", "rank").collect()]
    assert found == plain_collocations(docs, 15, 40)
    assert phrases.collocations(df.limit(0)).collect() == []


def test_trie_counts_alike_however_small_its_containers(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    monkeypatch.setattr(phrases, "MEMORY", 400)
    r, trie, want, got = np.random.default_rng(3), phrases.PhraseTrie(4), Counter(), Counter()

    def take(run):
        rows = [tuple(x.values()) for x in run.to_pylist()]
        assert rows == sorted(rows)
        for *words, n in rows:
            got[tuple(words)] += n

    for _ in range(30):
        words = r.zipf(1.5, (4, 200)).clip(1, 30).astype(np.int32)
        want.update(map(tuple, words.T.tolist()))
        for run in trie.add(words):
            take(run)
    assert len(trie.containers) > 3 and got
    for run in trie.rest():
        take(run)
    assert got == want


def test_texts_of_a_batch_are_copied_in_chunks():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 400, "text": ["a b " * 25_000] * 400})
    tracemalloc.start()
    try:
        assert sum(len(texts) for texts, _ in phrases._chunks(iter([batch]))) == 400
        assert tracemalloc.get_traced_memory()[1] < 4 * phrases.CHUNK_BYTES < batch.nbytes // 4
    finally:
        tracemalloc.stop()
