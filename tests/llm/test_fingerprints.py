"""Fingerprints against a plain version, on small texts made up for the tests."""

import hashlib
import random
import re

import pytest

from oleaje.llm import fingerprints
from oleaje.llm.fingerprints import ANCHORS, find_similar, fingerprints_under_edit, likeness, signatures

WORDS = "river stone light idea walks slowly bridges quiet morning brings hope café 42".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["the", "of", "Der", "in"] if r.random() < 0.4 else WORDS) + r.choice(["", "", ",", ".\n"]) for _ in range(n))


def plain_signatures(text: str) -> set:
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    found = set()
    for i, w in enumerate(words):
        after = [x for x in words[i + 1:] if x not in ANCHORS][:2]
        if w in ANCHORS and len(after) == 2:
            found.add((w, *after))
    return found or {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or {text or ""}


TEXTS = [prose(k, n) for k, n in enumerate([60, 60, 5, 3, 2, 1, 900])] + [None, "", " ", "the", "the of in", "river stone light idea", "¿?", prose(1), prose(1)]


def test_signature_sets_match_the_plain_version(docs_of):
    rows = docs_of(TEXTS).select("text", signatures("text").alias("s")).collect()
    plain, found = [plain_signatures(t) for t in TEXTS], [set(r.s) for r in rows]
    assert [len(s) for s in found] == [len(s) for s in plain]
    assert all(r.s == sorted(r.s) for r in rows)
    for a in range(len(TEXTS)):
        for b in range(a):
            assert len(found[a] & found[b]) == len(plain[a] & plain[b])


def edited_version(text: str, following: str) -> str:
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


@pytest.mark.parametrize("range_bytes", [fingerprints.RANGE_BYTES, 300])
def test_each_document_meets_the_next_one(spark, docs_of, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    rows = fingerprints_under_edit(docs_of(TEXTS, first=-4).repartition(4)).collect()
    texts = [t or "" for t in TEXTS]
    assert {r.doc_id - -4: r.edited for r in rows} == {k: edited_version(t, texts[k - 1]) for k, t in enumerate(texts)}
    assert len(rows) == len(texts)
    by_id = {r.doc_id + 4: r for r in rows}
    assert all(by_id[k].next_fingerprint == by_id[(k - 1) % len(texts)].fingerprint for k in by_id)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "n"), (3, "a"), (3, "b"), (3, "b"), (1, "z")], "doc_id long, text string")
    assert fingerprints_under_edit(rows).count() == 5
    assert fingerprints_under_edit(rows.limit(0)).collect() == []
    assert fingerprints_under_edit(spark.createDataFrame([(None, "abc")], "doc_id long, text string")).first().edited == "aba"


def test_search_finds_every_similar_document(docs_of):
    texts = [prose(k, 150) for k in range(30)]
    texts += [t + " the quiet bridges" for t in texts[:10]] + [t[:len(t) * 9 // 10] for t in texts[:10]] + [texts[0]] * 3 + [None, ""]
    docs = docs_of(texts)
    found = {(r.query_id, r.doc_id): r.likeness for r in find_similar(docs.filter("doc_id % 3 = 0"), docs, 0.7).collect()}
    plain = [plain_signatures(t) for t in texts]
    want = {(a, b): len(plain[a] & plain[b]) / len(plain[a] | plain[b]) for a in range(0, len(texts), 3) for b in range(len(texts))}
    assert found == pytest.approx({k: v for k, v in want.items() if v >= 0.7}) and len(found) > 40
    same = docs.limit(1).select(likeness(signatures("text"), signatures("text")).alias("x"))
    assert same.first().x == 1
