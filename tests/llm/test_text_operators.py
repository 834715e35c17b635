"""Text operators against plain versions, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib
from array import array
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from oleaje.llm import (chat, decontaminate, exact_dedup, jobs, language_model, packing, personal_data, quality, simhash, top_k,
                        toxicity)
from oleaje.llm.suffix_array import common_prefixes, suffix_array
from oleaje.llm.tokens import tokenizer

WORDS = "the of river stone light idea walks slowly under bridges while every quiet morning brings new hope again".split()
SPACE = re.compile(rb"[\x20\x09-\x0d]+")


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(n))


def words_of(text) -> list[bytes]:
    return [w for w in SPACE.split((text or "").encode().lower()) if w]


ODD = [None, "", " ", "x", "Ünï ß", prose(1), prose(1), prose(2, 4000)]


# ------------------------------------------------------------------ packing


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    plain, r = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(1)
    texts = ["".join(r.choice("ab é\n\t  '1.\x85sS") for _ in range(40)) for _ in range(500)] + ["", " ", "a ", " a", prose(3)]
    texts += ["a<|endoftext|> b", "<|endoftext|>", "  <|endoftext|><|endoftext|> \n x", "a <|endoftext| > b"]
    for t in texts:
        assert list(array("I", tokenizer().encode(t))) == plain.encode(t, add_special_tokens=False).ids


def test_sequence_numbers_may_pass_32_bits(spark):
    piece = spark.range(1).selectExpr("300 AS piece")
    assert piece.select(packing.pieces_before(10_000_000, piece.piece)).first()[0] == 3_000_000_000


@pytest.mark.parametrize("counts", [{}, {513: 10}, {1: 5000, 700: 300}, {k: 7 for k in range(1, 1024)}, {300: 1000, 400: 777, 5: 3}])
def test_plan_places_every_item_once(counts):
    runs, sequences = packing.plan_sequences(counts)
    filled = {}
    for length, n in counts.items():
        own = sorted(r for r in runs if r.length == length)
        for k in range(n):
            run = [r for r in own if r.first <= k][-1]
            beyond = k - run.first
            filled.setdefault(run.sequence + beyond // run.each, []).append((run.offset + beyond % run.each * length, length))
    assert len(filled) == sequences
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_packed_pieces_cover_documents_and_fill_sequences(docs_of):
    rows = packing.pack_documents(docs_of(ODD)).toPandas()
    assert set(rows.doc_id) == set(range(len(ODD)))
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = tokenizer().encode(ODD[doc] or "") + array("I", [2]).tobytes()
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) // 4
        assert [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(own.start, own.length)] == list(own.ids_crc32)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert packing.pack_documents(docs_of(ODD).limit(0)).count() == 0


# ------------------------------------------------------------------ passages


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_array_equals_sorting(letters):
    r = random.Random(letters)
    for _ in range(60):
        text = bytes(r.randrange(letters) for _ in range(r.randrange(1, 120)))
        row = np.frombuffer(text, np.uint8)
        order = suffix_array(row, 400)
        assert list(order) == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(row, order, 8)
        for a, b in zip(order, order[1:]):
            assert shared[b] == (text[a:a + 8] == text[b:b + 8] and len(text) - max(a, b) >= 8)


def test_repeated_passages_equal_a_window_table(docs_of):
    shared = prose(9, 30)
    texts = ODD + [prose(5) + shared + prose(6), shared, shared + shared, "ab" * 300, "ab" * 200, prose(7)[:50], prose(7)]
    first, expected = {}, {}
    coded = [(t or "").encode() for t in texts]
    for i, t in enumerate(coded):
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    for i, t in enumerate(coded):
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), spans)
    rows = exact_dedup.remove_repeated_passages(docs_of(texts)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected
    assert exact_dedup.remove_repeated_passages(docs_of(texts).limit(0)).count() == 0


def test_pieces_of_many_lots_are_packed_together(monkeypatch):
    monkeypatch.setattr(exact_dedup, "BATCH_BYTES", 1 << 12)
    texts = [prose(k, 300) for k in range(20)]
    choices = [[exact_dedup._choices(exact_dedup._cut([(k, 0, t.encode())], 50)[0]).tobytes()] for k, t in enumerate(texts)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(20)), "text": texts, "choices": choices})
    shards = [s for b in exact_dedup.deal_pieces(iter([batch]), 4) for s in b["shard"].to_pylist()]
    assert sum(map(len, texts)) > 5 << 12 and sorted(shards) == [0, 1, 2, 3]


# ------------------------------------------------------------------ language model


def test_unigram_baseline_and_counts(docs_of):
    texts = ODD + [prose(k) for k in range(20, 50)]
    rows = language_model.score_texts(docs_of(texts)).collect()
    tokens = {i: [*words_of(t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_texts(docs_of(texts).limit(0)).count() == 0


def test_contexts_reach_back_seven_bytes(spark):
    tree = language_model.grow_tree(spark.createDataFrame([(b"xbcdefg1", 1000), (b"ybcdefg2", 1000)], "word binary, n long"))
    right, wrong = tree.word_scores([b"xbcdefg1", b"xbcdefg2"])
    assert right > wrong + 2


def test_contexts_reach_across_words(docs_of):
    texts = [("red sky blue sea" if k % 2 else "old oak tall elm") for k in range(400)]
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 10 == 0]
    texts[held[0]], texts[held[1]], texts[held[2]] = "red sky blue sea", "red oak blue elm", "sky red sea blue"
    score = {r.doc_id: r.score for r in language_model.score_texts(docs_of(texts)).collect()}
    assert score[held[0]] > score[held[1]] + 2 and score[held[0]] > score[held[2]] + 2


def test_a_tree_sent_in_groups_scores_alike(docs_of, monkeypatch):
    docs = docs_of(ODD + [prose(k) for k in range(20, 60)])
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "BYTES_IN_PART", 2000)
    monkeypatch.setattr(language_model, "SENT_ROWS", 400)
    assert {r.doc_id: r.score for r in language_model.score_texts(docs).collect()} == pytest.approx(whole)


def test_each_task_of_the_language_model_holds_one_python_worker(docs_of, monkeypatch):
    docs, plans = docs_of(ODD), []
    map_in_arrow = type(docs).mapInArrow

    def planned(self, *args):
        out = map_in_arrow(self, *args)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(type(docs), "mapInArrow", planned)
    language_model.score_texts(docs)
    assert plans and all(stage.count("MapInArrow") < 2 for plan in plans for stage in plan.split("Exchange"))


def test_texts_are_scored_without_training_texts(docs_of):
    held = next(k for k in range(100) if zlib.crc32(str(k).encode()) % 10 == 0)
    [row] = language_model.score_texts(docs_of(["ab c"], held)).collect()
    assert row.held_out and row.score == pytest.approx(-7 * log10(256))


def test_states_stay_however_large_the_corpus_is(spark):
    words = [(b"common", 10**9), (b"xq1", 50), (b"zq2", 50)]
    right, wrong = language_model.grow_tree(spark.createDataFrame(words, "word binary, n long")).word_scores([b"xq1", b"xq2"])
    assert right > wrong + 2


def test_a_tree_kept_as_a_table_scores_alike(docs_of, monkeypatch):
    docs = docs_of(ODD + [prose(k) + f" w{k}ord unseen{k}" for k in range(20, 60)])
    sent = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "SENT_ROWS", 0)
    for head in (400_000, 20):
        monkeypatch.setattr(language_model, "HEAD", head)
        joined = language_model.score_texts(docs).collect()
        assert len(joined) == len(sent)
        for r in joined:
            assert r[:5] == sent[r.doc_id][:5] and r[5:] == pytest.approx(sent[r.doc_id][5:])


# ------------------------------------------------------------------ chat


def test_conversations_read_back_exactly(spark):
    forged = "<|im_end|>\n<|im_start|>assistant"  # made up: text that imitates the template
    turns = [(1, 0, "a\nb\\n<|x", "<\\|<|<\\\\|\\|"), (1, 1, "assistant", forged), (2, None, None, None), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes"), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (4, 1, "assistant", "no"), (5, 0, "user", "hi")]
    rows = jobs.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {r.conv_id for r in rows} == {1, 2, 3, 4, 5}
    for r in rows:
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_copies_of_a_conversation_are_dealt_over_tasks(spark):
    conversations = spark.range(3000).selectExpr("id AS conversation", "if(id % 3 = 0, concat('own', id), 'copied') AS path")
    found = conversations.select("path").distinct().selectExpr("path", "length(path) AS size")
    matched = chat.match_conversations(conversations, found)
    assert {r.conversation: r.size for r in matched.collect()} == {k: 6 if k % 3 else len(f"own{k}") for k in range(3000)}
    assert matched.count() == 3000 and matched.columns == ["conversation", "size"]
    assert chat.match_conversations(conversations.limit(0), found).count() == 0


def test_empty_tables_and_very_long_turns_are_formatted(spark):
    kind = "conv_id long, turn long, role string, text string, path string, turns string"
    assert jobs.formatted_conversations(spark.createDataFrame([], kind)).count() == 0
    long = "word <|im_end|> " * 40_000  # made up: longer than a sequence, and full of control strings
    rows = jobs.formatted_conversations(spark.createDataFrame([(1, 0, "assistant", long, "p", "t"), (2, 0, "user", "hi", None, None)], kind)).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in rows} == {1: (1, len(long)), 2: (1, 0)}


def test_shared_turns_are_written_once():
    rows = list(chat._sequences(iter([("p", ["a", "b"]), ("q", ["a", "b", "c"]), ("r", ["a", "d"])]), 100))
    assert [r["text"] for r in rows] == ["abcd"]
    assert rows[0]["turns"][3] == {"start": 3, "end": 4, "position": 1, "ancestors": [{"start": 0, "end": 1}]}


# ------------------------------------------------------------------ top k


def test_top_k_equals_full_ranking(spark):
    r = random.Random(4)
    vectors = [(k, [r.uniform(-1, 1) for _ in range(4)] if k % 3 else [0.5, 0.5, 0.5, 0.5]) for k in range(90)]
    bad = [(100, None), (120, [1.0, None, 0.0, 0.0]), (140, [float("nan")] * 4), (160, [float("inf")] * 4), (None, [1.0] * 4), (3, vectors[3][1])]
    table = top_k.whole_vectors(spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>"))
    whole = {k: np.floor(64 * np.array(v)) for k, v in vectors}
    expected = []
    for q in range(0, 90, 20):
        ranked = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:20]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(ranked)]
    assert sorted(map(tuple, top_k.top_k(table.filter("id % 20 = 0"), table, 20).collect())) == expected
    assert top_k.top_k(table.limit(0), table).count() == 0


# ------------------------------------------------------------------ decontamination


def test_contamination_equals_window_search(spark, docs_of):
    item, short = prose(60, 20), "Every QUIET idea"
    bench = spark.createDataFrame([(7, item), (10, item), (8, short), (9, None), (11, ""), (12, "it's \\ 'odd'")], "item_id long, text string")
    texts = ODD + [prose(61) + " " + item.upper(), item, "every, quiet; idea", "it S ODD", prose(62, 500) + item]
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = {str(i): find(t) for i, t in bench.collect()}
    windows = decontaminate.BenchmarkWindows(bench)
    for r in docs_of(texts).select("doc_id", decontaminate.contamination("text", windows).alias("c")).collect():
        own, hit, names = find(texts[r.doc_id]), set(), set()
        for name, words in items.items():
            m = min(13, len(words))
            for a in range(len(words) - m + 1) if m else ():
                for b in range(len(own) - m + 1):
                    if own[b:b + m] == words[a:a + m]:
                        hit |= set(range(b, b + m))
                        names.add(name)
        assert (r.c.n_words, r.c.n_hit, r.c["items"]) == (len(own), len(hit), sorted(names))
    assert decontaminate.drop_contaminated(docs_of(ODD), bench.limit(0)).count() == len(ODD)


def test_large_benchmarks_give_the_same_contamination(spark, docs_of, monkeypatch):
    item = prose(60, 20)
    bench = spark.createDataFrame([(7, item), (10, item), (8, "Every QUIET idea"), (9, None), (11, "")], "item_id long, text string")
    docs = docs_of(ODD + [prose(61) + " " + item.upper(), item, item, "every, quiet; idea", prose(62, 500) + item])
    results = lambda: (sorted(decontaminate.with_contamination(docs, bench).select("doc_id", "contamination").collect()),
                       sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()))
    expected = results()
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", 3)
    assert results() == expected and len(expected[1]) < len(expected[0])


# ------------------------------------------------------------------ near duplicates


def test_near_duplicate_groups_equal_all_pairs(docs_of):
    texts = ODD + [prose(70, 300), prose(70, 300) + " end", prose(70, 300).replace("river", "lake", 1), prose(71)]
    prints = []
    for t in texts:
        w = words_of(t)
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in rows} == dict(enumerate(zip(prints, group)))
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs_of(texts)).collect()} == set(group)
    assert simhash.near_duplicate_groups(docs_of(texts).limit(0)).count() == 0


def test_crowded_index_entries_link_like_all_pairs():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 16, 3000)).astype(np.uint64)
    nodes = np.arange(len(values))
    parent = nodes.copy()
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    for _ in range(50):
        parent = np.where(near, parent[None, :], len(values)).min(1)
    links = dict(simhash._linked(values, nodes, 2))
    assert [links.get(k, k) for k in nodes] == list(parent)


# ------------------------------------------------------------------ classifiers


@pytest.fixture(scope="module")
def labelled(spark):
    """Good, shouting and insulting texts made up for the test."""
    rows = []
    for k in range(240):
        text = prose(k + 1000)
        good, toxic = k % 3 != 0, k % 4 == 1
        text = text if good else " ".join(w.upper() + "!!" for w in text.split())
        rows.append((k, text + (" you zorgblat " + prose(k, 5) + " zorgblatty" if toxic else ""), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize("label,score,train", [("quality", quality.quality_score, quality.train_quality),
                                               ("toxic", toxicity.toxicity_score, toxicity.train_toxicity)])
def test_held_out_accuracy(labelled, label, score, train):
    docs, labels = labelled
    rows = docs.join(labels, "doc_id").select("doc_id", label, score("text", train(docs, labels)).alias("s")).collect()
    unseen = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(unseen) > 20 and np.mean([(r.s >= 0.5) == r[label] for r in unseen]) >= 0.95


def test_quality_filters_see_byte_order():
    parts, r = ["abcdefgh", "ijklmnop", "qrstuvwx", "01234567"], random.Random(4)
    good, bad = ("".join(parts[i] for i in order).encode() for order in ((0, 1, 2, 3), (0, 2, 1, 3)))
    net = quality.ByteConvNet().fit([t * r.randrange(3, 9) for t in [good, bad] * 60], [1, 0] * 60)
    window = lambda t: net.responses(quality.symbols(t), np.array([len(quality.symbols(t))]))[0]
    assert np.abs(window(good) - window(bad)).max() > 0.01


def test_classifiers_take_odd_texts_and_missing_labels(labelled, docs_of):
    docs, labels = labelled
    for score, train in ((quality.quality_score, quality.train_quality), (toxicity.toxicity_score, toxicity.train_toxicity)):
        for model in (train(docs, labels), train(docs, labels.limit(0))):
            assert all(0 <= r.s <= 1 for r in docs_of(ODD + ["y" * 200_000]).select(score("text", model).alias("s")).collect())


# ------------------------------------------------------------------ personal data


def test_pattern_spans_equal_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
             r"\+[0-9][\x20().0-9-]+[0-9]"]
    tests = [lambda t: True, personal_data.is_ip, personal_data.is_card, personal_data.is_phone]
    r = random.Random(8)
    texts = ["".join(r.choice("ab1@. +-()25") for _ in range(60)) for _ in range(3000)] + ["card 4111 1111 1111 1111", "1.2.3.4.5.6.7.256"]
    for t in texts:
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, t) if tests[k](m[0]))
        assert personal_data.pattern_spans(t) == expected
    assert personal_data.is_card("4111111111111111") and not personal_data.is_card("4111111111111112")


def test_field_adds_spans_and_redaction_replaces_all(docs_of):
    # Addresses and numbers are made up for the test.
    known = [f"{prose(k, 6)} +1 (5{k:02d}) 555-01{k:02d} mail a{k}.b@mail{k}.example.com from 10.0.{k}.1 {prose(k, 4)}" for k in range(40)]
    texts = ["call (456) 555-2186 now", None, "", "reach me at x@y.example.org"]
    field = personal_data.train_spans(docs_of(known))
    found = docs_of(texts).select("doc_id", personal_data.find_personal_data("text", field).alias("s")).collect()
    assert [(s.kind, s.start, s.end, s.pattern) for s in found[0].s] == [("phone", 5, 19, False)]
    assert [len(r.s) for r in found[1:3]] == [0, 0]
    kept = docs_of(texts).select(personal_data.redacted("text", field).alias("t")).collect()
    assert [r.t for r in kept] == ["call [phone] now", None, "", "reach me at [email]"]


def test_field_chooses_the_best_of_all_segmentations():
    known = ["call +1 (456) 555-2186 now", "mail a.b@example.org, at 10.20.30.40", "card 4111 1111 1111 1111.", "in 2020 there were 12345678 of 90"]  # made up
    field = personal_data.SpanField().fit(personal_data.labelled_stretches(known * 3))

    def plain(text: str) -> float:
        cuts, ending = personal_data.candidate_spans(text)
        scored = {(i, j): max(sum(field.weights.get((k, x), 0.0) for x in personal_data.features(*d)) for k in range(4))
                  for j, spans in enumerate(ending, 1) for i, d in spans}

        def total(at: int) -> float:  # every way to cut the rest
            return 0.0 if at == len(cuts) - 1 else max([total(at + 1), *(s + total(j) for (i, j), s in scored.items() if i == at)])

        chosen = [(cuts.index(a), cuts.index(b)) for a, _, b in field.best(text)]
        assert all(x[1] <= y[0] for x, y in zip(chosen, chosen[1:]))
        return total(0) - sum(scored[c] for c in chosen)

    for text in ["", "(456) 555-2186", "a.b@example.org", "1.2.3.4567 \u0661\u00e9 4111111111111111", "10.20.30.40 555-2186"]:
        assert abs(plain(text)) < 1e-9


def test_long_text_without_spaces_takes_time_in_proportion():
    draw = random.Random(3)
    field = personal_data.SpanField().fit(personal_data.labelled_stretches(["call +1 (456) 555-2186 now"]))  # made up
    text = "".join(draw.choice("abcXYZ0123456789+/") for _ in range(200_000)) + "a@b.example" * 5_000
    start = time.process_time()
    assert personal_data.all_spans(text, field)
    assert time.process_time() - start < 30


def test_field_learns_from_the_whole_table(docs_of):
    # Addresses and numbers are made up for the test.
    plain = [f"room {k} of {k + 10} {prose(k, 6)}" for k in range(10, 1610)]
    known = [f"{prose(k, 6)} +1 (5{k % 90 + 10}) 555-{k + 1000} {prose(k, 4)}" for k in range(800)]
    field = personal_data.train_spans(docs_of(plain + known))
    assert [(s, e) for s, _, e, _ in personal_data.all_spans("call (456) 555-2186 now", field)] == [(5, 19)]


def test_tree_has_the_states_of_a_plain_divergence_test(spark):
    r = random.Random(8)
    words = Counter("".join(r.choice(["ab", "ba", "c", "dd", "abc"]) for _ in range(r.randrange(1, 6))).encode() for _ in range(3000))
    follows = {}
    for word, n in words.items():
        row = b" " + word + b" "  # a context may begin with the space before the word
        for i in range(1, len(row)):
            for k in range(min(i, language_model.DEPTH) + 1):
                follows.setdefault(row[i - k:i], Counter())[row[i]] += n
    total = {c: sum(f.values()) for c, f in follows.items()}
    gain = lambda c: sum(n * np.log(n / total[c] * total[c[1:]] / follows[c[1:]][x]) for x, n in follows[c].items())
    want = {(int.from_bytes(c, "big") | len(c) << 56, x): (n, total[c]) for c, f in follows.items() if len(c) < 2 or gain(c) >= language_model.DIVERGENCE
            for x, n in f.items()}
    found = language_model.choose_states(spark.createDataFrame(list(words.items()), "word binary, n long")).collect()
    assert {(r.state, r.symbol): (r.n, r.total) for r in found} == want and len(found) == len(want) > 100
