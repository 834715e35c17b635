"""Score texts by a probabilistic suffix tree learned from the corpus, beside a unigram baseline.

A text is a row of words, each with a space after it, and an end mark. The tree
predicts it byte by byte from the longest suffix of the text so far that is a
state of the tree; suffixes reach across words. A context becomes a state only if its
next-byte distribution differs enough from that of its own suffix, weighed by
how often it occurs. The score of a text is the tree's probability of all its bytes.

Contexts are counted over the whole texts. A context and its suffixes meet in the
part that its last three bytes name, so they are shuffled once. The tree grows with the
corpus: up to ``SENT_ROWS`` rows it is sent to every task, beyond that one group of
parts after another, each adding what its own contexts predict.

For the baseline, the corpus is counted as a table of words, which grows with it. Only words that
make up more than ``1 / HEAD`` of all tokens are sent to every task, so there are at
most ``HEAD`` of them; the others meet their documents in a join, where none of
them is frequent enough to weigh on one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column, bytes_of_each
from oleaje.llm.samples import held_out
from oleaje.workspace import cut_lineage, fresh_dir

DEPTH = 7  # with the byte they predict, contexts fill one 64-bit number
HEAD = 400_000
SENT_ROWS = 6_000_000  # a tree of more rows than this (about 60 MB) is sent in groups, each of which takes a pass over the texts
DIVERGENCE = 10.0  # nats by which a state must improve the prediction of all its occurrences
SMOOTHING = 0.01
BASE_SMOOTHING = 0.1
COUNTED_AT_ONCE = 400_000
TEXT_AT_ONCE = 1 << 19  # bytes
TEXTS_AT_ONCE = 500
CONTEXTS_HELD = 1 << 22
BYTES_IN_PART = 16 << 20
END = b"\n"  # the end mark, spelled as a word that no text holds
OUTSIDE = b"\xff" * (DEPTH - 1) + b" "  # before a text: bytes that UTF-8 never has, and a space


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z lower-cased) and ``n`` over a table with the one column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return rows

        for batch in batches:
            for text in bytes_of_each(batch["text"]):
                seen.update(text.lower().split())
                if len(seen) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of the texts and the space after each text, as a number, and the place of its text.

    The number's highest byte is the one before it in the text, the next ones are those
    before that, and the lowest is the byte itself. So contexts sort by their suffixes.
    """
    row = b"".join(x for t in texts for x in (OUTSIDE, t, b" "))
    sizes = np.array([[len(t) + 1, DEPTH] for t in texts])
    owner = np.repeat(np.stack([np.arange(len(texts)), np.full(len(texts), -1)], 1).astype(np.int32).ravel(), sizes.ravel())
    eight = np.ndarray(len(row) - DEPTH, "<u8", row, strides=(1,))
    for k in range(0, len(eight), TEXT_AT_ONCE):
        of = owner[k:k + TEXT_AT_ONCE][:len(eight) - k]
        own = of >= 0
        found = eight[k:k + TEXT_AT_ONCE][own]
        yield found << np.uint64(8) | found >> np.uint64(56), of[own]


def _some(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts, about ``TEXT_AT_ONCE`` bytes at a time."""
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t) + 1 + DEPTH
        if size >= TEXT_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def _spelled(text: bytes) -> bytes:
    """A text's words with single spaces, and the end mark."""
    return b" ".join([*text.lower().split(), END])


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of ``n``."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first)


def _cut(keys: np.ndarray, length: int) -> np.ndarray:
    """The keys with only the last ``length`` bytes of their contexts."""
    return keys & np.uint64((1 << 64) - (1 << 8 * (8 - length)) | 255)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part in which contexts with the same last three bytes meet."""
    return ((keys >> np.uint64(40)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: equal bytes of neighbours stand together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type) -> np.ndarray:
    values = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(values.reshape(8, -1).T).view(kind).ravel()


PACKS = "part int, size long, keys binary, n binary"


def _packs(keys: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """Contexts, which are in order, as one pack for each part."""
    part = _part(keys, parts).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    own, first = np.unique(part[order], return_index=True)
    rows = [(int(p), len(o), _packed(np.diff(keys[o], prepend=np.uint64(0))), _packed(n[o])) for p, o in zip(own, np.split(order, first[1:])) if len(o)]
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["part", "size", "keys", "n"])


def _contexts(texts: DataFrame, length: int, parts: int, whole: bool) -> DataFrame:
    """Packs of the contexts of ``length`` bytes with their next bytes, by ``part``, added up within each task only.

    With a single part, each task gives one pack.

    ``texts`` has the columns ``word``, a text, and ``n``, how often it occurs. Whole
    texts are spelled first. At the beginning of a text, contexts are shorter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, times = np.empty(CONTEXTS_HELD, np.uint64), 0, 1

        def packs() -> pa.RecordBatch:
            held[:size].sort()
            first = np.flatnonzero(np.concatenate([[True], held[1:size] != held[:size - 1]]))
            return _packs(held[first], np.diff(first, append=size) * times, parts)

        for batch in batches:
            weights = batch["n"].to_numpy()
            for k in np.unique(weights):
                own = batch["word"] if (weights == k).all() else batch["word"].filter(pa.array(weights == k))
                for some in _some(_spelled(x.as_py() or b"") if whole else x.as_py() for x in own):
                    for keys, _ in _steps(some):
                        if size and (k != times or size + len(keys) > CONTEXTS_HELD):
                            yield packs()
                            size = 0
                        held[size:size + len(keys)] = _cut(keys, length)
                        size, times = size + len(keys), k
        if size:
            yield packs()

    # In one call: each further one would hold a Python worker more for every task.
    return texts.select("word", "n").mapInArrow(count if parts > 1 else lambda batches: iter([_packs(*_merged(count(batches)), 1)]), PACKS)


def _merged(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """All contexts of some packs."""
    keys, n, held, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for batch in batches:
        for k, packed, times in zip(batch["size"].to_pylist(), batch["keys"], batch["n"]):
            held.append((np.cumsum(_unpacked(packed.as_py(), k, np.uint64), dtype=np.uint64), _unpacked(times.as_py(), k, np.int64)))
            size += k
            if size > max(CONTEXTS_HELD // 4, len(keys)):
                keys, n = _added_up(*(np.concatenate(x) for x in zip((keys, n), *held)))
                held, size = [], 0
    return _added_up(*(np.concatenate(x) for x in zip((keys, n), *held)))


def _diverging(keys: np.ndarray, n: np.ndarray, shortest: int, longest: int, shorter: tuple | None = None) -> pa.Table:
    """The states among contexts of ``shortest`` to ``longest`` bytes: ``state``, ``symbol``, ``n`` and the context's ``total``.

    A context is one if its distribution predicts its own occurrences better than
    that of its suffix by ``DIVERGENCE`` nats. ``keys`` hold the longest contexts, and
    ``shorter`` those one byte shorter than the shortest.
    """
    levels = {longest: (keys, n)}
    for length in range(longest - 1, shortest - 1, -1):
        levels[length] = _added_up(_cut(levels[length + 1][0], length), levels[length + 1][1])
    found = []
    for length in range(shortest, longest + 1):
        keys, n = levels[length]
        context = keys >> np.uint64(8)
        _, at, total = np.unique(context, return_inverse=True, return_counts=True)
        total = np.bincount(at, n, len(total))[at]
        # Shorter contexts at the beginning of a text only count for their suffixes.
        own = (keys >> np.uint64(8 * (8 - length)) & np.uint64(255)) != 255 if length else np.ones(len(keys), bool)
        if length > 1:
            above, times, all_above = shorter
            place = np.searchsorted(above, _cut(keys, length - 1))
            gain = np.bincount(at, n * np.log((n / total) / (times[place] / all_above[place])))
            own &= gain[at] >= DIVERGENCE
        state = (keys[own] & ~np.uint64(255)).byteswap().astype(np.int64) | length << 56
        found.append(pa.table({"state": state, "symbol": (keys[own] & np.uint64(255)).astype(np.int64), "n": n[own], "total": total[own].astype(np.int64)}))
        shorter = keys, n, total
    return pa.concat_tables(found)


STATES = "state long, symbol long, n long, total long"
PACKED_STATES = "part int, size long, a binary, b binary, c binary, d binary, e binary"


def _packed_states(rows: pa.Table, parts: int) -> Iterator[pa.RecordBatch]:
    """The states of one part as a single row: their number and the arrays of :func:`_by_state`."""
    if len(rows):
        arrays = _by_state(rows)
        part = _part((arrays[0][:1] & (1 << 56) - 1).astype(np.uint64).byteswap(), parts)[0]
        yield pa.RecordBatch.from_arrays([pa.array([int(part)], pa.int32()), pa.array([len(rows)], pa.int64()), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                                         ["part", "size", *"abcde"])


def _grown(texts: DataFrame, whole: bool, packed: bool = False) -> tuple[pa.Table, DataFrame, int]:
    """States of up to two bytes, which are few whatever the corpus, all longer ones, and the number of parts that these stand in.

    ``packed`` gives the longer ones as ``PACKED_STATES``.
    """
    parts = min(1 + (texts.agg(F.sum(F.octet_length("word"))).first()[0] or 0) // BYTES_IN_PART, 1 << 16)
    kind = PACKED_STATES if packed else STATES
    short = _merged(_contexts(texts, 2, 1, whole).toArrow().to_batches())
    if not len(short[0]):
        return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in STATES.split(", ")}), texts.sparkSession.createDataFrame([], kind), parts
    _, at = np.unique(short[0] >> np.uint64(8), return_inverse=True)
    pairs = *short, np.bincount(at, short[1])[at]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = _diverging(*_merged(batches), 3, DEPTH, pairs)
        yield from _packed_states(states, parts) if packed else states.to_batches()

    return _diverging(*short, 0, 2), _contexts(texts, DEPTH, parts, whole).repartitionById(parts, F.col("part")).mapInArrow(choose, kind), parts


def choose_states(texts: DataFrame, whole: bool = False) -> DataFrame:
    """``state``, ``symbol``, ``n`` and the state's ``total`` for every state of the tree over ``texts`` (``word`` and ``n``)."""
    short, longer, _ = _grown(texts, whole)
    return longer.union(texts.sparkSession.createDataFrame(short)) if len(short) else longer


class SuffixTree:
    """States with the log10 probabilities of their next bytes, as sorted arrays of few bytes a row: every task holds them.

    With ``mine``, which says for each part whether the tree holds its states, only contexts of these parts are scored.
    """

    def __init__(self, state: np.ndarray, total: np.ndarray, size: np.ndarray, symbol: np.ndarray, n: np.ndarray, mine: np.ndarray | None = None):
        """``state`` and ``total`` by state, with the number of its next bytes; ``symbol`` and ``n`` for each of these."""
        self.mine = mine
        length = state >> 56
        low = (state & (1 << 56) - 1).astype(np.uint64).byteswap()
        order = np.lexsort([length, low])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        logs = np.log10(total + SMOOTHING * 256)
        self.unseen = (np.log10(SMOOTHING) - logs).astype(np.float32)[order]
        seen = np.log10(n + SMOOTHING, dtype=np.float32)
        np.subtract(seen, np.repeat(logs, size), out=seen, casting="same_kind")
        # Key and value are sorted as one number, in place: the tree is large. SENT_ROWS keeps keys below 2**32.
        both = np.repeat((place << 8).astype(np.uint64), size)
        both |= symbol.astype(np.uint8)
        both <<= np.uint64(32)
        both |= seen.view(np.uint32)
        both.sort()
        self.keys, self.seen = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32).view(np.float32)
        del both, seen
        # A state covers a range of contexts, in which longer states cover ranges of their own.
        low, length = low[order], length[order]
        high = low | np.array([(1 << 8 * (8 - k)) - 1 for k in range(DEPTH + 1)], np.uint64)[length]
        self.bounds = np.unique(np.concatenate([low, high[length > 0] + np.uint64(1)]))
        self.longest = np.zeros(len(self.bounds), np.int32)
        for k in range(DEPTH + 1):
            own = np.flatnonzero(length == k)
            if len(own):
                under = own[np.maximum(np.searchsorted(low[own], self.bounds, "right") - 1, 0)]
                inside = (low[under] <= self.bounds) & (self.bounds <= high[under])
                self.longest[inside] = under[inside]

    def _logs(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after its context; the keys should be in order, which makes this fast."""
        at = self.longest[np.searchsorted(self.bounds, keys, "right") - 1]
        key = (at.astype(np.int64) << 8 | (keys & np.uint64(255)).astype(np.int64)).astype(np.uint32)
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.seen[place], self.unseen[at])

    def word_scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """The log10 probability of each text with the space after it."""
        scores = [np.zeros(0)]
        for some in _some(texts):
            total = np.zeros(len(some))
            for keys, owner in _steps(some):
                if self.mine is not None and not self.mine.all():
                    own = self.mine[_part(keys, len(self.mine))]
                    keys, owner = keys[own], owner[own]
                order = np.argsort(keys)
                keys = keys[order]
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
                logs = np.repeat(self._logs(keys[first]), np.diff(first, append=len(keys)))
                total += np.bincount(owner[order], logs, len(some))
            scores.append(total)
        return np.concatenate(scores)


def _by_state(rows: pa.Table) -> list[np.ndarray]:
    """States, totals and numbers of next bytes by state, and the next bytes and their counts, in the smallest types that hold them."""
    rows = rows.sort_by([("state", "ascending"), ("symbol", "ascending")])
    state, first, size = np.unique(rows["state"].to_numpy(), return_index=True, return_counts=True)
    return [state, rows["total"].to_numpy()[first], size.astype(np.int16), rows["symbol"].to_numpy().astype(np.uint8), rows["n"].to_numpy().astype(np.float32)]


TYPES = np.int64, np.int64, np.int16, np.uint8, np.float32


def grow_tree(texts: DataFrame) -> SuffixTree | None:
    """Build the tree from texts (``word``) and how often each occurs (``n``); None if there are none."""
    rows = choose_states(texts).toArrow()
    return SuffixTree(*_by_state(rows)) if len(rows) else None


def spell_texts(docs: DataFrame, training: DataFrame, id: str, text: str) -> DataFrame:
    """``id``, the text's hash ``h`` and ``spelled``, log10 probabilities under the tree over ``training`` that add up to the text's."""
    short, longer, parts = _grown(training.select(F.col(text).cast("binary").alias("word"), F.lit(1).cast("long").alias("n")), True, packed=True)
    # Without any training text, every byte is as likely as the others.
    own, spark = _by_state(short) if len(short) else [np.zeros(1, t) for t in TYPES[:2]] + [np.ones(1, np.int16)] + [np.zeros(1, t) for t in TYPES[3:]], docs.sparkSession

    folder = fresh_dir(spark, "suffix-tree")
    longer.write.parquet(f"{folder}/states")
    stored = spark.read.parquet(f"{folder}/states")
    sizes = stored.select("part", "size").toArrow()
    part, size = sizes["part"].to_numpy(), sizes["size"].to_numpy()
    group = np.zeros(parts, np.int64)
    if size.sum() > SENT_ROWS:
        groups = max(2, min(-(-size.sum() // max(SENT_ROWS, 1)), len(part)))
        group[part] = np.cumsum(size) * groups // (size.sum() + 1)
    for k in np.unique(group):
        mine = group == k
        rows = stored.filter(F.col("part").isin(np.flatnonzero(mine).tolist())) if len(np.unique(group)) > 1 else stored
        packs = rows.select(*"abcde").toArrow()
        arrays = [np.concatenate([a, *[np.frombuffer(x.as_py(), t) for x in packs[c]]]) for a, t, c in zip(own, TYPES, "abcde")]
        del packs
        # Broadcast, so that a Python worker holds one copy of the tree for all its tasks.
        tree = spark.sparkContext.broadcast(SuffixTree(*arrays, mine))
        spelled = arrow_column(lambda texts, tree=tree: pa.array(tree.value.word_scores(map(_spelled, bytes_of_each(texts)))), "double")
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("h"), spelled(text).alias("spelled")).write.parquet(f"{folder}/scores/group={k}")
        tree.destroy()
    return spark.read.parquet(f"{folder}/scores").select("id", "h", "spelled")


def score_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Learn from the documents outside the held-out fold and score all of them.

    Returns ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``,
    log10 probabilities of the text under smoothed unigram counts and under the
    tree. A null or empty text is an end mark alone. Repeated rows count as
    documents of their own; a null id belongs to the training documents.
    """
    training = docs.filter(~F.coalesce(held_out(id, folds), F.lit(False)))
    words = cut_lineage(count_words(training.select(F.col(text).alias("text"))))
    documents = training.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + documents, distinct + (documents > 0)
    whole = tokens + BASE_SMOOTHING * (distinct + 1)
    end = log10((documents + BASE_SMOOTHING) / whole)
    frequent = F.col("n") > tokens // HEAD
    head = {bytes(r.word): log10((r.n + BASE_SMOOTHING) / whole) for r in words.filter(frequent).collect()}
    entry = pa.struct([("word", pa.binary()), ("times", pa.int64()), ("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64())])

    def look_up(texts: pa.Array) -> pa.Array:
        """The entries of all texts, found for some texts at a time: as Python objects they take much memory."""
        return pa.concat_arrays([entries_of(texts.slice(k, TEXTS_AT_ONCE)) for k in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])

    def entries_of(texts: pa.Array) -> pa.Array:
        """Per text: its rare words, and after them an entry of its own with what the frequent words add up to."""
        offsets, rare, times, own = [0], [], [], []
        for value in bytes_of_each(texts):
            base, other, before, found = end, 0, len(rare), Counter(value.lower().split())
            for w, k in found.items():
                known = head.get(w)
                if known:
                    base += k * known
                else:
                    rare.append(w)
                    times.append(k)
                    other += k
            own += [None] * (len(rare) - before) + [(found.total() + 1, found.total() - other + (documents > 0), base)]
            # No word holds a space, so this one matches none; texts differ in it, which spreads them.
            rare.append(b" %d" % crc32(value))
            times.append(1)
            offsets.append(len(rare))
        sums = [pa.array([x and x[k] for x in own], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))]
        columns = [pa.array(rare, pa.binary()), pa.array(times, pa.int64()), *sums]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(entry)))

    kind = "array<struct<word: binary, times: long, n: long, known: long, base: double>>"
    entries = (docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("h"), F.explode(arrow_column(look_up, kind)(text)).alias("e"))
               .select("id", "h", "e.*"))
    chance = (F.coalesce("c", F.lit(0)) + BASE_SMOOTHING) / whole
    is_word = F.col("n").isNull()
    added = lambda x: F.when(is_word, F.col("times") * x).otherwise(0)
    joined = (entries.join(words.filter(~frequent).select("word", F.col("n").alias("c")), "word", "left")
              .select("id", "h", "n", "known", "base", added(F.log10(chance)).alias("more"),
                      added(F.when(F.col("c").isNotNull(), 1).otherwise(0)).alias("seen")))
    summed = (joined.unionByName(spell_texts(docs, training, id, text), allowMissingColumns=True).groupBy("id", "h")
              .agg(F.count("n").alias("copies"), F.max("n").alias("n"), F.max("known").alias("known"), F.max("base").alias("base"),
                   F.sum("more").alias("more"), F.sum("seen").alias("seen"), F.sum("spelled").alias("spelled")))
    # Repeated rows were added up together; each gets its share.
    share = lambda c: F.col(c) / F.col("copies")
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias(id), F.coalesce(held_out("id", folds), F.lit(False)).alias("held_out"), F.col("n").alias("n_tokens"),
                    (F.col("known") + share("seen")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + share("more")).alias("base_score"), share("spelled").alias("score")))
