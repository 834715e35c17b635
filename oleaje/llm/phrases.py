"""Phrases whose words belong together: exact counts of word sequences, and their association scores.

Each task counts in a trie over word numbers. Its leaves are hash containers that
hold all phrases under a range of first and second words; a container that grows too large
bursts into two, and when the trie outgrows its memory the largest containers
leave it as sorted runs. Spark merges the runs by phrase.

Phrases are counted in three passes: words, pairs, and longer phrases. A phrase
can't be more frequent than its parts, so each pass leaves out what holds an
infrequent word or pair. Which ones are frequent reaches the tasks as a bitmap of
fixed size: where two share a bit, a phrase is counted for nothing, but none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oleaje.llm.columns import bytes_of_each
from oleaje.workspace import fresh_dir

LONGEST = 5
FILTER_BITS = 25          # the bitmap has 2**25 places: 4 MB
CHUNK_BYTES = 2 << 20     # texts are split into words about so many bytes at a time
BURST, MEMORY = 250_000, 3_000_000  # phrases in a container, and in a trie
# A-Z in lower case, ends of pieces as line feeds, tabs as spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
COUNTS = "lang string, length int, phrase string, n long"


class Words:
    """The words of some texts: their place in a dictionary, and whether each continues the piece of the one before."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts).translate(FOLDED) + b"\n", np.uint8)
        apart = (data == 10) | (data == 32)
        edges = np.flatnonzero(np.diff(apart, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = data[~apart]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.at, self.known = coded.indices.to_numpy(), coded.dictionary
        breaks = np.searchsorted(np.flatnonzero(data == 10), starts)
        self.joined = np.diff(breaks) == 0
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def _together(hashes: list[np.ndarray]) -> np.ndarray:
    """One place in the bitmap for each sequence of hashes."""
    total = np.zeros_like(hashes[0])
    for h in hashes:
        total = (total ^ h) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return (total * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FILTER_BITS)


class FrequentFilter:
    """A bitmap of the frequent phrases of one length, by language."""

    def __init__(self, length: int, bits: np.ndarray):
        self.length, self.bits = length, bits

    @staticmethod
    def of(frequent: DataFrame, length: int) -> FrequentFilter:
        """Built on the executors; the driver receives at most one row for each 32 places."""

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                langs = _hashes(b.column("lang").cast(pa.binary()))
                words = pc.split_pattern(b.column("phrase").cast(pa.string()), " ").flatten().cast(pa.binary())
                place = _together([langs, *_hashes(words).reshape(-1, length).T])
                at, inverse = np.unique(place >> np.uint64(5), return_inverse=True)
                bits = np.zeros(len(at), np.int64)
                np.bitwise_or.at(bits, inverse, np.int64(1) << (place & np.uint64(31)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.array(bits)], ["at", "bits"])

        rows = (frequent.filter(F.col("length") == length).select("lang", "phrase").mapInArrow(places, "at long, bits long")
                .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
        bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
        return FrequentFilter(length, bits)

    def holds(self, hashes: list[np.ndarray]) -> np.ndarray:
        place = _together(hashes)
        return (self.bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


class PhraseTrie:
    """Counts phrases given as rows of word numbers (the language's number first, zeros at the end)."""

    def __init__(self, width: int):
        self.names = [f"w{k}" for k in range(width)]
        self.lows, self.containers = np.zeros(1, np.int64), [self._counted(np.zeros((width, 0), np.int32), np.zeros(0, np.int64))]

    @staticmethod
    def _prefix(table: pa.Table) -> np.ndarray:
        """The first two words as one number."""
        first = table["w1"].to_numpy().astype(np.int64) << 32
        return first + table["w2"].to_numpy() if "w2" in table.column_names else first

    def _counted(self, words: np.ndarray, n: np.ndarray) -> pa.Table:
        return pa.table([pa.array(w) for w in words] + [pa.array(n)], [*self.names, "n"])

    def _merged(self, table: pa.Table) -> pa.Table:
        """Counts of equal phrases added up in a hash table."""
        return table.group_by(self.names, use_threads=False).aggregate([("n", "sum")]).rename_columns([*self.names, "n"])

    def add(self, words: np.ndarray) -> Iterator[pa.Table]:
        """Count the phrases; yields what leaves the trie for lack of room."""
        fresh = self._merged(self._counted(words, np.ones(words.shape[1], np.int64)))
        under = np.searchsorted(self.lows, self._prefix(fresh), "right") - 1
        order = np.argsort(under, kind="stable")
        fresh, ends = fresh.take(pa.array(order)), np.searchsorted(under[order], np.arange(len(self.lows) + 1))
        for k in np.unique(under)[::-1]:
            part = pa.concat_tables([self.containers[k], fresh.slice(ends[k], ends[k + 1] - ends[k])])
            self.containers[k] = part
            if len(part) > BURST:
                self._burst(k)
        while sum(map(len, self.containers)) > MEMORY:
            yield self._run(int(np.argmax([len(c) for c in self.containers])))

    def _burst(self, k: int) -> None:
        """Merge a container; if it stays large, the upper half of its prefixes get a container of their own."""
        part = self._merged(self.containers[k].combine_chunks())
        self.containers[k], prefix = part, self._prefix(part)
        middle = np.partition(prefix, len(part) // 2)[len(part) // 2]
        if len(part) > BURST // 2 and prefix.min() < middle:
            self.containers[k:k + 1] = [part.filter(pa.array(prefix < middle)), part.filter(pa.array(prefix >= middle))]
            self.lows = np.insert(self.lows, k + 1, middle)

    def _run(self, k: int) -> pa.Table:
        """Take a container's phrases out of the trie, in order."""
        part = self._merged(self.containers[k].combine_chunks())
        self.containers[k] = part.slice(0, 0)
        return part.sort_by([(c, "ascending") for c in self.names])

    def rest(self) -> Iterator[pa.Table]:
        return (self._run(k) for k in range(len(self.containers)))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts and languages, about ``CHUNK_BYTES`` of text at a time."""
    texts, langs, size = [], [], 0
    for b in batches:
        for text, lang in zip(bytes_of_each(b.column(1)), b.column(0).to_pylist()):
            texts.append(text)
            langs.append(lang)
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def count_phrases(docs: DataFrame, lengths: list[int], frequent: FrequentFilter | None = None) -> DataFrame:
    """Exact counts (``lang``, ``length``, ``phrase``, ``n``) of all phrases of ``lengths`` words.

    ``docs`` has columns ``lang`` and ``text``. Phrases that hold a part missing from ``frequent`` are left out.
    """
    gate = frequent.length if frequent else 0

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, number, lang_number = PhraseTrie(1 + max(lengths)), {b"": 0}, {}
        names = [b""]

        def numbers(words: list[bytes]) -> np.ndarray:
            for w in words:
                if w not in number:
                    number[w] = len(names)
                    names.append(w)
            return np.fromiter((number[w] for w in words), np.int32, len(words))

        def rows(run: pa.Table) -> Iterator[pa.RecordBatch]:
            if not len(run):
                return
            known, tongues = pa.array(names, pa.large_binary()).cast(pa.large_string()), pa.array(list(lang_number), pa.large_string())
            for b in run.to_batches(max_chunksize=100_000):
                words = [c.to_numpy() for c in b.columns[1:-1]]
                length = np.sum([w > 0 for w in words], axis=0)
                for k in np.unique(length):
                    own = np.flatnonzero(length == k)
                    text = [known.take(pa.array(w[own])) for w in words[:k]]
                    joined = pc.binary_join_element_wise(*text, pa.scalar(" ", pa.large_string())) if k > 1 else text[0]
                    yield pa.RecordBatch.from_arrays(
                        [tongues.take(pa.array(b.column(0).to_numpy()[own])).cast(pa.string()), pa.array(np.full(len(own), k, np.int32)),
                         joined.cast(pa.string()), pa.array(b.column(len(words) + 1).to_numpy()[own])], ["lang", "length", "phrase", "n"])

        for texts, langs in _chunks(batches):
            found = Words(texts)
            tongue = np.array([lang_number.setdefault(x, len(lang_number)) for x in langs], np.int32)[found.text]
            linked = found.joined
            if gate:
                hashed = _hashes(found.known)[found.at]
                by_lang = _hashes(pa.array(list(lang_number), pa.string()).cast(pa.binary()))[tongue]
                held = frequent.holds([by_lang[:len(by_lang) - gate + 1], *[hashed[k:len(hashed) - gate + 1 + k] for k in range(gate)]]) \
                    if len(hashed) >= gate else np.zeros(0, bool)
                linked = linked & (held if gate == 2 else held[:-1] & held[1:])
            starts = {k: np.flatnonzero(np.logical_and.reduce([linked[i:len(linked) - k + 2 + i] for i in range(k - 1)]))
                      if k > 1 else np.arange(len(found.at)) for k in lengths if len(found.at) >= k}
            used = np.unique(np.concatenate([found.at[s + i] for k, s in starts.items() for i in range(k)] or [np.zeros(0, int)]))
            as_number = np.zeros(len(found.known), np.int32)
            as_number[used] = numbers(found.known.take(pa.array(used)).to_pylist())
            words = np.concatenate([np.stack([tongue[s], *[as_number[found.at[s + i]] if i < k else np.zeros(len(s), np.int32) for i in range(max(lengths))]])
                                    for k, s in starts.items()] or [np.zeros((1 + max(lengths), 0), np.int32)], axis=1)
            for run in trie.add(words):
                yield from rows(run)
        for run in trie.rest():
            yield from rows(run)

    return docs.select("lang", "text").mapInArrow(counted, COUNTS).groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, at_least: int = 100) -> DataFrame:
    """Exact counts of all phrases of 1 to 5 words that occur ``at_least`` times in a language.

    A row of length 0 holds the number of all words of the language. Letters A-Z
    count as lower case, and phrases don't reach across ``.,;:!?`` or line ends.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "phrases")
    count_phrases(docs, [1]).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).selectExpr("lang", "0 AS length", "'' AS phrase", "n")
    frequent = words.filter(F.col("n") >= at_least)
    count_phrases(docs, [2], FrequentFilter.of(frequent, 1)).filter(F.col("n") >= at_least).write.parquet(f"{folder}/2")
    pairs = spark.read.parquet(f"{folder}/2")
    count_phrases(docs, list(range(3, LONGEST + 1)), FrequentFilter.of(pairs, 2)).filter(F.col("n") >= at_least).write.parquet(f"{folder}/longer")
    return totals.unionByName(frequent).unionByName(pairs).unionByName(spark.read.parquet(f"{folder}/longer"))


def collocations(docs: DataFrame, at_least: int = 100, best: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of 2 to 5 words of each language by how much more often their words meet than by chance.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its two parts, the language's words ``n`` and ``score``, which is
    1000 * a * n / (l * r), rounded down, for the cut that gives the lowest. A
    phrase that never occurs outside a longer one is left out. Ties go to the more
    frequent phrase, then to the first in byte order. Null languages count as ``und``; null texts as empty.
    """
    own = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = phrase_counts(own, at_least)
    phrases = counts.filter("length > 1").select("lang", "phrase", F.split("phrase", " ").alias("w"), F.col("n").alias("a"))
    # What a longer phrase holds, a phrase one word shorter holds as well.
    inside = (phrases.filter("size(w) > 2").select("lang", "a", F.explode(F.array(F.expr("slice(w, 1, size(w) - 1)"), F.expr("slice(w, 2, size(w) - 1)"))).alias("s"))
              .select("lang", F.array_join("s", " ").alias("phrase"), "a").distinct())
    phrases = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"), F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("rest"))
    part = lambda key, name: counts.filter("length BETWEEN 1 AND 4").select("lang", F.col("phrase").alias(key), F.col("n").alias(name))
    totals = counts.filter("length = 0").select("lang", "n")
    score = F.expr("cast(1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0)) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0))) AS long)")
    lowest = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("c")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
