"""Find passages of benchmark items in documents and drop contaminated documents.

A window is ``WINDOW_WORDS`` consecutive words of a benchmark item; an item of
fewer words is one window by itself. A document word inside any occurrence of a
window is hit. Everything runs as built-in Spark expressions. Up to ``MAX_WINDOWS``
windows are looked up inside each document's row, so no text is shuffled and a
long or frequent passage never gathers rows in one task; those of a larger
benchmark meet the hashes of the documents' windows in a join.

In the first case, the windows' hashes and texts travel to the executors inside the plan. A
window of ``m`` words contains, at whatever word it starts, one of the document's
evenly spaced shorter grams, so one hash lookup per few words clears most
documents; only the others have each of their windows looked up and compared
word by word.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # everything in ASCII but digits and lower-case letters
MAX_WINDOWS = 100_000  # what a plan carries; larger benchmarks are joined


def _words(text: str) -> str:
    return f"array_remove(split({text}, '{SEPARATORS}'), '')"


def _folded(text: str) -> str:
    """A-Z in lower case and nothing else changed."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _gram(m: int) -> tuple[int, int]:
    """Length and spacing of grams such that every window of ``m`` words contains one."""
    length = (m + 1) // 2
    return length, m - length + 1


class TooManyWindows(ValueError):
    """A benchmark has more windows than a plan can carry."""


def _benchmark_items(benchmark: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """``item``, its words ``w`` (A-Z folded) and ``l`` (all letters lower-cased), and the length ``m`` of its windows."""
    return (benchmark.select(F.coalesce(F.col(id).cast("string"), F.lit("")).alias("item"),
                             F.expr(_words(_folded(f"`{text}`"))).alias("w"),
                             F.expr(_words(f"lower(`{text}`)")).alias("l"))
            .filter("size(w) > 0").withColumn("m", F.least(F.size("w"), F.lit(size))))


def _item_windows(items: DataFrame) -> DataFrame:
    """``m``, ``window`` and ``item``, once for each place of a window."""
    return items.select("m", "item", F.expr("explode(transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' ')))").alias("window"))


class BenchmarkWindows:
    """The windows of a benchmark as SQL text: gram hashes by window length, and a hash table of windows.

    The driver holds every window, so benchmarks are limited to ``MAX_WINDOWS``
    of them; a larger one raises ``TooManyWindows``. :func:`with_contamination` takes any size.
    """

    def __init__(self, benchmark: DataFrame, id: str = "item_id", text: str = "text", size: int = WINDOW_WORDS):
        items = _benchmark_items(benchmark, id, text, size)
        windows = (_item_windows(items).groupBy("m", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))
                   .withColumn("h", F.xxhash64("window")).limit(MAX_WINDOWS + 1).collect())
        if len(windows) > MAX_WINDOWS:
            raise TooManyWindows(f"the benchmark has over {MAX_WINDOWS} windows")
        self.lengths = sorted({r.m for r in windows})
        self.grams = {}
        for m in self.lengths:
            g = _gram(m)[0]
            self.grams[m] = [r[0] for r in items.filter(F.col("m") == m).select(F.explode(F.expr(
                f"transform(sequence(1, size(l) - {g - 1}), i -> xxhash64(slice(l, i, {g})))"))).distinct().collect()]
        buckets = [[] for _ in range(max(1, len(windows)))]
        for r in windows:
            buckets[r.h % len(buckets)].append({"w": r.window, "i": r["items"]})
        self.size = len(buckets)
        self.table = json.dumps(buckets, ensure_ascii=False).replace("\\", "\\\\").replace("'", "\\'")

    def suspect(self, words: str) -> str:
        """Whether a document may hold a window, by the hashes of its spaced grams."""
        tests = []
        for m in self.lengths:
            g, step = _gram(m)
            tests.append(f"(size({words}) >= {m} AND exists(sequence(1, greatest(size({words}) - {g - 1}, 1), {step}), "
                         f"i -> xxhash64(slice({words}, i, {g})) IN ({', '.join(map(str, self.grams[m]))})))")
        return f"({' OR '.join(tests) or 'false'})"

    def hits(self, words: str) -> str:
        """Every occurrence of a window: its first word's place, its length and its items."""
        found = []
        for m in self.lengths:
            entry = (f"filter(from_json('{self.table}', 'array<array<struct<w: string, i: array<string>>>>')"
                     f"[cast(pmod(xxhash64(t), {self.size}) AS int)], e -> e.w = t)")
            found.append(f"if(size({words}) < {m}, array(), flatten(transform(sequence(1, greatest(size({words}) - {m - 1}, 1)), "
                         f"i -> transform({_let(f'''array_join(slice({words}, i, {m}), ' ')''', 't', entry)}, "
                         f"e -> struct(i AS at, {m} AS m, e.i AS items)))))")
        return f"concat({', '.join(found)})"


def contamination(text: str, windows: BenchmarkWindows) -> Column:
    """A struct of ``n_words``, ``n_hit`` (words inside windows) and ``items`` (ids, sorted as strings).

    A null text has no words. The size of the result doesn't depend on how many
    documents share a passage.
    """
    if not windows.lengths:
        return F.expr(f"struct(coalesce(size({_words(f'lower(`{text}`)')}), 0) AS n_words, 0 AS n_hit, cast(array() AS array<string>) AS items)")
    # Lower-casing all letters merges more words than folding A-Z, so it clears no document wrongly.
    quick = _let(_words(f"lower(coalesce(`{text}`, ''))"), "w", f"struct(size(w) AS n, {windows.suspect('w')} AS suspect)")
    exact = _let(_words(_folded(f"`{text}`")), "w", windows.hits("w"))
    none = "cast(array() AS array<struct<at: int, m: int, items: array<string>>>)"
    covered = "size(array_distinct(flatten(transform(h, x -> sequence(x.at, x.at + x.m - 1)))))"
    items = "array_sort(array_distinct(flatten(transform(h, x -> x.items))))"
    result = _let(f"if(q.suspect, {exact}, {none})", "h", f"struct(q.n AS n_words, {covered} AS n_hit, {items} AS items)")
    return F.expr(_let(quick, "q", result))


def is_contaminated(result: Column | str) -> Column:
    """Whether hit words make up at least a twentieth of the document."""
    result = F.col(result) if isinstance(result, str) else result
    return (result["n_hit"] > 0) & (20 * result["n_hit"].cast("long") >= result["n_words"])


def with_contamination(docs: DataFrame, benchmark: DataFrame, name: str = "contamination", text: str = "text") -> DataFrame:
    """Add the struct that :func:`contamination` describes as column ``name``, for a benchmark of any size."""
    try:
        return docs.withColumn(name, contamination(text, BenchmarkWindows(benchmark)))
    except TooManyWindows:
        return _contamination_by_join(docs, benchmark, name, text)


def _contamination_by_join(docs: DataFrame, benchmark: DataFrame, name: str, text: str) -> DataFrame:
    """Look windows up by two independent 64-bit hashes, and add up the hits per distinct text."""
    hashes = "xxhash64({0}) AS h1", "xxhash64('second', {0}) AS h2"
    items = _benchmark_items(benchmark, "item_id", "text", WINDOW_WORDS)
    windows = (_item_windows(items).selectExpr("m", *(h.format("window") for h in hashes), "item")
               .groupBy("m", "h1", "h2").agg(F.collect_set("item").alias("items")))
    lengths = sorted(r.m for r in items.select("m").distinct().collect())
    key = F.sha2(F.col(text), 256)
    places = ", ".join(f"if(size(w) < {m}, array(), transform(sequence(1, greatest(size(w) - {m - 1}, 1)), i -> struct(i AS at, {m} AS m)))" for m in lengths)
    asked = (docs.select(key.alias("key"), F.expr(_words(_folded(f"`{text}`"))).alias("w"))
             .select("key", F.expr(f"""inline(transform(concat({places}), p -> {_let("array_join(slice(w, p.at, p.m), ' ')", 't',
                                   f"struct(p.at AS at, p.m AS m, {', '.join(h.format('t') for h in hashes)})")}))""")))
    covered = "size(array_distinct(flatten(transform(places, x -> sequence(x.at, x.at + x.m - 1)))))"
    hits = (asked.join(windows, ["m", "h1", "h2"]).groupBy("key")
            .agg(F.collect_set(F.struct("at", "m")).alias("places"), F.collect_set("items").alias("items"))
            .select(F.col("key").alias(f"{name}_key"), F.expr(covered).alias(f"{name}_hit"),
                    F.expr("array_sort(array_distinct(flatten(items)))").alias(f"{name}_items")))
    found = F.struct(F.col(f"{name}_n").alias("n_words"), F.coalesce(f"{name}_hit", F.lit(0)).alias("n_hit"),
                     F.coalesce(f"{name}_items", F.expr("cast(array() AS array<string>)")).alias("items"))
    counted = docs.withColumns({f"{name}_key": key, f"{name}_n": F.expr(f"size({_words(f"lower(coalesce(`{text}`, ''))")})")})
    return counted.join(hits, f"{name}_key", "left").select(*[F.col(f"`{c}`") for c in docs.columns], found.alias(name))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Drop the documents in which benchmark passages make up a twentieth of the words or more.

    The others keep all their columns. Repeated rows are judged alike; null and
    empty texts stay; an empty benchmark drops nothing.
    """
    name = max(docs.columns, key=len) + "_hits"  # longer than any column, so it replaces none
    return with_contamination(docs, benchmark, name, text).filter(~is_contaminated(name)).drop(name)
