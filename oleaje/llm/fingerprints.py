"""Document fingerprints from what follows common words.

Common words (anchors) stand in every prose text but hardly in menus, tables or
markup around it. A signature is an anchor with the next content words after it,
so the set of a document's signatures describes its prose and barely changes
when parts are replaced. Sets are compared by their Jaccard similarity: sets
whose lengths are too far apart can't be similar and are never intersected, and
a search only meets documents of fitting length that share one of a few
signatures. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Articles, pronouns, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
ANCHORS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with", "as", "be", "on", "by", "this", "are", "from", "at",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "les", "et", "un", "une", "du", "que", "est", "dans", "qui", "par", "pour", "au", "sur", "pas",
    "de", "la", "el", "en", "y", "los", "se", "las", "por", "con", "no", "una", "su", "para", "al", "es",
)
CHAIN = 2  # content words in a signature
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # everything in ASCII but digits and lower-case letters
RANGE_BYTES = 8 << 20
MOST_RANGES = 10_000


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def signatures(text: str, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted hashes of a text's distinct signatures; a null text counts as empty.

    A text without any signature (no anchor followed by enough content words)
    takes every word as an anchor; one that is too short even for that, or has
    no words, has one signature, its whole text.
    """
    common = ", ".join("'" + a.replace("'", "\\'") + "'" for a in anchors)
    words = f"array_remove(split(lower(coalesce(`{text}`, '')), '{SEPARATORS}'), '')"
    # The anchor at word i, the j-th one, has i - j content words before it.
    after = ", ".join(f"c[i - j + {k}]" for k in range(chain))
    anchored = (f"transform(filter(filter(transform(w, (x, i) -> if(x IN ({common}), i, -1)), i -> i >= 0), (i, j) -> i - j + {chain} <= size(c)), "
                f"(i, j) -> xxhash64(w[i], {after}))")
    found = _let(f"filter(w, x -> x NOT IN ({common}))", "c", anchored)
    every = f"transform(sequence(1, greatest(size(w) - {chain}, 1)), i -> xxhash64(slice(w, i, {chain + 1})))"
    plain = f"if(size(w) > {chain}, {every}, array(xxhash64(coalesce(`{text}`, ''))))"
    return F.expr(f"array_sort(array_distinct({_let(words, 'w', _let(found, 's', f'if(size(s) > 0, s, {plain})'))}))")


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def likeness(a: Column | str, b: Column | str, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets.

    Similarities below ``at_least`` may come out as 0: sets whose lengths
    already exclude it are not intersected. Two empty sets are alike.
    """
    a, b = _column(a), _column(b)
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, F.lit(1.0)).when((shorter == 0) | (shorter < at_least * longer), F.lit(0.0))
            .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def _length_class(length: Column, at_least: float) -> Column:
    """Sets with similarity ``at_least`` or more lie in the same class or in neighbouring ones."""
    return F.floor(F.log(length.cast("double")) / -math.log(at_least)).cast("int")


def find_similar(queries: DataFrame, docs: DataFrame, at_least: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents whose fingerprint reaches the similarity ``at_least`` to a query's: ``query_id``, ``id``, ``likeness``.

    Exact: two such sets share one of their first signatures, when both are
    taken in the same order, and lie in neighbouring length classes. Equal
    fingerprints are looked up once. ``queries`` is a stated set of documents;
    a document is found for itself if it is in both tables.
    """
    if not 0 < at_least < 1:
        raise ValueError("at_least must lie between 0 and 1")

    def sets(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        own = df.select(F.col(f"`{id}`").alias(f"{name}_id"), signatures(text).alias(name))
        heads = F.slice(name, 1, (F.size(name) - F.ceil(at_least * F.size(name) - 1e-9) + 1).cast("int"))
        return own, own.select(name).distinct().select(name, _length_class(F.size(name), at_least).alias("class"), F.explode(heads).alias("head"))

    asked, asked_heads = sets(queries, "query")
    own, own_heads = sets(docs, "doc")
    near = asked_heads.withColumn("class", F.explode(F.array(*[F.col("class") + k for k in (-1, 0, 1)])))
    alike = (near.join(own_heads, ["class", "head"]).select("query", "doc").distinct()
             .withColumn("likeness", likeness("query", "doc", at_least)).filter(F.col("likeness") >= at_least))
    return asked.join(alike, "query").join(own, "doc").select("query_id", F.col("doc_id").alias(id), "likeness")


def fingerprints_under_edit(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all documents before and after an edit, with their likeness to it and to an unrelated document.

    The edit replaces the last third of a document by the beginning of the next
    one by descending id (after the last: the first). Returns ``id``, ``text``,
    ``edited`` and the signature sets ``fingerprint``, ``edited_fingerprint`` and
    ``next_fingerprint``. Null texts count as empty, null ids come last, and
    documents with equal ids follow each other by text.

    Ids are dealt into ranges of about equal size, at most ``MOST_RANGES``, and each
    range is sorted by itself. The highest document of the range below is sent
    along, so no range needs another one, and texts are shuffled once.
    """
    key = F.coalesce(F.col(f"`{id}`").cast("long"), F.lit(-2 ** 63))
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")).cast("long") + 8)).first()[0] or 1
    ranges = min(MOST_RANGES, -(-size // RANGE_BYTES))
    ends = docs.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges + 1)], 10 * MOST_RANGES)).first()[0] or [0]
    ends = sorted(set(ends))  # the highest id of each range
    bounds = F.from_json(F.lit(str(ends)), "array<long>")
    copies = F.expr(f"if(_ends[_at] = _key, array(struct(_at AS range, false AS guest), struct((_at + 1) % {len(ends)} AS range, true AS guest)), "
                    "array(struct(_at AS range, false AS guest)))")
    dealt = (docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), key.alias("_key"), bounds.alias("_ends"))
             .withColumn("_at", F.size(F.filter("_ends", lambda e: e < F.col("_key"))))
             .select("id", "text", "_key", F.explode(copies).alias("_p")).select("id", "text", "_key", "_p.*"))
    following = Window.partitionBy("range").orderBy("guest", F.desc("_key"), F.desc("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - third), F.substring("next", F.lit(1), third))
    return (dealt.withColumn("next", F.lead("text").over(following)).withColumn("fingerprint", signatures("text"))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(following)).filter("NOT guest")
            .select("id", "text", edited.alias("edited"), "fingerprint", "next_fingerprint")
            .select(F.col("id").alias(id), F.col("text").alias(text), "edited", "fingerprint", signatures("edited").alias("edited_fingerprint"), "next_fingerprint"))
