"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the XXH64 hashes of its word shingles. Fingerprints that differ in few bits
link their documents; linked documents form groups.

Candidates come from an inverted index on byte positions. Two fingerprints
that differ in at most ``d`` bits agree in at least ``8 - d`` of their eight
bytes, so that is the number of shared positional bytes a pair must reach. An
index entry holds one choice of ``8 - d`` positions with their byte values:
fingerprints that meet in an entry have that many matches for certain, and no
pair short of it is ever formed. The entry leaves ``d`` bytes open, so it holds
at most ``256**d`` distinct fingerprints however large the corpus is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column, as_bytes
from oleaje.llm.components import connected_components
from oleaje.workspace import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[width - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], ">u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column, as a signed long.

    A-Z are lower-cased and words are cut at ASCII white space. A text of fewer
    words than a shingle counts as one shingle; a null text or one without
    words has fingerprint zero.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(t, shingle_words) for t in as_bytes(texts)], pa.int64())

    return arrow_column(hashed, "long")(text)


def _linked(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one index entry exactly as all close pairs would."""
    order = np.argsort(values)
    values, nodes = values[order], nodes[order]
    if len(values) <= 64:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
        a, b = np.nonzero(np.triu(near, 1))
        return list(zip(nodes[a].tolist(), nodes[b].tolist()))
    spread = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [np.uint64(1 << k) for k in range(64) if spread >> k & 1]
    label, before = nodes.copy(), None
    while before is None or (label != before).any():  # spreads the smallest node through the entry
        before = label.copy()
        for n in range(1, max_bits + 1):
            for flips in combinations(bits, n):
                other = values ^ np.bitwise_or.reduce(flips)
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                label = np.where(values[at] == other, np.minimum(label, label[at]), label)
    return [(a, b) for a, b in zip(nodes.tolist(), label.tolist()) if a != b]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per fingerprint: ``print`` long and ``node`` long.
    The links join the same nodes into groups as all close pairs would; inside
    a crowded index entry they run to the smallest node instead of between all
    pairs, so their number stays in proportion to the index.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must lie between 0 and 7")
    masks = []
    for free in combinations(range(8), max_bits):
        mask = sum(0xFF << 8 * k for k in range(8) if k not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    entry = F.explode(F.array(*[F.struct(F.lit(k).alias("slot"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes"))
                                for k, m in enumerate(masks)]))
    entries = (prints.select("print", "node", entry.alias("e"))
               .groupBy("e.slot", "e.bytes").agg(F.collect_list(F.struct("print", "node")).alias("members"))
               .filter(F.size("members") > 1))

    def link(members: pa.Array) -> pa.Array:
        flat, bounds = members.values, members.offsets.to_numpy()
        values = flat.field("print").to_numpy().astype(np.int64).view(np.uint64)
        nodes = flat.field("node").to_numpy()
        found = [_linked(values[i:j], nodes[i:j], max_bits) for i, j in zip(bounds, bounds[1:])]
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in found],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    links = arrow_column(link, "array<struct<a: long, b: long>>")
    return entries.select(F.explode(links("members")).alias("l")).select("l.*")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns ``id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` differing bits; a
    document without links is its own group. Ids are integers. Each input row
    gives one output row; rows that repeat an id appear again. Rows without an
    id are left out, because nothing could refer to them. An empty table gives
    an empty result. Copies are merged before candidates are sought, so a text
    that fills a third of the corpus costs as much as any other.
    """
    prints = cut_lineage(docs.select(F.col(id).cast("long").alias("node"), fingerprint(text, shingle_words).alias("print"))
                         .filter("node is not null"))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("node").alias("node")))
    groups = connected_components(near_links(distinct, max_bits))
    named = (distinct.join(groups, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "print").select(F.col("node").alias(id), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all its columns.

    Rows that repeat a kept id count as copies: one of them stays. Rows without
    an id are left out.
    """
    groups = near_duplicate_groups(docs, id, text, shingle_words, max_bits)
    kept = groups.filter(F.col(id) == F.col("component_id")).select(id).distinct()
    return docs.join(kept, id, "left_semi").dropDuplicates([id]).select(*docs.columns)
