"""Remove passages that already stand in an earlier document, found with sharded suffix arrays.

A passage of ``LENGTH`` bytes counts as repeated if it also starts in a document with
a smaller id. Every such window chooses the lowest hash among its
``GRAM``-byte strings. Equal windows choose alike, so they meet in the shard of
that hash wherever they stand. A document's neighbouring windows with the same
choice form one piece of text. At first only the choices are compared: a piece
whose choice no other document shares can't be repeated, and its text never
travels. A shard sorts the suffixes of the other pieces; windows that share their
first ``LENGTH`` bytes are neighbours then, and the smallest document among them
keeps the passage.

Equal pieces are merged before they are sent and again on arrival: only the
smallest document among them can keep anything, so a passage that millions of
documents share costs each shard one piece per batch of documents. What a shard
gets from many lots of text is packed together, because shards grow in number with
the documents and small packs hardly compress.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.llm.columns import as_bytes
from oleaje.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50
GRAM = 16
BATCH_BYTES = 1 << 20  # window choices hold places in 20 bits
LOTS_PACKED = 32
SHARD_BYTES = 8_000_000
CHOICE_SHARD_BYTES = 64_000_000  # text whose choices are compared together
PIECES = np.dtype([("doc", "<i8"), ("start", "<i8"), ("key", "<u8"), ("print", "<u8"), ("size", "<i8")])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _lots(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[tuple[int, int, bytes]], bytes]]:
    """Texts as ``(id, place of the first byte, bytes)`` in lots of at most ``BATCH_BYTES``, with their shared choices, if given."""
    held, shared, size = [], [], 0
    for batch in batches:
        choices = batch["choices"].to_pylist() if "choices" in batch.schema.names else [()] * len(batch)
        for doc, value, own in zip(batch["doc"].to_pylist(), as_bytes(batch["text"]), choices):
            if doc is None or own is None:
                continue
            for at in range(0, len(value) - length + 1, BATCH_BYTES - length + 1):
                part = value[at:at + BATCH_BYTES]
                if size + len(part) > BATCH_BYTES and held:
                    yield held, b"".join(shared)
                    held, shared, size = [], [], 0
                held.append((doc, at, part))
                shared.extend(own)
                size += len(part)
    if held:
        yield held, b"".join(shared)


def _cut(docs: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces; also returns where these start in the joined bytes, these bytes, and the hash at each."""
    joined = b"".join(t for _, _, t in docs) + bytes(8)
    row, n = np.frombuffer(joined, np.uint8), len(joined) - 8
    halves = np.ndarray((n - 7,), "<u8", joined, strides=(1,))
    grams = _mixed(_mixed(halves[:n - GRAM + 1]) + np.uint64(0x9E3779B97F4A7C15) * halves[8:8 + n - GRAM + 1])
    place = np.uint64(BATCH_BYTES * 2 - 1)
    low = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    width, covered = length - GRAM + 1, 1
    while covered < width:  # the lowest of each row of grams, in doubling steps
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    chosen = (low & place).astype(np.int64)
    sizes = np.array([len(t) for _, _, t in docs])
    first = np.cumsum(sizes) - sizes
    breaks = np.zeros(len(chosen) + length, bool)
    breaks[1:len(chosen)] = chosen[1:] != chosen[:-1]
    breaks[first] = True
    breaks[first + sizes - length + 1] = True  # windows from here on would leave the document
    edges = np.flatnonzero(breaks[:len(chosen) + 1])
    owner = np.searchsorted(first, edges, "right") - 1
    inside = edges <= (first + sizes)[owner] - length
    begins, owner = edges[inside], owner[inside]
    following = np.append(edges[1:], len(chosen))[inside]
    out = np.zeros(len(begins), PIECES)
    out["doc"] = np.array([d for d, _, _ in docs])[owner]
    out["start"] = begins - first[owner] + np.array([s for _, s, _ in docs])[owner]
    out["key"] = grams[chosen[begins]]
    out["size"] = following - begins + length - 1
    return out, begins, row, grams


def _prints(begins: np.ndarray, sizes: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """A print of each whole piece from hashes of grams that cover it."""
    out = sizes.astype(np.uint64)
    for at in range(0, 2 * length, GRAM):
        out = _mixed(out * np.uint64(0x2545F4914F6CDD1D) + grams[begins + np.minimum(at, sizes - GRAM)])
    return out


def _choices(pieces: np.ndarray) -> np.ndarray:
    """Half of each piece's key: enough to tell choices apart within a shard or a lot, as a clash only sends a piece in vain."""
    return (pieces["key"] >> np.uint64(32)).astype(np.uint32)


def _stretches(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch of equal values."""
    cuts = np.r_[0, np.flatnonzero(np.diff(values)) + 1, len(values)]
    return zip(cuts.tolist(), cuts[1:].tolist())


def _settled(pieces: np.ndarray) -> np.ndarray:
    """Whether an equal piece stands in a document with a smaller id."""
    order = np.lexsort((pieces["doc"], pieces["print"], pieces["key"]))
    p = pieces[order]
    new = np.r_[True, (p["key"][1:] != p["key"][:-1]) | (p["print"][1:] != p["print"][:-1])]
    out = np.zeros(len(p), bool)
    out[order] = p["doc"] > p["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _bytes_of(row: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several stretches of ``row``, joined."""
    return row[np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """One row per document with its stretches; touching ones are merged."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])]
        at = np.flatnonzero(new)
        doc, start, end = doc[at], start[at], np.maximum.reduceat(end, at)
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc", "start", "end"])


def _repeated(pieces: np.ndarray, text: np.ndarray, length: int) -> pa.RecordBatch:
    """Compare all pieces of a shard and return the stretches to remove."""
    offset = np.cumsum(pieces["size"]) - pieces["size"]
    gone = _settled(pieces)
    runs = [(pieces["doc"][gone], pieces["start"][gone], (pieces["start"] + pieces["size"])[gone])]
    order = np.lexsort((pieces["print"], pieces["key"]))
    order = order[~gone[order]]
    p = pieces[order]
    if len(p):
        new = np.r_[True, (p["key"][1:] != p["key"][:-1]) | (p["print"][1:] != p["print"][:-1])]
        heads = np.flatnonzero(new)  # one of several equal pieces of a document stands for all
        keys, of, n = np.unique(p["key"][heads], return_inverse=True, return_counts=True)
        rivals = heads[n[of] > 1]
        if len(rivals):
            sizes = p["size"][rivals]
            joined = _bytes_of(text, offset[order][rivals], sizes)
            begin = np.cumsum(sizes) - sizes
            piece = np.repeat(np.arange(len(rivals)), sizes)
            valid = np.arange(len(joined)) - begin[piece] <= sizes[piece] - length
            suffixes = suffix_array(joined, length)
            group = np.cumsum(~common_prefixes(joined, suffixes, length)[suffixes])
            docs = np.where(valid, p["doc"][rivals][piece], np.iinfo(np.int64).max)[suffixes]
            lowest = np.minimum.reduceat(docs, np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
            removed = np.zeros(len(joined), bool)
            removed[suffixes] = docs > lowest[group - group[0]]
            removed &= valid
            edge = np.flatnonzero(removed & ~np.r_[False, removed[:-1] & (piece[1:] == piece[:-1])])
            stop = np.flatnonzero(removed & ~np.r_[removed[1:] & (piece[1:] == piece[:-1]), False])
            member = np.cumsum(new) - 1  # each piece's head
            by_head = np.full(len(heads), -1)
            by_head[np.flatnonzero(n[of] > 1)] = np.arange(len(rivals))
            rival = by_head[member]
            low, high = np.searchsorted(piece[edge], rival), np.searchsorted(piece[edge], rival, "right")
            count = np.where(rival >= 0, high - low, 0)
            which = np.repeat(np.arange(len(p)), count)
            run = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
            base = p["start"][which] - begin[rival[which]]
            runs.append((p["doc"][which], base + edge[run], base + stop[run] + length))
    return _runs(*(np.concatenate(x) for x in zip(*runs)))


def shared_choices(rows: DataFrame, total: int, length: int = LENGTH) -> DataFrame:
    """For each ``doc`` of ``rows`` the choices that its pieces share with other documents, as a list of packed numbers."""
    shards = max(32, total // CHOICE_SHARD_BYTES)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for lots in batched(_lots(batches, length), LOTS_PACKED):
            pieces = np.concatenate([_cut(lot, length)[0] for lot, _ in lots])
            p = pieces[np.lexsort((pieces["doc"], pieces["key"]))]
            other = np.r_[True, p["key"][1:] != p["key"][:-1]]
            p = p[other | np.r_[True, p["doc"][1:] != p["doc"][:-1]]]
            first = np.flatnonzero(np.r_[True, p["key"][1:] != p["key"][:-1]])
            rank = np.arange(len(p)) - np.repeat(first, np.diff(np.append(first, len(p))))
            # Two documents tell a shard that a choice is shared; the others of these lots know it already.
            shard = np.where(rank < 2, (p["key"] % np.uint64(shards)).astype(np.int64), shards + p["doc"] % shards)
            order = np.lexsort((p["doc"], shard))
            p, shard = p[order], shard[order]
            codes = _choices(p)
            out = [(int(shard[a]), pack(p["doc"][a:b].tobytes()), codes[a:b].tobytes()) for a, b in _stretches(shard)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["shard", "docs", "choices"])

    def compare(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        docs = np.frombuffer(b"".join(map(unpack, table["docs"].to_pylist())), np.int64)
        codes = np.frombuffer(b"".join(table["choices"].to_pylist()), np.uint32)
        if table["shard"][0].as_py() < shards:
            order = np.argsort(codes, kind="stable")
            docs, codes = docs[order], codes[order]
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            several = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)
            shared = np.repeat(several, np.diff(np.append(first, len(codes))))
            docs, codes = docs[shared], codes[shared]
        order = np.argsort(docs, kind="stable")
        docs, codes = docs[order], codes[order]
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, np.int64)
        ends = (np.append(first, len(docs)) * 4).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(codes.tobytes())])
        return pa.table({"doc": docs[first], "choices": packed})

    return (rows.mapInArrow(tell, "shard long, docs binary, choices binary")
            .groupBy("shard").applyInArrow(compare, "doc long, choices binary")
            .groupBy("doc").agg(F.collect_list("choices").alias("choices")))


def _placed(lots: tuple, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per lot: the pieces with a shared choice, where they start in the joined bytes of all lots, and its bytes."""
    before = 0
    for lot, shared in lots:
        pieces, begins, row, grams = _cut(lot, length)
        kept = np.isin(_choices(pieces), np.frombuffer(shared, np.uint32))
        pieces, begins = pieces[kept], begins[kept]
        pieces["print"] = _prints(begins, pieces["size"], grams, length)
        yield pieces, begins + before, row
        before += len(row)


def deal_pieces(batches: Iterator[pa.RecordBatch], shards: int, length: int = LENGTH) -> Iterator[pa.RecordBatch]:
    """Pieces that may be repeated, with their text, in one pack per shard and ``LOTS_PACKED`` lots of documents."""
    pack = zstandard.ZstdCompressor(1).compress
    for lots in batched(_lots(batches, length), LOTS_PACKED):
        pieces, begins, row = (np.concatenate(x) for x in zip(*_placed(lots, length)))
        if not len(pieces):
            continue
        gone = _settled(pieces)
        shard = (pieces["key"] % np.uint64(shards)).astype(np.int64)
        shard[gone] = shards + pieces["doc"][gone] % shards  # nothing is left to find out about these
        pieces["key"][gone] = pieces["print"][gone] = 0
        order = np.argsort(shard, kind="stable")
        out = []
        for a, b in _stretches(shard[order]):
            rows = order[a:b]
            known = shard[rows[0]] >= shards
            content = b"" if known else _bytes_of(row, begins[rows], pieces["size"][rows]).tobytes()
            out.append((int(shard[rows[0]]), pack(pieces[rows].tobytes()), pack(content)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["shard", "pieces", "text"])


def _by_id(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Stretches of bytes covered by passages that also start in a smaller id: ``doc``, ``start``, ``end`` (may overlap)."""
    if length < GRAM + 8:
        raise ValueError(f"passages must have at least {GRAM + 8} bytes")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(16, total // SHARD_BYTES)

    def search(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        pieces = np.concatenate([np.frombuffer(unpack(x), PIECES) for x in table["pieces"].to_pylist()])
        if table["shard"][0].as_py() >= shards:
            found = _runs(pieces["doc"], pieces["start"], pieces["start"] + pieces["size"])
        else:
            found = _repeated(pieces, np.frombuffer(b"".join(map(unpack, table["text"].to_pylist())), np.uint8), length)
        return pa.Table.from_batches([found])

    rows = _by_id(docs, id, text)
    # A left join, like the one that removes the passages: both then read the same shuffled texts.
    return (rows.join(shared_choices(rows, total, length), "doc", "left")
            .mapInArrow(lambda batches: deal_pieces(batches, shards, length), "shard long, pieces binary, text binary")
            .groupBy("shard").applyInArrow(search, "doc long, start long, end long"))


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each document without the passages that stand in documents with smaller ids.

    Returns ``id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``n_spans``, the number of separate stretches removed. What counts is
    the original text of all documents, not what is left of it. Null texts are
    empty; rows that repeat an id count as one document and don't shorten each
    other; rows without an id stay whole.
    """
    found = repeated_passages(docs, id, text, length).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    rows = _by_id(docs, id, text).join(found, "doc", "left")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, value, runs in zip(batch["doc"].to_pylist(), as_bytes(batch["text"]), batch["runs"].to_pylist()):
                parts, at, spans = [], 0, 0
                for run in runs or ():
                    if run["start"] > at or not spans:
                        parts.append(value[at:run["start"]])
                        spans += 1
                    at = max(at, run["end"])
                kept = b"".join(parts) + value[at:]
                out.append((doc, kept, len(value), len(value) - len(kept), spans))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), *[pa.int64()] * 3))],
                                                 [id, "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.mapInArrow(strip, f"`{id}` long, kept binary, n_bytes long, n_removed long, n_spans long")
