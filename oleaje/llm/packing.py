"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces and one rest, the
rest first. The rests are packed by linear grouping: lengths over a small bound
are sorted into groups of equal numbers and rounded up to the longest of their
group, which leaves few distinct sizes. Configurations (which sizes share a
sequence) are chosen for these sizes, the fullest first. Actual rests take the
places of the rounded ones, and the short rests go by best fit into the room
that is left.

Only the number of rests of each length is needed to plan: one number per
possible length, however many documents there are. The plan says for runs of
rests of one length which sequences they go to, and each rest finds its place
from its length and its number among the rests of that length.
"""

from __future__ import annotations

import zlib
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oleaje.llm.columns import arrow_column
from oleaje.llm.tokens import tokenizer
from oleaje.workspace import cut_lineage

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
GROUPS = 512
SHORT = 1 / 4  # rests up to this share of a sequence are left for best fit
SHELVES = 1024  # rests of one length are numbered in so many independent parts


class Run(NamedTuple):
    """Where the rests of one length numbered from ``first`` go: ``each`` to a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> tuple[list[Run], int]:
    """Pack ``counts[length]`` items of each length; returns the runs and the number of sequences."""
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: first sequence and number of sequences
    short = int(capacity * SHORT)

    sizes = _grouped({k: n for k, n in counts.items() if k > short and n}, groups)
    while sizes:
        chosen = _fullest(sizes, capacity)
        times = min(sum(n for _, _, n in sizes[s]) // m for s, m in chosen.items())
        slots = [s for s, m in chosen.items() for _ in range(m)]
        taken = [_take(sizes, s, times) for s in slots]
        while taken[0]:  # the actual lengths stay the same over stretches of the sequences
            n = min(t[0][2] for t in taken)
            offset = 0
            for t in taken:
                length, first, left = t[0]
                runs.append(Run(length, first, 1, sequences, offset))
                offset += length
                t[:1] = [(length, first + n, left - n)] if left > n else []
            room.setdefault(capacity - offset, []).append((sequences, n))
            sequences += n

    for length in sorted((k for k, n in counts.items() if k <= short and n), reverse=True):
        first, left = 0, counts[length]
        while left:
            free = min((f for f in room if f >= length), default=None)
            if free is None:
                room[free := capacity] = [(sequences, -(-left // (capacity // length)))]
                sequences += room[free][0][1]
            start, n = room[free].pop()
            each = min(free // length, left)
            used = min(n, left // each)
            if used < n:
                room[free].append((start + used, n - used))
            if not room[free]:
                del room[free]
            runs.append(Run(length, first, each, start, capacity - free))
            room.setdefault(free - each * length, []).append((start, used))
            first, left = first + each * used, left - each * used
    return runs, sequences


def _grouped(counts: dict[int, int], groups: int) -> dict[int, list[tuple[int, int, int]]]:
    """Rounded sizes, the largest first, each with runs of ``(length, first, number)``."""
    most = -(-sum(counts.values()) // groups)
    out, size, space = {}, 0, 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not space:
                size, space = length, most
            n = min(left, space)
            out.setdefault(size, []).append((length, first, n))
            first, left, space = first + n, left - n, space - n
    return out


def _take(sizes: dict, size: int, n: int) -> list[tuple[int, int, int]]:
    """Remove ``n`` items of a rounded size, as runs."""
    out, runs = [], sizes[size]
    while n:
        length, first, left = runs.pop()
        used = min(n, left)
        out.append((length, first, used))
        if left > used:
            runs.append((length, first + used, left - used))
        n -= used
    if not runs:
        del sizes[size]
    return out


def _fullest(sizes: dict, capacity: int) -> dict[int, int]:
    """How many of each size fill a sequence best, with the largest size among them."""
    largest = max(sizes)
    order, reach = sorted(sizes, reverse=True), [1 << largest]  # bit k: k tokens can be filled
    whole = (1 << capacity + 1) - 1
    for s in order:
        sums = reach[-1]
        for _ in range(min(capacity // s, sum(n for _, _, n in sizes[s]) - (s == largest))):
            more = sums | sums << s & whole
            if more == sums:
                break
            sums = more
        reach.append(sums)
    fill, chosen = reach[-1].bit_length() - 1, {largest: 1}
    for s, before in zip(reversed(order), reversed(reach[:-1])):
        while not before >> fill & 1:
            fill -= s
            chosen[s] = chosen.get(s, 0) + 1
    return chosen


def pieces(texts: pa.Array, length: int, path: str | None, with_ids: bool) -> pa.Array:
    """The pieces of each document: start, length, CRC-32 of the ids and, if wanted, the ids."""
    encode, end = tokenizer(path).encode, array("I", [END_OF_DOCUMENT]).tobytes()
    offsets, starts, lengths, checks, ids = [0], [], [], [], []
    for text in texts.to_pylist():
        encoded = encode(text or "") + end
        n = len(encoded) // 4
        cuts = sorted({0, n, *range(n % length, n, length)})
        for a, b in zip(cuts, cuts[1:]):
            part = encoded[4 * a:4 * b]
            starts.append(a)
            lengths.append(b - a)
            checks.append(zlib.crc32(part))
            if with_ids:
                ids.append(part)
        offsets.append(len(starts))
    columns = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "crc": pa.array(checks, pa.int64())}
    if with_ids:
        columns["ids"] = pa.array(ids, pa.binary())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def pieces_before(total: int, piece: Column) -> Column:
    """Room for a full piece of each of ``total`` documents, times the number of a piece; may pass 32 bits."""
    return F.lit(total).cast("long") * piece


def pack_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS,
                   tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise documents, each closed by an end token, and place every piece in a sequence.

    Returns per piece: ``id``, ``piece``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; with
    ``with_ids`` also ``ids``, little-endian unsigned 32-bit numbers. A null or
    empty text is a document of the end token alone. Repeated rows and rows
    without an id are packed like any others. An empty table gives no pieces.
    """
    part = "struct<start: long, length: long, crc: long" + (", ids: binary" if with_ids else "") + ">"
    cut = arrow_column(lambda texts: pieces(texts, length, tokenizer_path, with_ids), f"array<{part}>")
    cutted = cut_lineage(docs.select(F.col(id).alias("id"), cut(text).alias("pieces"))
                         .withColumn("rest", F.col("pieces")[0]["length"] % length)
                         .withColumn("shelf", F.pmod(F.xxhash64("id", "pieces.crc"), F.lit(SHELVES))))
    shelves = cutted.groupBy("rest", "shelf").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("rest").orderBy("shelf")) - F.col("n")
    counts = {r.rest: r.n for r in shelves.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    runs, sequences = plan_sequences({k: n for k, n in counts.items() if k}, length)
    runs.sort()
    table = np.array(runs or [Run(0, 0, 1, 0, 0)], np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(rests: pa.Array) -> pa.Array:
        size, number = (rests.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        run = table[np.maximum(np.searchsorted(keys, (size << 48) + number, "right") - 1, 0)]
        beyond = number - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + beyond // run[:, 2]), pa.array(run[:, 4] + beyond % run[:, 2] * size)],
                                          ["sequence", "offset"])

    total, start, first = sum(counts.values()), 0, []
    for k in sorted(counts):
        first += [F.lit(k), F.lit(start)]
        start += counts[k]
    number = F.row_number().over(Window.partitionBy("rest", "shelf").orderBy("id", "pieces.crc")) - 1
    numbered = (cutted.withColumn("number", number).join(shelves.select("rest", "shelf", before.alias("before")), ["rest", "shelf"])
                .withColumn("number", F.col("number") + F.col("before"))
                .withColumn("place", arrow_column(place, "struct<sequence: long, offset: long>")(F.struct("rest", "number"))))
    # Full pieces have sequences of their own, after those of the rests.
    document = F.col("number") + F.element_at(F.create_map(*first), F.col("rest")) if first else F.lit(0)
    full = F.col("p.length") == length
    return (numbered.select("*", F.posexplode("pieces").alias("piece", "p"))
            .select(F.col("id").alias(id), "piece", "p.start", "p.length", F.col("p.crc").alias("ids_crc32"),
                    F.when(full, sequences + document + pieces_before(total, F.col("piece"))).otherwise(F.col("place.sequence")).alias("sequence_id"),
                    F.when(full, F.lit(0)).otherwise(F.col("place.offset")).cast("long").alias("offset"),
                    *(["p.ids"] if with_ids else [])))
