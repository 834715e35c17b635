"""Format conversations for training, with shared beginnings written once.

Conversations that begin with the same turns form a prefix tree. A sequence
holds a stretch of that tree in depth-first order: every turn once, followed by
what continues it. Each turn carries its position (the characters before it in
its own conversation) and the intervals of its ancestors, the only earlier text
it may attend to. Sequences are bounded in length, so a first turn that a third
of all conversations share is repeated once per sequence and never gathers them
in one task.

A turn is written as ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` with a line end. Inside roles and texts, a backslash is put into every ``<|``
(and one more where backslashes already stand there), so control strings can't
be forged and reading back restores the text exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>\n"
SEQUENCE_CHARS = 200_000
SHARES = 200
INTERVALS = "array<struct<start: long, end: long>>"
SEQUENCE = (f"text string, turns array<struct<start: long, end: long, position: long, ancestors: {INTERVALS}>>, "
            f"loss {INTERVALS}, conversations array<struct<path: string, parts: {INTERVALS}>>")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def formatted_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conversation``, ``turns`` (formatted, in order) and ``path``, a digest of them.

    Rows are ordered by turn number, then role and text; null roles and texts
    count as empty, repeated rows as turns of their own. Rows without a
    conversation id form one conversation.
    """
    name = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    whole = F.concat(F.lit(START), _escaped(name), F.lit("\n"), _escaped(F.coalesce(text, F.lit(""))), F.lit(END))
    return (turns.select(F.col(conversation).alias("conversation"), F.struct(F.col(turn).alias("k"), F.coalesce(role, F.lit("")).alias("r"), whole.alias("t")).alias("s"))
            .groupBy("conversation").agg(F.sort_array(F.collect_list("s")).alias("s"))
            .select("conversation", F.col("s.t").alias("turns")).withColumn("path", F.sha2(F.array_join("turns", ""), 256)))


def _joined(parts: list[tuple[int, int]]) -> list[dict]:
    """Intervals with touching neighbours merged."""
    out = []
    for a, b in parts:
        if out and out[-1]["end"] == a:
            out[-1]["end"] = b
        else:
            out.append({"start": a, "end": b})
    return out


def _sequences(conversations: Iterator[tuple[str, list[str]]], longest: int) -> Iterator[dict]:
    """Write sorted conversations depth first; each shares its longest beginning with the one before."""
    texts, size, branch = [], 0, []  # branch: the turns of the conversation before, with their intervals
    row = {"turns": [], "loss": [], "conversations": []}
    for path, turns in conversations:
        shared = 0
        while shared < min(len(branch), len(turns)) and branch[shared][0] == turns[shared]:
            shared += 1
        if texts and size + sum(map(len, turns[shared:])) > longest:
            yield row | {"text": "".join(texts)}
            texts, size, branch, shared = [], 0, [], 0
            row = {"turns": [], "loss": [], "conversations": []}
        del branch[shared:]
        for turn in turns[shared:]:
            above = [part for _, part in branch]
            row["turns"].append({"start": size, "end": size + len(turn), "position": sum(b - a for a, b in above), "ancestors": _joined(above)})
            if turn.startswith(f"{START}assistant\n"):
                row["loss"].append({"start": size + len(START) + 10, "end": size + len(turn) - len(END)})
            texts.append(turn)
            branch.append((turn, (size, size + len(turn))))
            size += len(turn)
        row["conversations"].append({"path": path, "parts": _joined([part for _, part in branch])})
    if row["conversations"]:
        yield row | {"text": "".join(texts)}


def prefix_tree_sequences(conversations: DataFrame, longest: int = SEQUENCE_CHARS) -> DataFrame:
    """Training sequences from the result of :func:`formatted_turns`; equal conversations are written once.

    Columns: ``text``; ``turns`` with their interval in the text, position and
    ancestors' intervals; ``loss``, the intervals of assistant texts; and
    ``conversations``, each path with the intervals that make it up. A sequence has
    at most ``longest`` characters unless one conversation is longer.
    """
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, t) for b in batches for p, t in zip(b["path"].to_pylist(), b["turns"].to_pylist()))
        for row in _sequences(rows, longest):
            yield pa.RecordBatch.from_pylist([row], schema)

    distinct = conversations.select("path", "turns").dropDuplicates(["path"])
    return distinct.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(write, SEQUENCE)


def read_back(sequences: DataFrame) -> DataFrame:
    """The conversations in sequences: ``path``, the digests of their turns and loss texts, and their sizes.

    ``turns_sha256`` covers role, line end, text, line end of every turn;
    ``loss_sha256`` all text under the loss mask. Both use the restored texts.
    """
    names = ["path", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            out = []
            for c in row["conversations"]:
                parts = [(p["start"], p["end"]) for p in c["parts"]]
                whole = "".join(row["text"][a:b] for a, b in parts)
                turns = [t.removesuffix(END).split("\n", 1) for t in whole.split(START)[1:]]
                restored = "".join(f"{unescape_role(r)}\n{unescape(t)}\n" for r, t in turns)
                loss = "".join(unescape(row["text"][m["start"]:m["end"]]) for m in _inside(row["loss"], parts))
                out.append((c["path"], len(turns), sha256(restored.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(whole)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)

    return sequences.mapInArrow(read, "path string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def match_conversations(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conversation`` with the columns that ``found`` holds for its ``path``; paths are distinct there.

    Very many conversations may be copies of one. A path with more than one in
    ``SHARES`` of them is dealt over as many tasks; there are fewer than ``SHARES`` such
    paths, so the list of them is sent to every task.
    """
    rows = conversations.select("conversation", "path")
    common = F.broadcast(rows.groupBy("path").count().filter(F.col("count") > rows.count() // SHARES).select("path", F.lit(True).alias("common")))
    dealt = rows.join(common, "path", "left").withColumn("share", F.when(F.col("common"), F.pmod(F.xxhash64("conversation"), F.lit(SHARES)).cast("int")).otherwise(0))
    shares = F.when(F.col("common"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    repeated = found.join(common, "path", "left").withColumn("share", F.explode(shares))
    return dealt.drop("common").join(repeated.drop("common"), ["path", "share"]).drop("path", "share")


def _inside(masks: list[dict], parts: list[tuple[int, int]]) -> Iterator[dict]:
    """The masks that lie within the parts; both are in order."""
    starts = [m["start"] for m in masks]
    for a, b in parts:
        k = bisect_left(starts, a)
        while k < len(masks) and masks[k]["start"] < b:
            yield masks[k]
            k += 1
