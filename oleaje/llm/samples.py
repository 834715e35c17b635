"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id: Column | str, folds: int = 5) -> Column:
    """Whether a document belongs to the fold kept out of training: CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.crc32(F.col(id).cast("string") if isinstance(id, str) else id.cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int,
                    id: str = "doc_id", text: str = "text", folds: int = 5) -> list[tuple[str, int]]:
    """Texts with their labels (0 or 1), at most ``per_class`` of each, never from the held-out fold.

    Labelled ids are ordered by a hash, so the choice is arbitrary but the same
    in every run. Texts over ``max_bytes`` are passed over, which bounds what
    the driver receives. Only ids are looked up in ``docs``; no text is shuffled.
    """
    known = (labels.filter(F.col(label).isin(0, 1) & ~held_out(id, folds))
             .select(F.col(id).alias("i"), F.col(label).cast("int").alias("y")).distinct())
    chosen = {}
    for y in (0, 1):
        for row in known.filter(F.col("y") == y).orderBy(F.xxhash64("i"), "i").limit(per_class).collect():
            chosen[row.i] = y
    if not chosen:
        return []
    rows = (docs.filter(F.col(id).isin(list(chosen)) & (F.octet_length(text) <= max_bytes))
            .select(F.col(id).alias("i"), F.col(text).alias("t")).collect())
    return sorted(((r.t, chosen[r.i]) for r in rows), key=lambda x: (zlib.crc32(x[0].encode()), x))
