"""Exact top-k search by inner product, with a distributed histogram selection.

Vectors are compared in whole numbers, so ties are real ties. Queries and
candidates are dealt into bands, and each pair of bands is scored in one task.
The first passes only count: every query's scores fall into a histogram, the
bin that holds its k-th highest score becomes the next, finer histogram's range,
and when a bin is one number wide that number is the k-th score. The last
pass returns what reaches it, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oleaje.workspace import cut_lineage

SCALE = 64
BINS = 1024
QUERY_BAND, CANDIDATE_BAND = 4096, 8192
BLOCK = 256


def whole_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Columns ``id`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are null, empty or hold null, infinite or undefined components are left out, as are rows
    without an id. An id that occurs more than once counts once, with its lowest vector.
    """
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))
            .filter(F.col("id").isNotNull() & (F.size("x") > 0) & usable)
            .select("id", F.transform("x", lambda c: F.floor(c * scale).cast("double")).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _scored(queries: pd.DataFrame, candidates: pd.DataFrame):
    """Scores of blocks of queries against all candidates of a band; a query's own row scores minus infinity."""
    width = max(queries.v.map(len).max(), candidates.v.map(len).max())
    right, ids = _matrix(candidates.v, width), candidates.id.to_numpy()
    for k in range(0, len(queries), BLOCK):
        block = queries.iloc[k:k + BLOCK]
        scores = _matrix(block.v, width) @ right.T
        scores[block.id.to_numpy()[:, None] == ids] = -np.inf
        yield block, ids, scores


def _reach(scores: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th highest score in this band: the overall one can't be lower."""
    if scores.shape[1] <= k:
        return np.full((len(scores), 1), -np.finfo(float).max)
    return np.maximum(np.partition(scores, -k, axis=1)[:, -k, None], -np.finfo(float).max)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring candidates of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables come from :func:`whole_vectors`. A candidate with the query's
    own id doesn't count; a query with fewer candidates gets all of them. Exact
    while inner products stay below 2**53. Empty tables give an empty result.
    """
    queries, candidates = cut_lineage(queries), cut_lineage(candidates)
    norm = F.max(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))
    n_queries, longest = queries.agg(F.count("*"), norm).first()
    n_candidates, other = candidates.agg(F.count("*"), norm).first()
    bound = int(max(longest or 0, other or 0)) + 1
    rows, columns = -(-n_candidates // CANDIDATE_BAND) or 1, -(-n_queries // QUERY_BAND) or 1
    band = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = candidates.select(F.col("id").alias("id"), F.col("v").alias("v"), band(rows).alias("r")).withColumn("c", every(columns))

    def in_bands(state: DataFrame, fn, schema: str) -> DataFrame:
        left = queries.join(state, "id").withColumn("c", band(columns)).withColumn("r", every(rows))
        return left.groupBy("r", "c").cogroup(right.groupBy("r", "c")).applyInPandas(fn, schema)

    def counted(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "bin": [], "n": []})]
        for block, _, scores in _scored(q, c) if len(q) and len(c) else ():
            low, high, wide = block.low.to_numpy()[:, None], block.high.to_numpy()[:, None], int(block.wide.iloc[0])
            row, col = np.nonzero((scores >= np.maximum(_reach(scores, k), low)) & (scores < high))
            cell, n = np.unique(row * BINS + ((scores[row, col] - low[row, 0]) // wide).astype(np.int64), return_counts=True)
            found.append(pd.DataFrame({"id": block.id.to_numpy()[cell // BINS], "bin": cell % BINS, "n": n}))
        return pd.concat(found).astype("int64")

    wide = -(-(2 * bound + 1) // BINS)
    whole = lambda n: F.lit(n).cast("long")
    state = queries.select("id", whole(-bound).alias("low"), whole(bound + 1).alias("high"), whole(wide).alias("wide"), whole(0).alias("above"))
    while True:
        bins = in_bands(state, counted, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = bins.withColumn("upto", F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))).join(state, "id")
        # The highest bin that brings the count to k, or the lowest one if none does.
        full = F.col("upto") + F.col("above") >= k
        key = F.struct(full.alias("full"), F.when(full, F.col("bin")).otherwise(-F.col("bin")).alias("b"),
                       (F.col("low") + F.col("bin") * wide).alias("low"), (F.col("above") + F.col("upto") - F.col("n")).alias("above"))
        finer = -(-wide // BINS)
        state = cut_lineage(down.groupBy("id").agg(F.max(key).alias("s"))
                            .select("id", "s.low", (F.col("s.low") + wide).alias("high"), whole(finer).alias("wide"), "s.above"))
        if wide == 1:
            break
        wide = finer

    def reached(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        c = c.sort_values("id")
        for block, ids, scores in _scored(q, c) if len(q) and len(c) else ():
            low = block.low.to_numpy()[:, None]
            tied = scores == low
            row, col = np.nonzero((scores > low) | tied & (np.cumsum(tied, axis=1) <= k))
            found.append(pd.DataFrame({"query_id": block.id.to_numpy()[row], "vec_id": ids[col], "score": scores[row, col]}))
        return pd.concat(found).astype("int64")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (in_bands(state, reached, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
