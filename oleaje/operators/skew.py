"""Joins that keep a frequent key from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32


def spread_join(large: DataFrame, small: DataFrame, key: str, spread_by: str, parts: int = PARTS) -> DataFrame:
    """Inner join of ``large`` with ``small`` (one row per ``key``), where few keys may hold most rows of ``large``.

    The rows of a key are dealt over ``parts`` tasks by ``spread_by``, and
    ``small`` is repeated for each. A later aggregation by ``key`` then combines
    within these tasks first. Spark still broadcasts ``small`` where it
    measures it small enough.
    """
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = large.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    return dealt.join(copies, [key, "_part"]).drop("_part")
