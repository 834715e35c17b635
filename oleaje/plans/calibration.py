"""Weights of persons who answered, corrected for those who didn't."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.workspace import cut_lineage, fresh_dir

MARGINS = ("region", "sex", "age_group")
AGE_LIMITS = (15, 30, 45, 60)
PRECISION = 1e-11
STEPS = 200


@dataclass
class Calibrated:
    """Respondents with their new weight, and one row per wave on how well the weights fit."""

    persons: DataFrame
    report: DataFrame


def raking_factors(held: np.ndarray, wanted: np.ndarray, margins: list[np.ndarray]) -> tuple[np.ndarray | None, float]:
    """A positive factor per cell, and the largest relative error of a margin's sum; no factors if none exist.

    ``held`` and ``wanted`` are the cells' weights of respondents and of all
    persons; ``margins`` gives each cell's category in every margin. A cell's
    factor is the product of one factor per category. Their logarithms minimise
    a convex function whose slope is the margins' error, so Newton's method
    finds them. Where no factors exist, the error also falls, but only while
    some factors run off to zero, by the same ratio in every step: then the next
    step is still long when the error is already small.
    """
    member = np.concatenate([m[:, None] == np.unique(m) for m in margins], axis=1).astype(float)
    scale = wanted.sum()
    target, held = wanted @ member / scale, held / scale
    if not np.all(held @ member > 0):
        return None, 1.0
    value = lambda logs: held @ np.exp(member @ logs) - target @ logs
    logs, error = np.zeros(member.shape[1]), np.inf
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(STEPS):
            now = held * np.exp(member @ logs)
            slope = now @ member - target
            error = float(np.max(np.abs(slope) / target))
            step = np.linalg.lstsq(member.T @ (now[:, None] * member), -slope, rcond=1e-14)[0]
            if error <= PRECISION:
                settled = np.max(np.abs(member[held > 0] @ step)) < 1e-3
                return (np.exp(member @ logs), error) if settled else (None, error)
            length, start, fall = 1.0, value(logs), slope @ step
            # Close to the minimum, rounding hides the fall; whole steps are right there.
            while length > 1e-12 and error > 1e-6 and not value(logs + length * step) <= start + 1e-4 * length * fall:
                length /= 2
            logs = logs + length * step
    return None, error


def calibrate_weights(persons: DataFrame, folder: str | None = None) -> Calibrated:
    """New weights that let those with a known income stand for everybody, by region, sex and age group.

    ``persons`` has one row per person; those without a positive weight don't
    count. Persons are written once to ``folder`` and summed by cell, so what is
    solved per wave is a small table of cells. NULL is a category of its own in
    each margin. ``report`` has each wave's ``persons``, ``respondents``, the
    largest remaining relative ``error`` and whether it is ``solved``: a wave for which no
    weights fit gives no rows and stops no other.
    """
    spark, folder = persons.sparkSession, folder or fresh_dir(persons.sparkSession, "calibration")
    group = F.when(F.col("age").isNotNull(), sum((F.col("age") >= limit).cast("int") for limit in AGE_LIMITS))
    rows = persons.filter("weight > 0").select("wave", "folio", "person_no", "weight", "income", "region", "sex", group.alias("age_group"))
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    answered = F.col("income").isNotNull()
    cells = rows.groupBy("wave", *MARGINS).agg(F.count(F.lit(1)).alias("persons"), F.count_if(answered).alias("respondents"),
                                               F.sum("weight").alias("wanted"), F.coalesce(F.sum(F.when(answered, F.col("weight"))), F.lit(0)).alias("held"))

    def solve(wave: pd.DataFrame) -> pd.DataFrame:
        categories = [pd.factorize(wave[m], use_na_sentinel=False)[0] for m in MARGINS]
        factor, error = raking_factors(wave["held"].to_numpy(float), wave["wanted"].to_numpy(float), categories)
        return wave.drop(columns=["wanted", "held"]).assign(factor=factor, error=error)

    schema = "wave int, region int, sex int, age_group int, persons bigint, respondents bigint, factor double, error double"
    solved = cut_lineage(cells.groupBy("wave").applyInPandas(solve, schema))
    report = solved.groupBy("wave").agg(F.sum("persons").alias("persons"), F.sum("respondents").alias("respondents"),
                                        F.max("error").alias("error"), F.bool_and(F.col("factor").isNotNull()).alias("solved"))
    factors = solved.filter("factor IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in ("wave", *MARGINS)], "factor")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("wave", *MARGINS)]
    return Calibrated(rows.filter(answered).join(factors, same).select(
        "wave", "folio", "person_no", "weight", "income", (F.col("weight") * F.col("factor")).alias("new_weight")), report)
