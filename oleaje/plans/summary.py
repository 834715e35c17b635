"""Person counts and mean income per labelled region and wave.

Records are de-duplicated by ``record_id`` (one shuffle on a uniformly spread
key; duplicates collapse map-side first), then aggregated by ``(wave, region)``
with partial aggregation, so the hot region never concentrates raw rows in one
task. Labels are attached after aggregation, to a result of a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGION_LABEL_SET = "region"


def region_labels(value_labels: DataFrame, label_set: str = REGION_LABEL_SET) -> DataFrame:
    """``wave, region, label``: one text per code, the first by code point."""
    return (
        value_labels.filter(F.col("label_set") == label_set)
        .groupBy("wave", F.col("code").alias("region_code"))
        .agg(F.min("label").alias("label"))
    )


def region_wave_summary(records: DataFrame, value_labels: DataFrame) -> DataFrame:
    """``wave, region, label, n, mean_income`` over distinct records.

    The mean skips NULL and NaN incomes; zeros count.
    """
    income = F.when(~F.isnan("income"), F.col("income"))
    per_group = (
        records.select("record_id", "wave", "region", "income")
        .dropDuplicates(["record_id"])
        .groupBy("wave", "region")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(income).alias("mean_income"))
    )
    labels = region_labels(value_labels)
    joined = per_group.join(
        labels,
        (per_group["wave"] == labels["wave"]) & (per_group["region"].cast("bigint") == labels["region_code"]),
        "left",
    )
    return joined.select(per_group["wave"], per_group["region"], labels["label"], "n", "mean_income")


# Reference SQL (DuckDB) of region_wave_summary.
REGION_WAVE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT record_id, wave, region, income FROM survey_records),
g AS (SELECT wave, region, count(*) AS n,
             avg(CASE WHEN isnan(income) THEN NULL ELSE income END) AS mean_income
      FROM r GROUP BY wave, region),
l AS (SELECT wave, code, min(label) AS label FROM value_labels WHERE label_set = 'region' GROUP BY wave, code)
SELECT g.wave, g.region, l.label, g.n, g.mean_income
FROM g LEFT JOIN l ON l.wave = g.wave AND l.code = g.region
"""
