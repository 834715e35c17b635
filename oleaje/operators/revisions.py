"""How published means moved while deliveries and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oleaje.workspace import cut_lineage

PERSON = ("wave", "folio", "person_no")


def estimate_revisions(records: DataFrame) -> DataFrame:
    """Persons, population and mean income of each wave as known at the end of every month with deliveries.

    A person's row of a month holds until a later month replaces it. Rows are
    summed by the months between which they hold, so a month's figures are sums
    of the rows that held then: nothing is subtracted, and a huge income that
    was corrected leaves no trace. Only these sums, at most one per pair of a
    wave's months, meet the months.
    """
    income = F.when(~F.isnan("income"), F.col("income")).alias("income")
    dealt = records.select(*PERSON, "loaded_at", "record_id", income, "weight").repartition("wave", "folio")
    rows = (dealt.groupBy(*PERSON, F.trunc("loaded_at", "month").alias("since"))
            .agg(F.max(F.struct("loaded_at", "record_id", "income", "weight")).alias("p")))
    person = Window.partitionBy(*PERSON).orderBy("since")
    spans = rows.select("wave", "since", F.lead("since").over(person).alias("until"), F.lag("since").over(person).isNull().alias("new"), "p.income", "p.weight")
    counted = (F.col("weight") > 0) & F.col("income").isNotNull()
    held = cut_lineage(spans.groupBy("wave", "since", "until").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("new").alias("added"),
        F.sum(F.when(counted, F.col("weight"))).alias("population"), F.sum(F.when(counted, F.col("weight") * F.col("income"))).alias("money")))
    months = held.groupBy("wave", F.col("since").alias("month")).agg(F.sum("added").alias("added"), F.sum(F.col("persons") - F.col("added")).alias("corrected"))
    then = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("until") > F.col("month")))
    known = months.join(held.drop("added"), "wave").filter(then).groupBy("wave", "month", "added", "corrected").agg(
        F.sum("persons").alias("persons"), F.coalesce(F.sum("population"), F.lit(0)).alias("population"), F.sum("money").alias("money"))
    return known.select("wave", "month", "persons", "added", "corrected", "population", F.try_divide("money", "population").alias("mean_income"))


# Reference SQL (DuckDB) of estimate_revisions: the table of each month's end, one by one.
ESTIMATE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT record_id, wave, folio, person_no, loaded_at, CASE WHEN isnan(income) THEN NULL ELSE income END AS income, weight,
           CAST(date_trunc('month', loaded_at) AS DATE) AS loaded FROM survey_records),
m AS (SELECT DISTINCT wave, loaded AS month FROM r),
c AS (SELECT m.month, r.*, min(loaded) OVER (PARTITION BY r.wave, month, folio, person_no) AS first FROM m JOIN r ON r.wave = m.wave AND r.loaded <= m.month
      QUALIFY row_number() OVER (PARTITION BY r.wave, month, folio, person_no ORDER BY loaded_at DESC, record_id DESC) = 1)
SELECT wave, month, count(*) AS persons, count(*) FILTER (first = month) AS added, count(*) FILTER (first < month AND loaded = month) AS corrected,
  CAST(coalesce(sum(weight) FILTER (weight > 0 AND income IS NOT NULL), 0) AS BIGINT) AS population,
  sum(weight * income) FILTER (weight > 0 AND income IS NOT NULL) / sum(weight) FILTER (weight > 0 AND income IS NOT NULL) AS mean_income
FROM c GROUP BY wave, month
"""
