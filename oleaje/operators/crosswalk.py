"""Which variables of other waves carry on a variable, under the same name or, where it was renamed, the same label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.functions.text import fold_text
from oleaje.functions.urls import strip_space
from oleaje.operators.skew import spread_join


def variable_crosswalk(variables: DataFrame, target: int | None = None) -> DataFrame:
    """Counterparts of each variable of the ``target`` wave (default: the highest) in every other wave.

    ``variable, wave, counterpart, matched_by, same_kind, candidates``. A variable
    of the same name, whatever its case, is the only counterpart. Otherwise every
    variable with the same label counts whose name the target wave lacks; labels
    compare without case, accents and outer white space, and empty ones match
    nothing. Without a counterpart there is one row of NULLs. ``same_kind`` says
    whether both are text or both are not. Variables that share a frequent label are dealt over many tasks.
    """
    if target is None:
        target = variables.agg(F.max("wave")).first()[0]
    one = (variables.groupBy("wave", F.lower("variable").alias("name"))
           .agg(F.min(F.struct("ordinal", "variable", "label", F.col("storage_type").startswith("str").alias("is_text"))).alias("v"))
           .select("wave", "name", "v.variable", "v.is_text", F.nullif(strip_space(fold_text(F.col("v.label"))), F.lit("")).alias("label")))
    waves = [r.wave for r in one.filter(F.col("wave") != target).select("wave").distinct().collect()]
    wanted = one.filter(F.col("wave") == target).drop("wave")
    asked = wanted.withColumn("wave", F.explode(F.array(*[F.lit(w) for w in waves]).cast("array<int>")))
    others = one.filter(F.col("wave") != target).select("wave", "name", F.col("variable").alias("counterpart"), F.col("is_text").alias("other_text"), "label")
    named = asked.drop("label").join(others.drop("label"), ["wave", "name"])
    key = F.struct("wave", "label").alias("key")
    unnamed = asked.filter("label IS NOT NULL").join(named, ["wave", "name"], "left_anti").select("name", "wave", "is_text", key)
    renamed = others.filter("label IS NOT NULL").join(wanted, "name", "left_anti").select("counterpart", "other_text", key)
    labelled = spread_join(renamed, unnamed, "key", "counterpart")
    found = lambda df, by: df.select("wave", "name", "counterpart", F.lit(by).alias("matched_by"), (F.col("is_text") == F.col("other_text")).alias("same_kind"))
    matches = found(named, "name").unionByName(found(labelled, "label"))
    counts = matches.groupBy("wave", "name").agg(F.count(F.lit(1)).cast("int").alias("candidates"))
    return (asked.select("variable", "wave", "name").join(matches, ["wave", "name"], "left").join(counts, ["wave", "name"], "left")
            .select("variable", "wave", "counterpart", "matched_by", "same_kind", F.coalesce("candidates", F.lit(0)).alias("candidates")))


# Reference SQL (DuckDB) of variable_crosswalk with its default target wave. White space is ASCII here.
VARIABLE_CROSSWALK_SQL = r"""
WITH v AS (SELECT wave, variable, lower(variable) AS name, storage_type LIKE 'str%' AS is_text,
    nullif(regexp_replace(lower(strip_accents(label)), '^\s+|\s+$', '', 'g'), '') AS label
  FROM survey_variables QUALIFY row_number() OVER (PARTITION BY wave, lower(variable) ORDER BY ordinal) = 1),
t AS (SELECT * FROM v WHERE wave = (SELECT max(wave) FROM v)),
o AS (SELECT * FROM v WHERE wave <> (SELECT max(wave) FROM v)),
a AS (SELECT t.*, w.wave AS other FROM t, (SELECT DISTINCT wave FROM o) w),
m AS (SELECT a.name, other, o.variable AS counterpart, 'name' AS matched_by, a.is_text = o.is_text AS same_kind FROM a JOIN o ON o.wave = other AND o.name = a.name
  UNION ALL SELECT a.name, other, o.variable, 'label', a.is_text = o.is_text FROM a JOIN o ON o.wave = other AND o.label = a.label
  WHERE o.name NOT IN (SELECT name FROM t) AND NOT EXISTS (SELECT 1 FROM o p WHERE p.wave = other AND p.name = a.name))
SELECT a.variable, a.other AS wave, counterpart, matched_by, same_kind, CAST(count(counterpart) OVER (PARTITION BY a.name, a.other) AS INTEGER) AS candidates
FROM a LEFT JOIN m ON m.name = a.name AND m.other = a.other
"""
