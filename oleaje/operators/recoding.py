"""How the codes of survey variables change between waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oleaje.functions.text import fold_text
from oleaje.functions.urls import strip_space


def codebook_changes(variables: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Codes that differ between a variable's successive waves.

    ``variable, wave_from, wave_to, code, change, old_label, new_label``, where
    ``change`` is ``added``, ``removed`` or ``relabelled``. Variables are the same
    if their lower-cased names are equal; waves without codes for a variable are
    passed over. Labels that differ only in case, accents or outer white space
    are equal, and of several labels of a code the first by code point counts.

    Both sides of each comparison are stacked and grouped by code, so the codes
    of all waves are shuffled once and never paired. The window sees one row per
    wave of a variable.
    """
    codes = value_labels.groupBy("wave", "label_set", "code").agg(F.min("label").alias("label"))
    sets = value_labels.select("wave", "label_set").distinct()
    attached = (variables.join(sets, ["wave", "label_set"], "left_semi")
                .groupBy(F.lower("variable").alias("variable"), "wave")
                .agg(F.min(F.struct("ordinal", "label_set")).alias("first"))
                .select("variable", "wave", "first.label_set"))
    own = Window.partitionBy("variable").orderBy("wave")
    chain = attached.select("*", F.lag("wave").over(own).alias("before"), F.lead("wave").over(own).alias("after"))
    sides = F.explode(F.array(
        F.struct(F.col("wave").alias("wave_from"), F.col("after").alias("wave_to"), F.lit(True).alias("old")),
        F.struct(F.col("before").alias("wave_from"), F.col("wave").alias("wave_to"), F.lit(False).alias("old")))).alias("s")
    found = (chain.join(codes, ["wave", "label_set"]).select("variable", "code", "label", sides)
             .select("variable", "code", "label", "s.*").filter("wave_from IS NOT NULL AND wave_to IS NOT NULL"))
    compared = found.groupBy("variable", "wave_from", "wave_to", "code").agg(
        F.bool_or("old").alias("in_old"), F.bool_or(~F.col("old")).alias("in_new"),
        F.max(F.when(F.col("old"), F.col("label"))).alias("old_label"),
        F.max(F.when(~F.col("old"), F.col("label"))).alias("new_label"))
    # Folding needs Python, so labels that are equal as stored are dropped before it.
    differ = compared.filter(~(F.col("in_old") & F.col("in_new") & F.col("old_label").eqNullSafe(F.col("new_label"))))
    folded = differ.select("*", strip_space(fold_text("old_label")).alias("was"), strip_space(fold_text("new_label")).alias("is"))
    change = (F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed")
              .when(~F.col("was").eqNullSafe(F.col("is")), "relabelled"))
    return folded.withColumn("change", change).filter("change IS NOT NULL").select(
        "variable", "wave_from", "wave_to", "code", "change", "old_label", "new_label")


# Reference SQL (DuckDB) of codebook_changes.
CODEBOOK_CHANGES_SQL = r"""
WITH c AS (SELECT wave, label_set, code, min(label) AS label FROM value_labels GROUP BY ALL),
a AS (SELECT lower(variable) AS variable, wave, arg_min(label_set, ordinal) AS label_set FROM survey_variables v
      WHERE EXISTS (SELECT 1 FROM c WHERE c.wave = v.wave AND c.label_set = v.label_set) GROUP BY ALL),
n AS (SELECT *, lead(wave) OVER w AS next_wave, lead(label_set) OVER w AS next_set FROM a
      WINDOW w AS (PARTITION BY variable ORDER BY wave)),
o AS (SELECT variable, n.wave AS wf, next_wave AS wt, code, label FROM n JOIN c ON c.wave = n.wave AND c.label_set = n.label_set
      WHERE next_wave IS NOT NULL),
t AS (SELECT variable, n.wave AS wf, next_wave AS wt, code, label FROM n JOIN c ON c.wave = next_wave AND c.label_set = next_set)
SELECT coalesce(o.variable, t.variable) AS variable, coalesce(o.wf, t.wf) AS wave_from, coalesce(o.wt, t.wt) AS wave_to,
       coalesce(o.code, t.code) AS code,
       CASE WHEN o.code IS NULL THEN 'added' WHEN t.code IS NULL THEN 'removed' ELSE 'relabelled' END AS change,
       o.label AS old_label, t.label AS new_label
FROM o FULL JOIN t ON o.variable = t.variable AND o.wf = t.wf AND o.code = t.code
WHERE o.code IS NULL OR t.code IS NULL
   OR regexp_replace(lower(strip_accents(o.label)), '^\s+|\s+$', '', 'g') <> regexp_replace(lower(strip_accents(t.label)), '^\s+|\s+$', '', 'g')
"""
