"""Search, codebooks and health checks over the variable catalogue.

The catalogue has one row per variable per wave (``wave, ordinal, variable,
label, storage_type, label_set, display_format``) and one row per code of each
value-label set (``wave, label_set, code, label``). Header rows read twice are
exact copies, so rows are de-duplicated by ``(wave, ordinal)``.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oleaje.functions.text import fold_text, fold_text_value, strip_accents, strip_accents_text

VARIABLE_COLUMNS = ("wave", "ordinal", "variable", "label", "storage_type", "label_set")


def unique_variables(variables: DataFrame) -> DataFrame:
    return variables.dropDuplicates(["wave", "ordinal"])


def in_waves(df: DataFrame, waves: Iterable[int] | None, catalogue: DataFrame) -> DataFrame:
    """Rows of ``df`` in the requested waves; by default the catalogue's highest wave."""
    if waves is None:
        latest = catalogue.agg(F.max("wave").alias("wave"))
        return df.join(latest, "wave", "left_semi")
    waves = [w for w in waves if w is not None]
    return df.filter(F.col("wave").isin(waves))


def _label_or_empty() -> Column:
    return F.coalesce(F.col("label"), F.lit(""))


def search_variables(variables: DataFrame, pattern: str, waves: Sequence[int] | None = None) -> DataFrame:
    """Variables whose name or label contains ``pattern``, ignoring case and accents.

    ``wave, ordinal, variable, label``; a NULL label is returned as empty text.
    An empty pattern matches every variable of the requested waves.
    """
    needle = F.lit(fold_text_value(pattern or ""))
    chosen = unique_variables(in_waves(variables, waves, variables)).select(
        "wave", "ordinal", "variable", _label_or_empty().alias("label")
    )
    hit = fold_text(F.col("variable")).contains(needle) | fold_text(F.col("label")).contains(needle)
    return chosen.filter(hit)


def is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Whether Java's regex engine accepts ``pattern`` (checked once, on one row)."""
    try:
        spark.range(1).select(F.regexp_like(F.lit(""), F.lit(pattern))).collect()
        return True
    except Exception:
        return False


def search_variables_regex(spark: SparkSession, variables: DataFrame, pattern: str,
                           waves: Sequence[int] | None = None) -> DataFrame:
    """Variables whose name or label matches a Java regular expression.

    Name, label and pattern have accents stripped; matching ignores case under
    Unicode rules, and the pattern is not lower-cased, so ``\\D`` still means a
    non-digit. An invalid pattern falls back to :func:`search_variables`.
    """
    stripped = strip_accents_text(pattern or "")
    compiled = "(?iU)" + stripped
    if not is_valid_regex(spark, compiled):
        return search_variables(variables, pattern, waves)
    regex = F.lit(compiled)
    chosen = unique_variables(in_waves(variables, waves, variables)).select(
        "wave", "ordinal", "variable", _label_or_empty().alias("label")
    )
    hit = F.regexp_like(strip_accents(F.col("variable")), regex) | F.regexp_like(
        strip_accents(F.col("label")), regex
    )
    return chosen.filter(hit)


def folded_labels(variables: DataFrame) -> DataFrame:
    """``wave, ordinal, folded``: each variable's label folded for search."""
    return unique_variables(variables).select("wave", "ordinal", fold_text(F.col("label")).alias("folded"))


def codebook(variables: DataFrame, value_labels: DataFrame, variable: str | None = None,
             waves: Sequence[int] | None = None, prefer: str = "attached") -> DataFrame:
    """Code/label pairs of each variable's value-label set.

    ``wave, variable, label_set, code, label``. ``variable`` is an exact,
    case-sensitive name (``None``: every variable); ``waves`` defaults to the
    highest wave. A code listed with two texts gives two rows. With
    ``prefer="attached"`` the set attached to the variable is used; with
    ``prefer="name"`` a set named like the variable is used when the wave has
    one, else the attached set.
    """
    if prefer not in ("attached", "name"):
        raise ValueError("prefer must be 'attached' or 'name'")
    chosen = in_waves(variables, waves, variables)
    if variable is not None:
        chosen = chosen.filter(F.col("variable") == variable)
    chosen = chosen.select("wave", "variable", "label_set").distinct()
    pairs = value_labels.select("wave", "label_set", "code", "label").distinct()
    if prefer == "name":
        named = value_labels.select("wave", F.col("label_set").alias("variable")).distinct() \
            .withColumn("named", F.lit(True))
        chosen = chosen.join(named, ["wave", "variable"], "left").select(
            "wave", "variable",
            F.when(F.col("named"), F.col("variable")).otherwise(F.col("label_set")).alias("label_set"))
    chosen = chosen.filter(F.col("label_set").isNotNull())
    return chosen.join(pairs, ["wave", "label_set"]).select(
        "wave", "variable", "label_set", "code", "label"
    )


def describe_waves(variables: DataFrame, value_labels: DataFrame) -> DataFrame:
    """Per wave: variables, labelled variables, variables with a set, sets and codes."""
    labelled = F.col("label").isNotNull() & (F.col("label") != "")
    per_wave = unique_variables(variables).groupBy("wave").agg(
        F.count(F.lit(1)).alias("n_variables"),
        F.count(F.when(labelled, 1)).alias("n_labelled"),
        F.count(F.when(F.col("label_set").isNotNull(), 1)).alias("n_with_set"),
    )
    sets = value_labels.select("wave", "label_set", "code").distinct().groupBy("wave").agg(
        F.count_distinct("label_set").alias("n_sets"), F.count(F.lit(1)).alias("n_codes")
    )
    return per_wave.join(sets, "wave", "left").select(
        "wave", "n_variables", "n_labelled", "n_with_set",
        F.coalesce("n_sets", F.lit(0)).alias("n_sets"), F.coalesce("n_codes", F.lit(0)).alias("n_codes"),
    )


def validate_catalog(variables: DataFrame, value_labels: DataFrame) -> DataFrame:
    """One row per catalogue defect: ``wave, kind, subject, n``.

    Kinds: ``repeated_row`` (a header row read more than once; subject the
    variable), ``repeated_name`` (a name at two or more ordinals),
    ``case_clash`` (different names equal ignoring case; subject lower-cased),
    ``missing_set`` (an attached set without codes), ``unused_set`` (a set no
    variable uses) and ``conflicting_code`` (a code with two or more texts;
    subject ``set:code``). ``n`` counts the catalogue rows involved.
    """
    v = variables.select("wave", "ordinal", "variable", "label_set")
    rows_per_slot = v.groupBy("wave", "ordinal").agg(
        F.count(F.lit(1)).alias("n"), F.max("variable").alias("variable")
    )
    repeated_row = rows_per_slot.filter("n > 1").groupBy("wave", "variable").agg(
        F.sum("n").alias("n")
    ).select("wave", F.lit("repeated_row").alias("kind"), F.col("variable").alias("subject"), "n")

    repeated_name = v.groupBy("wave", "variable").agg(
        F.count_distinct("ordinal").alias("slots"), F.count(F.lit(1)).alias("n")
    ).filter("slots > 1").select("wave", F.lit("repeated_name").alias("kind"),
                                 F.col("variable").alias("subject"), "n")

    case_clash = v.groupBy("wave", F.lower("variable").alias("name_key")).agg(
        F.count_distinct("variable").alias("names"), F.count(F.lit(1)).alias("n")
    ).filter("names > 1").select("wave", F.lit("case_clash").alias("kind"),
                                 F.col("name_key").alias("subject"), "n")

    attached = v.filter(F.col("label_set").isNotNull()).groupBy("wave", "label_set").agg(
        F.count(F.lit(1)).alias("n")
    )
    defined = value_labels.groupBy("wave", "label_set").agg(F.count(F.lit(1)).alias("n"))
    missing_set = attached.join(defined.select("wave", "label_set"), ["wave", "label_set"], "left_anti").select(
        "wave", F.lit("missing_set").alias("kind"), F.col("label_set").alias("subject"), "n")
    unused_set = defined.join(attached.select("wave", "label_set"), ["wave", "label_set"], "left_anti").select(
        "wave", F.lit("unused_set").alias("kind"), F.col("label_set").alias("subject"), "n")

    conflicting = value_labels.groupBy("wave", "label_set", "code").agg(
        F.count_distinct("label").alias("texts"), F.count(F.lit(1)).alias("n")
    ).filter("texts > 1").select(
        "wave", F.lit("conflicting_code").alias("kind"),
        F.concat_ws(":", F.col("label_set"), F.col("code").cast("string")).alias("subject"), "n")

    return (repeated_row.unionByName(repeated_name).unionByName(case_clash)
            .unionByName(missing_set).unionByName(unused_set).unionByName(conflicting))


# Spark type of each Stata storage type when stacked.
_NUMERIC_RANK = {"tinyint": 1, "smallint": 2, "int": 3, "float": 4, "double": 5}


def stacked_type(storage_type: Column, display_format: Column) -> Column:
    """Spark type name a variable takes from its storage type and display format."""
    fmt = F.lower(display_format)
    st = F.lower(storage_type)
    return (
        F.when(st.startswith("str"), F.lit("string"))
        .when(fmt.startswith("%tc"), F.lit("timestamp"))
        .when(fmt.startswith("%td"), F.lit("date"))
        .when(st == "byte", F.lit("tinyint"))
        .when(st == "int", F.lit("smallint"))
        .when(st == "long", F.lit("int"))
        .when(st == "float", F.lit("float"))
        .when(st == "double", F.lit("double"))
        .otherwise(F.lit("string"))
    )


def stack_schema(variables: DataFrame) -> DataFrame:
    """Schema of all waves stacked together: ``name_key, type, n_waves``.

    Within a wave only the lowest ordinal of names equal ignoring case takes
    part. Text against a number or date gives ``string``; numbers widen, with
    ``int`` and ``float`` together giving ``double``.
    """
    firsts = variables.groupBy("wave", F.lower("variable").alias("name_key")).agg(
        F.min(F.struct("ordinal", "storage_type", "display_format")).alias("f")
    ).select("wave", "name_key", stacked_type(F.col("f.storage_type"), F.col("f.display_format")).alias("t"))
    types = firsts.groupBy("name_key").agg(
        F.collect_set("t").alias("types"), F.count_distinct("wave").alias("n_waves")
    )
    def has(name: str) -> Column:
        return F.array_contains("types", name)

    numeric = [has(t) for t in _NUMERIC_RANK]
    any_numeric = numeric[0] | numeric[1] | numeric[2] | numeric[3] | numeric[4]
    temporal = has("date") | has("timestamp")
    widest = (
        F.when(has("double"), F.lit("double"))
        .when(has("float") & has("int"), F.lit("double"))
        .when(has("float"), F.lit("float"))
        .when(has("int"), F.lit("int"))
        .when(has("smallint"), F.lit("smallint"))
        .otherwise(F.lit("tinyint"))
    )
    resolved = (
        F.when(has("string"), F.lit("string"))
        .when(temporal & any_numeric, F.lit("string"))
        .when(has("timestamp"), F.lit("timestamp"))
        .when(has("date"), F.lit("date"))
        .otherwise(widest)
    )
    return types.select("name_key", resolved.alias("type"), F.col("n_waves").cast("int").alias("n_waves"))


# Reference SQL (DuckDB) of codebook for every variable of the highest wave.
CODEBOOK_SQL = """
WITH a AS (SELECT DISTINCT wave, variable, label_set FROM survey_variables
           WHERE label_set IS NOT NULL AND wave = (SELECT max(wave) FROM survey_variables)),
p AS (SELECT DISTINCT wave, label_set, code, label FROM value_labels)
SELECT a.wave, a.variable, a.label_set, p.code, p.label
FROM a JOIN p ON p.wave = a.wave AND p.label_set = a.label_set
"""

# Reference SQL (DuckDB) of describe_waves.
DESCRIBE_WAVES_SQL = """
WITH v AS (SELECT DISTINCT wave, ordinal, label, label_set FROM survey_variables),
pv AS (SELECT wave, count(*) AS n_variables,
              count(*) FILTER (WHERE label IS NOT NULL AND label <> '') AS n_labelled,
              count(*) FILTER (WHERE label_set IS NOT NULL) AS n_with_set
       FROM v GROUP BY wave),
pl AS (SELECT wave, count(DISTINCT label_set) AS n_sets, count(DISTINCT (label_set, code)) AS n_codes
       FROM value_labels GROUP BY wave)
SELECT pv.wave, n_variables, n_labelled, n_with_set, coalesce(n_sets, 0) AS n_sets, coalesce(n_codes, 0) AS n_codes
FROM pv LEFT JOIN pl ON pl.wave = pv.wave
"""

# Reference SQL (DuckDB) of validate_catalog.
VALIDATE_CATALOG_SQL = """
WITH v AS (SELECT wave, ordinal, variable, label_set FROM survey_variables),
slots AS (SELECT wave, ordinal, max(variable) AS variable, count(*) AS n FROM v GROUP BY wave, ordinal),
att AS (SELECT wave, label_set, count(*) AS n FROM v WHERE label_set IS NOT NULL GROUP BY wave, label_set),
def AS (SELECT wave, label_set, count(*) AS n FROM value_labels GROUP BY wave, label_set)
SELECT wave, 'repeated_row' AS kind, variable AS subject, sum(n) AS n FROM slots WHERE n > 1 GROUP BY wave, variable
UNION ALL
SELECT wave, 'repeated_name', variable, count(*) FROM v GROUP BY wave, variable HAVING count(DISTINCT ordinal) > 1
UNION ALL
SELECT wave, 'case_clash', lower(variable), count(*) FROM v GROUP BY wave, lower(variable)
HAVING count(DISTINCT variable) > 1
UNION ALL
SELECT a.wave, 'missing_set', a.label_set, a.n FROM att a
WHERE NOT EXISTS (SELECT 1 FROM def d WHERE d.wave = a.wave AND d.label_set = a.label_set)
UNION ALL
SELECT d.wave, 'unused_set', d.label_set, d.n FROM def d
WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.wave = d.wave AND a.label_set = d.label_set)
UNION ALL
SELECT wave, 'conflicting_code', label_set || ':' || CAST(code AS VARCHAR), count(*) FROM value_labels
GROUP BY wave, label_set, code HAVING count(DISTINCT label) > 1
"""

# Reference SQL (DuckDB) of stack_schema.
STACK_SCHEMA_SQL = """
WITH f AS (SELECT wave, lower(variable) AS name_key,
                  arg_min(storage_type, ordinal) AS st, arg_min(display_format, ordinal) AS fmt
           FROM survey_variables GROUP BY wave, lower(variable)),
t AS (SELECT wave, name_key,
             CASE WHEN starts_with(lower(st), 'str') THEN 'string'
                  WHEN starts_with(lower(fmt), '%tc') THEN 'timestamp'
                  WHEN starts_with(lower(fmt), '%td') THEN 'date'
                  WHEN lower(st) = 'byte' THEN 'tinyint' WHEN lower(st) = 'int' THEN 'smallint'
                  WHEN lower(st) = 'long' THEN 'int' WHEN lower(st) = 'float' THEN 'float'
                  WHEN lower(st) = 'double' THEN 'double' ELSE 'string' END AS ty
      FROM f),
g AS (SELECT name_key, list(DISTINCT ty) AS types, count(DISTINCT wave) AS n_waves FROM t GROUP BY name_key)
SELECT name_key,
       CASE WHEN list_contains(types, 'string') THEN 'string'
            WHEN (list_contains(types, 'date') OR list_contains(types, 'timestamp'))
                 AND len(list_filter(types, lambda x: x IN ('tinyint', 'smallint', 'int', 'float', 'double'))) > 0
                 THEN 'string'
            WHEN list_contains(types, 'timestamp') THEN 'timestamp'
            WHEN list_contains(types, 'date') THEN 'date'
            WHEN list_contains(types, 'double') THEN 'double'
            WHEN list_contains(types, 'float') AND list_contains(types, 'int') THEN 'double'
            WHEN list_contains(types, 'float') THEN 'float'
            WHEN list_contains(types, 'int') THEN 'int'
            WHEN list_contains(types, 'smallint') THEN 'smallint'
            ELSE 'tinyint' END AS type,
       CAST(n_waves AS INTEGER) AS n_waves
FROM g
"""

# Reference SQL (DuckDB) of search_variables for the pattern "ingreso" in the highest wave.
SEARCH_VARIABLES_SQL = """
SELECT DISTINCT wave, ordinal, variable, coalesce(label, '') AS label FROM survey_variables
WHERE wave = (SELECT max(wave) FROM survey_variables)
  AND (contains(lower(strip_accents(variable)), 'ingreso')
       OR contains(lower(strip_accents(coalesce(label, ''))), 'ingreso'))
"""

# Reference SQL (DuckDB) of fold_text.
FOLD_TEXT_SQL = """
SELECT DISTINCT wave, ordinal, lower(strip_accents(label)) AS folded FROM survey_variables
"""
