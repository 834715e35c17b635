"""Comunas and weights that are published apart from a wave's person file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oleaje.sources.each_file import read_each_file
from oleaje.workspace import fresh_dir

MAIN_COLUMNS = "folio double, person_no int, region int, income double"
SUPPLEMENT_COLUMNS = "folio string, comuna int, weight int"


@dataclass
class Merged:
    """Persons with what their household's supplement says, matches per wave, and one row per file."""

    persons: DataFrame
    report: DataFrame
    files: DataFrame


def match_households(persons: DataFrame, supplement: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``comuna``, ``weight`` and ``match`` to ``persons`` by ``wave`` and ``folio``, and report the matches per wave.

    Supplement rows that are equal throughout count once. ``match`` is ``found``
    if one remains for the household, ``missing`` if none and ``ambiguous`` if
    several; only a found one fills the two columns. A household's least and
    greatest row tell this, so repeated rows never gather. One pass writes
    persons and unmatched supplement households to ``folder``; the report
    (``found``, ``missing``, ``ambiguous`` persons and ``unused_households``) counts them there.
    """
    spark, folder = persons.sparkSession, folder or fresh_dir(persons.sparkSession, "supplemented")
    row = F.struct("comuna", "weight")
    households = supplement.filter("folio IS NOT NULL").groupBy("wave", "folio").agg(F.min(row).alias("_least"), F.max(row).alias("_most"))
    joined = persons.withColumn("_person", F.lit(True)).join(households, ["wave", "folio"], "full")
    match = (F.when(F.col("_person").isNull(), F.lit("unused")).when(F.col("_least").isNull(), F.lit("missing"))
             .when(F.col("_least").eqNullSafe(F.col("_most")), F.lit("found")).otherwise(F.lit("ambiguous")))
    matched = joined.withColumn("match", match)
    matched = matched.select(*persons.columns, *[F.when(F.col("match") == "found", F.col(f"_least.{c}")).alias(c) for c in ("comuna", "weight")], "match")
    matched.write.parquet(folder)
    written = spark.read.schema(matched.schema).parquet(folder)
    report = written.groupBy("wave").agg(*[F.count_if(F.col("match") == m).alias(m) for m in ("found", "missing", "ambiguous")],
                                         F.count_if(F.col("match") == "unused").alias("unused_households"))
    return written.filter("match <> 'unused'"), report


def merge_supplements(main_files: DataFrame, supplement_files: DataFrame) -> Merged:
    """Read each wave's person file and its supplement, and match them by household.

    Both tables name one Stata file per wave (``wave, path``). Household numbers
    may be numbers in one file and text in the other; text that is no whole
    number matches nothing. A damaged file is reported in ``files`` and stops no
    other: without its supplement, a wave's persons are all ``missing``.
    """
    main = read_each_file(main_files, "wave", columns=T.StructType.fromDDL(MAIN_COLUMNS))
    extra = read_each_file(supplement_files, "wave", columns=T.StructType.fromDDL(SUPPLEMENT_COLUMNS))
    persons = main.records.select("wave", F.col("folio").cast("bigint").alias("folio"), "person_no", "region", "income")
    supplement = extra.records.select("wave", F.expr("try_cast(trim(folio) AS bigint)").alias("folio"), "comuna", "weight")
    matched, report = match_households(persons, supplement)
    files = main.status.withColumn("file", F.lit("main")).unionByName(extra.status.withColumn("file", F.lit("supplement")))
    return Merged(matched, report, files)
