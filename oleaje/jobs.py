"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
(``{root}/{name}.parquet``) and returns the job's result as a DataFrame, using
the default site profile. They are thin compositions of the operators in
:mod:`oleaje.operators` and :mod:`oleaje.plans`, which take DataFrames and
parameters for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oleaje.functions.encoding import transcode_legacy as transcode_expr
from oleaje.functions.urls import absolutize_url as absolutize_url_expr
from oleaje.functions.urls import classify_url as classify_url_expr
from oleaje.operators import archives, catalog, crosswalk, editions, estimates, households, links, probes, publications, ranking, recoding, reports, revisions, scoring, storage
from oleaje.plans import calibration, persons, sources, stores, summary, waves
from oleaje.plans.pages import wave_pages as wave_pages_op
from oleaje.profile import SurveyProfile
from oleaje.sources import dta
from oleaje.tables import Tables
from oleaje.workspace import fresh_dir

PROFILE = SurveyProfile()


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def region_wave_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return summary.region_wave_summary(t.survey_records, t.value_labels)


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    return archives.classify_payloads(_t(spark, root).payloads)


def classify_url(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).payloads.select("payload_id", classify_url_expr(F.col("url")).alias("kind"))


def describe_payloads(spark: SparkSession, root: str) -> DataFrame:
    return archives.describe_payloads(_t(spark, root).payloads)


def list_members(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return archives.list_members(t.payloads, t.archive_members)


def best_member(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return archives.best_member(archives.list_members(t.payloads, t.archive_members), t.scoring_rules)


def best_member_stata(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return archives.best_member_stata(archives.list_members(t.payloads, t.archive_members), t.scoring_rules)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_links(_t(spark, root).publication_pages)


def scan_text_links(spark: SparkSession, root: str) -> DataFrame:
    return links.scan_text_links(_t(spark, root).publication_pages, "python")


def scan_text_links_stata(spark: SparkSession, root: str) -> DataFrame:
    return links.scan_text_links(_t(spark, root).publication_pages, "stata")


def score_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scoring.score_candidates(t.payloads, t.scoring_rules, "url", "wave", ("payload_id",))


def best_link(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ranking.best_link(t.publication_pages, t.scoring_rules, PROFILE.link_profile)


def best_link_stata(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ranking.best_link_stata(t.publication_pages, t.scoring_rules)


def debug_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ranking.debug_scores(t.publication_pages, t.scoring_rules, PROFILE.link_profile)


def absolutize_url(spark: SparkSession, root: str) -> DataFrame:
    found = links.extract_links(_t(spark, root).publication_pages)
    return found.select("page_id", "pos", absolutize_url_expr(F.col("href"), PROFILE.base).alias("url"))



def url_variants(spark: SparkSession, root: str) -> DataFrame:
    return probes.variants_table(_t(spark, root).payloads, PROFILE.stem)


def first_reachable(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return probes.first_reachable(probes.variants_table(t.payloads, PROFILE.stem), t.url_probes)


def probe_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return probes.probe_report(probes.variants_table(t.payloads, PROFILE.stem), t.url_probes)


def wave_pages(spark: SparkSession, root: str) -> DataFrame:
    return wave_pages_op(_t(spark, root).wave_requests, PROFILE)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.ingest_report(_t(spark, root).load_events)


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.batch_report(reports.ingest_report(t.load_events), t.wave_requests)


def search_variables(spark: SparkSession, root: str, pattern: str = "ingreso") -> DataFrame:
    return catalog.search_variables(_t(spark, root).survey_variables, pattern)


def search_variables_regex(spark: SparkSession, root: str, pattern: str = r"^ingreso\D*total") -> DataFrame:
    return catalog.search_variables_regex(spark, _t(spark, root).survey_variables, pattern)


def codebook(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.codebook(t.survey_variables, t.value_labels)


def describe_waves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.describe_waves(t.survey_variables, t.value_labels)


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.validate_catalog(t.survey_variables, t.value_labels)


def stack_schema(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stack_schema(_t(spark, root).survey_variables)


def codebook_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recoding.codebook_changes(t.survey_variables, t.value_labels)


def estimate_means(spark: SparkSession, root: str) -> DataFrame:
    return estimates.estimate_means(_t(spark, root).survey_records)


def fold_text(spark: SparkSession, root: str) -> DataFrame:
    return catalog.folded_labels(_t(spark, root).survey_variables)


def transcode_legacy(spark: SparkSession, root: str) -> DataFrame:
    records = _t(spark, root).survey_records.select("record_id", "wave", "occupation")
    return records.distinct().select(
        "record_id", "wave", transcode_expr(F.col("occupation"), F.col("wave")).alias("occupation")
    )


def compact_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowing plan of the person table; the narrowed table is written as well."""
    records = _t(spark, root).survey_records
    plan = storage.compact_types(records)
    storage.apply_compaction(records, plan.collect()).write.parquet(fresh_dir(spark, "compacted"))
    return plan


def _exported(spark: SparkSession, root: str) -> DataFrame:
    # Integer ranges come from the raw rows: copies do not change them, and the
    # de-duplicating shuffle then runs once.
    raw = _t(spark, root).survey_records
    return storage.to_export_types(waves.standardise_records(raw), stats_from=raw)


def to_export_types(spark: SparkSession, root: str) -> DataFrame:
    return _exported(spark, root)


def resolve_wave_sources(spark: SparkSession, root: str) -> DataFrame:
    return sources.resolve_wave_sources(_t(spark, root), None, PROFILE)


def load_waves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    every_wave = [r.wave for r in t.publication_pages.select("wave").distinct().orderBy("wave").collect()]
    return waves.load_waves(t, every_wave, profile=PROFILE).records


def load_wave(spark: SparkSession, root: str) -> DataFrame:
    """The most recent wave whose source resolves, loaded as its person table."""
    t = _t(spark, root)
    manifest = sources.resolve_wave_sources(t, None, PROFILE).select("wave", "state", "stage").collect()
    resolved = [m.wave for m in manifest if m.state == "ok"]
    if not resolved:
        raise waves.WaveLoadError(None, "page")
    return waves.load_wave(t, max(resolved), PROFILE, manifest=manifest).records


def materialize_waves(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of load requests, stored into a new store folder."""
    return stores.materialize_batches(_t(spark, root), fresh_dir(spark, "wave-store"), PROFILE)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of every wave, built into a new catalogue folder."""
    t = _t(spark, root)
    return stores.refresh_catalog(t.survey_variables, t.value_labels, fresh_dir(spark, "catalog"))


def write_dta(spark: SparkSession, root: str) -> DataFrame:
    """Person rows in export types, written as Stata files and read back."""
    exported = _exported(spark, root)
    folder = fresh_dir(spark, "export")
    dta.write_dta(exported, folder, mode="overwrite")
    return dta.read_dta(spark, folder)


def apply_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every person, from deliveries merged into a new store in three runs."""
    return persons.merge_in_runs(_t(spark, root).survey_records, fresh_dir(spark, "person-store"))


HOUSEHOLD_COLUMNS = ("wave", "folio", "person_no", "income", "weight")


def recode_persons(spark: SparkSession, root: str) -> DataFrame:
    """Current persons with labels instead of codes and their household's income, written by wave."""
    t = _t(spark, root)
    current = persons.current_persons(t.survey_records, (*HOUSEHOLD_COLUMNS, *households.LABEL_SETS, "age"))
    return households.recode_persons(current, t.value_labels).persons


def income_quintiles(spark: SparkSession, root: str) -> DataFrame:
    return households.income_quintiles(persons.current_persons(_t(spark, root).survey_records, HOUSEHOLD_COLUMNS))


def poverty_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return households.poverty_rates(persons.current_persons(t.survey_records, (*HOUSEHOLD_COLUMNS, "comuna")), t.value_labels)


def codebook_frequencies(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    current = persons.current_persons(t.survey_records, ("wave", "folio", "person_no", "weight", *households.LABEL_SETS))
    return households.codebook_frequencies(current, t.value_labels)


def stale_waves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return editions.stale_waves(editions.main_downloads(t.publication_pages, t.payloads, t.scoring_rules, PROFILE), t.load_events)


def variable_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return crosswalk.variable_crosswalk(_t(spark, root).survey_variables)


def published_files(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publications.published_files(t.publication_pages, t.payloads, PROFILE)


def estimate_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions.estimate_revisions(_t(spark, root).survey_records)


def calibrate_weights(spark: SparkSession, root: str) -> DataFrame:
    current = persons.current_persons(_t(spark, root).survey_records, (*HOUSEHOLD_COLUMNS, "region", "sex", "age"))
    return calibration.calibrate_weights(current).persons
