"""Editions of waves' data files: which stored waves are older than what is published now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.functions.urls import absolutize_url
from oleaje.operators.ranking import best_link
from oleaje.profile import SurveyProfile
from oleaje.workspace import cut_lineage


def main_downloads(pages: DataFrame, payloads: DataFrame, rules: DataFrame, profile: SurveyProfile = SurveyProfile()) -> DataFrame:
    """Successful downloads of the best link of their own page: ``wave, payload_id, url, length, fetched_at``."""
    links = best_link(pages, rules, profile.link_profile).select("page_id", F.lower(absolutize_url(F.col("link"), profile.base)).alias("main"))
    return (payloads.filter("http_status = 200").join(links, "page_id").filter(F.lower("url") == F.col("main"))
            .select("wave", "payload_id", "url", "length", "fetched_at"))


def stale_waves(downloads: DataFrame, load_events: DataFrame) -> DataFrame:
    """Waves with their latest main download, since when that edition is offered, and whether the stored wave is older.

    Downloads of equal length whose URLs are equal but for case are one edition.
    It counts from the first download after the last one of another edition, so
    an edition that returns counts from its return. That takes two grouped
    maxima and a minimum, never a wave's history in order. A wave never stored is stale.
    """
    downloads = cut_lineage(downloads)
    when = F.struct("fetched_at", "payload_id")
    edition = F.struct(F.lower("url").alias("url"), "length")
    latest = downloads.groupBy("wave").agg(F.max(F.struct("fetched_at", "payload_id", "url", "length")).alias("latest"))
    # One row per wave, so they may be sent to every task.
    dated = downloads.join(F.broadcast(latest), "wave").withColumn("same", edition.eqNullSafe(F.struct(F.lower("latest.url").alias("url"), F.col("latest.length").alias("length"))))
    other = dated.groupBy("wave", "latest").agg(F.max(F.when(~F.col("same"), when)).alias("other"))
    since = (dated.filter("same").select("wave", when.alias("at")).join(F.broadcast(other), "wave")
             .filter(F.col("other").isNull() | (F.col("at") > F.col("other"))).groupBy("wave", "latest").agg(F.min("at.fetched_at").alias("since")))
    stored = load_events.filter("stage = 'store' AND state = 'ok'").groupBy("wave").agg(F.max("event_ts").alias("last_stored"))
    return since.join(stored, "wave", "left").select(
        "wave", "latest.payload_id", "latest.url", "latest.length", "since", "last_stored",
        F.coalesce(F.col("last_stored") < F.col("since"), F.lit(True)).alias("stale"))


# Reference SQL (DuckDB) of stale_waves over main downloads and load events.
STALE_WAVES_SQL = """
WITH d AS (SELECT *, lower(url) || ':' || coalesce(CAST(length AS VARCHAR), '') AS edition FROM downloads),
c AS (SELECT *, CASE WHEN edition IS DISTINCT FROM lag(edition) OVER w THEN 1 ELSE 0 END AS new FROM d WINDOW w AS (PARTITION BY wave ORDER BY fetched_at, payload_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY wave ORDER BY fetched_at, payload_id) AS series FROM c),
f AS (SELECT *, min(fetched_at) OVER (PARTITION BY wave, series) AS since, row_number() OVER (PARTITION BY wave ORDER BY fetched_at DESC, payload_id DESC) AS k FROM s),
e AS (SELECT wave, max(event_ts) AS last_stored FROM load_events WHERE stage = 'store' AND state = 'ok' GROUP BY wave)
SELECT f.wave, payload_id, url, length, since, last_stored, coalesce(last_stored < since, true) AS stale FROM f LEFT JOIN e USING (wave) WHERE k = 1
"""
