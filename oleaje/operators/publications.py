"""History of the data files that publication pages offered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oleaje.functions.urls import absolutize_url
from oleaje.operators.links import anchor_hrefs, good_pages, python_scan_text, text_hits
from oleaje.profile import SurveyProfile


def offered_files(pages: DataFrame, base: str) -> DataFrame:
    """``wave, page_id, fetched_at, urls``: every page that offers data files, with their lower-cased absolute URLs.

    A page's files are its anchors or, if it has none, its text hits. All of it happens inside the page's row.
    """
    found = good_pages(pages).select("wave", "page_id", "fetched_at", anchor_hrefs("html").alias("_anchors"),
                                     python_scan_text(F.col("html")).alias("_text"))
    links = F.when(F.size("_anchors") > 0, F.col("_anchors")).otherwise(F.transform(text_hits("_text"), lambda h: h["candidate"]))
    urls = F.array_distinct(F.transform(links, lambda link: absolutize_url(F.lower(link), base)))
    return found.select("wave", "page_id", "fetched_at", urls.alias("urls")).filter(F.size("urls") > 0)


def _next_pages(pages: DataFrame) -> DataFrame:
    """Add ``next_at``, when the wave's following page was fetched.

    The following page is looked for within the day and then among the first
    pages of days, so no task orders a wave's whole history.
    """
    at, day = F.struct("fetched_at", "page_id"), F.to_date("fetched_at").alias("day")
    firsts = pages.groupBy("wave", day).agg(F.min("fetched_at").alias("first"))
    following = firsts.select("wave", "day", F.lead("first").over(Window.partitionBy("wave").orderBy("day")).alias("_next_day"))
    same_day = F.lead("fetched_at").over(Window.partitionBy("wave", "day").orderBy(at))
    return (pages.withColumn("day", day).withColumn("_same_day", same_day).join(following, ["wave", "day"])
            .withColumn("next_at", F.coalesce("_same_day", "_next_day")).drop("day", "_same_day", "_next_day"))


def published_files(pages: DataFrame, payloads: DataFrame, profile: SurveyProfile = SurveyProfile()) -> DataFrame:
    """Every file ever offered for each wave: when it appeared and was withdrawn, and the latest download that holds it.

    ``withdrawn_at`` is when the page after the last one with the file was
    fetched; NULL while the file is still offered. Pages that offer nothing are
    passed over: they are more often a failed fetch than a withdrawal.
    """
    offered = offered_files(pages, profile.base)
    followed = _next_pages(offered.select("wave", "page_id", "fetched_at")).select("page_id", "next_at")
    files = offered.join(followed, "page_id").select("wave", "fetched_at", "page_id", "next_at", F.explode("urls").alias("url"))
    history = files.groupBy("wave", "url").agg(F.min("fetched_at").alias("first_seen"), F.count(F.lit(1)).alias("n_pages"),
                                               F.max(F.struct("fetched_at", "page_id", "next_at")).alias("last"))
    held = (payloads.filter("http_status = 200").groupBy("wave", F.lower("url").alias("url"))
            .agg(F.max(F.struct("fetched_at", "payload_id")).alias("held")))
    return history.join(held, ["wave", "url"], "left").select(
        "wave", "url", "first_seen", F.col("last.fetched_at").alias("last_seen"), "n_pages",
        F.col("last.next_at").alias("withdrawn_at"), F.col("held.payload_id").alias("payload_id"))


# Reference SQL (DuckDB) of published_files over payloads and a table ``offered`` of pages and their files.
PUBLISHED_FILES_SQL = """
WITH p AS (SELECT *, lead(fetched_at) OVER (PARTITION BY wave ORDER BY fetched_at, page_id) AS next_at FROM offered),
f AS (SELECT wave, fetched_at, page_id, next_at, unnest(urls) AS url FROM p),
h AS (SELECT wave, lower(url) AS url, payload_id FROM payloads WHERE http_status = 200
      QUALIFY row_number() OVER (PARTITION BY wave, lower(url) ORDER BY fetched_at DESC, payload_id DESC) = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY wave, url ORDER BY fetched_at DESC, page_id DESC) AS k,
      min(fetched_at) OVER (PARTITION BY wave, url) AS first_seen, count(*) OVER (PARTITION BY wave, url) AS n_pages FROM f)
SELECT l.wave, l.url, first_seen, fetched_at AS last_seen, n_pages, next_at AS withdrawn_at, payload_id
FROM l LEFT JOIN h ON h.wave = l.wave AND h.url = l.url WHERE k = 1
"""
