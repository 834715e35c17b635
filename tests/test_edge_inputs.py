"""Legal but unusual input: extreme integers, zones with summer time, damaged files, waves without records."""

import os
import zipfile

import pytest

from oleaje.functions.encoding import transcode_legacy
from oleaje.operators.storage import to_export_types
from oleaje.sources.fetch import fetch_urls
from oleaje.tables import Tables


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_exported_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2022-09-11 00:30:00' AS t")
        assert to_export_types(df).first().t == "2022-09-11 00:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_replacement_characters_in_the_text_are_kept(spark):
    raw = "a�b".encode() + b"\xff"
    df = spark.createDataFrame([(bytearray(raw), 2020)], "o binary, wave int")
    assert df.select(transcode_legacy("o", "wave").alias("t")).first().t == "a�b"


def test_malformed_urls_give_a_status(spark):
    rows = fetch_urls(spark.createDataFrame([("http://host/a b.zip",), ("http://host:port/x",)], "url string"), retries=1, timeout=1).collect()
    assert [r.ok for r in rows] == [False, False] and all(r.error for r in rows)
