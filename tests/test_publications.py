"""The history of offered data files, against reference SQL and on a small case."""

import datetime
import os

import pytest

from helpers import duck, rows_of_spark, rows_of_sql
from oleaje import jobs
from oleaje.operators import publications
from oleaje.tables import Tables

AT = lambda day, hour=0: datetime.datetime(2020, 1, day, hour)


def test_a_file_is_withdrawn_by_the_next_page_that_offers_files(spark):
    one, both = '<a href="/d/One.zip">1</a>', '<a href="/d/one.zip">1</a><a href="/D/ONE.ZIP">1</a><a href="/d/two.dta">2</a>'
    pages = spark.createDataFrame(
        [(1, 2017, one, 200, AT(1)), (2, 2017, both, 200, AT(1, 5)), (3, 2017, "<p>down for maintenance</p>", 200, AT(2)), (4, 2017, both, 500, AT(3)),
         (5, 2017, one, 200, AT(4)), (6, 2017, one, 200, AT(4)), (7, 2020, one, 200, AT(9)), (8, 2020, None, 200, AT(10))],
        "page_id long, wave int, html string, http_status int, fetched_at timestamp_ntz")
    payloads = spark.createDataFrame(
        [(10, 2017, "https://datos.obs-social.example/d/ONE.zip", 200, AT(1)), (11, 2017, "https://datos.obs-social.example/d/one.zip", 200, AT(1)),
         (12, 2017, "https://datos.obs-social.example/d/one.zip", 404, AT(8))],
        "payload_id long, wave int, url string, http_status int, fetched_at timestamp_ntz")
    found = {(r.wave, r.url.rsplit("/", 1)[1]): tuple(r)[2:] for r in publications.published_files(pages, payloads).collect()}
    assert found == {(2017, "one.zip"): (AT(1), AT(4), 4, None, 11), (2017, "two.dta"): (AT(1, 5), AT(1, 5), 1, AT(4), None),
                     (2020, "one.zip"): (AT(9), AT(9), 1, None, None)}
    assert publications.published_files(pages.limit(0), payloads).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_files_match_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con, t = duck(root), Tables(spark, root)
    con.register("offered", publications.offered_files(t.publication_pages, jobs.PROFILE.base).toArrow())
    got = rows_of_spark(jobs.published_files(spark, root))
    assert got == rows_of_sql(con, publications.PUBLISHED_FILES_SQL) and got
