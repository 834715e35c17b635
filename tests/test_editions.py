"""Stale waves: an edition counts from its return."""

import datetime
import os

import pytest

from helpers import duck, rows_of_spark, rows_of_sql
from oleaje import jobs
from oleaje.operators import editions
from oleaje.tables import Tables

DAY = lambda d: datetime.datetime(2020, 1, d)


def test_an_edition_counts_from_its_return(spark):
    downloads = spark.createDataFrame(
        [(2017, 1, "H/a.zip", 5, DAY(1)), (2017, 2, "h/b.zip", 5, DAY(2)), (2017, 3, "h/a.zip", 5, DAY(3)), (2017, 4, "h/A.zip", 5, DAY(4)),
         (2020, 5, "h/c.zip", None, DAY(1)), (2020, 6, "h/c.zip", None, DAY(6)), (2022, 7, "h/d.zip", 1, DAY(1)), (2022, 8, "h/d.zip", 2, DAY(1))],
        "wave int, payload_id long, url string, length long, fetched_at timestamp_ntz")
    events = spark.createDataFrame([(2017, "store", "ok", DAY(2)), (2020, "store", "ok", DAY(1)), (2022, "store", "cached", DAY(9))],
                                   "wave int, stage string, state string, event_ts timestamp_ntz")
    found = {r.wave: (r.payload_id, r.since, r.last_stored, r.stale) for r in editions.stale_waves(downloads, events).collect()}
    assert found == {2017: (4, DAY(3), DAY(2), True), 2020: (6, DAY(1), DAY(1), False), 2022: (8, DAY(1), None, True)}
    assert editions.stale_waves(downloads.limit(0), events).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_waves_match_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t, con = Tables(spark, root), duck(root)
    downloads = editions.main_downloads(t.publication_pages, t.payloads, t.scoring_rules).toPandas()
    con.register("downloads", downloads)
    got = rows_of_spark(jobs.stale_waves(spark, root))
    assert got == rows_of_sql(con, editions.STALE_WAVES_SQL) and got
