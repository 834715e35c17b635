"""Households matched with their supplement rows."""

import glob
import os

from oleaje.plans import supplements


def test_matches_are_found_missing_or_ambiguous(spark):
    people = spark.createDataFrame([(2017, 1, 1), (2017, 1, 2), (2017, 2, 1), (2017, 3, 1), (2017, None, 1), (2020, 1, 1), (2020, 5, 1)],
                                   "wave int, folio long, person_no int")
    extra = spark.createDataFrame([(2017, 1, 13101, 5)] * 3 + [(2017, 2, 13101, 5), (2017, 2, 13101, None), (2017, 9, 1, 1), (2017, None, 1, 1), (2020, 5, None, None)],
                                  "wave int, folio long, comuna int, weight int")
    matched, report = supplements.match_households(people, extra)
    assert sorted(map(tuple, matched.fillna(-1).collect())) == [
        (2017, -1, 1, -1, -1, "missing"), (2017, 1, 1, 13101, 5, "found"), (2017, 1, 2, 13101, 5, "found"), (2017, 2, 1, -1, -1, "ambiguous"),
        (2017, 3, 1, -1, -1, "missing"), (2020, 1, 1, -1, -1, "missing"), (2020, 5, 1, -1, -1, "found")]
    assert sorted(map(tuple, report.collect())) == [(2017, 2, 2, 1, 1), (2020, 1, 1, 0, 0)]
