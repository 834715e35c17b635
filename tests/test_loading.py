"""Stage-log reports, the streaming report, wave loading and the stores."""

import os

import pytest
from oleaje import jobs
from oleaje.tables import Tables


def labels_of(variables) -> set:
    return {r.wave for r in variables.select("wave").distinct().collect()}


def test_region_summary_job_on_smallest_tables(spark):
    df = jobs.region_wave_summary(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert df.count() > 0 and df.columns == ["wave", "region", "label", "n", "mean_income"]
