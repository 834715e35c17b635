"""Access to the raw input tables of a survey-loading workload.

Every table lives as ``{root}/{name}.parquet``. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "survey_records",
    "publication_pages",
    "payloads",
    "archive_members",
    "url_probes",
    "wave_requests",
    "load_events",
    "survey_variables",
    "value_labels",
    "scoring_rules",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one input table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handle on all input tables under one root folder.

    ``Tables(spark, root).payloads`` is the ``payloads`` table as a DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
