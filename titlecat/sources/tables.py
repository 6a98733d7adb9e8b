"""Reading the stored Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the catalogue store and its landing zone.
TABLE_NAMES = ("api_pages", "title_records", "title_catalog", "score_updates", "etl_runs",
               "page_history")


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table. Filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))
