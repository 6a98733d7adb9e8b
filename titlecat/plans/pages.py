"""Jobs over landed API pages: the replayed extract, fetch outcomes, stops and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlecat.operators import audit
from titlecat.sources import landed_pages
from titlecat.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def landed_page_extract(spark: SparkSession, root: str,
                        max_pages: int = landed_pages.DEFAULT_MAX_PAGES) -> DataFrame:
    """Ordered raw records each run extracted from its landed pages."""
    return landed_pages.extract_records(_pages(spark, root), max_pages)


def page_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each landed page's fetch ended and how long the retry policy waited."""
    return landed_pages.page_fetch_outcomes(_pages(spark, root))


def run_extract_stop_reasons(spark: SparkSession, root: str,
                             max_pages: int = landed_pages.DEFAULT_MAX_PAGES) -> DataFrame:
    """Per run: pages kept and why the page walk stopped."""
    return landed_pages.run_walks(_pages(spark, root), max_pages).select(
        "run_id", "pages_kept", "stop_reason"
    )


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of the extracted records, their presence and JSON types."""
    return landed_pages.field_inventory(landed_pages.extract_records(_pages(spark, root)))


def run_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The audit row of each extract run."""
    return audit.audit_rows(_pages(spark, root))


def run_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: pages, attempts, retries, failed pages and back-off."""
    return landed_pages.run_fetch_summary(_pages(spark, root))
