"""Jobs over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlecat.operators import run_reports
from titlecat.sources.tables import read_table


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_runs")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every run, latest start first."""
    return run_reports.run_history(_runs(spark, root))


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The most recently started run."""
    return run_reports.latest_run(_runs(spark, root))


def failed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every failed run, latest first."""
    return run_reports.failed_runs(_runs(spark, root))


def weekly_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Runs, successes, failures and success rate per week."""
    return run_reports.weekly_success_rate(_runs(spark, root))


def run_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Duration and status of each run, oldest first."""
    return run_reports.run_duration_trend(_runs(spark, root))


def monthly_run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Duration statistics per month."""
    return run_reports.monthly_run_duration_stats(_runs(spark, root))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Streaks of consecutive failed runs."""
    return run_reports.failure_streaks(_runs(spark, root))


def error_message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs grouped by the first line of the error."""
    return run_reports.error_message_summary(_runs(spark, root))


def stage_loss_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Rows extracted, transformed and loaded per week."""
    return run_reports.stage_loss_by_week(_runs(spark, root))


def run_log_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows with inconsistent times or counters."""
    return run_reports.run_log_anomalies(_runs(spark, root))
