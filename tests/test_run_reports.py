"""Run-log reports against SQL run by DuckDB, plus the order of ordered reports."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from titlecat.operators import run_reports as rr
from titlecat.operators.ordering import ordered_position
from titlecat.plans import runs

CASES = [
    (runs.run_history, rr.RUN_HISTORY_SQL),
    (runs.latest_run, rr.LATEST_RUN_SQL),
    (runs.failed_runs, rr.FAILED_RUNS_SQL),
    (runs.weekly_success_rate, rr.WEEKLY_SUCCESS_RATE_SQL),
    (runs.run_duration_trend, rr.RUN_DURATION_TREND_SQL),
    (runs.monthly_run_duration_stats, rr.MONTHLY_RUN_DURATION_STATS_SQL),
    (runs.failure_streaks, rr.FAILURE_STREAKS_SQL),
    (runs.error_message_summary, rr.ERROR_MESSAGE_SUMMARY_SQL),
    (runs.stage_loss_by_week, rr.STAGE_LOSS_BY_WEEK_SQL),
    (runs.run_log_anomalies, rr.RUN_LOG_ANOMALIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_report_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(job(spark, root), expected)


def test_failed_runs_are_latest_first(spark):
    got = runs.failed_runs(spark, data_root("sf0.01")).collect()
    starts = [r.timestamp_inizio for r in got]
    assert starts == sorted(starts, reverse=True)


def test_ordered_position_matches_row_number_on_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 1000 AS k")
    from pyspark.sql import functions as F

    got = ordered_position(df, [F.col("k").desc(), F.col("id")], num_partitions=13)
    rows = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 5001))
    keys = [(-r.k, r.id) for r in rows]
    assert keys == sorted(keys)


def test_half_away_rounding_of_one_in_sixteen(spark):
    from pyspark.sql import functions as F

    from titlecat.functions.rounding import percent_half_away, percent_half_even

    row = spark.range(1).select(
        percent_half_away(F.lit(1), F.lit(16)).alias("away"),
        percent_half_even(F.lit(1), F.lit(16)).alias("even"),
    ).first()
    assert (row.away, row.even) == (6.3, 6.2)
