"""Streaming jobs on arrivals built here: results after a stop and restart equal the batch jobs."""

from __future__ import annotations

import json
import os
import tempfile
from pyspark.sql.types import StructType

from tests.compare import normalise
from tests.conftest import data_root
from titlecat.operators import run_reports
from titlecat.schema import  ddl
from titlecat.sources import landed_pages
from titlecat.streaming import failed_run_alerts, page_extract, run_health


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="titlecat-stream-")


def _land(df, folder, name):
    df.write.parquet(os.path.join(folder, name))


def test_alerts_and_health_survive_restart(spark):
    runs = spark.read.parquet(os.path.join(data_root("odd"), "etl_runs.parquet"))
    work = _scratch()
    landing = os.path.join(work, "landing")
    # Arrivals in id order; the second half lands while the job is stopped.
    _land(runs.filter("id % 3 = 0"), landing, "a0")
    _land(runs.filter("id % 3 = 1"), landing, "a1")
    failed_run_alerts.run_failed_run_alerts(spark, landing, os.path.join(work, "alerts"))
    run_health.run_run_health(spark, landing, os.path.join(work, "health"))
    _land(runs.filter("id % 3 = 2"), landing, "a2")
    alerts = failed_run_alerts.run_failed_run_alerts(spark, landing, os.path.join(work, "alerts"))
    again = failed_run_alerts.run_failed_run_alerts(spark, landing, os.path.join(work, "alerts"))
    expected = failed_run_alerts.failed_run_alerts(runs)
    assert normalise(alerts.collect()) == normalise(expected.collect())
    assert again.count() == expected.count()
    health = run_health.run_run_health(spark, landing, os.path.join(work, "health"))
    assert normalise(health.collect()) == normalise(run_reports.weekly_success_rate(runs).collect())


def _envelope(ids, has_next):
    return json.dumps({"data": [{"mal_id": i} for i in ids],
                       "pagination": {"has_next_page": has_next}})


def test_page_extract_waits_for_settled_pages(spark):
    ddl = ("run_id bigint, page int, attempt int, fetched_at timestamp, http_status int, "
           "body string, error string")
    rows = [
        (1, 1, 1, None, 200, _envelope([1, 2], True), None),
        (1, 2, 1, None, 503, "busy", None),
        (1, 2, 2, None, 200, _envelope([3], True), None),
        (1, 3, 1, None, 200, _envelope([4], False), None),
    ]
    work = _scratch()
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    pages = spark.createDataFrame(rows, ddl)
    _land(pages.filter("page = 1 OR (page = 2 AND attempt = 1)"), landing, "a0")
    first = page_extract.run_page_extract(spark, landing, out)
    # Page 2 is not settled after a 503, so only page 1 is out.
    assert sorted((r.page, r.pos) for r in first.collect()) == [(1, 0), (1, 1)]
    _land(pages.filter("page = 3 OR (page = 2 AND attempt = 2)"), landing, "a1")
    final = page_extract.run_page_extract(spark, landing, out)
    batch = landed_pages.extract_records(pages)
    assert normalise(final.collect()) == normalise(batch.collect())
