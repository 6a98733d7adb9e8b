"""CSV round trips of raw and clean snapshots and of the run log."""

from __future__ import annotations

import csv
import io
import json

from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_root, duck
from titlecat.operators.clean import TITLE_BATCH_CLEAN_SQL
from titlecat.plans import snapshots as jobs


def test_clean_snapshot_round_trip(spark):
    root = data_root("odd")
    got = jobs.clean_snapshot_export(spark, root).collect()
    want = duck(root).execute(TITLE_BATCH_CLEAN_SQL).fetchall()
    blank = [tuple(None if v == "" else v for v in row) for row in want]
    assert normalise(got) == normalise(blank)
    assert normalise(got) == normalise(duck(root).execute(jobs.CLEAN_SNAPSHOT_EXPORT_SQL).fetchall())


def test_snapshot_and_log_sql(spark):
    root = data_root("sf0.01")
    con = duck(root)
    assert normalise(jobs.latest_snapshot_read(spark, root).collect()) == normalise(
        con.execute(jobs.LATEST_SNAPSHOT_READ_SQL).fetchall())
    assert normalise(jobs.run_log_csv_export(spark, root).collect()) == normalise(
        con.execute(jobs.RUN_LOG_CSV_EXPORT_SQL).fetchall())


def test_raw_snapshot_round_trip(spark):
    root = data_root("odd")
    records = spark.read.parquet(f"{root}/title_records.parquet")
    got = jobs.raw_snapshot_export(spark, root)
    assert got.columns == records.columns
    assert got.count() == records.count()
    src = {(r.run_id, r.page, r.pos): r for r in records.collect()}
    for r in got.collect():
        s = src[(int(r.run_id), int(r.page), int(r.pos))]
        for name in ("title", "synopsis", "title_japanese", "score", "airing", "episodes"):
            want = s[name] if s[name] != "" else None
            assert r[name] == want, name
        for name in ("aired", "genres", "studios"):
            if s[name] is None:
                assert r[name] is None
            else:
                parsed = json.loads(r[name])
                stored = s[name].asDict() if name == "aired" else [x.asDict() for x in s[name]]
                assert parsed == stored


def test_run_log_csv_round_trip(spark):
    root = data_root("odd")
    got = jobs.run_log_csv_export(spark, root).collect()
    runs = spark.read.parquet(f"{root}/etl_runs.parquet")
    want = runs.select(
        F.date_format("timestamp_inizio", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("timestamp_fine", "yyyy-MM-dd HH:mm:ss"),
        F.col("durata_secondi").cast("string"),
        F.col("record_estratti").cast("string"), F.col("record_trasformati").cast("string"),
        F.col("record_caricati").cast("string"), "stato",
        F.when(F.col("errore") != "", F.col("errore")),
    ).collect()
    assert normalise(got) == normalise(want)


def test_latest_snapshot_is_newest_run(spark):
    root = data_root("sf0.01")
    got = jobs.latest_snapshot_read(spark, root)
    con = duck(root)
    run_id = con.execute(
        "SELECT id FROM etl_runs WHERE id IN (SELECT run_id FROM title_records) "
        "ORDER BY strftime(timestamp_inizio, '%Y%m%d_%H%M%S') DESC, id DESC LIMIT 1"
    ).fetchall()[0][0]
    want = con.execute(f"SELECT * EXCLUDE (run_id) FROM ({TITLE_BATCH_CLEAN_SQL}) WHERE run_id = {run_id}").fetchall()
    blank = [tuple(None if v == "" else v for v in row) for row in want]
    assert normalise(got.collect()) == normalise(blank)
