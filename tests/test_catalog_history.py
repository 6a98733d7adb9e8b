"""What weekly runs did to the catalogue over time, against replaying them one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from titlecat.operators.clean import clean_batch
from titlecat.operators.upsert import as_stored
from titlecat.plans import store
from titlecat.sources.landed_pages import extract_records, records_as_raw


@pytest.fixture(scope="module")
def replay(spark):
    """The first catalogue, each run's clean rows and start, as plain dictionaries."""
    root = data_root("odd")
    pages = spark.read.parquet(f"{root}/page_history.parquet")
    batches = clean_batch(records_as_raw(extract_records(pages), numeric_keys=True))
    titles = [r.asDict() for r in as_stored(spark.read.parquet(f"{root}/title_catalog.parquet")).collect()]
    rows = defaultdict(list)
    for row in as_stored(batches, "run_id").collect():
        rows[row.run_id].append(row.asDict())
    starts = {r.run_id: r.t for r in pages.groupBy("run_id").agg(
        F.min("fetched_at").cast("timestamp_ntz").alias("t")).collect()}
    return root, titles, rows, starts


def test_genre_trend_equals_a_catalogue_per_week(spark, replay):
    root, titles, rows, starts = replay
    monday = lambda t: dt.datetime.combine((t - dt.timedelta(days=t.weekday())).date(), dt.time())
    last = {}
    for run in sorted(starts):
        last[monday(starts[run])] = run
    held, want = {r["mal_id"]: r for r in titles}, {}
    for run in sorted(starts):
        held |= {r["mal_id"]: r for r in rows[run]}
        if last[monday(starts[run])] == run:
            found = defaultdict(list)
            for row in held.values():
                for genre in row["genres"].split(", ") if row["genres"] else []:
                    found[genre.strip(" ")].append(row)
            for genre, of in found.items():
                members = [r["members"] for r in of if r["members"] is not None]
                scores = [float(r["score"]) for r in of if r["score"] is not None]
                want[monday(starts[run]), genre] = (
                    len(of), sum(members) if members else None,
                    pytest.approx(sum(scores) / len(scores)) if scores else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in store.genre_trend_by_week(spark, root).collect()} == want


def test_wiped_values_equal_every_state_in_order(spark, replay):
    root, titles, rows, _ = replay
    states = defaultdict(list)
    for row in titles:
        states[row["mal_id"]].append((None, row))
    for run in sorted(rows):
        for row in rows[run]:
            states[row["mal_id"]].append((run, row))
    want = set()
    for key, past in states.items():
        for column in titles[0].keys() - {"mal_id"}:
            values = [row[column] for _, row in past]
            known = [i for i, v in enumerate(values) if v is not None]
            if known and values[-1] is None:
                value = values[known[-1]]
                text = str(value).lower() if isinstance(value, bool) else str(value)
                want.add((key, column, text, past[known[-1]][0], past[known[-1] + 1][0]))
    assert {tuple(r) for r in store.wiped_values_report(spark, root).collect()} == want
