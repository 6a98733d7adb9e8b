"""Upserts, score batches, replays and the archive: SQL in DuckDB and cases built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from titlecat.operators import clean
from titlecat.operators import upsert as up
from titlecat.plans import store
from titlecat.sources.archive import archive_batches, read_archive

CASES = [
    (store.score_batch_gate, up.SCORE_BATCH_GATE_SQL),
    (store.score_batch_diff, up.SCORE_BATCH_DIFF_SQL),
    (store.catalog_upsert_score_batches, up.CATALOG_UPSERT_SCORE_BATCHES_SQL),
    (store.catalog_refresh_from_runs, up.CATALOG_REFRESH_FROM_RUNS_SQL),
    (store.catalog_refresh_diff, up.CATALOG_REFRESH_DIFF_SQL),
    (store.clean_batch_archive_append, clean.TITLE_BATCH_CLEAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(job(spark, root), expected)


TARGET = "mal_id bigint, title string, score double, members int"


def _target(spark, rows):
    df = spark.createDataFrame(rows, TARGET)
    return df.withColumn("score", F.col("score").cast("decimal(4,2)"))


def test_upsert_overwrites_with_nulls_keeps_absent_columns_and_last_wins(spark):
    target = _target(spark, [(1, "A", 7.5, 10), (2, "B", 8.0, 20)])
    batch = spark.createDataFrame(
        [(2, "B2", None, 1), (3, "C", 6.0, 2), (2, "B3", None, 3)],
        "mal_id bigint, title string, score double, seq int",
    )
    out = {r.mal_id: r for r in up.upsert(target, batch, "mal_id", order=["seq"]).collect()}
    assert (out[1].title, float(out[1].score), out[1].members) == ("A", 7.5, 10)
    assert (out[2].title, out[2].score, out[2].members) == ("B3", None, 20)
    assert (out[3].title, float(out[3].score), out[3].members) == ("C", 6.0, None)


def test_upsert_empty_batch_is_noop_and_missing_key_raises(spark):
    target = _target(spark, [(1, "A", 7.5, 10)])
    empty = spark.createDataFrame([], "mal_id bigint, title string")
    assert up.upsert(target, empty).collect() == target.collect()
    with pytest.raises(ValueError):
        up.upsert(target, spark.createDataFrame([("x",)], "title string"))


def test_score_batches_all_or_nothing(spark):
    catalog = _target(spark, [(1, "A", 7.5, 10)]).select(
        "mal_id", "title", "score"
    )
    updates = spark.createDataFrame(
        [
            (1, 1, 1, "A1", 8.0), (1, 2, 2, "NEW", 10.004),  # accepted
            (2, 1, 1, "A2", 9.0), (2, 2, 3, None, 5.0),  # null title: refused
            (3, 1, 1, "A3", 10.005),  # rounds to 10.01: refused
            (4, 1, 1, "A4", float("nan")),  # NaN is null: accepted
        ],
        "batch_id bigint, seq int, mal_id bigint, title string, score double",
    )
    gate = {r.batch_id: r.accepted for r in up.score_batch_gate(updates).collect()}
    assert gate == {1: True, 2: False, 3: False, 4: True}
    out = {r.mal_id: r for r in up.apply_score_batches(catalog, updates).collect()}
    assert (out[1].title, out[1].score) == ("A4", None)
    assert (out[2].title, float(out[2].score)) == ("NEW", 10.0)
    assert 3 not in out


def test_archive_modes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="titlecat-test-"), "archive")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "run_id bigint, x string")
    assert not archive_batches(rows.limit(0), path)
    assert archive_batches(rows, path)
    assert archive_batches(rows.filter("run_id = 1"), path)
    assert read_archive(spark, path).count() == 4
    with pytest.raises(FileExistsError):
        archive_batches(rows, path, "fail")
    assert archive_batches(rows, path, "replace")
    assert sorted(r.x for r in read_archive(spark, path).collect()) == ["b", "c"]
    assert archive_batches(rows.filter("run_id = 1"), path)
    assert sorted(r.x for r in read_archive(spark, path).collect()) == ["a", "b", "c"]


def test_bulk_load_modes(spark):
    from titlecat.sources.archive import bulk_load

    path = os.path.join(tempfile.mkdtemp(prefix="titlecat-test-"), "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "mal_id bigint, title string")
    assert not bulk_load(rows.limit(0), path, "replace")
    assert bulk_load(rows, path, "fail")
    assert bulk_load(rows, path)
    assert read_archive(spark, path).count() == 4
    assert not bulk_load(rows.limit(0), path, "replace")
    assert read_archive(spark, path).count() == 4
    assert bulk_load(rows.filter("mal_id = 1"), path, "replace")
    assert [r.title for r in read_archive(spark, path).collect()] == ["a"]
    with pytest.raises(FileExistsError):
        bulk_load(rows, path, "fail")
    with pytest.raises(ValueError):
        bulk_load(rows, path, "upsert")


def test_key_only_batch_inserts_missing_keys_and_changes_nothing_else(spark):
    target = _target(spark, [(1, "A", 7.5, 10)])
    batch = spark.createDataFrame([(1,), (2,)], "mal_id bigint")
    out = {r.mal_id: r for r in up.upsert(target, batch).collect()}
    assert (out[1].title, float(out[1].score), out[1].members) == ("A", 7.5, 10)
    assert (out[2].title, out[2].score, out[2].members) == (None, None, None)
