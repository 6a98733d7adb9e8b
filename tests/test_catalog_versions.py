"""Weekly jobs on one store, the versions they leave, credits and titles held twice."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, normalise
from tests.conftest import data_root, duck
from titlecat.operators import catalog_versions, title_links
from titlecat.operators.clean import clean_batch
from titlecat.operators.upsert import refresh_from_batches
from titlecat.plans import store, weekly
from titlecat.schema import CATALOG_COLUMNS, RAW_RECORD_DDL, ddl
from titlecat.session import fresh_dir
from titlecat.sources import landed_pages as lp

WHEN = dt.datetime(2024, 1, 1, 6, 0)


def _body(*records, more=False):
    return json.dumps({"data": list(records), "pagination": {"has_next_page": more}})


def _responses(spark):
    """Responses made up for the test: a title added, changed, restated, and a failing run."""
    a, b = {"mal_id": 1, "title": "Ash", "score": 7.135}, {"mal_id": 2, "title": "Birch"}
    text_key = {"mal_id": "3", "title": "Text keys are no keys"}
    rows = [(1, 1, 1, 503, "busy"), (1, 1, 1, 503, "busy"), (1, 1, 4, 200, _body(a, more=True)),
            (1, 2, 1, 200, _body(b, text_key)), (1, 3, 1, 200, _body(a)),
            (2, 1, 1, 404, "none"), (3, 2, 1, 200, _body(b)),
            (4, 1, 1, 200, _body(a)), (5, 1, 1, 200, _body({**a, "title": "Ash tree"})),
            (6, 1, 1, 200, _body(a) + "x"), (7, 1, 1, None, None), (8, 1, 1, 200, _body(a))]
    return spark.createDataFrame(
        [(r, p, n, WHEN, s, t, None) for r, p, n, s, t in rows],
        "run_id bigint, page int, attempt int, fetched_at timestamp, http_status int, "
        "body string, error string")


def _catalog(spark, *titles):
    rows = [(key, title, *[None] * (len(CATALOG_COLUMNS) - 2)) for key, title in titles]
    return spark.createDataFrame(rows, ddl(CATALOG_COLUMNS))


def test_fetch_answers_in_order_and_records_pauses(spark):
    path = fresh_dir(spark, "fetch-test")
    pages = weekly.fetch_and_land(_responses(spark), path).orderBy("run_id", "page", "attempt")
    got = [(r.run_id, r.page, r.attempt, r.http_status, r.wait_seconds) for r in pages.collect()]
    assert got == [(1, 1, 1, 503, 2.0), (1, 1, 2, 200, 1.2), (1, 2, 1, 200, 0.0),
                   (2, 1, 1, 404, 0.0), (4, 1, 1, 200, 0.0), (5, 1, 1, 200, 0.0),
                   (6, 1, 1, 200, 0.0), (7, 1, 1, None, 2.0), (8, 1, 1, 200, 0.0)]
    failed = spark.read.parquet(f"{path}/failed_first_pages").collect()
    assert {r.run_id for r in failed} == {2, 3, 6, 7}


def test_withdrawn_runs_leave_no_trace(spark):
    responses, catalog = _responses(spark), _catalog(spark, (2, "Birch"))
    titles = weekly.run_weeks_on_store(spark, responses, catalog, fresh_dir(spark, "store-test"))
    for out in ([8], [5, 2], [8, 5], [1, 4]):
        catalog_versions.withdraw_runs(titles, out)
        gone = {r for n in titles.log.numbers() for r in titles.log.entry(n).get("withdrawn", [])}
        rest = clean_batch(lp.records_as_raw(lp.extract_records(responses), numeric_keys=True)).where(
            ~F.col("run_id").isin(list(gone)))
        assert normalise(titles.read().collect()) == normalise(
            refresh_from_batches(catalog, rest).collect())
    assert [r.title for r in titles.read().collect()] == ["Birch"]


def test_credits_keep_names_with_commas_whole(spark):
    names = [{"name": " Oak, Ltd "}, {"name": "Elm"}, {"name": "Elm"}, {"name": " "},
             {"name": None}]
    record = {"mal_id": "1", "title": "Ash", "studios": names}
    records = spark.createDataFrame(
        [{"run_id": 1, "page": 1, "pos": 0, **record},
         {"run_id": 2, "page": 1, "pos": 0, **record, "title": None, "studios": []}],
        f"run_id bigint, page int, pos int, {RAW_RECORD_DDL}")
    catalog = _catalog(spark, (1, "Ash"), (2, "Birch")).selectExpr(
        "* except (studios, genres)", "'Fir' AS studios", "'Oak, Ltd,  Oak' AS genres")
    got = {tuple(r) for r in title_links.title_credits(catalog, records).collect()}
    assert got == {(1, "studios", "Oak, Ltd"), (1, "studios", "Elm"), (2, "studios", "Fir"),
                   (2, "genres", "Oak"), (2, "genres", "Ltd")}


def test_credits_of_stored_titles_match_sql(spark):
    root = data_root("sf0.01")
    catalog = spark.read.parquet(f"{root}/title_catalog.parquet")
    none = spark.read.parquet(f"{root}/title_records.parquet").limit(0)
    assert_same_rows(title_links.title_credits(catalog, none),
                     duck(root).execute(title_links.TITLE_CREDITS_STORED_SQL).fetchall())


def test_duplicate_titles_match_sql_and_follow_chains(spark):
    for scale in ("sf0.01", "odd"):
        root = data_root(scale)
        assert_same_rows(store.duplicate_title_groups(spark, root),
                         duck(root).execute(title_links.DUPLICATE_TITLE_GROUPS_SQL).fetchall())
    chain = _catalog(spark, *[(i, f"t{i}") for i in range(1, 41)]).selectExpr(
        "* except (title_english)", "concat(' T', mal_id + 1, ' ') AS title_english")
    groups = title_links.duplicate_title_groups(chain).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(1, 40)} and len(groups) == 40
