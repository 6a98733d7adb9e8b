"""Landed-page jobs against SQL in DuckDB, and the paging rules on pages built here."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same_rows, normalise
from tests.conftest import data_root, duck
from titlecat.operators import audit
from titlecat.operators.clean import clean_batch
from titlecat.plans import pages as jobs
from titlecat.sources import landed_pages as lp

PAGES_DDL = ("run_id bigint, page int, attempt int, fetched_at timestamp, http_status int, "
             "body string, error string")


def _envelope(ids, has_next):
    data = [{"mal_id": i, "title": f"T{i}"} for i in ids]
    env = {"data": data}
    if has_next is not None:
        env["pagination"] = {"has_next_page": has_next}
    return json.dumps(env)


def _landed(spark, rows):
    full = [(r[0], r[1], r[2], None, r[3], r[4], r[5] if len(r) > 5 else None) for r in rows]
    return spark.createDataFrame(full, PAGES_DDL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_fetch_outcomes_and_stops_match_sql(spark, scale):
    root = data_root(scale)
    con = duck(root)
    assert_same_rows(jobs.page_fetch_outcomes(spark, root),
                     con.execute(lp.PAGE_FETCH_OUTCOMES_SQL).fetchall())
    assert_same_rows(jobs.run_extract_stop_reasons(spark, root),
                     con.execute(lp.RUN_EXTRACT_STOP_REASONS_SQL).fetchall())
    assert_same_rows(jobs.run_fetch_summary(spark, root),
                     con.execute(lp.RUN_FETCH_SUMMARY_SQL).fetchall())
    assert_same_rows(jobs.raw_field_inventory(spark, root),
                     con.execute(lp.RAW_FIELD_INVENTORY_SQL).fetchall())
    assert_same_rows(jobs.run_audit_rows(spark, root),
                     con.execute(audit.RUN_AUDIT_ROWS_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_extract_matches_sql_on_parsed_records(spark, scale):
    root = data_root(scale)
    want = duck(root).execute(lp.LANDED_PAGE_EXTRACT_SQL).fetchall()
    got = jobs.landed_page_extract(spark, root).collect()

    def parsed(rows):
        return normalise([(r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True))
                          for r in rows])

    assert parsed(got) == parsed(want)


def test_paging_rules(spark):
    rows = [
        # run 1: two pages with records, then one without a next page: all kept
        (1, 1, 1, 200, _envelope([1, 2], True)),
        (1, 2, 1, 429, "{}"), (1, 2, 2, 200, _envelope([3], True)),
        (1, 3, 1, 200, _envelope([4], False)),
        (1, 4, 1, 200, _envelope([5], False)),
        # run 2: page 1 fails three times
        (2, 1, 1, None, None, "Connection reset"), (2, 1, 2, 503, "x"), (2, 1, 3, 500, "x"),
        # run 3: page 2 is empty but claims a next page
        (3, 1, 1, 200, _envelope([7], True)), (3, 2, 1, 200, _envelope([], True)),
        # run 4: page 2 has a truncated body; page 3 is fine but after the stop
        (4, 1, 1, 200, _envelope([8, 9], True)), (4, 2, 1, 200, '{"data": [{"mal_'),
        (4, 3, 1, 200, _envelope([10], False)),
        # run 5: a page without pagination is kept and ends the walk
        (5, 1, 1, 200, _envelope([11], None)), (5, 2, 1, 200, _envelope([12], False)),
        # run 6: 404 fails at once; page 2 absent in run 7
        (6, 1, 1, 404, "nf"), (6, 1, 2, 200, _envelope([13], False)),
        (7, 1, 1, 200, _envelope([14], True)), (7, 3, 1, 200, _envelope([15], False)),
    ]
    pages = _landed(spark, rows)
    recs = lp.extract_records(pages).collect()
    kept = sorted((r.run_id, r.page, r.pos, r.mal_id) for r in recs)
    assert kept == [
        (1, 1, 0, 1), (1, 1, 1, 2), (1, 2, 0, 3), (1, 3, 0, 4),
        (3, 1, 0, 7), (4, 1, 0, 8), (4, 1, 1, 9), (5, 1, 0, 11), (7, 1, 0, 14),
    ]
    stops = {r.run_id: (r.pages_kept, r.stop_reason, r.first_page_failed)
             for r in lp.run_walks(pages).collect()}
    assert stops == {
        1: (3, "last_page", False), 2: (0, "failed_page", True), 3: (1, "empty_page", False),
        4: (1, "failed_page", False), 5: (1, "last_page", False), 6: (0, "failed_page", True),
        7: (1, "failed_page", False),
    }
    limited = lp.run_walks(pages, max_pages=2).collect()
    assert {r.run_id: r.stop_reason for r in limited}[1] == "page_limit"
    outcomes = {(r.run_id, r.page): (r.attempts, r.succeeded, r.backoff_seconds)
                for r in lp.page_fetch_outcomes(pages).collect()}
    assert outcomes[(1, 2)] == (2, True, 5.0)
    assert outcomes[(2, 1)] == (3, False, 6.0)
    assert outcomes[(6, 1)] == (1, False, 0.0)


def test_audit_rows_count_clean_records(spark):
    root = data_root("sf0.01")
    pages = jobs._pages(spark, root)
    audit = {r.run_id: r for r in jobs.run_audit_rows(spark, root).collect()}
    extracted = lp.extract_records(pages)
    n_ext = dict(extracted.groupBy("run_id").count().collect())
    n_clean = dict(clean_batch(lp.records_as_raw(extracted)).groupBy("run_id").count().collect())
    stops = {r.run_id: r for r in lp.run_walks(pages).collect()}
    assert set(audit) == set(stops)
    for run_id, row in audit.items():
        if stops[run_id].first_page_failed:
            assert (row.stato, row.record_estratti) == ("FALLITO", 0)
            assert row.errore
        else:
            assert row.stato == "SUCCESSO" and row.errore == ""
            assert row.record_estratti == n_ext.get(run_id, 0)
            assert row.record_trasformati == row.record_caricati == n_clean.get(run_id, 0)


def test_field_inventory_types(spark):
    rows = [(1, 1, 1, 200, json.dumps({"data": [
        {"mal_id": 1, "title": "a", "score": 7.5, "genres": [], "aired": {"from": None}, "x": None},
        {"mal_id": "2", "title": None, "airing": True},
    ], "pagination": {"has_next_page": False}}))]
    inv = {r.field: (r.records_with_field, r.non_null, list(r.json_types))
           for r in lp.field_inventory(lp.extract_records(_landed(spark, rows))).collect()}
    assert inv["mal_id"] == (2, 2, ["number", "string"])
    assert inv["title"] == (2, 1, ["string"])
    assert inv["x"] == (1, 0, [])
    assert inv["genres"] == (1, 1, ["array"])
    assert inv["aired"] == (1, 1, ["object"])
    assert inv["airing"] == (1, 1, ["boolean"])


def test_all_fields_are_kept_for_the_raw_snapshot(spark):
    rows = [(1, 1, 1, 200, json.dumps({"data": [
        {"mal_id": 1, "title": "Ünï", "url": "x", "images": {"jpg": "a"}, "genres": [{"name": "A"}]},
        {"mal_id": 2, "extra": None, "score": 7.5},
    ], "pagination": {"has_next_page": False}}))]
    out = lp.records_with_all_fields(lp.extract_records(_landed(spark, rows))).collect()
    assert set(out[0].asDict()) == {"run_id", "page", "pos", "mal_id", "title", "url", "images",
                                    "genres", "extra", "score"}
    first = [r for r in out if r.pos == 0][0]
    assert first.title == "Ünï" and json.loads(first.images) == {"jpg": "a"}
    assert json.loads(first.genres) == [{"name": "A"}] and first.extra is None
