"""The paged API source with a scripted transport: retries, stops, and the landed walk."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from tests import fake_catalog_api
from tests.fake_catalog_api import ScriptedApi, envelope
from titlecat.sources import landed_pages
from titlecat.sources.paged_api import paged_api_source, walk_pages

cloudpickle.register_pickle_by_value(fake_catalog_api)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_walk_retries_rate_limits_and_server_errors():
    api = ScriptedApi({1: [(429, "{}"), (200, envelope([1], False))],
                       2: [(None, None), (503, "x"), (500, "x")],
                       3: [(404, "nf")]})
    walks = [list(walk_pages(api, "u", [page])) for page in (1, 2, 3)]
    assert [[r[3] for r in walk] for walk in walks] == [[429, 200], [None, 503, 500], [404]]
    assert [[r[6] for r in walk] for walk in walks] == [[5, 0], [2, 4, 0], [0]]


def test_walk_pauses_after_pages_and_ends_without_an_answer():
    api = {1: (200, envelope([1], True)), 2: (200, envelope([2], True)), 3: None}
    walk = list(walk_pages(lambda url, params, timeout: api[params["page"]] and
                           (*api[params["page"]], None), "u", range(1, 9)))
    assert [(r[0], r[1], r[6]) for r in walk] == [(1, 1, 1.2), (2, 1, 1.2)]


def _read(spark, script, **options):
    spark.dataSource.register(paged_api_source(ScriptedApi(script)))
    reader = spark.read.format("paged_api").option("url", "http://catalog.invalid/anime")
    for key, value in {"delay": "0", "backoff_scale": "0", "run_id": "7", **options}.items():
        reader = reader.option(key, str(value))
    return reader.load()


def test_source_walks_until_last_page(spark):
    script = {1: [(200, envelope([1, 2], True))], 2: [(429, "{}"), (200, envelope([3], False))],
              3: [(200, envelope([4], False))]}
    rows = _read(spark, script).collect()
    assert [(r.page, r.attempt, r.http_status) for r in rows] == [(1, 1, 200), (2, 1, 429),
                                                                 (2, 2, 200)]
    recs = landed_pages.extract_records(_read(spark, script)).collect()
    assert sorted(r.mal_id for r in recs) == [1, 2, 3]


def test_partitions_fetch_past_a_stop_and_the_walk_drops_it(spark):
    script = {1: [(200, envelope([1], True))], 2: [(200, envelope([], True))],
              3: [(200, envelope([3], True))], 4: [(200, envelope([4], False))]}
    landed = _read(spark, script, partitions=2, max_pages=4)
    assert sorted(r.page for r in landed.collect()) == [1, 2, 3, 4]
    recs = landed_pages.extract_records(landed).collect()
    assert [r.mal_id for r in recs] == [1]
