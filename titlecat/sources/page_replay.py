"""Recorded API responses as a source: runs fetch their pages from them as from the API.

Requests go through the same page walk as those to the live API. A run's successive requests
for a page get that page's recorded responses in attempt order, identical rows counting once;
when they are used up, the request has no answer. Pauses are recorded, not slept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlecat.sources.landed_pages import DEFAULT_MAX_PAGES, MAX_ATTEMPTS
from titlecat.sources.paged_api import SCHEMA, Transport, walk_pages

FETCHED_COLUMNS = ["run_id", "page", "attempt", "fetched_at", "http_status", "body", "error",
                   "wait_seconds"]


def recorded_transport(responses: pd.DataFrame) -> Transport:
    """A transport that answers from one run's responses (page, attempt, http_status, body, error)."""
    queues: dict[int, Iterator] = {}
    for page, rows in responses.sort_values("attempt").groupby("page"):
        answers = [tuple(None if pd.isna(v) else v for v in row) for row in
                   rows[["http_status", "body", "error"]].itertuples(index=False)]
        queues[int(page)] = iter(answers)

    def answer(url: str, params: dict, timeout: float):
        found = next(queues.get(params["page"], iter(())), None)
        return found and (None if found[0] is None else int(found[0]), *found[1:])

    return answer


def fetch_recorded(responses: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every answered request of every run, with the pause after it.

    Land the result before using it: each Spark action on it sends the requests again. A run's
    group holds at most `max_pages` pages of three responses each.
    """
    attempts = Window.partitionBy("run_id", "page").orderBy("attempt")
    asked = (
        responses.filter(F.col("page").between(1, max_pages))
        .repartition("run_id")
        .dropDuplicates(["run_id", "page", "attempt"])
        .withColumn("_n", F.row_number().over(attempts)).filter(F.col("_n") <= MAX_ATTEMPTS)
        .select("run_id", "page", "attempt", "http_status", "body", "error")
    )

    def fetch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        walk = walk_pages(recorded_transport(rows), "", range(1, max_pages + 1))
        fetched = pd.DataFrame([(key[0], *row) for row in walk], columns=FETCHED_COLUMNS)
        return fetched.astype({"http_status": "Int32"})

    return asked.groupBy("run_id").applyInPandas(fetch, f"{SCHEMA}, wait_seconds double")
