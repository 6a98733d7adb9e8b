"""A Spark data source that reads the paginated catalogue API, one row per HTTP attempt.

`spark.read.format("paged_api")` fetches pages 1..max_pages of `url` with
`page` and `limit` query parameters, applying the retry policy of the landed
pages: up to three attempts; after a 429 wait 5 * 2^(a-1) s (also after the last
attempt); after a transport error or 5xx wait 2 * 2^(a-1) s while attempts
remain; any other status fails the page at once. A partition walks its page
range in order, pausing `delay` seconds after each page, and stops early at an
empty page, a page without a next page, or a failed page.

The API's quota is global, so the default is one partition; more partitions
split the page range and each waits `delay * partitions` between pages. Land
the rows (write them) before using them: every Spark action on an unlanded
read fetches again. `titlecat.sources.landed_pages` then judges the landed
attempts, including pages fetched past a stop by another partition.

The transport is a callable `(url, params, timeout) -> (status, body, error)`, or None for no answer;
the default uses the standard library. Bind another one with
`paged_api_source(transport)` for tests or special clients.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from titlecat.sources.landed_pages import (
    ERROR_WAIT_SECONDS,
    MAX_ATTEMPTS,
    RATE_LIMIT_WAIT_SECONDS,
)

# Defaults of the catalogue API walk: records per page, pages per run, pause after a
# page in seconds, and request timeout in seconds.
PAGE_SIZE = 25
MAX_PAGES = 10
PAGE_DELAY_SECONDS = 1.2
TIMEOUT_SECONDS = 10

SCHEMA = ("run_id bigint, page int, attempt int, fetched_at timestamp, http_status int, "
          "body string, error string")

Transport = Callable[[str, dict, float], tuple]


def http_transport(url: str, params: dict, timeout: float) -> tuple:
    """GET `url` with `params`; return (status or None, body or None, error text or None)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body, err.reason if isinstance(err.reason, str) else str(err.reason)
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return None, None, str(getattr(err, "reason", err))


def _retryable(status) -> bool:
    return status is None or status == 429 or 500 <= status <= 599


def _goes_on(status, body) -> bool:
    """Whether another page follows: a 200 with records whose next-page flag is true."""
    if status != 200 or body is None:
        return False
    try:
        envelope = json.loads(body)
    except (ValueError, RecursionError):
        return False
    if not isinstance(envelope, dict):
        return False
    data, pagination = envelope.get("data"), envelope.get("pagination")
    return (isinstance(data, list) and len(data) > 0 and isinstance(pagination, dict)
            and pagination.get("has_next_page") is True)


def walk_pages(transport: Transport, url: str, pages: Iterable[int], page_size: int = PAGE_SIZE,
               timeout: float = TIMEOUT_SECONDS, delay: float = PAGE_DELAY_SECONDS,
               backoff_scale: float = 1.0) -> Iterator[tuple]:
    """Request pages in order until one ends the walk; one row per answered request.

    Rows are (page, attempt, fetched_at, status, body, error, pause). The caller waits `pause`
    seconds before taking the next row, which sends the next request. A transport that returns
    None has no answer, which ends the walk.
    """
    for page in pages:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            fetched_at = dt.datetime.now(dt.timezone.utc)
            answer = transport(url, {"page": page, "limit": page_size}, timeout)
            if answer is None:
                return
            status, body, error = answer
            retry, goes_on = _retryable(status), _goes_on(status, body)
            if status == 429:
                pause = RATE_LIMIT_WAIT_SECONDS * 2 ** (attempt - 1) * backoff_scale
            elif retry:
                pause = ERROR_WAIT_SECONDS * 2 ** (attempt - 1) * backoff_scale
                pause = pause if attempt < MAX_ATTEMPTS else 0
            else:
                pause = delay if goes_on else 0
            yield page, attempt, fetched_at, status, body, error, float(pause)
            if not retry:
                break
        if not goes_on:
            return


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport | None):
        self.url = options["url"]
        self.run_id = int(options.get("run_id", 0))
        self.max_pages = int(options.get("max_pages", MAX_PAGES))
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.delay = float(options.get("delay", PAGE_DELAY_SECONDS))
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self.backoff_scale = float(options.get("backoff_scale", 1.0))
        self.parts = max(1, int(options.get("partitions", 1)))
        self.transport = transport

    def partitions(self):
        step = -(-self.max_pages // self.parts)
        return [PageRange(p, min(p + step - 1, self.max_pages))
                for p in range(1, self.max_pages + 1, step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        transport = self.transport or http_transport
        pause = self.delay * self.parts
        walk = walk_pages(transport, self.url, range(partition.first, partition.last + 1),
                          self.page_size, self.timeout, pause, self.backoff_scale)
        for *row, wait in walk:
            yield (self.run_id, *row)
            time.sleep(wait)


class PagedApiSource(DataSource):
    """`spark.read.format("paged_api").option("url", ...)`; see the module docstring."""

    transport: Transport | None = None

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options, type(self).transport)


def paged_api_source(transport: Transport | None = None) -> type[PagedApiSource]:
    """A `paged_api` source class bound to `transport`, ready for `spark.dataSource.register`."""
    return type("BoundPagedApiSource", (PagedApiSource,), {"transport": staticmethod(transport)
                                                           if transport else None})
