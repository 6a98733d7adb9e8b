"""Landed API pages: judging fetch attempts, walking pages, and extracting raw records.

Each run of the weekly job walks pages 1, 2, ... of the catalogue API. Every
HTTP attempt is landed as one row, so the extract can be replayed from storage
without fetching again. This module applies the retry policy and the paging
rule to those rows:

* attempts of a page are read in order, at most three: a transport error
  (null status), 429 or 5xx is retried; a 200 ends the page, and it succeeds
  only if the body parses as a JSON object; any other status fails the page;
* a run keeps pages from page 1 onwards and stops before a page that is absent,
  failed, or has missing or empty `data`, and after a page whose
  `pagination.has_next_page` is not true, and after `max_pages` pages.

The walk is computed per run with aggregates over at most `max_pages` pages, so
no window spans a whole run and nothing is collected beyond that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from titlecat.functions.coerce import whole_number
from titlecat.schema import RAW_RECORD_DDL

# Retry policy: attempts per page, and the waits that follow an attempt.
MAX_ATTEMPTS = 3
RATE_LIMIT_WAIT_SECONDS = 5  # after a 429 at attempt a: 5 * 2^(a-1), also after the last
ERROR_WAIT_SECONDS = 2  # after a transport error or 5xx at attempt a < 3: 2 * 2^(a-1)

# Default number of pages a run walks.
DEFAULT_MAX_PAGES = 10

ENVELOPE_DDL = "data array<string>, pagination struct<has_next_page: boolean>"


def _retryable(status: Column) -> Column:
    return status.isNull() | (status == 429) | status.between(500, 599)


def attempts_read(pages: DataFrame) -> DataFrame:
    """The attempts the retry policy reads, one row each, with the wait that follows it.

    Identical landed rows count once. Adds `idx` (1-based place among the page's
    attempts), `body_is_object` and `wait_seconds`.
    """
    # One shuffle on (run_id, page) serves both the de-duplication and the window;
    # a page holds a handful of attempts, so the partitioning cannot skew.
    distinct = pages.repartition("run_id", "page").dropDuplicates(["run_id", "page", "attempt"])
    by_page = Window.partitionBy("run_id", "page").orderBy("attempt")
    status = F.col("http_status")
    ranked = distinct.withColumn("idx", F.row_number().over(by_page)).filter(
        F.col("idx") <= MAX_ATTEMPTS
    )
    ends = F.when(~_retryable(status), 1).otherwise(0)
    earlier = by_page.rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("_ended_before", F.max(ends).over(earlier))
    read = ranked.filter(F.coalesce(F.col("_ended_before"), F.lit(0)) == 0)
    power = F.pow(F.lit(2), F.col("idx") - 1)
    wait = (
        F.when(status == 429, F.lit(RATE_LIMIT_WAIT_SECONDS) * power)
        .when((status.isNull() | status.between(500, 599)) & (F.col("idx") < MAX_ATTEMPTS),
              F.lit(ERROR_WAIT_SECONDS) * power)
        .otherwise(F.lit(0.0))
    )
    return read.select(
        "run_id", "page", "attempt", "idx", "http_status", "body", "error",
        _is_json_object(F.col("body")).alias("body_is_object"),
        wait.cast("double").alias("wait_seconds"),
    )


def _is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object: nothing after it, double quotes only.

    The text is put before a mark of its own in an array, which then has to hold exactly both. Text
    after the object makes the array malformed, longer or shorter.
    """
    mark = F.md5(body)
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')),
                          "array<string>", {"allowSingleQuotes": "false"})
    both = (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == mark)
    return F.json_object_keys(body).isNotNull() & F.coalesce(both, F.lit(False))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """One row per landed (run_id, page): attempts read, final status, success, back-off.

    Also carries the successful attempt's body, for the extract.
    """
    # Whole-page windows reuse the partitioning and order of `attempts_read`, so
    # picking the last attempt needs no further shuffle or sort of the bodies.
    read = attempts_read(pages)
    page = Window.partitionBy("run_id", "page")
    last = read.select(
        "*",
        F.count(F.lit(1)).over(page).cast("int").alias("attempts"),
        F.sum("wait_seconds").over(page).alias("backoff_seconds"),
        F.max("idx").over(page).alias("_last_idx"),
    ).filter(F.col("idx") == F.col("_last_idx"))
    ok = (F.col("http_status") == 200) & F.col("body_is_object")
    return last.select(
        "run_id", "page", "attempts",
        F.col("http_status").alias("final_status"),
        F.coalesce(ok, F.lit(False)).alias("succeeded"),
        F.col("backoff_seconds").cast("double").alias("backoff_seconds"),
        F.when(ok, F.col("body")).alias("body"),
        "error",
    )


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Monitoring view of `page_outcomes`, without the body."""
    return page_outcomes(pages).drop("body", "error")


def page_settled(pages: DataFrame) -> DataFrame:
    """Per landed (run_id, page): whether its outcome is final given the attempts so far.

    A page is settled once an attempt ended it or all its attempts were used;
    more landed rows cannot change a settled page.
    """
    read = attempts_read(pages)
    ended = F.max(F.when(~_retryable(F.col("http_status")), 1).otherwise(0)) == 1
    return read.groupBy("run_id", "page").agg(
        (ended | (F.count(F.lit(1)) >= MAX_ATTEMPTS)).alias("settled")
    )


def judge_pages(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                settled_only: bool = False) -> DataFrame:
    """One row per landed page within the walk's range: its outcome, data and next-page flag.

    This is where page bodies are parsed; land the result when several steps use
    it, so the JSON is parsed once. With `settled_only`, pages whose outcome may
    still change are left out, so the walk stops before them as before an absent
    page.
    """
    outcomes = page_outcomes(pages).filter(F.col("page").between(1, max_pages))
    if settled_only:
        outcomes = outcomes.join(page_settled(pages).filter("settled"), ["run_id", "page"],
                                 "left_semi")
    env = F.from_json(F.col("body"), ENVELOPE_DDL)
    data = env.getField("data")
    has_data = F.coalesce(F.size(data) > 0, F.lit(False))
    return outcomes.select(
        "run_id", "page", "succeeded", "error", "final_status",
        data.alias("data"),
        (F.col("succeeded") & has_data).alias("good"),
        (F.col("succeeded") & ~has_data).alias("empty"),
        F.coalesce(env.getField("pagination").getField("has_next_page"), F.lit(False)).alias(
            "has_next"
        ),
    )


def walks_from_judged(judged: DataFrame, runs: DataFrame,
                      max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per run of `runs` (a run_id column): pages kept and why the walk stopped.

    Columns: run_id, pages_kept, stop_reason ('last_page', 'page_limit',
    'empty_page' or 'failed_page'), first_page_failed, first_page_error.
    """
    per_run = judged.groupBy("run_id").agg(
        F.min(F.when(~F.col("good"), F.col("page"))).alias("_bad"),
        F.min(F.when(F.col("good") & ~F.col("has_next"), F.col("page"))).alias("_last"),
        F.min(F.when(F.col("empty"), F.col("page"))).alias("_empty"),
        F.collect_list("page").alias("_present"),
        F.max(F.when(F.col("page") == 1, F.struct("final_status", "error"))).alias("_p1"),
    )
    gap = F.array_min(
        F.filter(F.sequence(F.lit(1), F.lit(max_pages)),
                 lambda i: ~F.coalesce(F.array_contains(F.col("_present"), i), F.lit(False)))
    )
    kept = F.least(F.col("_bad") - 1, F.col("_last"), gap - 1, F.lit(max_pages))
    walked = runs.select("run_id").distinct().join(per_run, "run_id", "left").withColumn(
        "pages_kept", F.coalesce(kept, F.lit(0)).cast("int")
    )
    reason = (
        F.when((F.col("pages_kept") >= 1) & (F.col("_last") == F.col("pages_kept")),
               F.lit("last_page"))
        .when(F.col("pages_kept") == max_pages, F.lit("page_limit"))
        .when(F.col("_empty") == F.col("pages_kept") + 1, F.lit("empty_page"))
        .otherwise(F.lit("failed_page"))
    )
    first_failed = (F.col("pages_kept") == 0) & F.coalesce(
        F.col("_empty") != 1, F.lit(True)
    )
    detail = F.coalesce(
        F.col("_p1.error"),
        F.concat(F.lit("HTTP "), F.col("_p1.final_status").cast("string")),
        F.lit("page absent"),
    )
    return walked.select(
        "run_id", "pages_kept", reason.alias("stop_reason"),
        first_failed.alias("first_page_failed"),
        F.when(first_failed, F.concat(F.lit("page 1 failed: "), detail)).alias("first_page_error"),
    )


def run_walks(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
              settled_only: bool = False) -> DataFrame:
    """Per run in the landed pages: how many pages the walk keeps and why it stopped."""
    return walks_from_judged(judge_pages(pages, max_pages, settled_only), pages, max_pages)


def failed_first_pages(walks: DataFrame) -> DataFrame:
    """Runs whose first page failed or is absent, with the reason: they extract nothing."""
    return walks.filter("first_page_failed").select(
        "run_id", F.col("first_page_error").alias("error")
    )


def records_from_judged(judged: DataFrame, walks: DataFrame) -> DataFrame:
    """The records of the pages each walk keeps, in order (see `extract_records`)."""
    good = judged.filter(F.col("good"))
    kept = good.join(walks.select("run_id", "pages_kept"), "run_id").filter(
        F.col("page") <= F.col("pages_kept"))
    recs = kept.select("run_id", "page", F.posexplode("data").alias("pos", "record"))
    numeric = F.from_json(F.col("record"), "struct<mal_id: double>").getField("mal_id")
    text = F.get_json_object(F.col("record"), "$.mal_id")
    mal_id = F.when(numeric.isNotNull(), whole_number(text, "bigint"))
    return recs.select(
        "run_id", "page", F.col("pos").cast("int").alias("pos"), mal_id.alias("mal_id"), "record"
    )


def extract_records(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                    settled_only: bool = False) -> DataFrame:
    """Raw records each run would have extracted, in order.

    Columns: run_id, page, pos (0-based in `data`), mal_id (when it is a whole
    JSON number, else null) and record (the element as JSON text). With
    `settled_only`, only pages whose earlier pages are all settled are walked.
    """
    judged = judge_pages(pages, max_pages, settled_only)
    return records_from_judged(judged, walks_from_judged(judged, pages, max_pages))


def records_as_raw(extracted: DataFrame, numeric_keys: bool = False) -> DataFrame:
    """Extracted JSON records in the landed raw-record shape, every scalar read as its text.

    With `numeric_keys`, the key is the extracted one: null unless it was a whole JSON number.
    """
    parsed = F.from_json(F.col("record"), RAW_RECORD_DDL)
    raw = extracted.select("run_id", "page", "pos", F.col("mal_id").cast("string").alias("_key"),
                           parsed.alias("r")).select("run_id", "page", "pos", "_key", "r.*")
    return (raw.withColumn("mal_id", F.col("_key")) if numeric_keys else raw).drop("_key")


def records_with_all_fields(extracted: DataFrame) -> DataFrame:
    """Extracted records with one text column per top-level field seen in any record.

    Unknown fields are kept, as the raw snapshot must keep everything the API sent;
    nested values stay JSON text and JSON null becomes null. The field names are
    the schema of the result (a short list), read from a distributed aggregate.
    """
    fields = [r.field for r in field_inventory(extracted).select("field").orderBy("field")
              .collect()]
    parsed = F.from_json("record", StructType([StructField(f, StringType()) for f in fields]))
    return extracted.select("run_id", "page", "pos", parsed.alias("r")).select(
        "run_id", "page", "pos", "r.*")


# JSON type names reported for a value, keyed by the prefix of its variant type.
_JSON_TYPE_RULES = [
    ("OBJECT", "object"), ("ARRAY", "array"), ("STRING", "string"), ("BOOLEAN", "boolean"),
]


def field_inventory(extracted: DataFrame) -> DataFrame:
    """Every top-level field of the extracted records: how often present, non-null, and its
    sorted distinct JSON types among string, number, boolean, object and array.

    Of a key that a record repeats, the last value counts. Spark takes such records only with a
    setting, which stays on in the session because plans are worked out later.
    """
    extracted.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = extracted.select(
        F.explode(F.parse_json("record").cast("map<string,variant>")).alias("field", "value")
    )
    vtype = F.schema_of_variant("value")
    jtype = F.when(F.is_variant_null("value"), F.lit(None))
    for prefix, name in _JSON_TYPE_RULES:
        jtype = jtype.when(vtype.startswith(prefix), F.lit(name))
    jtype = jtype.otherwise(F.lit("number"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records_with_field"),
        F.count_if(~F.is_variant_null("value")).alias("non_null"),
        F.array_sort(F.collect_set(jtype)).alias("json_types"),
    )


# The same page judging in plain SQL over a view `api_pages`, for tests in DuckDB.
_READ_ATTEMPTS_SQL = """
d AS (SELECT DISTINCT ON (run_id, page, attempt) * FROM api_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY attempt) AS idx FROM d),
r3 AS (SELECT *, (http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599)
                 AS retry FROM r WHERE idx <= 3),
e AS (SELECT *, max(CASE WHEN NOT retry THEN 1 ELSE 0 END) OVER (
          PARTITION BY run_id, page ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          AS ended FROM r3),
rd AS (SELECT *, CASE WHEN http_status = 429 THEN 5 * pow(2, idx - 1)
                      WHEN (http_status IS NULL OR http_status BETWEEN 500 AND 599) AND idx < 3
                      THEN 2 * pow(2, idx - 1) ELSE 0 END AS wait
       FROM e WHERE coalesce(ended, 0) = 0),
po AS (SELECT run_id, page, count(*)::INT AS attempts,
              arg_max_null(http_status, idx) AS final_status,
              coalesce(arg_max_null(http_status, idx) = 200
                       AND coalesce(json_valid(arg_max_null(body, idx))
                                    AND json_type(arg_max_null(body, idx)) = 'OBJECT', false),
                       false) AS succeeded,
              sum(wait)::DOUBLE AS backoff_seconds, arg_max_null(body, idx) AS body,
              arg_max_null(error, idx) AS error
       FROM rd GROUP BY run_id, page)
"""

PAGE_FETCH_OUTCOMES_SQL = (
    "WITH " + _READ_ATTEMPTS_SQL
    + "SELECT run_id, page, attempts, final_status, succeeded, backoff_seconds FROM po"
)

WALK_CTES_SQL = _READ_ATTEMPTS_SQL + """,
j AS (SELECT run_id, page, succeeded,
             CASE WHEN succeeded THEN json_extract(body, '$.data') END AS data,
             CASE WHEN succeeded AND json_type(json_extract(body, '$.data')) = 'ARRAY'
                  THEN json_array_length(json_extract(body, '$.data')) ELSE 0 END AS n,
             coalesce(json_extract(body, '$.pagination.has_next_page') = 'true'::JSON, false)
                 AS has_next
      FROM po WHERE page BETWEEN 1 AND 10),
g AS (SELECT *, succeeded AND n > 0 AS good, succeeded AND n = 0 AS empty FROM j),
w AS (SELECT run_id, min(page) FILTER (WHERE NOT good) AS bad,
             min(page) FILTER (WHERE good AND NOT has_next) AS last,
             min(page) FILTER (WHERE empty) AS empty_page, list(page) AS present
      FROM g GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM api_pages),
k AS (SELECT runs.run_id, w.last, w.empty_page,
             coalesce(least(bad - 1, last, 10,
                            (SELECT min(i) FROM range(1, 11) t(i)
                             WHERE NOT list_contains(present, i)) - 1), 0)::INT AS pages_kept
      FROM runs LEFT JOIN w USING (run_id))
"""

RUN_EXTRACT_STOP_REASONS_SQL = "WITH " + WALK_CTES_SQL + """
SELECT run_id, pages_kept,
       CASE WHEN pages_kept >= 1 AND last = pages_kept THEN 'last_page'
            WHEN pages_kept = 10 THEN 'page_limit'
            WHEN empty_page = pages_kept + 1 THEN 'empty_page'
            ELSE 'failed_page' END AS stop_reason
FROM k
"""

EXTRACT_SELECT_SQL = """
SELECT g.run_id, g.page, i.pos::INT AS pos,
       CASE WHEN json_type(json_extract(g.data, '$[' || i.pos || '].mal_id')) IN ('UBIGINT', 'BIGINT')
            THEN json_extract(g.data, '$[' || i.pos || '].mal_id')::BIGINT END AS mal_id,
       json_extract(g.data, '$[' || i.pos || ']')::VARCHAR AS record
FROM g JOIN k ON g.run_id = k.run_id AND g.page <= k.pages_kept,
     LATERAL (SELECT unnest(range(g.n::BIGINT)) AS pos) i
WHERE g.good
"""

LANDED_PAGE_EXTRACT_SQL = "WITH " + WALK_CTES_SQL + EXTRACT_SELECT_SQL

RAW_FIELD_INVENTORY_SQL = "WITH " + WALK_CTES_SQL + ", kept AS (" + EXTRACT_SELECT_SQL + """),
f AS (SELECT record, unnest(json_keys(record)) AS field FROM kept),
t AS (SELECT field, json_type(json_extract(record, '$."' || field || '"')) AS jt FROM f)
SELECT field, count(*)::BIGINT AS records_with_field,
       count(*) FILTER (WHERE jt <> 'NULL')::BIGINT AS non_null,
       list_sort(list_distinct(list(CASE WHEN jt = 'NULL' THEN NULL
                                         WHEN jt = 'VARCHAR' THEN 'string'
                                         WHEN jt = 'BOOLEAN' THEN 'boolean'
                                         WHEN jt = 'OBJECT' THEN 'object'
                                         WHEN jt = 'ARRAY' THEN 'array'
                                         ELSE 'number' END))) AS json_types
FROM t GROUP BY field
"""


def run_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per run: pages landed, attempts read, retried attempts, failed pages and total back-off."""
    outcomes = page_fetch_outcomes(pages)
    return outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum(F.col("attempts") - 1).cast("bigint").alias("retries"),
        F.count_if(~F.col("succeeded")).alias("failed_pages"),
        F.sum("backoff_seconds").alias("backoff_seconds"),
    )


RUN_FETCH_SUMMARY_SQL = "WITH " + _READ_ATTEMPTS_SQL + """
SELECT run_id, count(*)::BIGINT AS pages, sum(attempts)::BIGINT AS attempts,
       sum(attempts - 1)::BIGINT AS retries, count(*) FILTER (WHERE NOT succeeded)::BIGINT
       AS failed_pages, sum(backoff_seconds)::DOUBLE AS backoff_seconds
FROM po GROUP BY run_id
"""
