"""The audit row each extract run records: rows extracted, transformed and loaded, and status.

A run whose first page fails extracts nothing and is recorded as failed with a
message; any other run succeeds, even when a later page failed, because the
pages before it were kept. Rows loaded equal rows transformed: the whole clean
batch is upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlecat.operators.clean import CHECKED_ROWS_SQL, clean_batch
from titlecat.schema import NAME_LIST_FIELDS, RAW_SCALAR_FIELDS, STATUS_FAILED, STATUS_SUCCESS
from titlecat.sources.landed_pages import (
    DEFAULT_MAX_PAGES,
    EXTRACT_SELECT_SQL,
    WALK_CTES_SQL,
    extract_records,
    records_as_raw,
    run_walks,
)


def audit_rows(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
               extracted: DataFrame | None = None, cleaned: DataFrame | None = None,
               walks: DataFrame | None = None) -> DataFrame:
    """One audit row per run in the landed pages.

    `extracted`, `cleaned` and `walks` may be passed when the caller already
    landed them, so the page walk, the extract and the cleaning run once.
    """
    extracted = extracted if extracted is not None else extract_records(pages, max_pages)
    cleaned = cleaned if cleaned is not None else clean_batch(records_as_raw(extracted))
    walks = walks if walks is not None else run_walks(pages, max_pages)
    n_ext = extracted.groupBy("run_id").agg(F.count(F.lit(1)).alias("_ext"))
    n_clean = cleaned.groupBy("run_id").agg(F.count(F.lit(1)).alias("_clean"))
    walks = walks.select("run_id", "first_page_failed", "first_page_error")
    joined = walks.join(n_ext, "run_id", "left").join(n_clean, "run_id", "left")
    failed = F.col("first_page_failed")
    ext = F.when(failed, 0).otherwise(F.coalesce(F.col("_ext"), F.lit(0))).cast("bigint")
    trans = F.when(failed, 0).otherwise(F.coalesce(F.col("_clean"), F.lit(0))).cast("bigint")
    return joined.select(
        "run_id",
        ext.alias("record_estratti"),
        trans.alias("record_trasformati"),
        trans.alias("record_caricati"),
        F.when(failed, F.lit(STATUS_FAILED)).otherwise(F.lit(STATUS_SUCCESS)).alias("stato"),
        F.when(failed, F.col("first_page_error")).otherwise(F.lit("")).alias("errore"),
    )


# The audit rows in plain SQL over a view `api_pages`, for tests: the extracted
# records are read back into the raw-record shape (every JSON scalar as its text)
# and cleaned by the same rules as landed raw records.
_WHOLE_KEY = ("CASE WHEN TRY_CAST(json_extract_string(record, '$.mal_id') AS DECIMAL(38,10)) = "
              "floor(TRY_CAST(json_extract_string(record, '$.mal_id') AS DECIMAL(38,10))) THEN "
              "TRY_CAST(TRY_CAST(json_extract_string(record, '$.mal_id') AS DECIMAL(38,10)) "
              "AS BIGINT) END")
_RAW_FROM_JSON = ",\n       ".join(
    [f"{_WHOLE_KEY} AS mal_id"]
    + [f"json_extract_string(record, '$.{f}') AS \"{f}\"" for f in RAW_SCALAR_FIELDS]
    + ["CASE WHEN json_type(record, '$.aired') = 'OBJECT' THEN {'from': json_extract_string("
       "record, '$.aired.from'), 'to': json_extract_string(record, '$.aired.to')} END AS aired"]
    + [f"from_json(json_extract(record, '$.{f}'), '[{{\"name\":\"VARCHAR\"}}]') AS {f}"
       for f in NAME_LIST_FIELDS]
)

RUN_AUDIT_ROWS_SQL = (
    "WITH " + WALK_CTES_SQL + ", kept AS (" + EXTRACT_SELECT_SQL + "),\n"
    + f"title_records AS (SELECT run_id, page, pos,\n       {_RAW_FROM_JSON}\n FROM kept),\n"
    + CHECKED_ROWS_SQL.strip()[len("WITH "):]
    + """,
p1 AS (SELECT run_id, final_status, error FROM po WHERE page = 1),
ext AS (SELECT run_id, count(*) AS n FROM kept GROUP BY run_id),
cln AS (SELECT run_id, count(*) AS n FROM checked WHERE first_error IS NULL GROUP BY run_id),
a AS (SELECT k.run_id, k.pages_kept = 0 AND coalesce(k.empty_page <> 1, true) AS failed,
             'page 1 failed: ' || coalesce(p1.error, 'HTTP ' || p1.final_status::VARCHAR,
                                           'page absent') AS message,
             coalesce(ext.n, 0) AS n_ext, coalesce(cln.n, 0) AS n_clean
      FROM k LEFT JOIN p1 USING (run_id) LEFT JOIN ext USING (run_id) LEFT JOIN cln USING (run_id))
SELECT run_id,
       CASE WHEN failed THEN 0 ELSE n_ext END::BIGINT AS record_estratti,
       CASE WHEN failed THEN 0 ELSE n_clean END::BIGINT AS record_trasformati,
       CASE WHEN failed THEN 0 ELSE n_clean END::BIGINT AS record_caricati,
       CASE WHEN failed THEN 'FALLITO' ELSE 'SUCCESSO' END AS stato,
       CASE WHEN failed THEN message ELSE '' END AS errore
FROM a
"""
)
