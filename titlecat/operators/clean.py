"""Turning raw title records into the clean catalogue batch.

The steps run in this order, because the order changes results:

1. flatten nested records into catalogue-named text columns;
2. per run, drop rows without a key and keep the first row per key in arrival
   order (page, pos) - identical landed copies collapse here;
3. coerce integers, dates and flags leniently (bad text becomes null);
4. validate each kept row against the catalogue's row rules.

A key whose first row is invalid is lost for that run even if a later row was
valid, because de-duplication precedes validation.

All steps are column expressions plus one shuffle on (run_id, mal_id): the
first-row window is planned with a per-partition group limit before the
exchange, so a hot key is reduced map-side to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlecat.functions.coerce import (
    date_prefix,
    flag_value,
    is_flag_word,
    score_number,
    whole_number,
)
from titlecat.functions.names import join_names
from titlecat.schema import (
    CLEAN_COLUMNS,
    INTEGER_COLUMNS,
    NAME_LIST_FIELDS,
    RAW_SCALAR_FIELDS,
    RENAMED_FIELDS,
)

# Columns that identify where a record arrived.
POSITION_COLUMNS = ["run_id", "page", "pos"]

# Rule names in the order they are checked; the first broken one is reported.
RULE_ORDER = [
    "mal_id", "title", "episodes", "airing", "score", "scored_by", "rank_",
    "popularity", "members", "favorites", "year_",
]

# Flat text columns of a flattened record, in catalogue order.
FLAT_TEXT_COLUMNS = [
    "title", "title_english", "title_japanese", "type_", "source_", "episodes",
    "status_", "airing", "aired_from", "aired_to", "duration", "rating", "score",
    "scored_by", "rank_", "popularity", "members", "favorites", "synopsis", "year_",
    "season", "studios", "genres", "themes", "demographics",
]


def flatten_records(raw: DataFrame) -> DataFrame:
    """Flatten raw records into a staging table with the catalogue's column names.

    Keeps run_id, page and pos, the key as given, and every scalar as its exact
    text. `aired.from` and `aired.to` become aired_from and aired_to (null when
    aired is null); each name list becomes its usable names joined by ", ".
    Nothing is trimmed, coerced or removed.
    """
    cols: list[Column] = [F.col(c) for c in POSITION_COLUMNS] + [F.col("mal_id")]
    for field in RAW_SCALAR_FIELDS:
        cols.append(F.col(f"`{field}`").cast("string").alias(RENAMED_FIELDS.get(field, field)))
    cols.append(F.col("aired").getField("from").cast("string").alias("aired_from"))
    cols.append(F.col("aired").getField("to").cast("string").alias("aired_to"))
    for field in NAME_LIST_FIELDS:
        cols.append(join_names(F.col(field)).alias(field))
    flat = raw.select(*cols)
    return flat.select(*POSITION_COLUMNS, "mal_id", *FLAT_TEXT_COLUMNS)


def first_per_key(df: DataFrame, key: str = "mal_id", scope: tuple[str, ...] = ("run_id",),
                  order: tuple[str, ...] = ("page", "pos")) -> DataFrame:
    """Keep the earliest row per (scope, key) in `order`; rows with a null key are dropped.

    Identical copies share their position and collapse into one row. The filter on
    row_number lets Spark insert a group limit on both sides of the shuffle.
    """
    w = Window.partitionBy(*scope, key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_first", F.row_number().over(w))
        .filter(F.col("_first") == 1)
        .drop("_first")
    )


def _rule_checks(flat: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs over coerced columns, plus the raw score and airing text."""
    checks: list[tuple[str, Column]] = [
        ("mal_id", F.col("mal_id") <= 0),
        ("title", F.col("title").isNull() | (F.col("title") == "")),
        ("episodes", F.col("episodes") < 0),
        ("airing", F.col("_airing_text").isNotNull() & ~is_flag_word(F.col("_airing_text"))),
        (
            "score",
            F.col("_score_text").isNotNull()
            & (F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 10)),
        ),
    ]
    for name in ["scored_by", "rank_", "popularity", "members", "favorites"]:
        checks.append((name, F.col(name) < 0))
    checks.append(("year_", (F.col("year_") < 1900) | (F.col("year_") > 2100)))
    return [(name, F.coalesce(broken, F.lit(False))) for name, broken in checks]


def coerce_and_check(first: DataFrame) -> DataFrame:
    """Coerce flattened text to the clean batch's types and list each row's broken rules.

    Adds `errors` (broken rule names in rule order, empty when the row is valid)
    and `first_error` (null when valid). Text columns are never trimmed.
    """
    typed: list[Column] = [F.col("run_id"), F.col("page"), F.col("pos")]
    for name, dtype in CLEAN_COLUMNS:
        if name == "mal_id":
            typed.append(whole_number(F.col("mal_id"), "bigint").alias(name))
        elif name in INTEGER_COLUMNS:
            typed.append(whole_number(F.col(name)).alias(name))
        elif name in ("aired_from", "aired_to"):
            typed.append(date_prefix(F.col(name)).alias(name))
        elif name == "airing":
            typed.append(flag_value(F.col(name)).alias(name))
        elif name == "score":
            typed.append(score_number(F.col(name)).alias(name))
        else:
            typed.append(F.col(name).cast(dtype).alias(name))
    typed += [F.col("airing").alias("_airing_text"), F.col("score").alias("_score_text")]
    coerced = first.select(*typed)
    checks = _rule_checks(coerced)
    errors = F.filter(
        F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]),
        lambda e: e.isNotNull(),
    )
    return (
        coerced.withColumn("errors", errors)
        .withColumn("first_error", F.get(F.col("errors"), 0))
        .drop("_airing_text", "_score_text")
    )


def keyed_records(raw: DataFrame) -> DataFrame:
    """Flattened records with the key parsed to bigint (text keys must be whole numbers)."""
    flat = flatten_records(raw)
    return flat.withColumn("mal_id", whole_number(F.col("mal_id"), "bigint"))


def checked_rows(raw: DataFrame) -> DataFrame:
    """The first row per (run_id, mal_id) of raw records, coerced, with its broken rules."""
    return coerce_and_check(first_per_key(keyed_records(raw)))


def clean_batch(raw: DataFrame) -> DataFrame:
    """The clean catalogue batch of every run: one valid row per (run_id, mal_id).

    Columns are run_id followed by the 26 catalogue columns, score as a double.
    """
    return (
        checked_rows(raw)
        .filter(F.size("errors") == 0)
        .select("run_id", *[name for name, _ in CLEAN_COLUMNS])
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: each kept row that breaks a rule, with the first rule it breaks.

    Columns: run_id, mal_id, title as received, first_error (a rule column name).
    """
    return (
        checked_rows(raw)
        .filter(F.size("errors") > 0)
        .select("run_id", "mal_id", "title", "first_error")
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Per run: rows in, lost to null keys, lost to repeated keys, rejected, and out.

    Identical copies count once. The four parts add up to rows_in.
    """
    keyed = keyed_records(raw)
    positions = keyed.select("run_id", "page", "pos", "mal_id").distinct()
    per_key = positions.groupBy("run_id", "mal_id").count()
    landed = per_key.groupBy("run_id").agg(
        F.sum("count").alias("rows_in"),
        F.sum(F.when(F.col("mal_id").isNull(), F.col("count")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col("mal_id").isNotNull(), F.col("count") - 1).otherwise(0)).alias(
            "repeated_keys"
        ),
    )
    rejected = (
        coerce_and_check(first_per_key(keyed))
        .groupBy("run_id")
        .agg(F.count_if(F.size("errors") > 0).alias("rejected"))
    )
    out = landed.join(rejected, "run_id", "left").fillna(0, subset=["rejected"])
    return out.select(
        "run_id",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
        F.col("rejected").cast("bigint").alias("rejected"),
        (F.col("rows_in") - F.col("null_keys") - F.col("repeated_keys") - F.col("rejected"))
        .cast("bigint")
        .alias("rows_out"),
    )


# The same cleaning in plain SQL over a view `title_records`, used to test the
# operators in DuckDB. `checked` holds the first row per (run_id, mal_id), coerced,
# with the first broken rule in `first_error`.
_WHOLE = ("CASE WHEN TRY_CAST({c} AS DECIMAL(38,10)) = floor(TRY_CAST({c} AS DECIMAL(38,10))) "
          "THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,10)) AS INTEGER) END")
_NAMES = ("CASE WHEN {c} IS NULL OR len({c}) = 0 THEN NULL ELSE array_to_string("
          "list_filter(list_transform({c}, lambda x: x.name), lambda n: n IS NOT NULL AND n <> ''), ', ') END")
_DATE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")
_FLAGS = "'true','yes','on','t','y','1','false','no','off','f','n','0'"

CHECKED_ROWS_SQL = f"""
WITH f AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, mal_id ORDER BY page, pos) AS rn
        FROM title_records WHERE mal_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT run_id, mal_id, title, title_english, title_japanese, "type" AS type_,
        "source" AS source_, {_WHOLE.format(c='episodes')} AS episodes, status AS status_,
        CASE WHEN lower(airing) IN ('true','yes','on','t','y','1') THEN true
             WHEN lower(airing) IN ('false','no','off','f','n','0') THEN false END AS airing,
        {_DATE.format(c='aired."from"')} AS aired_from, {_DATE.format(c='aired."to"')} AS aired_to,
        duration, rating,
        CASE WHEN isfinite(TRY_CAST(score AS DOUBLE)) THEN TRY_CAST(score AS DOUBLE) END AS score,
        {_WHOLE.format(c='scored_by')} AS scored_by, {_WHOLE.format(c='"rank"')} AS rank_,
        {_WHOLE.format(c='popularity')} AS popularity, {_WHOLE.format(c='members')} AS members,
        {_WHOLE.format(c='favorites')} AS favorites, synopsis, {_WHOLE.format(c='"year"')} AS year_,
        season, {_NAMES.format(c='studios')} AS studios, {_NAMES.format(c='genres')} AS genres,
        {_NAMES.format(c='themes')} AS themes, {_NAMES.format(c='demographics')} AS demographics,
        airing AS airing_text, score AS score_text
      FROM f),
checked AS (SELECT *, CASE
        WHEN mal_id <= 0 THEN 'mal_id'
        WHEN title IS NULL OR title = '' THEN 'title'
        WHEN episodes < 0 THEN 'episodes'
        WHEN airing_text IS NOT NULL AND lower(airing_text) NOT IN ({_FLAGS}) THEN 'airing'
        WHEN score_text IS NOT NULL AND (score IS NULL OR score < 0 OR score > 10) THEN 'score'
        WHEN scored_by < 0 THEN 'scored_by'
        WHEN rank_ < 0 THEN 'rank_'
        WHEN popularity < 0 THEN 'popularity'
        WHEN members < 0 THEN 'members'
        WHEN favorites < 0 THEN 'favorites'
        WHEN year_ < 1900 OR year_ > 2100 THEN 'year_'
      END AS first_error FROM c)
"""

_CLEAN_SELECT = (
    "run_id, mal_id, title, title_english, title_japanese, type_, source_, episodes, status_, "
    "airing, aired_from, aired_to, duration, rating, score, scored_by, rank_, popularity, "
    "members, favorites, synopsis, year_, season, studios, genres, themes, demographics"
)

TITLE_BATCH_CLEAN_SQL = (
    CHECKED_ROWS_SQL + f"SELECT {_CLEAN_SELECT} FROM checked WHERE first_error IS NULL"
)

REJECTED_ROWS_QUARANTINE_SQL = (
    CHECKED_ROWS_SQL
    + "SELECT run_id, mal_id, title, first_error FROM checked WHERE first_error IS NOT NULL"
)

CLEANING_FUNNEL_SQL = CHECKED_ROWS_SQL + """,
p AS (SELECT DISTINCT run_id, page, pos, mal_id FROM title_records),
l AS (SELECT run_id, count(*) AS rows_in, count(*) FILTER (WHERE mal_id IS NULL) AS null_keys,
             count(*) FILTER (WHERE mal_id IS NOT NULL) - count(DISTINCT mal_id) AS repeated_keys
      FROM p GROUP BY run_id),
r AS (SELECT run_id, count(*) AS rejected FROM checked WHERE first_error IS NOT NULL GROUP BY run_id)
SELECT l.run_id, rows_in::BIGINT AS rows_in, null_keys::BIGINT AS null_keys,
       repeated_keys::BIGINT AS repeated_keys, coalesce(rejected, 0)::BIGINT AS rejected,
       (rows_in - null_keys - repeated_keys - coalesce(rejected, 0))::BIGINT AS rows_out
FROM l LEFT JOIN r USING (run_id)
"""

RECORD_FLATTEN_SQL = f"""
SELECT run_id, page, pos, mal_id, title, title_english, title_japanese, "type" AS type_,
       "source" AS source_, episodes, status AS status_, airing,
       aired."from" AS aired_from, aired."to" AS aired_to, duration, rating, score, scored_by,
       "rank" AS rank_, popularity, members, favorites, synopsis, "year" AS year_, season,
       {_NAMES.format(c='studios')} AS studios, {_NAMES.format(c='genres')} AS genres,
       {_NAMES.format(c='themes')} AS themes, {_NAMES.format(c='demographics')} AS demographics
FROM title_records
"""

QUARANTINE_RULE_COUNTS_SQL = (
    CHECKED_ROWS_SQL
    + "SELECT run_id, first_error, count(*)::BIGINT AS rejected FROM checked "
    "WHERE first_error IS NOT NULL GROUP BY run_id, first_error"
)

QUARANTINE_BY_WEEK_SQL = (
    CHECKED_ROWS_SQL
    + """, s AS (SELECT run_id, min(fetched_at) AS start FROM title_records GROUP BY run_id)
SELECT date_trunc('week', timezone('UTC', s.start))::DATE AS week, first_error,
       count(*)::BIGINT AS rejected, count(DISTINCT checked.run_id)::BIGINT AS runs
FROM checked JOIN s USING (run_id) WHERE first_error IS NOT NULL GROUP BY 1, 2"""
)
