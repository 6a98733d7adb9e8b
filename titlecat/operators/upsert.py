"""Upserts into the keyed catalogue, and the checks and previews around them.

An upsert inserts new keys and overwrites the supplied columns of existing keys;
columns the batch does not carry keep their stored values, and an incoming null
does overwrite (a presence marker decides, not `coalesce`). Within a batch the
last row per key wins, by an order column. The merge is one full outer join of
two key-unique sides, so there is no skew on the join; the per-key reduction
before it is a map-side combined aggregate, so a key repeated across many
batches or runs costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlecat.functions.rounding import score_decimal, score_hundredths
from titlecat.operators.clean import CHECKED_ROWS_SQL, clean_batch
from titlecat.operators.constraints import require
from titlecat.schema import CATALOG_COLUMNS, CATALOG_NAMES, CATALOG_RULES, TableRules
from titlecat.sources.commit_log import Conflict
from titlecat.sources.keyed_table import KeyedTable


def last_per_key(batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The last row per key by `order` (a top-1 window, limited inside each task first)."""
    last = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        batch.withColumn("_last", F.row_number().over(last))
        .filter(F.col("_last") == 1)
        .drop("_last")
    )


def upsert(target: DataFrame, batch: DataFrame, key: str = "mal_id",
           order: list[str] | None = None) -> DataFrame:
    """Apply `batch` to `target` by `key` and return the resulting table (same schema).

    An empty batch returns `target` unchanged. A batch without the key column
    raises ValueError. Without `order`, a key that repeats within the batch fails the job.
    """
    if key not in batch.columns:
        raise ValueError(f"the batch has no key column {key!r}")
    supplied = [c for c in batch.columns if c in target.columns and c != key]
    if order:
        batch = last_per_key(batch, key, order)
    repeats = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    present = F.lit(True) if order else F.when(repeats & F.col(key).isNotNull(), F.raise_error(
        F.lit(f"a value of {key} repeats in the batch")).cast("boolean")).otherwise(F.lit(True))
    incoming = batch.select(
        F.col(key), present.alias("_in"),
        *[F.col(c).cast(target.schema[c].dataType).alias(f"_new_{c}") for c in supplied],
    )
    stored = target.withColumn("_stored", F.lit(True))
    merged = stored.join(incoming, key, "full_outer")
    cols: list[Column] = []
    for field in target.schema.fields:
        c = field.name
        if c == key:
            cols.append(F.col(key))
        elif c in supplied:
            cols.append(F.when(F.col("_in"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def upsert_into(table: KeyedTable, batch: DataFrame, order: list[str] | None = None,
                rules: TableRules = CATALOG_RULES, **notes) -> int | None:
    """Apply `batch` to a stored table and return the new version, None if the batch is empty.

    Reads the buckets of the batch's keys only and writes only the rows it changes. `batch` is read
    several times, so land it. All of it is refused with a ValueError if a merged row breaks the
    table's rules. If another writer was faster, the merge is made again on the new rows.
    """
    if batch.isEmpty():
        return None
    if table.key not in batch.columns:
        raise ValueError(f"the batch has no key column {table.key!r}")
    while True:
        version = max(table.versions())
        stored = table.read(version, batch.select(table.key))
        [change] = table.stage(upsert(stored, batch, table.key, order)).values()
        require(table.staged(change), rules)
        try:
            return table.commit(change, expected=version, **notes)
        except Conflict:
            continue


# Score batches -------------------------------------------------------------


def _batch_score(score: Column) -> Column:
    """A batch score rounded to hundredths; NaN counts as null."""
    return score_hundredths(F.when(~F.isnan(score), score))


def score_batch_gate(updates: DataFrame) -> DataFrame:
    """Per batch: rows, null titles, out-of-range scores, repeated keys, and `accepted`.

    A batch is refused whole when any title is null or any score, rounded to two
    decimals half away from zero from its shortest text, lies outside [0, 10].
    Infinite scores and those too large for a decimal are outside; NaN counts as null.
    Repeated keys never refuse a batch.
    """
    rounded = _batch_score(F.col("score"))
    per_key = updates.groupBy("batch_id", "mal_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("score").isNotNull() & ~F.isnan("score") & ~F.coalesce(
            rounded.between(0, 10), F.lit(False))).alias("bad_scores"),
    )
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("null_titles").cast("bigint").alias("null_titles"),
        F.sum("bad_scores").cast("bigint").alias("scores_out_of_range"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated_keys"),
    )
    return per_batch.withColumn(
        "accepted", (F.col("null_titles") == 0) & (F.col("scores_out_of_range") == 0)
    )


SCORE_BATCH_GATE_SQL = """
WITH u AS (SELECT *, CASE WHEN NOT isnan(score) THEN round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2) END AS r
           FROM score_updates)
SELECT batch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE title IS NULL)::BIGINT AS null_titles,
       count(*) FILTER (WHERE r < 0 OR r > 10)::BIGINT AS scores_out_of_range,
       (count(*) - count(DISTINCT mal_id))::BIGINT AS repeated_keys,
       count(*) FILTER (WHERE title IS NULL) = 0 AND count(*) FILTER (WHERE r < 0 OR r > 10) = 0
           AS accepted
FROM u GROUP BY batch_id
"""


def accepted_updates(updates: DataFrame, gate: DataFrame | None = None) -> DataFrame:
    """Rows of the batches the gate accepts (a semi join with one row per batch)."""
    ok = (score_batch_gate(updates) if gate is None else gate).filter("accepted").select("batch_id")
    return updates.join(ok, "batch_id", "left_semi")


def latest_scores(updates: DataFrame, gate: DataFrame | None = None) -> DataFrame:
    """The title and score that the accepted batches leave each key with.

    Applying accepted batches one after another, rows in seq order, leaves each key with its last
    row by (batch_id, seq), so all batches are applied in one merge. Scores are stored as
    decimal(4,2). `gate` is the landed `score_batch_gate`, if there is one.
    """
    rows = accepted_updates(updates, gate).select(
        "mal_id", "batch_id", "seq", "title", score_decimal(_nan_to_null(F.col("score"))).alias("score")
    )
    return last_per_key(rows, "mal_id", ["batch_id", "seq"]).select("mal_id", "title", "score")


def apply_score_batches(catalog: DataFrame, updates: DataFrame,
                        gate: DataFrame | None = None) -> DataFrame:
    """The catalogue after every accepted batch."""
    return upsert(catalog, latest_scores(updates, gate), "mal_id")


def _nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def score_batch_diff(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Per batch, compared alone with the stored catalogue: new, changed and unchanged keys."""
    rows = updates.select(
        "batch_id", "mal_id", "seq", "title", _batch_score(F.col("score")).alias("score")
    )
    per_batch = Window.partitionBy("batch_id", "mal_id").orderBy(F.col("seq").desc())
    latest = (
        rows.withColumn("_last", F.row_number().over(per_batch))
        .filter(F.col("_last") == 1)
        .select("batch_id", "mal_id", F.struct("seq", "title", "score").alias("_r"))
    )
    stored = catalog.select(
        "mal_id", F.lit(True).alias("_known"), F.col("title").alias("_title"),
        F.col("score").cast("decimal(38,2)").alias("_score"),
    )
    joined = latest.join(stored, "mal_id", "left")
    same = F.col("_r.title").eqNullSafe(F.col("_title")) & F.col("_r.score").eqNullSafe(F.col("_score"))
    return joined.groupBy("batch_id").agg(
        F.count_if(F.col("_known").isNull()).cast("bigint").alias("new_keys"),
        F.count_if(F.col("_known") & ~same).cast("bigint").alias("changed_keys"),
        F.count_if(F.col("_known") & same).cast("bigint").alias("unchanged_keys"),
    )


SCORE_BATCH_DIFF_SQL = """
WITH u AS (SELECT batch_id, mal_id, arg_max_null(title, seq) AS title,
                  arg_max_null(CASE WHEN NOT isnan(score) THEN round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2) END,
                          seq) AS score
           FROM score_updates GROUP BY batch_id, mal_id),
j AS (SELECT u.*, c.mal_id IS NOT NULL AS known,
             (u.title IS NOT DISTINCT FROM c.title AND u.score IS NOT DISTINCT FROM c.score) AS same
      FROM u LEFT JOIN title_catalog c USING (mal_id))
SELECT batch_id, count(*) FILTER (WHERE NOT known)::BIGINT AS new_keys,
       count(*) FILTER (WHERE known AND NOT same)::BIGINT AS changed_keys,
       count(*) FILTER (WHERE known AND same)::BIGINT AS unchanged_keys
FROM j GROUP BY batch_id
"""

CATALOG_UPSERT_SCORE_BATCHES_SQL = """
WITH g AS (SELECT batch_id FROM score_updates GROUP BY batch_id
           HAVING count(*) FILTER (WHERE title IS NULL) = 0
              AND count(*) FILTER (WHERE NOT isnan(score)
                                   AND (round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2) < 0
                                        OR round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2) > 10)) = 0),
a AS (SELECT u.* FROM score_updates u JOIN g USING (batch_id)),
l AS (SELECT mal_id, arg_max_null(title, (batch_id, seq)) AS title,
             arg_max_null(CASE WHEN NOT isnan(score) THEN round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2) END,
                     (batch_id, seq))::DECIMAL(4,2) AS score
      FROM a GROUP BY mal_id)
SELECT c.* REPLACE (l.title AS title, l.score AS score) FROM title_catalog c JOIN l USING (mal_id)
UNION ALL
SELECT c.* FROM title_catalog c WHERE mal_id NOT IN (SELECT mal_id FROM l)
UNION ALL
SELECT l.mal_id, l.title, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       l.score, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM l WHERE mal_id NOT IN (SELECT mal_id FROM title_catalog)
"""


# Replaying clean run batches ------------------------------------------------


def latest_batch_rows(batch: DataFrame) -> DataFrame:
    """For every key in any run's clean batch, its row from the greatest run_id.

    A top-1 window per key: Spark limits each key to its newest row inside every
    task before the shuffle, so a key seen in many runs sends one row per task,
    and the batch is read once.

    Columns: mal_id, run_id and the other 25 catalogue columns (score a double).
    """
    newest = Window.partitionBy("mal_id").orderBy(F.col("run_id").desc())
    return (
        batch.withColumn("_newest", F.row_number().over(newest))
        .filter(F.col("_newest") == 1)
        .select("mal_id", "run_id", *[c for c in CATALOG_NAMES if c != "mal_id"])
    )


def latest_clean_rows(records: DataFrame) -> DataFrame:
    """`latest_batch_rows` of the clean batches of raw records."""
    return latest_batch_rows(clean_batch(records))


def as_stored(rows: DataFrame, *carried: str) -> DataFrame:
    """Clean rows in the catalogue's stored types (score as rounded decimal(4,2)).

    `carried` names further columns to keep.
    """
    cols = [F.col(c) for c in carried]
    for name, dtype in CATALOG_COLUMNS:
        if name == "score":
            cols.append(score_decimal(F.col("score")).alias("score"))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return rows.select(*cols)


def refresh_catalog(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """The catalogue after replaying every run's clean batch in run order.

    Replaying in order leaves each key with its row from the greatest run that
    has it, so the replay is one reduction per key and one merge. Keys in no
    clean batch keep their stored row; no row is deleted.
    """
    return refresh_from_batches(catalog, clean_batch(records))


def refresh_from_batches(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """The catalogue after applying clean run batches (run_id + 26 columns) in run order."""
    winners = as_stored(latest_batch_rows(batches))
    return upsert(catalog.select(*CATALOG_NAMES), winners, "mal_id")


def refresh_diff(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """For every key a replay would write: 'new', 'changed' or 'unchanged', and the run."""
    latest = latest_clean_rows(records)
    stored_cols = [c for c in CATALOG_NAMES if c != "mal_id"]
    incoming = as_stored(latest, "run_id")
    stored = catalog.select(
        "mal_id", F.lit(True).alias("_known"),
        *[F.col(c).alias(f"_old_{c}") for c in stored_cols],
    )
    joined = incoming.join(stored, "mal_id", "left")
    same = F.lit(True)
    for c in stored_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("mal_id", "run_id", change.alias("change"))


# Replay results in plain SQL over `title_records` and `title_catalog`, for tests.
_WINNERS_SQL = CHECKED_ROWS_SQL + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mal_id ORDER BY run_id DESC) AS rk
                     FROM checked WHERE first_error IS NULL) WHERE rk = 1),
ws AS (SELECT w.* EXCLUDE (score), round(TRY_CAST(score::VARCHAR AS DECIMAL(38,18)), 2)::DECIMAL(4,2)
              AS score FROM w)
"""

_STORED_ORDER = ", ".join(CATALOG_NAMES)

CATALOG_REFRESH_FROM_RUNS_SQL = _WINNERS_SQL + f"""
SELECT {_STORED_ORDER} FROM ws
UNION ALL
SELECT {_STORED_ORDER} FROM title_catalog WHERE mal_id NOT IN (SELECT mal_id FROM ws)
"""

CATALOG_REFRESH_DIFF_SQL = _WINNERS_SQL + """
SELECT ws.mal_id, ws.run_id,
       CASE WHEN c.mal_id IS NULL THEN 'new'
            WHEN """ + " AND ".join(
    f"ws.{n} IS NOT DISTINCT FROM c.{n}" for n in CATALOG_NAMES if n != "mal_id"
) + """ THEN 'unchanged' ELSE 'changed' END AS change
FROM ws LEFT JOIN title_catalog c USING (mal_id)
"""
