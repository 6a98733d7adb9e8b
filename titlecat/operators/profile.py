"""Column profiles of a table: presence, numeric summaries, missing values, histograms.

Every profile is one aggregate pass over the table (partial aggregation on each
task, one small final merge) followed by an unpivot of the single result row,
so the work is independent of how many columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from titlecat.functions.rounding import percent_half_even
from titlecat.operators.quantiles import column_quantiles
from titlecat.schema import NUMERIC_COLUMNS


def _unpivot(row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row holding `<i>_<field>` columns into one row per name."""
    entries = [
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"`{i}_{field}`").alias(field) for field in fields])
        for i, name in enumerate(names)
    ]
    return row.select(F.inline(F.array(*entries)))


def column_overview(df: DataFrame) -> DataFrame:
    """One row per column: its name, its Spark type in short form and its non-null count."""
    names = df.columns
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"{i}_non_null") for i, c in enumerate(names)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"{i}_non_null").alias("non_null"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _missing(df: DataFrame, name: str, empty_as_missing: bool) -> Column:
    c = F.col(f"`{name}`")
    is_text = isinstance(df.schema[name].dataType, StringType)
    if is_text and empty_as_missing:
        return c.isNull() | (c == "")
    return c.isNull()


def missing_values(df: DataFrame, empty_as_missing: bool = True) -> DataFrame:
    """Per column: values missing (null, or "" for text) and their share, halves to even."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c, empty_as_missing)).alias(f"{i}_mancanti")
          for i, c in enumerate(names)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{i}_mancanti").cast("bigint").alias("mancanti"),
            percent_half_even(F.col(f"{i}_mancanti"), F.col("_rows")).alias("percentuale"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries))).orderBy(F.col("mancanti").desc())


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Moments come from one aggregate pass; quartiles from narrowing each column to the values near
    them, so nothing is sorted and no task buffers a column's distinct values.
    """
    columns = columns or NUMERIC_COLUMNS
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{i}_count"),
            F.avg(x).alias(f"{i}_mean"),
            F.stddev_samp(x).alias(f"{i}_std"),
            F.min(x).alias(f"{i}_min"),
            F.max(x).alias(f"{i}_max"),
        ]
    moments = _unpivot(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    q = column_quantiles(df, columns, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM title_catalog"""
    for c in NUMERIC_COLUMNS
)


def approx_numeric_summary(df: DataFrame, columns: list[str] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """As `numeric_summary` without the deviation, with quartiles from a mergeable sketch.

    `percentile_approx` keeps a fixed-size summary per task, so memory does not
    grow with distinct values; its rank error is about 1/accuracy of the count.
    """
    columns = columns or NUMERIC_COLUMNS
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{i}_count"),
            F.avg(x).alias(f"{i}_mean"),
            F.min(x).alias(f"{i}_min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{i}_q"),
            F.max(x).alias(f"{i}_max"),
        ]
    row = df.agg(*aggs)
    for i, _ in enumerate(columns):
        row = (
            row.withColumn(f"{i}_p25", F.col(f"{i}_q")[0])
            .withColumn(f"{i}_p50", F.col(f"{i}_q")[1])
            .withColumn(f"{i}_p75", F.col(f"{i}_q")[2])
        )
    return _unpivot(row, columns, ["count", "mean", "min", "p25", "p50", "p75", "max"])


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of non-null values in `bins` equal-width bins from the minimum to the maximum.

    Bins are half-open except the last, which holds the maximum; a constant column
    is widened to +-0.5. The bounds are scalar subqueries and empty bins come from
    a left join with a `bins`-row range, so nothing is cross-joined or collected.
    No value gives no rows.
    """
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    mn = bounds.select("mn").scalar()
    mx = bounds.select("mx").scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn)
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx)
    width = (hi - lo) / F.lit(float(bins))
    # The bin is the number of edges lo + k*w (k = 1..bins-1) at or below x. Edges
    # grow with k, so it is the division's floor corrected by at most one step
    # where rounding put x on the wrong side of an edge.
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / F.col("_w")), F.lit(0)),
                    F.lit(bins - 1))
    index = (
        F.when((F.col("_g") < bins - 1) & (F.col("x") >= (F.col("_lo") + (F.col("_g") + 1) * F.col("_w"))), F.col("_g") + 1)
        .when((F.col("_g") > 0) & (F.col("x") < F.col("_lo") + F.col("_g") * F.col("_w")), F.col("_g") - 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        values.withColumn("_lo", lo)
        .withColumn("_w", width)
        .withColumn("_g", guess.cast("int"))
        .groupBy(index.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.filter(mn.isNotNull())
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def score_histogram(catalog: DataFrame) -> DataFrame:
    """The catalogue's score histogram in 30 bins."""
    return histogram(catalog, "score", 30)


SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT score::DOUBLE AS x FROM title_catalog WHERE score IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v
      HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 30.0 AS w FROM b),
idx AS (SELECT (SELECT count(*) FROM range(1, 30) k(k) WHERE v.x >= w.lo + k.k * w.w) AS bin
        FROM v, w)
SELECT g.bin::INT AS bin, w.lo + g.bin * w.w AS bin_lo, w.lo + (g.bin + 1) * w.w AS bin_hi,
       (SELECT count(*) FROM idx WHERE idx.bin = g.bin)::BIGINT AS n
FROM range(0, 30) g(bin), w
"""


def constraint_audit(catalog: DataFrame, key: str = "mal_id") -> DataFrame:
    """One row checking the store's constraints: key present and unique, title present,
    score within [0, 10]; `valid` is true when all four counts are 0.

    Duplicate keys are counted with a partial aggregate per key, then summed.
    """
    per_key = (
        catalog.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))
    )
    counts = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 10)))
        .alias("scores_out_of_range"),
    )
    dup = per_key.select("duplicate_keys").scalar()
    return counts.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        dup.cast("bigint").alias("duplicate_keys"),
        F.col("null_titles").cast("bigint").alias("null_titles"),
        F.col("scores_out_of_range").cast("bigint").alias("scores_out_of_range"),
        ((F.col("null_keys") == 0) & (dup == 0) & (F.col("null_titles") == 0)
         & (F.col("scores_out_of_range") == 0)).alias("valid"),
    )


CATALOG_CONSTRAINT_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE mal_id IS NULL)::BIGINT AS null_keys,
       (SELECT count(*) FROM (SELECT mal_id FROM title_catalog WHERE mal_id IS NOT NULL
                              GROUP BY mal_id HAVING count(*) > 1))::BIGINT AS duplicate_keys,
       count(*) FILTER (WHERE title IS NULL)::BIGINT AS null_titles,
       count(*) FILTER (WHERE score < 0 OR score > 10)::BIGINT AS scores_out_of_range,
       (count(*) FILTER (WHERE mal_id IS NULL) = 0
        AND (SELECT count(*) FROM (SELECT mal_id FROM title_catalog WHERE mal_id IS NOT NULL
                                   GROUP BY mal_id HAVING count(*) > 1)) = 0
        AND count(*) FILTER (WHERE title IS NULL) = 0
        AND count(*) FILTER (WHERE score < 0 OR score > 10) = 0) AS valid
FROM title_catalog
"""


def require_valid_catalog(catalog: DataFrame) -> None:
    """Raise ValueError when a catalogue breaks the store's constraints (the write gate)."""
    row = constraint_audit(catalog).first()
    if not row.valid:
        raise ValueError(f"catalogue breaks the store's constraints: {row.asDict()}")
