"""Exact quantiles that need no per-group buffer of values.

`percentile` keeps every distinct value of a group in one aggregation buffer,
so a large or hot group must fit in one task's memory. Here the values are
sorted once across the cluster (`ordered_position` over group and value), each
group's first position and size come from a small aggregate, and only the rows
at the ranks a quantile needs are picked back out by position. The result is
the linear interpolation between closest ranks (for 1, 2, 3, 4 the quartiles
are 1.75, 2.5 and 3.25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlecat.operators.ordering import ordered_position
from titlecat.session import landed


# Rank error of the sketch that brackets a quantile, as a part of the count.
SKETCH_ACCURACY = 10_000


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     names: list[str]) -> DataFrame:
    """(column_name, a column per quantile) for numeric columns, without sorting them.

    One pass sketches each column, whose bounded rank error gives a narrow range of values around
    each quantile. A second pass counts the values below each range and the distinct ones inside it,
    so that only those, a few in ten thousand, are put in order to find the exact ranks. Of the
    values outside, the nearest is kept, since a range of few values may end one rank early.
    """
    margin = 3 / SKETCH_ACCURACY
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketch = landed(df.agg(*[F.percentile_approx(F.col(c).cast("double"), ends, SKETCH_ACCURACY)
                             .alias(str(i)) for i, c in enumerate(columns)]), "sketch")
    low = lambda i, q: sketch.select(F.col(str(i))[2 * q]).scalar()
    high = lambda i, q: sketch.select(F.col(str(i))[2 * q + 1]).scalar()
    ranges = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c).cast("double").alias("v"),
                 low(i, q).alias("lo"), high(i, q).alias("hi"))
        for i, c in enumerate(columns) for q in range(len(probs))])
    inside = F.when(F.col("v") >= F.col("lo"), F.col("v"))
    counts = (df.select(F.inline(ranges)).where("v IS NOT NULL")
              .groupBy("column_name", "q", F.when(F.col("v") > F.col("hi"), float("inf"))
                       .otherwise(inside).alias("place"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
              .withColumn("v", F.when(F.col("place").isNull(), F.col("most")).otherwise(F.col("least"))))
    in_order = Window.partitionBy("column_name", "q").orderBy(F.col("place").asc_nulls_first())
    placed = counts.select("*", F.sum("n").over(in_order).alias("upto"),
                           F.sum("n").over(Window.partitionBy("column_name", "q")).alias("total"))
    share = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("q") + 1)
    rank = (F.col("total") - 1) * share
    at = lambda r: F.max(F.when((r < F.col("upto")) & (r >= F.col("upto") - F.col("n")), F.col("v")))
    found = placed.groupBy("column_name", "q").agg(
        at(F.floor(rank)).alias("lo"), at(F.ceil(rank)).alias("hi"),
        F.max(rank - F.floor(rank)).alias("part"))
    value = F.col("lo") + F.when(F.col("part") > 0, F.col("part") * (F.col("hi") - F.col("lo"))).otherwise(0)
    return found.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, value)).alias(name) for q, name in enumerate(names)])


def exact_quantiles(df: DataFrame, groups: list[str], value: Column | str,
                    probs: list[float], names: list[str]) -> DataFrame:
    """One row per group with at least one non-null value: a column per quantile in `names`.

    Groups may be null; a null group is a group of its own.
    """
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*groups, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v").asc()]
    placed = ordered_position(values, order, "_pos").select(*groups, "_pos", "_v")
    sizes = placed.groupBy(*groups).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    wanted = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit("lo").alias("side"),
                               (F.col("_start") + lo).alias("_pos"), (h - lo).alias("frac")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit("hi").alias("side"),
                               (F.col("_start") + hi).alias("_pos"), (h - lo).alias("frac")))
    needs = sizes.select(*groups, F.inline(F.array(*wanted)))
    picked = needs.join(placed.select("_pos", "_v"), "_pos")
    ends = picked.groupBy(*groups, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("frac").alias("_frac"),
    )
    interpolated = ends.select(
        *groups, "q", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("_x")
    )
    return interpolated.groupBy(*groups).agg(
        *[F.max(F.when(F.col("q") == i, F.col("_x"))).alias(name) for i, name in enumerate(names)]
    )
