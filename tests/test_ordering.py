"""Distributed numbering and bucketed lag against plain window results on built rows."""

from __future__ import annotations
from pyspark.sql import functions as F
from titlecat.operators.ordering import ordered_position, top_k_with_position


def test_ordered_position_on_empty_and_single_partition(spark):
    empty = spark.createDataFrame([], "k int")
    assert ordered_position(empty, [F.col("k")]).collect() == []
    one = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = sorted((r.position, r.k) for r in ordered_position(one, [F.col("k")], num_partitions=1)
                 .collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_ordered_position_with_nulls_first(spark):
    rows = [(None,), (5,), (None,), (1,)]
    df = spark.createDataFrame(rows, "k int").withColumn("id", F.monotonically_increasing_id())
    got = sorted(ordered_position(df, [F.col("k").asc_nulls_first(), F.col("id")],
                                  num_partitions=3).collect(), key=lambda r: r.position)
    assert [r.k for r in got] == [None, None, 1, 5]


def test_top_k_keeps_fewer_rows_when_short(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    got = top_k_with_position(df, [F.col("k").desc()], 10).collect()
    assert [(r.position, r.k) for r in got] == [(1, 2), (2, 1)]


def test_ordered_position_spreads_one_hot_value(spark):
    df = spark.range(0, 6000).select(F.lit(7).alias("k"), F.col("id"))
    got = ordered_position(df, [F.col("k"), F.col("id")], num_partitions=6)
    parts = got.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    assert len(parts) > 1
    rows = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 6001))
    assert [r.id for r in rows] == list(range(6000))


def test_every_position_once_on_large_wide_rows(spark):
    df = spark.range(400_000).select(
        F.xxhash64("id").alias("k"), "id", F.concat(F.lit("extra "), "id").alias("wide"))
    placed = ordered_position(df, [F.col("k"), F.col("id")]).drop("wide")
    row = placed.agg(F.countDistinct("position").alias("n"), F.min("position").alias("low"),
                     F.max("position").alias("high")).first()
    assert tuple(row) == (400_000, 1, 400_000)
