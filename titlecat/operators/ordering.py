"""Numbering rows in a global order without pulling them into one task.

`ordered_position` range-partitions and sorts the rows and lands them once with
their partition and place, so that counts and numbers come from the same rows.
Each partition's count becomes an offset (one small row per partition, so the
broadcast is bounded by the partition count, not the data), and every row gets
its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlecat.session import fresh_dir


def ordered_position(df: DataFrame, order: list[Column], name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add `name`, the 1-based place of each row in `order` (ties broken arbitrarily).

    Give a total order (end with a unique column) for a deterministic numbering.
    Without `num_partitions`, adaptive execution sizes the partitions.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    sorted_rows = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    path = fresh_dir(spark, "ordered")
    sorted_rows.write.parquet(path)
    indexed = spark.read.schema(sorted_rows.schema).parquet(path)
    counts = indexed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = indexed.join(F.broadcast(offsets.drop("_n")), "_part")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("bigint")
    ).drop("_part", "_row", "_first_row", "_offset")


def top_k_with_position(df: DataFrame, order: list[Column], k: int,
                        name: str = "position") -> DataFrame:
    """The first `k` rows in `order` with their 1-based place (planned as a top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
