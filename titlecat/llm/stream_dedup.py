"""Exact duplicates of texts, found by a stream that never forgets a text.

The stream keeps one state row per digest, on disk and without expiry: how many texts had it, and
the id and place (file and row) of the one that stays, the greatest id so far. New files of the
folder only touch the digests they hold. A digest alone decides nothing: every text is compared in
full with the one that stays, which is read back from its place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.session import fresh_dir, landed
from titlecat.sources.tables import table_path

# State lives on disk; space is not reserved ahead, which would take megabytes per partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(files: DataFrame, id_col: str, text_col: str, digest: Callable) -> DataFrame:
    """Digest and text of each row, with its id and place as `row`. A null text is an empty one."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.row_index").alias("at"))
    return files.select(digest(text).alias("digest"), row.alias("row"), text.alias("text"))


def take_in(spark: SparkSession, path: str, store: str, id_col: str = "doc_id",
            text_col: str = "text", digest: Callable[[Column], Column] = sha256,
            files_at_once: int | None = None) -> None:
    """Stream the Parquet files under `path` that `store` has not seen into its state.

    The digests that changed are added to `store`/changes. A batch that is run again after a
    failure starts from the state before it and adds the same rows.
    """
    # A stream takes a single file only by a pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    known = _rows(reader.parquet(pattern), id_col, text_col, digest).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("row").alias("stays"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (known.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{store}/checkpoint")
                 .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(
                     f"{store}/changes")).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def decisions(spark: SparkSession, path: str, store: str, id_col: str = "doc_id",
              text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, digest, keep_id, group_size, kept) of every row taken in from `path`.

    Of rows with equal texts the greatest id stays; of rows with equal ids too, one. Texts that only
    share a digest are grouped by the whole text instead.
    """
    changes = spark.read.parquet(f"{store}/changes")
    # Counts only grow, so the row with the greatest count is a digest's latest.
    latest = landed(changes.groupBy("digest").agg(
        F.max(F.struct("copies", "stays")).alias("g")).select("digest", "g.*"), "digests")
    rows = _rows(spark.read.parquet(path), id_col, text_col, digest).join(latest, "digest")
    stays = F.col("row").eqNullSafe(F.col("stays"))
    rows = landed(rows.select("digest", "row", "copies", "stays", stays.alias("kept"),
                              F.when(F.col("copies") > 1, F.col("text")).alias("text")), "texts")
    first = rows.where("kept AND copies > 1").select("digest", F.col("text").alias("kept_text"))
    equal = F.col("text") == F.col("kept_text")
    checked = landed(rows.where("NOT kept").join(first, "digest").select(
        "digest", "row", "copies", "stays", F.when(~equal, F.col("text")).alias("other")), "checked")
    others = landed(checked.where("other IS NOT NULL").groupBy("digest", "other").agg(
        F.count(F.lit(1)).alias("size"), F.max("row").alias("stays")), "other-texts")
    fewer = others.groupBy("digest").agg(F.sum("size").alias("fewer"))
    alike = rows.where("kept").select("digest", "row", "copies", "stays").unionByName(
        checked.where("other IS NULL").drop("other")).join(fewer, "digest", "left").select(
        "digest", "row", (F.col("copies") - F.coalesce("fewer", F.lit(0))).alias("size"), "stays")
    apart = checked.where("other IS NOT NULL").drop("copies", "stays").join(
        others, ["digest", "other"]).select("digest", "row", "size", "stays")
    return alike.unionByName(apart).select(
        F.col("row.id").alias(id_col), "digest", F.col("stays.id").alias("keep_id"),
        F.col("size").alias("group_size"), F.col("row").eqNullSafe(F.col("stays")).alias("kept"))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    path, store = table_path(root, "documents"), fresh_dir(spark, "known-texts")
    take_in(spark, path, store)
    return decisions(spark, path, store).withColumnRenamed("digest", "text_sha256")
