"""Snapshot jobs: raw and clean CSV snapshots per run, the newest snapshot, the CSV run log.

Each job writes to a new folder under the session's shared folder and returns
what it reads back, so the round trip itself is what the result shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from titlecat.operators.clean import TITLE_BATCH_CLEAN_SQL, clean_batch
from titlecat.schema import CLEAN_COLUMNS, NAME_LIST_FIELDS, struct_type
from titlecat.session import fresh_dir
from titlecat.sources import snapshots as snap
from titlecat.sources.tables import read_table

RAW_PREFIX = "anime_raw"
CLEAN_PREFIX = "anime_finito"

CLEAN_SNAPSHOT_SCHEMA = struct_type([("run_id", "bigint")] + CLEAN_COLUMNS)


def raw_as_text(records: DataFrame) -> DataFrame:
    """Raw records with nested values as compact JSON text (nulls kept, non-ASCII kept)."""
    keep_nulls = {"ignoreNullFields": "false"}
    cols = []
    for field in records.schema.fields:
        name = field.name
        if name == "aired" or name in NAME_LIST_FIELDS:
            cols.append(F.to_json(F.col(name), keep_nulls).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return records.select(*cols)


def run_starts(records: DataFrame, prefix: str) -> DataFrame:
    """One snapshot name per run of the records, from the run's first fetch time."""
    starts = records.groupBy("run_id").agg(F.min("fetched_at").alias("_start"))
    return starts.select("run_id", snap.snapshot_name(prefix, F.col("_start"), F.col("run_id"))
                         .alias(snap.SNAPSHOT_COLUMN))


def _landed_clean_batch(spark: SparkSession, records: DataFrame) -> DataFrame:
    """The clean batch written once to the shared folder, so that the snapshot writer's
    range sampling and its write read it instead of cleaning twice."""
    path = fresh_dir(spark, "clean-batch")
    clean_batch(records).write.parquet(path)
    return spark.read.parquet(path)


def raw_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's raw records to a CSV snapshot and read every snapshot back as text."""
    records = read_table(spark, root, "title_records")
    path = fresh_dir(spark, "raw-snapshots")
    snap.write_snapshots(raw_as_text(records), run_starts(records, RAW_PREFIX), path,
                         order=("page", "pos"))
    text_schema = StructType([StructField(c, StringType()) for c in records.columns])
    return snap.read_snapshots(spark, path, text_schema).drop(snap.SNAPSHOT_COLUMN)


def clean_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's clean batch to a CSV snapshot and read them back with their types."""
    records = read_table(spark, root, "title_records")
    path = fresh_dir(spark, "clean-snapshots")
    snap.write_snapshots(_landed_clean_batch(spark, records), run_starts(records, CLEAN_PREFIX),
                         path, order=("mal_id",))
    return snap.read_snapshots(spark, path, CLEAN_SNAPSHOT_SCHEMA).drop(snap.SNAPSHOT_COLUMN)


def latest_snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean snapshot that sorts last by its run's logged start, and load it."""
    records = read_table(spark, root, "title_records")
    runs = read_table(spark, root, "etl_runs")
    names = (
        records.select("run_id").distinct()
        .join(runs.select(F.col("id").alias("run_id"), "timestamp_inizio"), "run_id")
        .select("run_id", snap.snapshot_name(CLEAN_PREFIX, F.col("timestamp_inizio"),
                                             F.col("run_id")).alias(snap.SNAPSHOT_COLUMN))
    )
    newest = names.orderBy(F.col(snap.SNAPSHOT_COLUMN).desc()).limit(1)
    records = records.join(newest, "run_id", "left_semi")
    path = fresh_dir(spark, "clean-snapshots")
    snap.write_snapshots(_landed_clean_batch(spark, records), newest, path, order=("mal_id",))
    return snap.latest_snapshot(spark, path, CLEAN_SNAPSHOT_SCHEMA).drop("run_id")


def run_log_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the run log as a CSV audit log and read it back as text."""
    path = fresh_dir(spark, "run-log-csv")
    if not snap.append_run_log_csv(read_table(spark, root, "etl_runs"), path):
        raise OSError(f"could not write the run log CSV at {path}")
    return snap.read_run_log_csv(spark, path)


# What the snapshot round trips return, in plain SQL over the stored tables, for tests:
# the clean batches with empty text read back as null.
_CLEAN_READ_BACK = ", ".join(
    f"NULLIF({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in [("run_id", "bigint")] + CLEAN_COLUMNS
)

CLEAN_SNAPSHOT_EXPORT_SQL = f"SELECT {_CLEAN_READ_BACK} FROM ({TITLE_BATCH_CLEAN_SQL})"

LATEST_SNAPSHOT_READ_SQL = f"""
WITH latest AS (
  SELECT id FROM etl_runs WHERE id IN (SELECT run_id FROM title_records)
  ORDER BY strftime(timestamp_inizio, '%Y%m%d_%H%M%S') DESC, id DESC LIMIT 1)
SELECT * EXCLUDE (run_id) FROM ({CLEAN_SNAPSHOT_EXPORT_SQL})
WHERE run_id = (SELECT id FROM latest)
"""

RUN_LOG_CSV_EXPORT_SQL = """
SELECT strftime(timestamp_inizio, '%Y-%m-%d %H:%M:%S') AS timestamp_inizio,
       strftime(timestamp_fine, '%Y-%m-%d %H:%M:%S') AS timestamp_fine,
       durata_secondi::VARCHAR AS durata_secondi, record_estratti::VARCHAR AS record_estratti,
       record_trasformati::VARCHAR AS record_trasformati,
       record_caricati::VARCHAR AS record_caricati, NULLIF(stato, '') AS stato,
       NULLIF(errore, '') AS errore
FROM etl_runs
"""
