"""The weekly run success rate, kept up to date as audit rows arrive.

A streaming aggregation by week keeps its counts in the state store (the
checkpoint). Late and backfilled rows still land in their week, so no
watermark drops them; the state holds one row per week, which stays small.
Each micro-batch's updated weeks are merged into a versioned result table;
the updates carry whole counts, so replaying a batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.functions.rounding import percent_half_away
from titlecat.functions.timeparts import week_start_ntz
from titlecat.operators.upsert import upsert
from titlecat.schema import RUN_LOG_COLUMNS, STATUS_FAILED, STATUS_SUCCESS, struct_type
from titlecat.sources.versioned_table import VersionedTable
from titlecat.streaming.common import read_landing, run_until_done, start

RUN_LOG_SCHEMA = struct_type(RUN_LOG_COLUMNS)


def weekly_counts(runs: DataFrame) -> DataFrame:
    """Runs, successes and failures per Monday-based week."""
    return runs.groupBy(week_start_ntz(F.col("timestamp_inizio")).alias("settimana")).agg(
        F.count(F.lit(1)).alias("numero_run"),
        F.count_if(F.col("stato") == STATUS_SUCCESS).alias("successi"),
        F.count_if(F.col("stato") == STATUS_FAILED).alias("fallimenti"),
    )


def _merge_into(result: VersionedTable):
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if result.exists():
            merged = upsert(result.read(), batch, "settimana")
        else:
            merged = batch
        result.write(merged)

    return merge


def start_run_health(spark: SparkSession, landing: str, result_path: str, checkpoint: str,
                     available_now: bool = True, files_per_trigger: int = 1):
    """Start the weekly counts stream over run-log files landing in `landing`."""
    stream = read_landing(spark, landing, RUN_LOG_SCHEMA, files_per_trigger)
    writer = weekly_counts(stream).writeStream.outputMode("update").foreachBatch(
        _merge_into(VersionedTable(spark, result_path))
    )
    return start(writer, checkpoint, available_now)


def read_run_health(spark: SparkSession, result_path: str) -> DataFrame:
    """The current weekly counts with the success percentage (halves away from zero)."""
    table = VersionedTable(spark, result_path)
    if not table.exists():
        empty = "settimana timestamp_ntz, numero_run bigint, successi bigint, fallimenti bigint"
        counts = spark.createDataFrame([], empty)
    else:
        counts = table.read()
    return counts.select(
        "settimana", "numero_run", "successi", "fallimenti",
        percent_half_away(F.col("successi"), F.col("numero_run")).alias("tasso_successo_pct"),
    )


def run_run_health(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Process everything that has landed and return the weekly success rates."""
    run_until_done(start_run_health(spark, landing, f"{out}/result", f"{out}/checkpoint"))
    return read_run_health(spark, f"{out}/result")
