"""One alert per failed run, as audit rows arrive.

A stateless filter written with Spark's file sink, whose commit log makes each
alert appear exactly once even when the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.operators.run_reports import error_head
from titlecat.schema import RUN_LOG_COLUMNS, STATUS_FAILED, struct_type
from titlecat.streaming.common import read_landing, run_until_done, start

RUN_LOG_SCHEMA = struct_type(RUN_LOG_COLUMNS)


def failed_run_alerts(runs: DataFrame) -> DataFrame:
    """Alert rows (id, start, error text, first error line) for failed runs."""
    return runs.filter(F.col("stato") == STATUS_FAILED).select(
        "id", "timestamp_inizio", "errore", error_head(F.col("errore")).alias("error_head")
    )


def start_failed_run_alerts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            available_now: bool = True, files_per_trigger: int = 1):
    """Start the alert stream from run-log files landing in `landing` into `sink`."""
    stream = read_landing(spark, landing, RUN_LOG_SCHEMA, files_per_trigger)
    writer = failed_run_alerts(stream).writeStream.format("parquet").option("path", sink)
    return start(writer.outputMode("append"), checkpoint, available_now)


def run_failed_run_alerts(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Process everything that has landed and return all alerts emitted so far."""
    run_until_done(start_failed_run_alerts(spark, landing, f"{out}/alerts", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/alerts")
