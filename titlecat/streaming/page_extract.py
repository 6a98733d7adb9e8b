"""Raw records from API pages as the pages land.

Each micro-batch appends its landed rows (partitioned by run) and re-walks only
the runs it touched, over all of their landed rows so far; rows of other runs
are not read. A page is walked
only when it and every earlier page of its run are settled, so a page's
records are emitted once its place in the walk is final. Records already
emitted for a (run, page) are never emitted again: a replayed micro-batch
finds them and adds nothing, and identical landed copies are counted once.
Once every row has landed, the emitted records equal the batch extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.schema import struct_type
from titlecat.sources.landed_pages import DEFAULT_MAX_PAGES, extract_records
from titlecat.sources.versioned_table import path_exists
from titlecat.streaming.common import only_runs_of, read_landing, run_until_done, start

PAGES_SCHEMA = struct_type([
    ("run_id", "bigint"), ("page", "int"), ("attempt", "int"), ("fetched_at", "timestamp"),
    ("http_status", "int"), ("body", "string"), ("error", "string"),
])
RECORDS_SCHEMA = struct_type([
    ("run_id", "bigint"), ("page", "int"), ("pos", "int"), ("mal_id", "bigint"),
    ("record", "string"),
])


def _emit_settled_pages(spark: SparkSession, out: str, max_pages: int):
    landed_path, records_path = f"{out}/landed", f"{out}/records"

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (batch.repartitionByRange("run_id", "page", "attempt").write.mode("append")
         .partitionBy("run_id").parquet(landed_path))
        of_touched_runs = only_runs_of(batch)
        pages = of_touched_runs(spark.read.schema(PAGES_SCHEMA).parquet(landed_path))
        records = extract_records(pages, max_pages, settled_only=True).select(
            *[F.col(f.name).cast(f.dataType) for f in RECORDS_SCHEMA])
        if path_exists(spark, records_path):
            done = of_touched_runs(spark.read.schema(RECORDS_SCHEMA).parquet(records_path))
            records = records.join(done.select("run_id", "page").distinct(), ["run_id", "page"],
                                   "left_anti")
        records.write.mode("append").partitionBy("run_id").parquet(records_path)

    return process


def start_page_extract(spark: SparkSession, landing: str, out: str,
                       max_pages: int = DEFAULT_MAX_PAGES, available_now: bool = True,
                       files_per_trigger: int = 1):
    """Start extracting records from page files landing in `landing`; state lives in `out`."""
    stream = read_landing(spark, landing, PAGES_SCHEMA, files_per_trigger)
    writer = stream.writeStream.foreachBatch(_emit_settled_pages(spark, out, max_pages))
    return start(writer, f"{out}/checkpoint", available_now)


def read_emitted(spark: SparkSession, out: str) -> DataFrame:
    """Every record emitted so far."""
    path = f"{out}/records"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).select(*RECORDS_SCHEMA.names)


def run_page_extract(spark: SparkSession, landing: str, out: str,
                     max_pages: int = DEFAULT_MAX_PAGES, files_per_trigger: int = 1) -> DataFrame:
    """Process everything that has landed and return the records emitted so far."""
    run_until_done(start_page_extract(spark, landing, out, max_pages,
                                      files_per_trigger=files_per_trigger))
    return read_emitted(spark, out)
