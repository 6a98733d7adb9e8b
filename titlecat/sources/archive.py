"""An append-only archive of clean run batches, with append, replace and fail modes.

The archive is a folder of numbered segments, each written by one Spark job and
visible once it holds `_PUBLISHED`. Appending adds a segment and never copies
earlier ones. Replacing adds a segment marked as a new base; readers start from
the newest base, so older segments drop out of view without being deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.sources.versioned_table import PUBLISHED, list_children, mark, path_exists

ARCHIVE_MODES = ("append", "replace", "fail")
_SEGMENT = re.compile(r"^seg=(\d+)-(append|replace)$")


def segments(spark: SparkSession, path: str) -> list[tuple[int, str, str]]:
    """Complete segments as (number, kind, folder), oldest first."""
    found = []
    for name in list_children(spark, path):
        m = _SEGMENT.match(name)
        folder = f"{path.rstrip('/')}/{name}"
        if m and path_exists(spark, f"{folder}/{PUBLISHED}"):
            found.append((int(m.group(1)), m.group(2), folder))
    return sorted(found)


def archive_batches(batches: DataFrame, path: str, mode: str = "append",
                    order: str = "run_id") -> bool:
    """Write run batches to the archive at `path`; return whether anything was written.

    * append: add every batch in one segment (rows keep their `order` column, so
      the archive holds each batch as if appended in ascending order);
    * replace: keep only the batch with the greatest `order` value;
    * fail: refuse with FileExistsError when the archive already has data.

    Empty input writes nothing in every mode.
    """
    if mode not in ARCHIVE_MODES:
        raise ValueError(f"mode must be one of {ARCHIVE_MODES}, not {mode!r}")
    if mode == "replace":
        last = batches.agg(F.max(order)).scalar()
        batches = batches.filter(F.col(order) == last)
    return bulk_load(batches, path, mode)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's current rows: the newest base segment and every later one."""
    segs = segments(spark, path)
    if not segs:
        raise FileNotFoundError(f"no archive at {path}")
    base = max([i for i, (_, kind, _) in enumerate(segs) if kind == "replace"] + [0])
    return spark.read.parquet(*[folder for _, _, folder in segs[base:]])


LOAD_MODES = ("append", "replace", "fail")


def bulk_load(df: DataFrame, path: str, mode: str = "append") -> bool:
    """Load rows into the table at `path`; return whether anything was written.

    * append: add the rows as a new segment;
    * replace: the rows become the whole table (a new base segment);
    * fail: refuse with FileExistsError when the table already has data.

    Empty input is a no-op in every mode, so an empty replace never empties a table.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    spark = df.sparkSession
    if mode == "fail" and segments(spark, path):
        if df.isEmpty():
            return False
        raise FileExistsError(f"table {path} already exists")
    taken = [int(m.group(1)) for n in list_children(spark, path) if (m := _SEGMENT.match(n))]
    number = max(taken + [0]) + 1
    kind = "replace" if mode == "replace" else "append"
    folder = f"{path.rstrip('/')}/seg={number:012d}-{kind}"
    df.write.mode("errorifexists").parquet(folder)
    # The rows are worked out once, by the write; a segment without rows is never published.
    if spark.read.schema(df.schema).parquet(folder).isEmpty():
        return False
    mark(spark, folder)
    return True
