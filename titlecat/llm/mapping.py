"""Adding a column that Python code makes from another one, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows converted before they leave: results can take far more memory than their input.
ROWS_AT_ONCE = 256


def _value(cell: pa.Scalar):
    """Lists come as numpy arrays, since an Arrow object for each element costs far more."""
    if isinstance(cell, pa.ListScalar) and cell.is_valid:
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()


def map_column(df: DataFrame, column: str, out: str, kind: T.DataType, arrow: pa.DataType,
               convert: Callable) -> DataFrame:
    """`df` with `out`, which `convert` makes from `column`, in place of any such column."""
    kept = [c for c in df.columns if c != out]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = pa.array([convert(_value(v)) for v in part.column(len(kept))], arrow)
                yield pa.record_batch([*part.columns[:len(kept)], values], names=[*kept, out])

    schema = df.select(*kept).schema.add(out, kind)
    return df.select(*kept, F.col(column).alias("_in")).mapInArrow(run, schema)
