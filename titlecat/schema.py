"""Column names and types of the stored tables and the clean batch.

Stored column names follow the stored tables (`type_`, `rank_`, the
Italian run-log names); they are data, not code style.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 26 catalogue columns in table order, with their stored Spark types.
CATALOG_COLUMNS: list[tuple[str, str]] = [
    ("mal_id", "bigint"),
    ("title", "string"),
    ("title_english", "string"),
    ("title_japanese", "string"),
    ("type_", "string"),
    ("source_", "string"),
    ("episodes", "int"),
    ("status_", "string"),
    ("airing", "boolean"),
    ("aired_from", "date"),
    ("aired_to", "date"),
    ("duration", "string"),
    ("rating", "string"),
    ("score", "decimal(4,2)"),
    ("scored_by", "int"),
    ("rank_", "int"),
    ("popularity", "int"),
    ("members", "int"),
    ("favorites", "int"),
    ("synopsis", "string"),
    ("year_", "int"),
    ("season", "string"),
    ("studios", "string"),
    ("genres", "string"),
    ("themes", "string"),
    ("demographics", "string"),
]

CATALOG_NAMES: list[str] = [name for name, _ in CATALOG_COLUMNS]

# The clean batch carries the score as a double; it becomes decimal(4,2) when stored.
CLEAN_COLUMNS: list[tuple[str, str]] = [
    (name, "double" if name == "score" else dtype) for name, dtype in CATALOG_COLUMNS
]

# Raw field -> catalogue column, for the fields that are renamed when flattened.
RENAMED_FIELDS: dict[str, str] = {
    "type": "type_",
    "source": "source_",
    "status": "status_",
    "rank": "rank_",
    "year": "year_",
}

# Scalar raw fields, in catalogue order, kept as text until coerced.
RAW_SCALAR_FIELDS: list[str] = [
    "title", "title_english", "title_japanese", "type", "source", "episodes",
    "status", "airing", "duration", "rating", "score", "scored_by", "rank",
    "popularity", "members", "favorites", "synopsis", "year", "season",
]

# Name lists joined into ", "-separated text.
NAME_LIST_FIELDS: list[str] = ["studios", "genres", "themes", "demographics"]

# Columns that become nullable integers during cleaning (catalogue names).
INTEGER_COLUMNS: list[str] = [
    "episodes", "scored_by", "rank_", "popularity", "members", "favorites", "year_",
]

# The nine numeric catalogue columns profiled by the summaries (airing excluded).
NUMERIC_COLUMNS: list[str] = [
    "mal_id", "episodes", "score", "scored_by", "rank_", "popularity", "members",
    "favorites", "year_",
]

# Shape of one raw record as landed, with every scalar read as text.
RAW_RECORD_DDL = (
    "mal_id string, title string, title_english string, title_japanese string, "
    "type string, source string, episodes string, status string, airing string, "
    "aired struct<`from`: string, `to`: string>, duration string, rating string, "
    "score string, scored_by string, rank string, popularity string, members string, "
    "favorites string, synopsis string, year string, season string, "
    "studios array<struct<name: string>>, genres array<struct<name: string>>, "
    "themes array<struct<name: string>>, demographics array<struct<name: string>>"
)

# Run log columns in table order.
RUN_LOG_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("timestamp_inizio", "timestamp_ntz"),
    ("timestamp_fine", "timestamp_ntz"),
    ("durata_secondi", "decimal(10,1)"),
    ("record_estratti", "bigint"),
    ("record_trasformati", "bigint"),
    ("record_caricati", "bigint"),
    ("stato", "string"),
    ("errore", "string"),
]

RUN_LOG_NAMES: list[str] = [name for name, _ in RUN_LOG_COLUMNS]

# Run status values of the run log: success and failure.
STATUS_SUCCESS = "SUCCESSO"
STATUS_FAILED = "FALLITO"


@dataclass(frozen=True)
class TableRules:
    """What a stored table demands: types, its key, required columns, defaults and checks.

    `checks` are SQL conditions by name; a null result passes.
    """

    columns: list[tuple[str, str]]
    key: str
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    checks: dict[str, str] = field(default_factory=dict)


CATALOG_RULES = TableRules(CATALOG_COLUMNS, "mal_id", ("title",),
                           checks={"score in range": "score BETWEEN 0 AND 10"})
RUN_LOG_RULES = TableRules(
    RUN_LOG_COLUMNS, "id", ("timestamp_inizio", "timestamp_fine", "stato"),
    {"record_estratti": 0, "record_trasformati": 0, "record_caricati": 0},
    {"known stato": f"stato IN ('{STATUS_SUCCESS}', '{STATUS_FAILED}')"})


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for a list of (name, type) pairs."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def _spark_type(dtype: str):
    from pyspark.sql import types as T

    simple = {
        "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
        "boolean": T.BooleanType(), "date": T.DateType(), "double": T.DoubleType(),
        "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
    }
    if dtype in simple:
        return simple[dtype]
    if dtype.startswith("decimal("):
        precision, scale = dtype[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unsupported type {dtype}")


def struct_type(columns: list[tuple[str, str]]):
    """A StructType for (name, type) pairs, built without a running session."""
    from pyspark.sql import types as T

    return T.StructType([T.StructField(name, _spark_type(dtype)) for name, dtype in columns])
