"""Name lists: joining nested `{name}` lists into text and splitting that text into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the joined name lists stored in the catalogue: comma and one space.
NAME_SEPARATOR = ", "


def join_names(items: Column) -> Column:
    """Join the non-null, non-empty `name` values of an array of structs with ", ".

    Order and repeats are kept. A null or empty array gives null; a non-empty array
    with no usable name gives "".
    """
    names = F.filter(
        F.transform(items, lambda item: item.getField("name")),
        lambda n: n.isNotNull() & (n != ""),
    )
    return F.when(items.isNotNull() & (F.size(items) > 0), F.array_join(names, NAME_SEPARATOR))


def name_tokens(joined: Column) -> Column:
    """Split joined name text on exactly ", " and trim U+0020 spaces from each token.

    Null gives null and "" gives no token; a name that itself holds ", " yields two
    tokens. Empty tokens from other text (such as "a, ") are kept.
    """
    parts = F.split(joined, NAME_SEPARATOR, -1)
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(
        F.transform(parts, lambda t: F.trim(t))
    )
