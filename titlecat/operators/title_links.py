"""Credits of each title, and titles that the catalogue holds under more than one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlecat.functions.names import name_tokens
from titlecat.operators.clean import checked_rows
from titlecat.operators.components import connected_components
from titlecat.operators.upsert import last_per_key
from titlecat.schema import NAME_LIST_FIELDS

TITLE_FIELDS = ["title", "title_english", "title_japanese"]


def title_credits(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """One row per title, list (studios, genres, themes or demographics) and distinct name.

    Names come whole from the record behind the title's newest clean row, so one that holds ", "
    stays one name. Titles that no run supplied have only the catalogue's joined text, which is
    split at every ", ". Outer spaces go; null and empty names have no row.
    """
    place = ["run_id", "page", "pos"]
    newest = last_per_key(checked_rows(records).filter(F.size("errors") == 0)
                          .select("mal_id", *place), "mal_id", ["run_id"])
    whole = [F.transform(F.col(c), lambda item: item.getField("name")).alias(c)
             for c in NAME_LIST_FIELDS]
    supplied = newest.join(records.select(*place, *whole), place).drop(*place)
    stored = catalog.join(newest, "mal_id", "left_anti").select(
        "mal_id", *[name_tokens(F.col(c)).alias(c) for c in NAME_LIST_FIELDS])
    lists = F.array(*[F.struct(F.lit(c).alias("list_name"), F.col(c).alias("names"))
                      for c in NAME_LIST_FIELDS])
    return (
        supplied.unionByName(stored)
        .select("mal_id", F.inline(lists))
        .select("mal_id", "list_name", F.explode("names").alias("name"))
        .withColumn("name", F.trim("name")).filter("name <> ''").distinct()
    )


TITLE_CREDITS_STORED_SQL = """
WITH l AS (UNPIVOT (SELECT mal_id, studios, genres, themes, demographics FROM title_catalog)
           ON studios, genres, themes, demographics INTO NAME list_name VALUE names)
SELECT DISTINCT mal_id, list_name, trim(name, ' ') AS name
FROM l, LATERAL (SELECT unnest(string_split(names, ', ')) AS name) WHERE trim(name, ' ') <> ''
"""


def duplicate_title_groups(catalog: DataFrame) -> DataFrame:
    """Entries that share a title, directly or through others: mal_id, group_id and group_size.

    Any of an entry's three titles may match any of another's, ignoring case and outer spaces.
    Every entry is linked to the least key with the same title, never to all others.
    """
    titles = catalog.select("mal_id", F.explode(F.array(*TITLE_FIELDS)).alias("t")).select(
        "mal_id", F.lower(F.trim("t")).alias("t")).filter("t <> ''").distinct()
    least = titles.groupBy("t").agg(F.min("mal_id").alias("first"), F.count("*").alias("n"))
    links = titles.join(least.filter("n > 1"), "t").select("mal_id", "first")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("mal_id"), F.col("component").alias("group_id"), "group_size")


DUPLICATE_TITLE_GROUPS_SQL = """
WITH RECURSIVE t AS (
    SELECT DISTINCT mal_id, lower(trim(unnest([title, title_english, title_japanese]), ' ')) AS t
    FROM title_catalog),
e AS (SELECT DISTINCT a.mal_id AS a, b.mal_id AS b FROM t a JOIN t b USING (t) WHERE t <> ''),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS mal_id, min(b) AS group_id, count(*)::BIGINT AS group_size
FROM r GROUP BY a HAVING count(*) > 1
"""
