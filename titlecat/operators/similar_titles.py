"""The titles most like each title by studios, genres, themes and demographics.

Titles with equal credits are one set. Every group of credits that occurs within some set is filed
with the few smallest sets that hold it. If a set lacks a place there, that many others share the
same credits with the asker and have fewer besides, so they are nearer: a set's nearest are
always among those filed under its own groups of credits. No two sets are compared, however many
hold the same genre, and the work grows with the number of sets. A set of n credits has 2^n groups;
the rare ones of over `LONG` credits are compared with all that share a credit instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlecat.functions.names import name_tokens
from titlecat.operators.ordering import ordered_position
from titlecat.operators.title_links import TITLE_CREDITS_STORED_SQL
from titlecat.schema import NAME_LIST_FIELDS
from titlecat.session import landed

LONG = 10


def _named(column: str) -> Column:
    """The names of one list, each with the list's name before it."""
    names = F.filter(name_tokens(F.col(column)), lambda name: name != "")
    return F.coalesce(F.transform(names, lambda name: F.concat(F.lit(f"{column}:"), name)),
                      F.array().cast("array<string>"))


def _credits(catalog: DataFrame) -> DataFrame:
    """(mal_id, rank, credits) of titles with credits; `rank` sorts by members, then key."""
    credits = F.array_sort(F.array_distinct(F.flatten(F.array(*map(_named, NAME_LIST_FIELDS)))))
    rank = F.struct(F.col("members").isNull().alias("unknown"), (-F.col("members")).alias("fewer"),
                    F.col("mal_id").alias("id"))
    return catalog.select("mal_id", rank.alias("rank"), credits.alias("credits")).where(
        F.size("credits") > 0)


def _credit_sets(titles: DataFrame, most: int) -> DataFrame:
    """(set, credits, best, codes, n) of each distinct set of credits.

    `best` holds its first `most` titles by rank, and `codes` its `n` credits as numbers. `set` numbers
    the sets by the rank of their first title.
    """
    place = F.row_number().over(Window.partitionBy("credits").orderBy("rank"))
    sets = (titles.withColumn("place", place).where(F.col("place") <= most)
            .groupBy("credits").agg(F.array_sort(F.collect_list("rank")).alias("best")))
    first = [F.col("best")[0][part] for part in ("unknown", "fewer", "id")]
    sets = landed(ordered_position(sets, first, "set"), "credit-sets")
    held = sets.select("set", F.explode("credits").alias("credit"))
    codes = ordered_position(held.select("credit").distinct(), [F.col("credit")], "code")
    coded = held.join(codes, "credit").groupBy("set").agg(
        F.array_sort(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("n"))
    return landed(sets.join(coded, "set"), "coded-sets")


def _likeness(shared: Column) -> Column:
    return (shared / (F.col("n") + F.col("m") - shared)).alias("similarity")


def _by_groups(sets: DataFrame, most: int) -> DataFrame:
    """(set, other, similarity) from the groups of credits that sets have in common.

    A pair can come several times; the highest similarity is the right one for the nearest.
    """
    numbers = F.explode(F.sequence(F.lit(1), F.pow(F.lit(2), "n").cast("int") - 1))
    group = F.filter("codes", lambda code, place: F.bit_get("number", place) == 1)
    grouped = landed(sets.where(F.col("n") <= LONG).select(
        "set", "n", "codes", numbers.alias("number")).select("set", "n", group.alias("group"))
        .withColumn("hash", F.xxhash64("group")), "credit-groups")
    # Sorting by the hash first spares most comparisons of arrays.
    place = F.row_number().over(Window.partitionBy("hash", "group").orderBy("n", "set"))
    filed = landed(grouped.withColumn("place", place).where(F.col("place") <= most).select(
        "hash", "group", F.col("set").alias("other"), F.col("n").alias("m")), "smallest-sets")
    # Most groups occur in one set only. A set meets itself once, by all its credits.
    return (grouped.join(filed, ["hash", "group"])
            .where((F.col("set") != F.col("other")) | (F.size("group") == F.col("n")))
            .select("set", "other", _likeness(F.size("group"))))


def _by_credits(sets: DataFrame) -> DataFrame:
    """(set, other, similarity) of all pairs with a long set that share any credit."""
    ours = sets.select("set", "n", "codes", F.explode("codes").alias("code"))
    theirs = sets.select(F.col("set").alias("other"), F.col("n").alias("m"),
                         F.col("codes").alias("others"), F.explode("codes").alias("code"))
    long = [(ours.where(F.col("n") > LONG), theirs),
            (ours.where(F.col("n") <= LONG), theirs.where(F.col("m") > LONG))]
    pairs = [a.join(b, "code").withColumn("shared", F.array_intersect("codes", "others"))
             .where(F.col("shared")[0] == F.col("code"))
             .select("set", "other", _likeness(F.size("shared"))) for a, b in long]
    return pairs[0].unionByName(pairs[1])


def similar_titles(catalog: DataFrame, count: int = 10) -> DataFrame:
    """(mal_id, position, similar_id, similarity): the `count` titles most like each title.

    Similarity is the number of shared credits over the number that either title has. Equal ones
    stand by members, most first and unknown last, then by key. Titles that share no credit are
    never listed, so a title may have fewer rows or none.
    """
    titles = landed(_credits(catalog), "title-credits")
    most = count + 1  # a title is among its own nearest
    sets = _credit_sets(titles, most)
    order = Window.partitionBy("set").orderBy(F.desc("similarity"), "other")
    nearest = (_by_groups(sets, most).unionByName(_by_credits(sets)).repartition("set")
               .groupBy("set", "other").agg(F.max("similarity").alias("similarity"))
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most))
    near = F.transform("best", lambda rank: F.struct(
        (-F.col("similarity")).alias("unlike"), rank.alias("rank")))
    lists = (landed(nearest.select("set", "other", "similarity"), "nearest-sets")
             .join(sets.select(F.col("set").alias("other"), "best"), "other")
             .groupBy("set").agg(F.slice(F.array_sort(F.flatten(F.collect_list(near))), 1, most)
                                 .alias("near")))
    lists = landed(lists.join(sets.select("set", "credits"), "set").select("credits", "near"),
                   "nearest-titles")
    others = F.slice(F.filter("near", lambda t: t["rank"]["id"] != F.col("mal_id")), 1, count)
    return titles.join(lists, "credits").select("mal_id", F.posexplode(others)).select(
        "mal_id", (F.col("pos") + 1).alias("position"), F.col("col.rank.id").alias("similar_id"),
        (-F.col("col.unlike")).alias("similarity"))


SIMILAR_TITLES_SQL = f"""
WITH c AS ({TITLE_CREDITS_STORED_SQL}),
n AS (SELECT mal_id, count(*) AS n FROM c GROUP BY mal_id),
p AS (SELECT a.mal_id, b.mal_id AS similar_id, count(*) AS shared
      FROM c a JOIN c b USING (list_name, name) WHERE a.mal_id <> b.mal_id GROUP BY ALL),
s AS (SELECT p.mal_id, similar_id, shared / (a.n + b.n - shared) AS similarity, members
      FROM p JOIN n a ON a.mal_id = p.mal_id JOIN n b ON b.mal_id = similar_id
      JOIN title_catalog t ON t.mal_id = similar_id)
SELECT mal_id, row_number() OVER (PARTITION BY mal_id ORDER BY similarity DESC,
       members DESC NULLS LAST, similar_id)::INT AS position, similar_id, similarity
FROM s QUALIFY position <= 10
"""
