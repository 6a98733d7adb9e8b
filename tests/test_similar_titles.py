"""Titles most like each other: against SQL over all pairs, and the laws of similarity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from titlecat.operators.similar_titles import (SIMILAR_TITLES_SQL, _by_groups, _credit_sets, _credits,
                                               similar_titles)
from titlecat.plans import store
from titlecat.schema import NAME_LIST_FIELDS

COLUMNS = f"mal_id bigint, members bigint, {', '.join(f'{c} string' for c in NAME_LIST_FIELDS)}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_titles_match_sql_over_all_pairs(spark, scale):
    root = data_root(scale)
    assert_same_rows(store.similar_titles(spark, root),
                     duck(root).execute(SIMILAR_TITLES_SQL).fetchall(), digits=12)


def test_order_repeats_and_lists_of_names(spark):
    catalog = spark.createDataFrame([
        (1, 5, "Oak", "Drama, Comedy", None, ""), (2, None, "Oak", " Comedy,  Drama, Drama", "", None),
        (3, 9, None, "Drama", None, None), (4, 1, None, None, "Drama", None),
        (5, 1, None, ", ", None, None), (6, 9, "oak", None, None, None)], COLUMNS)
    got = {(r.mal_id, r.position): (r.similar_id, r.similarity) for r in similar_titles(catalog).collect()}
    assert got == {(1, 1): (2, 1.0), (1, 2): (3, 1 / 3), (2, 1): (1, 1.0), (2, 2): (3, 1 / 3),
                   (3, 1): (1, 1 / 3), (3, 2): (2, 1 / 3)}
    assert similar_titles(catalog.limit(0)).count() == 0


def test_equal_credits_and_long_lists(spark):
    """A third of all titles have the same credits, and some have very many."""
    number = lambda n: (F.col("id") % n).cast("string")
    many = F.array_join(F.transform(F.sequence(F.lit(1), 9 + F.col("id") % 5), lambda i: F.concat(
        F.lit("G"), i.cast("string"))), ", ")
    shared = (F.when(F.col("id") % 3 == 0, "Drama").when(F.col("id") % 20 == 1, many)
              .otherwise(F.concat(F.lit("Drama, G"), number(40), F.lit(", H"), number(7))))
    catalog = spark.range(900).select(F.col("id").alias("mal_id"), (F.col("id") % 50).alias("members"),
                                      F.lit(None).cast("string").alias("studios"), shared.alias("genres"),
                                      F.lit(None).cast("string").alias("themes"),
                                      F.lit(None).cast("string").alias("demographics"))
    rows = {r.mal_id: (r.members, frozenset(r.genres.split(", "))) for r in catalog.collect()}
    want = []
    for key, (_, ours) in rows.items():
        near = sorted((-len(ours & theirs) / len(ours | theirs), -members, other)
                      for other, (members, theirs) in rows.items() if other != key)[:10]
        want += [(key, place, other, -unlike) for place, (unlike, _, other) in enumerate(near, 1)]
    assert_same_rows(similar_titles(catalog), want)


def test_a_set_meets_itself_once(spark):
    catalog = spark.createDataFrame([(1, 5, "Oak", "Drama, Comedy, Sports", None, None),
                                     (2, 4, "Elm", "Drama, Horror", None, None)], COLUMNS)
    pairs = [tuple(r) for r in _by_groups(_credit_sets(_credits(catalog), 11), 11).collect()]
    assert sorted(pairs) == [(1, 1, 1.0), (1, 2, 1 / 6), (2, 1, 1 / 6), (2, 2, 1.0)]
