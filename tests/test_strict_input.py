"""Inputs that must be refused: infinite scores, repeated keys, malformed JSON, constant axes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from titlecat.operators.catalog_reports import score_popularity_fit
from titlecat.operators.upsert import score_batch_gate, upsert
from titlecat.functions.coerce import whole_number
from titlecat.sources.landed_pages import (_is_json_object, field_inventory,
                                           records_with_all_fields)


def test_scores_without_decimal_form_refuse_their_batch(spark):
    scores = [(1, float("inf")), (2, 1e25), (3, float("nan")), (4, None), (5, 10.004), (6, -1.0)]
    updates = spark.createDataFrame([(b, 1, b, "t", s) for b, s in scores],
                                    "batch_id string, seq int, mal_id long, title string, score double")
    assert {r.batch_id for r in score_batch_gate(updates).collect() if r.accepted} == {"3", "4", "5"}


def test_repeated_keys_without_an_order_fail(spark):
    target = spark.createDataFrame([(1, "a")], "mal_id long, title string")
    batch = spark.createDataFrame([(1, "b"), (1, "c")], "mal_id long, title string")
    with pytest.raises(Exception, match="repeats in the batch"):
        upsert(target, batch).collect()
    assert upsert(target, batch.limit(0)).collect() == target.collect()


def test_only_a_whole_json_object_counts(spark):
    # Deliberately malformed bodies.
    bodies = {'{"a": 1}': True, ' {"a": 1, "a": {"b": [2]}} ': True, "{'a': 1}": False,
              '{"a": 1} x': False, '{"a": 1}]': False, '{"a": 1}] x': False, '{"a": 1}],["b"': False,
              '{"a": 1}, {"b": 1}': False, '{"a": ': False, "[1]": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in rows.select(
        "body", _is_json_object(F.col("body")).alias("ok")).collect()} == bodies


def test_repeated_json_keys_keep_their_last_value(spark):
    records = ['{"a": 1, "a": null, "b": {"x": 1, "x": "2"}}', '{"a": "t"}']
    rows = spark.createDataFrame([(1, 1, i, r) for i, r in enumerate(records)],
                                 "run_id long, page int, pos int, record string")
    found = {tuple(r)[:3] + (tuple(r[3]),) for r in field_inventory(rows).collect()}
    assert found == {("a", 2, 1, ("string",)), ("b", 1, 1, ("object",))}
    wide = [(r.a, r.b) for r in records_with_all_fields(rows).orderBy("pos").collect()]
    assert wide == [(None, '{"x":1,"x":"2"}'), ("t", None)]


def test_numbers_with_an_exponent_are_whole_or_null(spark):
    # An exponent beyond 32 bits makes no number, not even of zero.
    texts = {"1e-11": None, "1.00000000001e0": None, "1.2e1": 12, "100e-2": 1, "1.50e1": 15,
             "1.5e0": None, "0e-99": 0, "1e-99999999999": None, " 3e2 ": 300, "1e99": None,
             "-20E-1": -2, "0.0e0": 0, "0e-99999999999": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", whole_number(F.col("t")).alias("n")).collect()} == texts


def test_fit_of_constant_axes(spark):
    even = spark.range(3000).repartition(5)
    same_x = even.select(F.lit(1234).alias("members"), (F.col("id") % 9 + 0.1).alias("score"))
    same_y = even.select((F.col("id") + 3).alias("members"), F.lit(7.1).alias("score"))
    assert tuple(score_popularity_fit(same_x).first())[1:] == (None, None, None)
    assert score_popularity_fit(same_y).first().r2 is None
