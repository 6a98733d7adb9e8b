"""Cleaning rules on records built here, one behaviour per test."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from titlecat.operators import clean
from titlecat.schema import RAW_RECORD_DDL

DDL = "run_id bigint, page int, pos int, " + RAW_RECORD_DDL.replace("mal_id string", "mal_id bigint")

# A well-formed record; invented for these tests.
SAMPLE = dict(
    mal_id=1, title="Lantern Harbour", title_english="The Lantern Harbour", title_japanese="灯の港",
    type="OVA", source="Original", episodes="5", status="Currently Airing", airing="no",
    aired=Row(**{"from": "2011-10-09T00:00:00+00:00", "to": "2012-02-12T00:00:00+00:00"}),
    duration="31 min", rating="G", score="6.25", scored_by="4120", rank="733",
    popularity="912", members="15300", favorites="64", synopsis="Two keepers share one lamp.",
    year="2011", season="fall", studios=[Row(name="Quay Works")],
    genres=[Row(name="Mystery"), Row(name="Slice of Life")], themes=[Row(name="Sea")],
    demographics=[],
)


def _records(spark, *records, run_id=1):
    names = ["mal_id", "title", "title_english", "title_japanese", "type", "source", "episodes",
             "status", "airing", "aired", "duration", "rating", "score", "scored_by", "rank",
             "popularity", "members", "favorites", "synopsis", "year", "season", "studios",
             "genres", "themes", "demographics"]
    rows = []
    for pos, rec in enumerate(records):
        full = {**SAMPLE, **rec}
        rows.append(tuple([run_id, 1, pos] + [full[n] for n in names]))
    return spark.createDataFrame(rows, DDL)


def _clean(spark, *records):
    return clean.clean_batch(_records(spark, *records)).collect()


def test_sample_is_flattened_and_typed(spark):
    [row] = _clean(spark, {})
    assert row.type_ == "OVA" and row.rank_ == 733 and row.year_ == 2011
    assert str(row.aired_from) == "2011-10-09" and row.episodes == 5
    assert row.genres == "Mystery, Slice of Life" and row.demographics is None
    assert float(row.score) == 6.25 and row.airing is False


def test_missing_aired_gives_null_dates(spark):
    [row] = _clean(spark, {"aired": None})
    assert row.aired_from is None and row.aired_to is None


def test_plus_nine_offset_keeps_the_day(spark):
    [row] = _clean(spark, {"aired": Row(**{"from": "2001-04-03T00:00:00+09:00", "to": "2001-05"})})
    assert str(row.aired_from) == "2001-04-03" and row.aired_to is None


def test_join_names_null_empty_and_blank(spark):
    rows = clean.flatten_records(_records(
        spark, {"genres": None}, {"genres": []}, {"genres": [Row(name=""), Row(name=None)]},
        {"genres": [Row(name="A"), Row(name=""), Row(name="A"), Row(name=" B ")]},
    )).collect()
    assert [r.genres for r in rows] == [None, None, "", "A, A,  B "]


def test_null_key_dropped_and_first_row_per_key_wins(spark):
    rows = _clean(spark, {"mal_id": None}, {"title": "First"}, {"title": "Second"})
    assert [(r.mal_id, r.title) for r in rows] == [(1, "First")]


def test_invalid_first_copy_loses_the_key(spark):
    assert _clean(spark, {"score": "999"}, {"score": "8.0"}) == []


@pytest.mark.parametrize("change", [
    {"score": "999"}, {"score": "abc"}, {"score": "NaN"}, {"score": "-0.5"}, {"title": ""},
    {"title": None}, {"mal_id": 0}, {"mal_id": -3}, {"year": "1899"}, {"year": "2150"},
    {"episodes": "-1"}, {"members": "-3"}, {"airing": "maybe"}, {"airing": ""},
])
def test_rejected(spark, change):
    assert _clean(spark, change) == []


@pytest.mark.parametrize("change", [
    {"score": None, "year": None, "season": None}, {"score": "0"}, {"score": "10"},
    {"score": "7.125"}, {"year": "1900"}, {"year": "2100"}, {"year": "2019.0"},
    {"episodes": "n/a"}, {"episodes": "12.5"}, {"members": "1,234"}, {"members": ""},
    {"airing": "True"}, {"airing": "on"}, {"airing": "OFF"}, {"airing": "1"}, {"title": " "},
])
def test_kept(spark, change):
    [row] = _clean(spark, change)
    assert row.mal_id == 1


def test_lenient_integers(spark):
    rows = _clean(spark, {"episodes": "12.0"}, {"mal_id": 2, "episodes": "12.5"},
                  {"mal_id": 3, "episodes": "n/a"}, {"mal_id": 4, "members": "120.0"})
    got = {r.mal_id: (r.episodes, r.members) for r in rows}
    assert got == {1: (12, 15300), 2: (None, 15300), 3: (None, 15300), 4: (5, 120)}


def test_text_is_never_trimmed(spark):
    [row] = _clean(spark, {"title": "  padded  ", "synopsis": " "})
    assert row.title == "  padded  " and row.synopsis == " "


def test_empty_input_keeps_the_columns(spark):
    out = clean.clean_batch(_records(spark))
    assert out.collect() == [] and len(out.columns) == 27


def test_quarantine_reports_first_rule_in_order(spark):
    rows = clean.rejected_rows(_records(
        spark, {"mal_id": 5, "score": "abc", "year": "1800"},
        {"mal_id": 6, "title": "", "episodes": "-2"}, {"mal_id": 7, "airing": "maybe", "score": "99"},
    )).collect()
    assert {r.mal_id: r.first_error for r in rows} == {5: "score", 6: "title", 7: "airing"}


def test_funnel_parts_add_up(spark):
    recs = _records(spark, {"mal_id": None}, {}, {}, {"mal_id": 2, "title": ""}, {"mal_id": 3})
    copies = recs.unionByName(recs.filter("pos = 4"))
    [row] = clean.cleaning_funnel(copies).collect()
    assert (row.rows_in, row.null_keys, row.repeated_keys, row.rejected, row.rows_out) == (
        5, 1, 1, 1, 2)


def test_number_text_is_checked_before_casting(spark):
    from pyspark.sql import functions as F

    from titlecat.functions.coerce import score_number, whole_number

    texts = ["12", "12.0", "1e1", "12.00000000001", "12.5", "7.5d", "7.5f", "7.5", "NaN", " 3 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", whole_number(F.col("t")).alias("w"), score_number(F.col("t")).alias("s")).collect()
    assert {r.t: r.w for r in rows if r.w is not None} == {"12": 12, "12.0": 12, "1e1": 10, " 3 ": 3}
    assert {r.t for r in rows if r.s is None} == {"7.5d", "7.5f", "NaN"}
