"""Report semantics on small catalogues built here: tokens, null order, ties, bins, weeks."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from titlecat.operators import catalog_reports as reports
from titlecat.operators import profile, run_reports

CAT = ("mal_id bigint, title string, type_ string, airing boolean, aired_from date, "
       "score double, scored_by int, members int, genres string, studios string, year_ int")


def _catalog(spark, rows):
    df = spark.createDataFrame(rows, CAT)
    return df.withColumn("score", F.col("score").cast("decimal(4,2)")).withColumn(
        "episodes", F.lit(12))


def test_tokens_split_on_comma_space_only(spark):
    cat = _catalog(spark, [
        (1, "a", "TV", True, None, 7.0, 10, 5, "Idols, Female, Action", "S, T", 2000),
        (2, "b", "TV", False, None, 6.0, 10, 5, "", "", 2000),
        (3, "c", "TV", False, None, 6.0, 10, 5, None, None, 2000),
        (4, "d", "TV", False, None, 6.0, 10, 5, " Action ,Drama", "S", 2000),
        (5, "e", "TV", False, None, 6.0, 10, 5, "Action, Action", "S", 2000),
    ])
    got = {r.genere: r.numero_anime for r in reports.genre_frequency(cat).collect()}
    assert got == {"Idols": 1, "Female": 1, "Action": 3, "Action ,Drama": 1}
    pairs = {(r.genre_a, r.genre_b): r.titles for r in reports.genre_cooccurrence(cat).collect()}
    assert pairs == {("Action", "Female"): 1, ("Action", "Idols"): 1, ("Female", "Idols"): 1}


def test_airing_without_date_comes_first(spark):
    cat = _catalog(spark, [
        (1, "a", "TV", True, dt.date(2020, 1, 1), 7.0, 10, 5, None, None, 2000),
        (2, "b", "TV", True, None, 7.0, 10, 5, None, None, 2000),
        (3, "c", "TV", True, dt.date(2021, 1, 1), 7.0, 10, 5, None, None, 2000),
        (4, "d", "TV", None, None, 7.0, 10, 5, None, None, 2000),
    ])
    rows = sorted(reports.currently_airing(cat).collect(), key=lambda r: r.position)
    assert [r.mal_id for r in rows] == [2, 3, 1]


def test_top_by_score_breaks_ties_by_key_and_keeps_null_scores_last(spark):
    rows = [(k, f"t{k}", "TV", False, None, 8.0, 1000, 5, None, None, 2000) for k in range(12, 0, -1)]
    rows.append((99, "null score", "TV", False, None, None, 5000, 5, None, None, 2000))
    rows.append((98, "few votes", "TV", False, None, 9.9, 999, 5, None, None, 2000))
    top = sorted(reports.top_by_score(_catalog(spark, rows)).collect(), key=lambda r: r.position)
    assert [r.mal_id for r in top] == list(range(1, 11))


def test_histogram_matches_numpy_including_constant_column(spark):
    values = [0.0, 0.1, 0.25, 3.3, 3.3, 9.99, 10.0, 4.4, 7.7, 1.05]
    df = spark.createDataFrame([(v,) for v in values], "score double")
    got = sorted(profile.histogram(df, "score").collect(), key=lambda r: r.bin)
    counts, edges = np.histogram(values, bins=30)
    assert [r.n for r in got] == list(counts)
    assert np.allclose([r.bin_lo for r in got], edges[:-1])
    const = spark.createDataFrame([(5.0,), (5.0,)], "score double")
    got = sorted(profile.histogram(const, "score").collect(), key=lambda r: r.bin)
    counts, edges = np.histogram([5.0, 5.0], bins=30)
    assert [r.n for r in got] == list(counts) and np.isclose(got[0].bin_lo, edges[0])
    assert profile.histogram(const.filter("score < 0"), "score").count() == 0


def test_missing_values_counts_empty_text_and_rounds_half_even(spark):
    rows = [(i, "" if i == 0 else "x") for i in range(16)]
    df = spark.createDataFrame(rows, "k bigint, t string")
    got = {r.column_name: (r.mancanti, r.percentuale) for r in profile.missing_values(df).collect()}
    assert got == {"k": (0, 0.0), "t": (1, 6.2)}


def test_weeks_start_on_monday_without_zone_shift(spark):
    runs = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 7, 23, 59), "SUCCESSO"),  # a Sunday
        (2, dt.datetime(2024, 1, 8, 0, 0), "FALLITO"),  # the next Monday
    ], "id bigint, timestamp_inizio timestamp_ntz, stato string")
    got = {r.settimana: (r.numero_run, r.successi) for r in
           run_reports.weekly_success_rate(runs).collect()}
    assert got == {dt.datetime(2024, 1, 1): (1, 1), dt.datetime(2024, 1, 8): (1, 0)}


def test_failure_streaks(spark):
    base = dt.datetime(2024, 1, 1)
    states = ["FALLITO", "FALLITO", "SUCCESSO", "FALLITO", "SUCCESSO", "FALLITO", "FALLITO",
              "FALLITO"]
    # ids out of start order, as backfilled rows are
    rows = [(100 - i, base + dt.timedelta(hours=i), s) for i, s in enumerate(states)]
    runs = spark.createDataFrame(rows, "id bigint, timestamp_inizio timestamp_ntz, stato string")
    got = sorted((r.first_id, r.last_id, r.failures) for r in
                 run_reports.failure_streaks(runs).collect())
    assert got == [(95, 93, 3), (97, 97, 1), (100, 99, 2)]
