"""Catalogue reports against plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from titlecat.operators import catalog_reports as reports
from titlecat.operators import profile
from titlecat.operators.quantiles import column_quantiles
from titlecat.plans import catalog

CASES = [
    (catalog.catalog_total_count, reports.CATALOG_TOTAL_COUNT_SQL),
    (catalog.top_by_score, reports.TOP_BY_SCORE_SQL),
    (catalog.top_by_members, reports.TOP_BY_MEMBERS_SQL),
    (catalog.count_by_year, reports.COUNT_BY_YEAR_SQL),
    (catalog.count_by_year_season, reports.COUNT_BY_YEAR_SEASON_SQL),
    (catalog.count_by_type, reports.COUNT_BY_TYPE_SQL),
    (catalog.count_by_status, reports.COUNT_BY_STATUS_SQL),
    (catalog.count_by_season, reports.COUNT_BY_SEASON_SQL),
    (catalog.genre_frequency, reports.GENRE_FREQUENCY_SQL),
    (catalog.top_studios, reports.TOP_STUDIOS_SQL),
    (catalog.currently_airing, reports.CURRENTLY_AIRING_SQL),
    (catalog.missing_synopsis, reports.MISSING_SYNOPSIS_SQL),
    (catalog.genre_by_year, reports.GENRE_BY_YEAR_SQL),
    (catalog.studio_score_summary, reports.STUDIO_SCORE_SUMMARY_SQL),
    (catalog.genre_score_summary, reports.GENRE_SCORE_SUMMARY_SQL),
    (catalog.genre_cooccurrence, reports.GENRE_COOCCURRENCE_SQL),
    (catalog.score_quartiles_by_type, reports.SCORE_QUARTILES_BY_TYPE_SQL),
    (catalog.season_type_crosstab, reports.SEASON_TYPE_CROSSTAB_SQL),
    (catalog.episodes_by_type, reports.EPISODES_BY_TYPE_SQL),
    (catalog.type_share, reports.TYPE_SHARE_SQL),
    (catalog.recent_years, reports.RECENT_YEARS_SQL),
    (catalog.catalog_preview, reports.CATALOG_PREVIEW_SQL),
    (catalog.theme_and_demographic_frequency, reports.THEME_AND_DEMOGRAPHIC_FREQUENCY_SQL),
    (catalog.popularity_vs_score, reports.POPULARITY_VS_SCORE_SQL),
    (catalog.popularity_score_grid, reports.POPULARITY_SCORE_GRID_SQL),
    (catalog.score_popularity_fit, reports.SCORE_POPULARITY_FIT_SQL),
    (catalog.approx_genre_heavy_hitters, reports.APPROX_GENRE_HEAVY_HITTERS_SQL),
    (catalog.column_overview, catalog.COLUMN_OVERVIEW_SQL),
    (catalog.missing_values, catalog.MISSING_VALUES_SQL),
    (catalog.numeric_summary, profile.NUMERIC_SUMMARY_SQL),
    (catalog.score_histogram, profile.SCORE_HISTOGRAM_SQL),
    (catalog.catalog_constraint_audit, profile.CATALOG_CONSTRAINT_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    expected = duck(root).execute(sql).fetchall()
    assert_same_rows(job(spark, root), expected)


def test_quartiles_of_many_values_and_of_few(spark):
    rows = spark.range(60_000).select(
        (F.col("id") * 7919 % 60_000).alias("all"), F.when(F.col("id") < 4, F.col("id") + 1).alias("four"),
        F.when(F.col("id") == 9, 5).alias("one"), F.lit(None).cast("int").alias("none"),
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("tied"))
    got = {r[0]: tuple(r)[1:] for r in column_quantiles(
        rows.repartition(7), rows.columns, [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    tied = sorted(0 if i % 3 else i for i in range(60_000))
    assert got == {"all": (14999.75, 29999.5, 44999.25), "four": (1.75, 2.5, 3.25),
                   "one": (5.0, 5.0, 5.0),
                   "tied": (0.0, 0.0, tied[44999] + 0.25 * (tied[45000] - tied[44999]))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_numeric_summary_ranks_within_one_percent(spark, scale):
    root = data_root(scale)
    con = duck(root)
    for row in catalog.approx_numeric_summary(spark, root).collect():
        c = row.column_name
        values = sorted(v[0] for v in con.execute(
            f"SELECT {c}::DOUBLE FROM title_catalog WHERE {c} IS NOT NULL").fetchall())
        n = len(values)
        assert row["count"] == n
        assert row["min"] == values[0] and row["max"] == values[-1]
        assert abs(row["mean"] - sum(values) / n) <= 1e-9 * max(1.0, abs(row["mean"]))
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks, f"{c} p{q} is not a value of the column"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_exact_quantiles_interpolate_like_numpy(spark):
    import numpy as np

    from titlecat.operators.quantiles import exact_quantiles

    rows = [("a", float(v)) for v in [1, 2, 3, 4]] + [("b", 5.0)] + [(None, float(v)) for v in
                                                                      range(100)]
    rows += [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p25, r.p50, r.p75) for r in
           exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).collect()}
    assert got["a"] == (1.75, 2.5, 3.25)
    assert got["b"] == (5.0, 5.0, 5.0)
    assert got[None] == tuple(float(np.percentile(range(100), q)) for q in (25, 50, 75))
    assert "c" not in got
