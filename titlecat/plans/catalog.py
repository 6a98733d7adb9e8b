"""Reports over the stored catalogue table, as jobs of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlecat.operators import catalog_reports as reports
from titlecat.operators import profile
from titlecat.schema import CATALOG_COLUMNS
from titlecat.sources.tables import read_table


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_catalog")


def catalog_total_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of titles in the catalogue."""
    return reports.total_count(_catalog(spark, root))


def top_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-scored titles with at least 1,000 votes."""
    return reports.top_by_score(_catalog(spark, root))


def top_by_members(spark: SparkSession, root: str) -> DataFrame:
    """Ten titles with the most members."""
    return reports.top_by_members(_catalog(spark, root))


def count_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Titles per release year."""
    return reports.count_by_year(_catalog(spark, root))


def count_by_year_season(spark: SparkSession, root: str) -> DataFrame:
    """Titles per release year and season."""
    return reports.count_by_year_season(_catalog(spark, root))


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Titles per type, null included."""
    return reports.count_by_type(_catalog(spark, root))


def count_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Titles per status, null included."""
    return reports.count_by_status(_catalog(spark, root))


def count_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Titles per season."""
    return reports.count_by_season(_catalog(spark, root))


def genre_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each genre."""
    return reports.genre_frequency(_catalog(spark, root))


def top_studios(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen most credited studios."""
    return reports.top_studios(_catalog(spark, root))


def currently_airing(spark: SparkSession, root: str) -> DataFrame:
    """Airing titles, latest start first."""
    return reports.currently_airing(_catalog(spark, root))


def missing_synopsis(spark: SparkSession, root: str) -> DataFrame:
    """Titles lacking a synopsis."""
    return reports.missing_synopsis(_catalog(spark, root))


def genre_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Genre occurrences per year."""
    return reports.genre_by_year(_catalog(spark, root))


def studio_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per studio: titles and mean score."""
    return reports.studio_score_summary(_catalog(spark, root))


def genre_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: titles and mean score."""
    return reports.genre_score_summary(_catalog(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Titles per pair of genres credited together."""
    return reports.genre_cooccurrence(_catalog(spark, root))


def score_quartiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact score quartiles per type."""
    return reports.score_quartiles_by_type(_catalog(spark, root))


def season_type_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Titles per season and type."""
    return reports.season_type_crosstab(_catalog(spark, root))


def episodes_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Episode counts per type."""
    return reports.episodes_by_type(_catalog(spark, root))


def type_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each type among typed titles."""
    return reports.type_share(_catalog(spark, root))


def recent_years(spark: SparkSession, root: str) -> DataFrame:
    """Counts for the twenty latest years."""
    return reports.recent_years(_catalog(spark, root))


def catalog_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows by key."""
    return reports.catalog_preview(_catalog(spark, root))


def theme_and_demographic_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each theme and demographic."""
    return reports.theme_and_demographic_frequency(_catalog(spark, root))


def popularity_vs_score(spark: SparkSession, root: str) -> DataFrame:
    """Members-versus-score chart points."""
    return reports.popularity_vs_score(_catalog(spark, root))


def popularity_score_grid(spark: SparkSession, root: str) -> DataFrame:
    """Members-versus-score chart points per cell of a grid."""
    return reports.popularity_score_grid(_catalog(spark, root))


def score_popularity_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of score on log members."""
    return reports.score_popularity_fit(_catalog(spark, root))


def column_overview(spark: SparkSession, root: str) -> DataFrame:
    """Type and presence of every catalogue column."""
    return profile.column_overview(_catalog(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary of the nine numeric columns."""
    return profile.numeric_summary(_catalog(spark, root))


def approx_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the nine numeric columns with sketched quartiles."""
    return profile.approx_numeric_summary(_catalog(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column."""
    return profile.missing_values(_catalog(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Scores in 30 equal-width bins."""
    return profile.score_histogram(_catalog(spark, root))


def catalog_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's constraint check."""
    return profile.constraint_audit(_catalog(spark, root))


def approx_genre_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Genres with at least one percent of all genre credits."""
    return reports.genre_heavy_hitters(_catalog(spark, root))


# The catalogue profiles in plain SQL over a view `title_catalog`, for tests.
COLUMN_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count({name})::BIGINT AS non_null "
    f"FROM title_catalog"
    for name, dtype in CATALOG_COLUMNS
)

MISSING_VALUES_SQL = "WITH m AS (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL"
    + (f" OR {name} = ''" if dtype == "string" else "")
    + ") AS n, count(*) AS t FROM title_catalog"
    for name, dtype in CATALOG_COLUMNS
) + """)
SELECT column_name, n::BIGINT AS mancanti,
       CASE WHEN t > 0 THEN
         (CASE WHEN (n * 1000) % t * 2 > t
                    OR ((n * 1000) % t * 2 = t AND (n * 1000 // t) % 2 = 1)
               THEN n * 1000 // t + 1 ELSE n * 1000 // t END) / 10.0 END AS percentuale
FROM m
"""
