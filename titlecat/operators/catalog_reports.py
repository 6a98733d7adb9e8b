"""Reports over the stored catalogue: counts, rankings and name-list frequencies.

Each function takes the catalogue DataFrame and returns a small result. Grouped
counts are planned as partial plus final hash aggregates, so a frequent value is
combined map-side before the shuffle. Name lists are split with `explode`, which
plans as a Generate inside the scan's stage, with no join.

The `*_SQL` constants state the same reports in plain SQL over a view named
`title_catalog`; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlecat.functions.names import name_tokens
from titlecat.functions.rounding import percent_half_even
from titlecat.operators.ordering import ordered_position, top_k_with_position
from titlecat.operators.quantiles import exact_quantiles


def total_count(catalog: DataFrame) -> DataFrame:
    """One row: totale_anime, the number of catalogue rows."""
    return catalog.agg(F.count(F.lit(1)).alias("totale_anime"))


CATALOG_TOTAL_COUNT_SQL = "SELECT count(*)::BIGINT AS totale_anime FROM title_catalog"


def top_by_score(catalog: DataFrame, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """The k best scores among titles with at least `min_votes` votes; null scores sort last."""
    rows = catalog.filter(F.col("scored_by") >= min_votes)
    order = [F.col("score").desc_nulls_last(), F.col("mal_id").asc()]
    top = top_k_with_position(rows, order, k)
    return top.select("position", "mal_id", "title", "score", "scored_by", "members", "type_")


TOP_BY_SCORE_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, mal_id)::INT AS position,
       mal_id, title, score, scored_by, members, type_
FROM title_catalog WHERE scored_by >= 1000
ORDER BY score DESC NULLS LAST, mal_id LIMIT 10
"""


def top_by_members(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the most members, nulls last."""
    order = [F.col("members").desc_nulls_last(), F.col("mal_id").asc()]
    top = top_k_with_position(catalog, order, k)
    return top.select("position", "mal_id", "title", "members", "score", "type_")


TOP_BY_MEMBERS_SQL = """
SELECT row_number() OVER (ORDER BY members DESC NULLS LAST, mal_id)::INT AS position,
       mal_id, title, members, score, type_
FROM title_catalog ORDER BY members DESC NULLS LAST, mal_id LIMIT 10
"""


def count_by_year(catalog: DataFrame) -> DataFrame:
    """Titles per non-null release year, newest first."""
    return (
        catalog.filter(F.col("year_").isNotNull())
        .groupBy("year_")
        .agg(F.count(F.lit(1)).alias("numero_anime"))
        .orderBy(F.col("year_").desc())
    )


COUNT_BY_YEAR_SQL = """
SELECT year_, count(*)::BIGINT AS numero_anime FROM title_catalog
WHERE year_ IS NOT NULL GROUP BY year_
"""


def count_by_year_season(catalog: DataFrame) -> DataFrame:
    """Titles per (year, season), both non-null; year descending, season alphabetical."""
    return (
        catalog.filter(F.col("year_").isNotNull() & F.col("season").isNotNull())
        .groupBy("year_", "season")
        .agg(F.count(F.lit(1)).alias("numero_anime"))
        .orderBy(F.col("year_").desc(), F.col("season"))
    )


COUNT_BY_YEAR_SEASON_SQL = """
SELECT year_, season, count(*)::BIGINT AS numero_anime FROM title_catalog
WHERE year_ IS NOT NULL AND season IS NOT NULL GROUP BY year_, season
"""


def count_by(catalog: DataFrame, column: str, count_name: str = "numero_anime") -> DataFrame:
    """Rows per distinct value of `column`, with a group for null; largest first."""
    return (
        catalog.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
    )


def count_by_type(catalog: DataFrame) -> DataFrame:
    """Titles per type, including a null group."""
    return count_by(catalog, "type_")


COUNT_BY_TYPE_SQL = """
SELECT type_, count(*)::BIGINT AS numero_anime FROM title_catalog GROUP BY type_
"""


def count_by_status(catalog: DataFrame) -> DataFrame:
    """Titles per airing status, including a null group."""
    return count_by(catalog, "status_")


COUNT_BY_STATUS_SQL = """
SELECT status_, count(*)::BIGINT AS numero_anime FROM title_catalog GROUP BY status_
"""


def count_by_season(catalog: DataFrame) -> DataFrame:
    """Titles per non-null season over all years, largest first."""
    return (
        catalog.filter(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "season")
    )


COUNT_BY_SEASON_SQL = """
SELECT season, count(*)::BIGINT AS n FROM title_catalog WHERE season IS NOT NULL GROUP BY season
"""


def season_type_crosstab(catalog: DataFrame) -> DataFrame:
    """Titles per (season, type), both non-null."""
    return (
        catalog.filter(F.col("season").isNotNull() & F.col("type_").isNotNull())
        .groupBy("season", "type_")
        .agg(F.count(F.lit(1)).alias("n"))
    )


SEASON_TYPE_CROSSTAB_SQL = """
SELECT season, type_, count(*)::BIGINT AS n FROM title_catalog
WHERE season IS NOT NULL AND type_ IS NOT NULL GROUP BY season, type_
"""


def episodes_by_type(catalog: DataFrame) -> DataFrame:
    """Per type (null included): titles, titles with known episodes, their total and mean."""
    return catalog.groupBy("type_").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("episodes").alias("with_episodes"),
        F.sum("episodes").cast("bigint").alias("total_episodes"),
        F.avg("episodes").cast("double").alias("mean_episodes"),
    )


EPISODES_BY_TYPE_SQL = """
SELECT type_, count(*)::BIGINT AS titles, count(episodes)::BIGINT AS with_episodes,
       sum(episodes)::BIGINT AS total_episodes, avg(episodes)::DOUBLE AS mean_episodes
FROM title_catalog GROUP BY type_
"""


def type_share(catalog: DataFrame) -> DataFrame:
    """Count and one-decimal percentage per type, over titles that have a type.

    The total is a scalar subquery, so no join or single-task window is needed;
    halves round to even.
    """
    typed = catalog.filter(F.col("type_").isNotNull())
    total = typed.agg(F.count(F.lit(1))).scalar()
    counts = typed.groupBy("type_").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("type_", "n", percent_half_even(F.col("n"), total).alias("pct")).orderBy(
        F.col("n").desc(), "type_"
    )


TYPE_SHARE_SQL = """
WITH c AS (SELECT type_, count(*) AS n FROM title_catalog WHERE type_ IS NOT NULL GROUP BY type_),
t AS (SELECT sum(n) AS total FROM c)
SELECT type_, n::BIGINT AS n,
       (CASE WHEN (n * 1000) % total * 2 > total
                  OR ((n * 1000) % total * 2 = total AND (n * 1000 // total) % 2 = 1)
             THEN n * 1000 // total + 1 ELSE n * 1000 // total END) / 10.0 AS pct
FROM c, t
"""


def recent_years(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Counts for the k latest years present in the data, shown oldest first."""
    counts = (
        catalog.filter(F.col("year_").isNotNull())
        .groupBy("year_")
        .agg(F.count(F.lit(1)).alias("numero_anime"))
    )
    return counts.orderBy(F.col("year_").desc()).limit(k).orderBy("year_")


RECENT_YEARS_SQL = """
SELECT year_, count(*)::BIGINT AS numero_anime FROM title_catalog
WHERE year_ IS NOT NULL GROUP BY year_ ORDER BY year_ DESC LIMIT 20
"""


def catalog_preview(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the smallest keys, every column unchanged."""
    return catalog.orderBy("mal_id").limit(k)


CATALOG_PREVIEW_SQL = "SELECT * FROM title_catalog ORDER BY mal_id LIMIT 5"


def currently_airing(catalog: DataFrame) -> DataFrame:
    """Airing titles, latest start first with undated titles first, numbered in that order."""
    rows = catalog.filter(F.col("airing")).select(
        "mal_id", "title", "episodes", "aired_from", "studios"
    )
    order = [F.col("aired_from").desc_nulls_first(), F.col("mal_id").asc()]
    numbered = ordered_position(rows, order)
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "mal_id", "title", "episodes", "aired_from", "studios",
    )


CURRENTLY_AIRING_SQL = """
SELECT row_number() OVER (ORDER BY aired_from DESC NULLS FIRST, mal_id)::INT AS position,
       mal_id, title, episodes, aired_from, studios
FROM title_catalog WHERE airing
"""


def missing_synopsis(catalog: DataFrame) -> DataFrame:
    """Titles whose synopsis is null or exactly "" (blank text is not missing)."""
    return catalog.filter(F.coalesce(F.col("synopsis"), F.lit("")) == "").select("mal_id", "title")


MISSING_SYNOPSIS_SQL = """
SELECT mal_id, title FROM title_catalog WHERE coalesce(synopsis, '') = ''
"""


def _tokens(catalog: DataFrame, column: str, *keep: str) -> DataFrame:
    """One row per token of a joined name-list column, with the `keep` columns."""
    return catalog.filter(F.col(column).isNotNull()).select(
        *keep, F.explode(name_tokens(F.col(column))).alias("token")
    )


def name_frequency(catalog: DataFrame, column: str, name: str) -> DataFrame:
    """Occurrences of each token of a name-list column, repeats within a row counted."""
    return (
        _tokens(catalog, column)
        .groupBy(F.col("token").alias(name))
        .agg(F.count(F.lit(1)).alias("numero_anime"))
        .orderBy(F.col("numero_anime").desc(), F.col(name))
    )


def genre_frequency(catalog: DataFrame) -> DataFrame:
    """Occurrences of each genre across the catalogue's genre lists."""
    return name_frequency(catalog, "genres", "genere")


GENRE_FREQUENCY_SQL = """
SELECT trim(tok, ' ') AS genere, count(*)::BIGINT AS numero_anime
FROM (SELECT unnest(string_split(genres, ', ')) AS tok FROM title_catalog
      WHERE genres IS NOT NULL AND genres <> '')
GROUP BY 1
"""


def top_studios(catalog: DataFrame, k: int = 15) -> DataFrame:
    """The k studios credited on the most titles; ties by name."""
    counts = (
        _tokens(catalog, "studios")
        .groupBy(F.col("token").alias("studio"))
        .agg(F.count(F.lit(1)).alias("numero_anime"))
    )
    order = [F.col("numero_anime").desc(), F.col("studio").asc()]
    return top_k_with_position(counts, order, k).select("position", "studio", "numero_anime")


TOP_STUDIOS_SQL = """
WITH c AS (
  SELECT trim(tok, ' ') AS studio, count(*) AS n
  FROM (SELECT unnest(string_split(studios, ', ')) AS tok FROM title_catalog
        WHERE studios IS NOT NULL AND studios <> '')
  GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, studio)::INT AS position, studio,
       n::BIGINT AS numero_anime
FROM c ORDER BY n DESC, studio LIMIT 15
"""


def genre_by_year(catalog: DataFrame) -> DataFrame:
    """Genre occurrences per release year."""
    return (
        _tokens(catalog.filter(F.col("year_").isNotNull()), "genres", "year_")
        .groupBy("year_", F.col("token").alias("genere"))
        .agg(F.count(F.lit(1)).alias("numero_anime"))
    )


GENRE_BY_YEAR_SQL = """
SELECT year_, trim(tok, ' ') AS genere, count(*)::BIGINT AS numero_anime
FROM (SELECT year_, unnest(string_split(genres, ', ')) AS tok FROM title_catalog
      WHERE year_ IS NOT NULL AND genres IS NOT NULL AND genres <> '')
GROUP BY 1, 2
"""


def name_score_summary(catalog: DataFrame, column: str, name: str) -> DataFrame:
    """Per token: occurrences, occurrences on scored rows, and the mean of those scores."""
    return (
        _tokens(catalog, column, "score")
        .groupBy(F.col("token").alias(name))
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("score").alias("scored"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
        )
    )


def studio_score_summary(catalog: DataFrame) -> DataFrame:
    """Per studio: credited titles, scored titles and their mean score."""
    return name_score_summary(catalog, "studios", "studio")


def genre_score_summary(catalog: DataFrame) -> DataFrame:
    """Per genre: titles, scored titles and their mean score."""
    return name_score_summary(catalog, "genres", "genere")


def _score_summary_sql(column: str, name: str) -> str:
    return f"""
SELECT trim(tok, ' ') AS {name}, count(*)::BIGINT AS titles, count(score)::BIGINT AS scored,
       avg(score)::DOUBLE AS mean_score
FROM (SELECT score, unnest(string_split({column}, ', ')) AS tok FROM title_catalog
      WHERE {column} IS NOT NULL AND {column} <> '')
GROUP BY 1
"""


STUDIO_SCORE_SUMMARY_SQL = _score_summary_sql("studios", "studio")
GENRE_SCORE_SUMMARY_SQL = _score_summary_sql("genres", "genere")


def theme_and_demographic_frequency(catalog: DataFrame) -> DataFrame:
    """Occurrences of each theme and each demographic, from one scan of the catalogue."""
    lists = catalog.select(
        F.inline(
            F.array(
                F.struct(F.lit("themes").alias("list_name"), F.col("themes").alias("joined")),
                F.struct(
                    F.lit("demographics").alias("list_name"), F.col("demographics").alias("joined")
                ),
            )
        )
    )
    return (
        lists.filter(F.col("joined").isNotNull())
        .select("list_name", F.explode(name_tokens(F.col("joined"))).alias("token"))
        .groupBy("list_name", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


THEME_AND_DEMOGRAPHIC_FREQUENCY_SQL = """
SELECT list_name, trim(tok, ' ') AS token, count(*)::BIGINT AS n FROM (
  SELECT 'themes' AS list_name, unnest(string_split(themes, ', ')) AS tok FROM title_catalog
  WHERE themes IS NOT NULL AND themes <> ''
  UNION ALL
  SELECT 'demographics', unnest(string_split(demographics, ', ')) FROM title_catalog
  WHERE demographics IS NOT NULL AND demographics <> '')
GROUP BY 1, 2
"""


def genre_cooccurrence(catalog: DataFrame) -> DataFrame:
    """Rows whose distinct genre set holds both genres, per unordered pair (genre_a < genre_b).

    Rows are first reduced to (sorted distinct set, count), so identical sets are
    expanded once; pairs come from the set itself, whose size is a row's own
    genre count, and their counts are summed with a partial aggregate.
    """
    sets = (
        catalog.filter(F.col("genres").isNotNull())
        .select(F.array_sort(F.array_distinct(name_tokens(F.col("genres")))).alias("g"))
        .filter(F.size("g") >= 2)
        .groupBy("g")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    pairs = F.flatten(
        F.transform(
            F.col("g"),
            lambda a, i: F.transform(
                F.slice(F.col("g"), i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    return (
        sets.select(F.inline(pairs), "rows")
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("rows").cast("bigint").alias("titles"))
    )


GENRE_COOCCURRENCE_SQL = """
WITH t AS (
  SELECT DISTINCT mal_id, trim(tok, ' ') AS g
  FROM (SELECT mal_id, unnest(string_split(genres, ', ')) AS tok FROM title_catalog
        WHERE genres IS NOT NULL AND genres <> ''))
SELECT a.g AS genre_a, b.g AS genre_b, count(*)::BIGINT AS titles
FROM t a JOIN t b ON a.mal_id = b.mal_id AND a.g < b.g
GROUP BY 1, 2
"""


def score_quartiles_by_type(catalog: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of the score per type (null type included).

    Types whose titles have no score get a row with null quartiles.
    """
    types = catalog.groupBy("type_").agg(F.count("score").alias("scored"))
    q = exact_quantiles(catalog, ["type_"], "score", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    joined = types.join(q, types["type_"].eqNullSafe(q["type_"]), "left")
    return joined.select(types["type_"], "scored", "p25", "p50", "p75")


SCORE_QUARTILES_BY_TYPE_SQL = """
SELECT type_, count(score)::BIGINT AS scored,
       quantile_cont(score::DOUBLE, 0.25) AS p25, quantile_cont(score::DOUBLE, 0.5) AS p50,
       quantile_cont(score::DOUBLE, 0.75) AS p75
FROM title_catalog GROUP BY type_
"""


def popularity_vs_score(catalog: DataFrame) -> DataFrame:
    """Points of the members-versus-score chart on a log10 members axis."""
    return catalog.filter((F.col("members") > 0) & F.col("score").isNotNull()).select(
        "mal_id", "members", F.col("score").cast("double").alias("score"),
        F.log10("members").alias("log_members"),
    )


POPULARITY_VS_SCORE_SQL = """
SELECT mal_id, members, score::DOUBLE AS score, log10(members) AS log_members
FROM title_catalog WHERE members > 0 AND score IS NOT NULL
"""


def popularity_score_grid(catalog: DataFrame) -> DataFrame:
    """Points of the members-versus-score chart per cell, for any number of titles.

    Cells start at 1, 2, 5, 10, 20, 50, ... members and at each quarter of a score; a point on a
    bound belongs to the cell that starts there. Bounds come from whole digits, not logarithms.
    """
    members = F.col("members").cast("bigint")
    power = F.rpad(F.lit("1"), F.length(members.cast("string")), F.lit("0")).cast("bigint")
    step = F.when(members >= 5 * power, 5).when(members >= 2 * power, 2).otherwise(1)
    quarter = F.floor(F.col("score").cast("decimal(10,2)") * 4) / 4
    points = catalog.filter((F.col("members") > 0) & F.col("score").isNotNull())
    return points.groupBy((step * power).alias("members_from"),
                          quarter.cast("double").alias("score_from")).agg(F.count(F.lit(1)).alias("n"))


POPULARITY_SCORE_GRID_SQL = """
WITH steps AS (SELECT (f * power(10, e))::BIGINT AS lo FROM (VALUES (1), (2), (5)) t(f), range(0, 12) r(e))
SELECT (SELECT max(lo) FROM steps WHERE lo <= members) AS members_from,
       floor(score * 4)::DOUBLE / 4 AS score_from, count(*)::BIGINT AS n
FROM title_catalog WHERE members > 0 AND score IS NOT NULL GROUP BY 1, 2
"""


def score_popularity_fit(catalog: DataFrame) -> DataFrame:
    """Least-squares line of score on log10(members), with its r squared, in one aggregate."""
    pts = catalog.filter((F.col("members") > 0) & F.col("score").isNotNull()).select(
        F.log10("members").alias("x"), F.col("score").cast("double").alias("y")
    )
    agg = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("sxy"),
        F.var_samp("x").alias("sxx"),
        F.var_samp("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    # A variance merged from several partitions need not be exactly 0 for equal values.
    fit_ok = (F.col("n") >= 2) & F.col("x_varies")
    slope = F.when(fit_ok, F.col("sxy") / F.col("sxx"))
    r2 = F.when(fit_ok & F.col("y_varies"),
                F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.select(
        "n",
        slope.alias("slope"),
        F.when(fit_ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"),
    )


SCORE_POPULARITY_FIT_SQL = """
WITH p AS (SELECT log10(members) AS x, score::DOUBLE AS y FROM title_catalog
           WHERE members > 0 AND score IS NOT NULL),
a AS (SELECT count(*) AS n, covar_samp(x, y) AS sxy, var_samp(x) AS sxx, var_samp(y) AS syy,
             avg(x) AS mx, avg(y) AS my FROM p)
SELECT n::BIGINT AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM a
"""


def heavy_hitters(catalog: DataFrame, column: str, name: str, share: float = 0.01) -> DataFrame:
    """Tokens of a name-list column that make up at least `share` of all its tokens.

    Counts are exact: a partial aggregate per task and one row per distinct token
    after the shuffle, which is already the compact summary a sketch would give;
    the total is a scalar subquery.
    """
    tokens = _tokens(catalog, column)
    total = tokens.agg(F.count(F.lit(1))).scalar()
    counts = tokens.groupBy(F.col("token").alias(name)).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= F.lit(share) * total).select(
        name, F.col("n").cast("double").alias("n_est")
    )


def genre_heavy_hitters(catalog: DataFrame) -> DataFrame:
    """Genres holding at least one percent of all genre credits."""
    return heavy_hitters(catalog, "genres", "genere", 0.01)


APPROX_GENRE_HEAVY_HITTERS_SQL = """
WITH t AS (SELECT trim(tok, ' ') AS genere FROM (
             SELECT unnest(string_split(genres, ', ')) AS tok FROM title_catalog
             WHERE genres IS NOT NULL AND genres <> '')),
c AS (SELECT genere, count(*) AS n FROM t GROUP BY 1)
SELECT genere, n::DOUBLE AS n_est FROM c WHERE n >= 0.01 * (SELECT count(*) FROM t)
"""
