"""Reports over the run log: history, failures, weekly and monthly health, anomalies.

Times in the run log have no zone and are compared as written. Weeks start at
00:00 on Monday. Lists shown "in order" carry an explicit position computed with
`ordered_position`, so no report funnels the whole log through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlecat.functions.rounding import percent_half_away
from titlecat.functions.timeparts import month_start, week_start_ntz
from titlecat.operators.ordering import ordered_position
from titlecat.operators.quantiles import exact_quantiles
from titlecat.schema import RUN_LOG_NAMES, STATUS_FAILED, STATUS_SUCCESS

START = "timestamp_inizio"


def run_history(runs: DataFrame) -> DataFrame:
    """Every run with all its fields and its place in latest-start-first order."""
    order = [F.col(START).desc(), F.col("id").desc()]
    return ordered_position(runs.select(*RUN_LOG_NAMES), order)


RUN_HISTORY_SQL = """
SELECT *, row_number() OVER (ORDER BY timestamp_inizio DESC, id DESC) AS position FROM etl_runs
"""


def latest_run(runs: DataFrame) -> DataFrame:
    """The run with the latest start (greatest id among equal starts); none for an empty log."""
    return runs.select(*RUN_LOG_NAMES).orderBy(F.col(START).desc(), F.col("id").desc()).limit(1)


LATEST_RUN_SQL = "SELECT * FROM etl_runs ORDER BY timestamp_inizio DESC, id DESC LIMIT 1"


def failed_runs(runs: DataFrame) -> DataFrame:
    """Every failed run with times, duration and error, latest first."""
    return (
        runs.filter(F.col("stato") == STATUS_FAILED)
        .select("id", START, "timestamp_fine", "durata_secondi", "errore")
        .orderBy(F.col(START).desc(), F.col("id").desc())
    )


FAILED_RUNS_SQL = """
SELECT id, timestamp_inizio, timestamp_fine, durata_secondi, errore FROM etl_runs
WHERE stato = 'FALLITO'
"""


def weekly_success_rate(runs: DataFrame) -> DataFrame:
    """Per Monday-based week with runs: runs, successes, failures and success % (halves up)."""
    counts = runs.groupBy(week_start_ntz(F.col(START)).alias("settimana")).agg(
        F.count(F.lit(1)).alias("numero_run"),
        F.count_if(F.col("stato") == STATUS_SUCCESS).alias("successi"),
        F.count_if(F.col("stato") == STATUS_FAILED).alias("fallimenti"),
    )
    return counts.select(
        "settimana", "numero_run", "successi", "fallimenti",
        percent_half_away(F.col("successi"), F.col("numero_run")).alias("tasso_successo_pct"),
    ).orderBy(F.col("settimana").desc())


WEEKLY_SUCCESS_RATE_SQL = """
SELECT date_trunc('week', timestamp_inizio)::TIMESTAMP AS settimana, count(*)::BIGINT AS numero_run,
       count(*) FILTER (WHERE stato = 'SUCCESSO')::BIGINT AS successi,
       count(*) FILTER (WHERE stato = 'FALLITO')::BIGINT AS fallimenti,
       round(100.0 * count(*) FILTER (WHERE stato = 'SUCCESSO') / count(*), 1)::DOUBLE
           AS tasso_successo_pct
FROM etl_runs GROUP BY 1
"""


def run_duration_trend(runs: DataFrame) -> DataFrame:
    """Each run's duration and status, numbered oldest first."""
    order = [F.col(START).asc(), F.col("id").asc()]
    rows = runs.select("id", START, "durata_secondi", "stato")
    return ordered_position(rows, order).select(
        "position", "id", START, "durata_secondi", "stato"
    )


RUN_DURATION_TREND_SQL = """
SELECT row_number() OVER (ORDER BY timestamp_inizio, id) AS position, id, timestamp_inizio,
       durata_secondi, stato FROM etl_runs
"""


def monthly_run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per calendar month: runs, timed runs, mean, exact median and 95th percentile, maximum."""
    d = F.col("durata_secondi").cast("double")
    monthly = runs.select(month_start(F.col(START)).alias("month"), d.alias("d"))
    agg = monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("d").alias("timed_runs"),
        F.avg("d").alias("mean"),
        F.max("d").alias("max"),
    )
    q = exact_quantiles(monthly, ["month"], "d", [0.5, 0.95], ["p50", "p95"])
    return agg.join(q, "month", "left").select(
        "month", "runs", "timed_runs", "mean", "p50", "p95", "max"
    )


MONTHLY_RUN_DURATION_STATS_SQL = """
SELECT date_trunc('month', timestamp_inizio)::DATE AS month, count(*)::BIGINT AS runs,
       count(durata_secondi)::BIGINT AS timed_runs, avg(durata_secondi::DOUBLE) AS mean,
       quantile_cont(durata_secondi::DOUBLE, 0.5) AS p50,
       quantile_cont(durata_secondi::DOUBLE, 0.95) AS p95, max(durata_secondi::DOUBLE) AS max
FROM etl_runs GROUP BY 1
"""


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive failures in (start, id) order.

    A failed row's place among all rows minus its place among failed rows is
    constant along a streak, so streaks are groups of that difference.
    """
    order = [F.col(START).asc(), F.col("id").asc()]
    placed = ordered_position(runs.select("id", START, "stato"), order, "_all")
    failed = placed.filter(F.col("stato") == STATUS_FAILED)
    placed_failed = ordered_position(failed, [F.col("_all").asc()], "_failed")
    streaks = placed_failed.groupBy((F.col("_all") - F.col("_failed")).alias("_streak")).agg(
        F.min_by("id", "_all").alias("first_id"),
        F.max_by("id", "_all").alias("last_id"),
        F.min_by(START, "_all").alias("first_start"),
        F.max_by(START, "_all").alias("last_start"),
        F.count(F.lit(1)).alias("failures"),
    )
    return streaks.drop("_streak")


FAILURE_STREAKS_SQL = """
WITH o AS (SELECT id, timestamp_inizio, stato,
                  row_number() OVER (ORDER BY timestamp_inizio, id) AS pa FROM etl_runs),
f AS (SELECT *, pa - row_number() OVER (ORDER BY pa) AS grp FROM o WHERE stato = 'FALLITO')
SELECT arg_min(id, pa) AS first_id, arg_max(id, pa) AS last_id,
       arg_min(timestamp_inizio, pa) AS first_start, arg_max(timestamp_inizio, pa) AS last_start,
       count(*)::BIGINT AS failures
FROM f GROUP BY grp
"""


def error_head(errore) -> F.Column:
    """Error text up to its first line break; whole text without one; null for null."""
    return F.substring_index(errore, "\n", 1)


def error_message_summary(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their error, with first and last occurrence."""
    return (
        runs.filter(F.col("stato") == STATUS_FAILED)
        .groupBy(error_head(F.col("errore")).alias("error_head"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min(START).alias("first_seen"),
            F.max(START).alias("last_seen"),
        )
    )


ERROR_MESSAGE_SUMMARY_SQL = """
SELECT CASE WHEN strpos(errore, chr(10)) > 0 THEN substr(errore, 1, strpos(errore, chr(10)) - 1)
            ELSE errore END AS error_head,
       count(*)::BIGINT AS failures, min(timestamp_inizio) AS first_seen,
       max(timestamp_inizio) AS last_seen
FROM etl_runs WHERE stato = 'FALLITO' GROUP BY 1
"""


def stage_loss_by_week(runs: DataFrame) -> DataFrame:
    """Per week: rows extracted, kept after cleaning and loaded, and the share lost in cleaning."""
    sums = runs.groupBy(week_start_ntz(F.col(START)).alias("settimana")).agg(
        F.sum("record_estratti").cast("bigint").alias("estratti"),
        F.sum("record_trasformati").cast("bigint").alias("trasformati"),
        F.sum("record_caricati").cast("bigint").alias("caricati"),
    )
    loss = F.when(
        F.col("estratti") != 0,
        F.lit(100.0) * (F.col("estratti") - F.col("trasformati")) / F.col("estratti"),
    )
    return sums.withColumn("loss_pct", loss.cast("double"))


STAGE_LOSS_BY_WEEK_SQL = """
WITH s AS (SELECT date_trunc('week', timestamp_inizio)::TIMESTAMP AS settimana,
                  sum(record_estratti)::BIGINT AS estratti, sum(record_trasformati)::BIGINT AS trasformati,
                  sum(record_caricati)::BIGINT AS caricati FROM etl_runs GROUP BY 1)
SELECT *, CASE WHEN estratti <> 0 THEN 100.0 * (estratti - trasformati) / estratti END::DOUBLE
       AS loss_pct FROM s
"""


def run_log_anomalies(runs: DataFrame) -> DataFrame:
    """Rows whose times or counters are inconsistent, with the names of the broken checks.

    The duration check compares whole microseconds, so a gap of exactly 0.1 s is
    not flagged.
    """
    gap_us = F.timestamp_diff("MICROSECOND", F.col(START), F.col("timestamp_fine"))
    dur_us = (F.col("durata_secondi") * F.lit(1_000_000)).cast("bigint")
    checks = [
        ("ends_before_start", F.col("timestamp_fine") < F.col(START)),
        ("duration_mismatch", F.col("durata_secondi").isNotNull()
         & (F.abs(dur_us - gap_us) > 100_000)),
        ("missing_duration", F.col("durata_secondi").isNull()),
        ("counts_increase", (F.col("record_trasformati") > F.col("record_estratti"))
         | (F.col("record_caricati") > F.col("record_trasformati"))),
        ("success_with_error", (F.col("stato") == STATUS_SUCCESS)
         & F.col("errore").isNotNull() & (F.col("errore") != "")),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
        lambda x: x.isNotNull(),
    )
    return runs.select("id", issues.alias("issues")).filter(F.size("issues") > 0)


RUN_LOG_ANOMALIES_SQL = """
WITH c AS (SELECT id, list_filter([
    CASE WHEN timestamp_fine < timestamp_inizio THEN 'ends_before_start' END,
    CASE WHEN durata_secondi IS NOT NULL AND abs((durata_secondi * 1000000)::BIGINT
              - date_diff('microsecond', timestamp_inizio, timestamp_fine)) > 100000
         THEN 'duration_mismatch' END,
    CASE WHEN durata_secondi IS NULL THEN 'missing_duration' END,
    CASE WHEN coalesce(record_trasformati > record_estratti, false)
              OR coalesce(record_caricati > record_trasformati, false) THEN 'counts_increase' END,
    CASE WHEN stato = 'SUCCESSO' AND errore IS NOT NULL AND errore <> ''
         THEN 'success_with_error' END], lambda x: x IS NOT NULL) AS issues FROM etl_runs)
SELECT id, issues FROM c WHERE len(issues) > 0
"""
