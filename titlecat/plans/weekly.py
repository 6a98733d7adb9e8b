"""The whole weekly job: fetch, raw snapshot, clean, clean snapshot, upsert, audit.

Every job works on one lasting store folder and builds on what earlier jobs left there:
`catalog` (a keyed table), `runs` (the run table), `run_log_csv` with a small log of what was written
to it (`run_log_csv_claims`), and `jobs/<start>_<id>` with what one job landed. The catalogue and the run table are seeded only
when they are absent. A job lands every intermediate result once, so no stage re-reads the
source per action and a lost executor only recomputes from the last landed table:

1. extract: judge attempts and parse bodies once -> `judged_pages`, walk each
   run's pages -> `walks`, explode the kept records -> `extracted` (row counts
   for the audit are observed during the writes, with no extra scan);
   runs whose first page failed are reported in `failed_first_pages`;
2. raw snapshot: one CSV per run with a column for every field the API sent,
   nested values as JSON text;
3. clean: first row per key, coercion, rule checks -> `checked`; valid rows form
   the clean batch, the rest go to `quarantine` with their first broken rule,
   and `funnel` counts per run the rows in, lost to keys, rejected and out;
4. clean snapshot: one CSV per run;
5. upsert: every run's clean rows are written once, side by side; then each run, in order, is
   committed by one entry of the catalogue's log that holds its rows' folder and its audit row, so
   that neither stands without the other. A run whose commit is refused or fails is noted there as
   failed, changes no title, and the next run goes on;
6. audit: the new entries' audit rows are appended to the run table and to the CSV run log.

Runs that the run table holds are left out, so a job that starts again after a crash goes on behind
the last committed run. If a stage before the commits fails, one failed audit row records the counts
of the stages that finished, in both sinks, and the error is raised again. A failing audit sink is
logged and never blocks the other sink; the next job gives each sink the committed runs it lacks.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from titlecat.operators.audit import audit_rows
from titlecat.operators.catalog_versions import titles_after, withdraw_runs
from titlecat.operators.clean import checked_rows, cleaning_funnel
from titlecat.operators.constraints import broken_rule, conform
from titlecat.operators.ordering import ordered_position
from titlecat.operators.upsert import as_stored
from titlecat.plans.snapshots import CLEAN_PREFIX, RAW_PREFIX
from titlecat.schema import (CATALOG_NAMES, CATALOG_RULES, CLEAN_COLUMNS, RUN_LOG_COLUMNS,
                             RUN_LOG_RULES, STATUS_FAILED, ddl)
from titlecat.session import fresh_dir, landed
from titlecat.sources import snapshots as snap
from titlecat.sources.commit_log import CommitLog
from titlecat.sources.landed_pages import (
    DEFAULT_MAX_PAGES,
    failed_first_pages,
    judge_pages,
    records_as_raw,
    records_from_judged,
    records_with_all_fields,
    walks_from_judged,
)
from titlecat.sources.keyed_table import RUN, KeyedTable
from titlecat.sources.page_replay import fetch_recorded
from titlecat.sources.run_table import RunTable
from titlecat.sources.tables import read_table

log = logging.getLogger(__name__)


def _land(df: DataFrame, path: str, **metrics) -> tuple[DataFrame, dict]:
    """Write `df` once and read it back; `metrics` are observed during the same write."""
    observation = Observation()
    observed = df.observe(observation, *[m.alias(n) for n, m in metrics.items()]) if metrics else df
    observed.write.mode("errorifexists").parquet(path)
    values = observation.get if metrics else {}
    return df.sparkSession.read.parquet(path), values


def _run_times(pages: DataFrame, run_ids: DataFrame, started: dt.datetime) -> DataFrame:
    """Per run: first and last fetch as wall-clock times, and the seconds between.

    A run without any page has the job's start.
    """
    span = pages.groupBy("run_id").agg(
        F.min("fetched_at").alias("_start"), F.max("fetched_at").alias("_end")
    )
    span = run_ids.select("run_id").distinct().join(span, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(started)).alias(c) for c in ("_start", "_end")])
    micros = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_end"))
    return span.select(
        "run_id",
        F.col("_start").cast("timestamp_ntz").alias("timestamp_inizio"),
        F.col("_end").cast("timestamp_ntz").alias("timestamp_fine"),
        F.bround(micros / F.lit(1_000_000), 1).cast("decimal(10,1)").alias("durata_secondi"),
    )


# An audit row as the catalogue's log holds it: times and seconds as text.
AUDIT_COLUMNS = [("run_id", "bigint")] + [
    (name, kind if kind in ("bigint", "string") else "string")
    for name, kind in RUN_LOG_COLUMNS if name != "id"]
AUDIT_SCHEMA = ddl(AUDIT_COLUMNS)


def _as_run_rows(spark: SparkSession, audits: list[tuple]) -> DataFrame:
    rows = spark.createDataFrame(audits, AUDIT_SCHEMA).withColumn("id", F.lit(None))
    return conform(rows, RUN_LOG_RULES, "run_id")


def _append_to_table(run_table: RunTable, rows: DataFrame, **notes) -> DataFrame:
    try:
        return run_table.append(rows, [F.col("run_id").asc()], **notes)
    except Exception:  # a failing run table never undoes the load or stops the CSV log
        log.exception("could not append audit rows to the run table")
        return rows


def _committed_audits(titles: KeyedTable, after: int, last: int) -> list[tuple]:
    """The audit rows in the catalogue's log entries from `after` + 1 to `last`."""
    entries = map(titles.log.entry, range(after + 1, last + 1))
    return [tuple(entry["run"].values()) for entry in entries if "run" in entry]


def _log_committed_runs(titles: KeyedTable, csv_log: str, last: int) -> None:
    """Append to the CSV log the committed runs up to entry `last` that it lacks.

    A job claims the runs before it writes them, so that no other job writes them too, and gives
    them back if the write fails. Runs claimed by a job that crashed are only in the run table.
    """
    claims = CommitLog(titles.spark, f"{csv_log}_claims")

    def logged() -> int:
        return next((entry["last"] for _, entry in claims.newest_first()), 0)

    if logged() >= last:
        return
    number = claims.append(lambda: {"after": logged(), "last": max(last, logged())})
    after = claims.entry(number)["after"]
    audits = _committed_audits(titles, after, last)
    if audits and not snap.append_run_log_csv(_as_run_rows(titles.spark, audits), csv_log):
        if claims.numbers()[-1] == number:
            claims.append(lambda: {"after": after, "last": after})


def file_committed_runs(titles: KeyedTable, run_table: RunTable, csv_log: str) -> DataFrame:
    """Append the audit rows of committed runs to the run table and the CSV log, once to each.

    Each of the two gets what it lacks, whatever became of the other. The table comes first, so a
    line of the log without a row in the table is a run that the table lost.
    """
    last = max(titles.log.numbers(), default=0)
    audits = _committed_audits(titles, run_table.filed(), last)
    rows = _as_run_rows(titles.spark, audits)
    if audits:
        rows = _append_to_table(run_table, rows, filed=last)
    _log_committed_runs(titles, csv_log, last)
    return rows


def _record_failure(run_table: RunTable, csv_log: str, spark: SparkSession, started: dt.datetime,
                    counts: dict[str, int], error: Exception) -> None:
    ended = dt.datetime.now()
    row = (None, str(started), str(ended), str(round((ended - started).total_seconds(), 1)),
           counts.get("extracted", 0), counts.get("transformed", 0), 0, STATUS_FAILED,
           f"{type(error).__name__}: {error}")
    rows = _as_run_rows(spark, [row])
    _append_to_table(run_table, rows)
    snap.append_run_log_csv(rows, csv_log)


def _commit_runs(titles: KeyedTable, audits: DataFrame, changes: dict[str, str]) -> list[int]:
    """Commit each run's rows with its audit row, in run order; returns the runs that failed.

    `audits` has one small row per run. A run that may not be loaded says so in `refusal`.
    """
    failed = []
    for row in audits.orderBy("run_id").toLocalIterator():
        audit = {name: row[name] for name, _ in AUDIT_COLUMNS}
        change = changes.get(str(row.run_id))
        error = row.refusal if change else None
        if error is None:
            try:
                titles.commit(change, run=audit)
            except Exception as raised:  # this run failed; those after it are still to come
                log.exception("run %s could not be committed", row.run_id)
                error = f"{type(raised).__name__}: {raised}"
        if error is not None:
            audit |= {"record_caricati": 0, "stato": STATUS_FAILED, "errore": error}
            titles.commit(None, run=audit)
        if audit["stato"] == STATUS_FAILED:
            failed.append(row.run_id)
    return failed


def run_weekly_job(spark: SparkSession, pages: DataFrame, catalog: DataFrame,
                   runs: DataFrame | None, store: str, max_pages: int = DEFAULT_MAX_PAGES,
                   run_ids: DataFrame | None = None, refused: DataFrame | None = None) -> DataFrame:
    """Run every stage over landed pages, on the store folder, and return the audit rows appended.

    `catalog` and `runs` seed the store when it has none. `run_ids` names the runs to audit, if
    some may have no page at all. The upserts of runs in `refused` (a run_id column) are held back.
    """
    started = dt.datetime.now()
    out = f"{store}/jobs/{started:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    run_table, csv_log = RunTable(spark, f"{store}/runs"), f"{store}/run_log_csv"
    if runs is not None:
        run_table.seed(runs)
    counts: dict[str, int] = {}
    try:
        titles = KeyedTable(spark, f"{store}/catalog")
        titles.create(catalog.select(*CATALOG_NAMES))
        file_committed_runs(titles, run_table, csv_log)
        done = run_table.read(run_ids=True).select("run_id")
        run_ids, _ = _land((pages if run_ids is None else run_ids).select("run_id").distinct()
                           .join(done, "run_id", "left_anti"), f"{out}/run_ids")
        pages = pages.join(run_ids, "run_id", "left_semi")

        judged, _ = _land(judge_pages(pages, max_pages), f"{out}/judged_pages")
        walks, _ = _land(walks_from_judged(judged, run_ids, max_pages), f"{out}/walks")
        extracted, seen = _land(records_from_judged(judged, walks), f"{out}/extracted",
                                extracted=F.count(F.lit(1)))
        counts["extracted"] = seen["extracted"]
        failed_first_pages(walks).write.parquet(f"{out}/failed_first_pages")
        raw = records_as_raw(extracted, numeric_keys=True)
        times, _ = _land(_run_times(pages, run_ids, started), f"{out}/run_times")
        raw_names = times.select("run_id", snap.snapshot_name(
            RAW_PREFIX, F.col("timestamp_inizio"), F.col("run_id")).alias(snap.SNAPSHOT_COLUMN))
        snap.write_snapshots(records_with_all_fields(extracted), raw_names,
                             f"{out}/raw_snapshots", order=("page", "pos"))

        checked, seen = _land(checked_rows(raw), f"{out}/checked",
                              transformed=F.count_if(F.size("errors") == 0))
        clean = checked.filter(F.size("errors") == 0).select(
            "run_id", *[c for c, _ in CLEAN_COLUMNS]
        )
        counts["transformed"] = seen["transformed"]
        checked.filter(F.size("errors") > 0).select(
            "run_id", "mal_id", "title", "first_error"
        ).write.parquet(f"{out}/quarantine")
        cleaning_funnel(raw).write.parquet(f"{out}/funnel")
        clean_names = times.select("run_id", snap.snapshot_name(
            CLEAN_PREFIX, F.col("timestamp_inizio"), F.col("run_id")).alias(snap.SNAPSHOT_COLUMN))
        snap.write_snapshots(clean, clean_names, f"{out}/clean_snapshots", order=("mal_id",))

        rows = as_stored(clean, "run_id")
        changes = titles.stage(rows.withColumnRenamed("run_id", RUN), F.col(RUN))
        broken = rows.groupBy("run_id").agg(F.min(broken_rule(CATALOG_RULES)).alias("refusal"))
        if refused is not None:
            held = refused.select("run_id", F.lit("the run is held back").alias("held")).distinct()
            broken = broken.join(held, "run_id", "left").select(
                "run_id", F.coalesce("held", "refusal").alias("refusal"))
        audits, _ = _land(
            audit_rows(pages, max_pages, extracted=extracted, cleaned=clean, walks=walks)
            .join(times, "run_id").join(broken, "run_id", "left")
            .select(*[F.col(c).cast(kind).alias(c) for c, kind in AUDIT_COLUMNS], "refusal"),
            f"{out}/audits")
    except Exception as error:
        _record_failure(run_table, csv_log, spark, started, counts, error)
        raise
    failed = _commit_runs(titles, audits, changes)
    if failed:
        log.warning("%d runs failed: %s", len(failed), failed)
    titles.fold_if_due()
    return file_committed_runs(titles, run_table, csv_log)


def weekly_catalog_etl(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job over the landed pages, catalogue and run log under `root`."""
    return run_weekly_job(
        spark,
        read_table(spark, root, "api_pages"),
        read_table(spark, root, "title_catalog"),
        read_table(spark, root, "etl_runs"),
        fresh_dir(spark, "weekly"),
    )


def fetch_and_land(responses: DataFrame, path: str,
                   max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Fetch every run's pages from recorded responses and land them once under `path`.

    Readers of the result send no request again. The runs whose first page failed, or had no
    answer, are reported in `path`/failed_first_pages.
    """
    pages, _ = _land(fetch_recorded(responses, max_pages), f"{path}/pages")
    first = judge_pages(pages.where("page = 1"), max_pages)
    failed_first_pages(walks_from_judged(first, responses, max_pages)).write.parquet(
        f"{path}/failed_first_pages")
    return pages


def source_fetch_and_land(spark: SparkSession, root: str) -> DataFrame:
    """Every answered request of the recorded runs, with the pause that followed it."""
    pages = fetch_and_land(read_table(spark, root, "page_history"), fresh_dir(spark, "fetched"))
    return pages.select("run_id", "page", "attempt", "http_status", "body", "wait_seconds")


def run_weeks_on_store(spark: SparkSession, responses: DataFrame, catalog: DataFrame, store: str,
                       runs: DataFrame | None = None, refused: DataFrame | None = None) -> KeyedTable:
    """Fetch and load every recorded run, in run order, on one store; returns its catalogue.

    Give it one week's run or a backlog: pages of all runs are fetched, landed and cleaned side by
    side, then each run commits its own changes on top of the one before. A run whose first page
    fails is audited as failed and changes no title. Runs that took place before are not repeated.
    """
    titles, run_table = KeyedTable(spark, f"{store}/catalog"), RunTable(spark, f"{store}/runs")
    file_committed_runs(titles, run_table, f"{store}/run_log_csv")
    done = run_table.read(run_ids=True).select("run_id")
    responses = responses.join(done, "run_id", "left_anti")
    pages = fetch_and_land(responses, f"{store}/fetched/{uuid.uuid4().hex[:12]}")
    run_weekly_job(spark, pages, catalog, runs, store, run_ids=responses, refused=refused)
    return titles


def _recorded_store(spark: SparkSession, root: str, **options) -> KeyedTable:
    """The catalogue store after all recorded runs."""
    return run_weeks_on_store(spark, read_table(spark, root, "page_history"),
                              read_table(spark, root, "title_catalog"),
                              fresh_dir(spark, "weekly-store"), **options)


def weekly_runs_on_one_store(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after every recorded run was fetched and loaded on one lasting store."""
    return _recorded_store(spark, root).read()


def every_third_run(spark: SparkSession, root: str) -> DataFrame:
    """The 3rd, 6th, ... of the recorded runs."""
    runs = read_table(spark, root, "page_history").select("run_id").distinct()
    return landed(ordered_position(runs, [F.col("run_id")], "_n").where("_n % 3 = 0").select("run_id"),
                  "third-runs")


def weekly_backlog_with_outages(spark: SparkSession, root: str,
                                refused: DataFrame | None = None) -> DataFrame:
    """What became of each run of a backlog of which the store refuses some (every third one).

    One row per run: its id in the run table, its counts, status and message, and the number of
    titles in the catalogue after it.
    """
    store = fresh_dir(spark, "weekly-store")
    titles = run_weeks_on_store(
        spark, read_table(spark, root, "page_history"), read_table(spark, root, "title_catalog"),
        store, read_table(spark, root, "etl_runs"),
        every_third_run(spark, root) if refused is None else refused)
    entries = [(titles.log.entry(n)["run"]["run_id"], n) for n in titles.log.numbers()
               if "run" in titles.log.entry(n)]
    versions = spark.createDataFrame(entries, "run_id long, version long")
    runs = RunTable(spark, f"{store}/runs").read(run_ids=True)
    return runs.join(versions, "run_id").join(titles_after(titles), "version").select(
        "run_id", "id", "record_estratti", "record_trasformati", "record_caricati", "stato",
        "errore", F.col("titles").alias("titles_after"))


def catalog_run_withdrawal(spark: SparkSession, root: str,
                           withdrawn: list[int] | None = None) -> DataFrame:
    """The catalogue of all recorded runs after some (every third one) were taken back out."""
    titles = _recorded_store(spark, root)
    if withdrawn is None:
        withdrawn = [r.run_id for r in every_third_run(spark, root).collect()]
    withdraw_runs(titles, withdrawn)
    return titles.read()
