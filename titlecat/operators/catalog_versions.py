"""The catalogue's past: every state of each title, and what each run's version changed.

Both are worked out from the first catalogue and the runs' clean batches, so they need no copy of
the catalogue per run. A key has at most one clean row per run, which bounds its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlecat.functions.timeparts import week_start_date
from titlecat.operators.upsert import as_stored
from titlecat.schema import CATALOG_NAMES
from titlecat.session import landed
from titlecat.sources.commit_log import Conflict
from titlecat.sources.keyed_table import KeyedTable


def validity_periods(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """Each title's states in order, with the run that brought and the run that replaced it.

    `valid_from_run` is null for a state of the first catalogue, `valid_to_run` for one that still
    holds. A run that restates a title unchanged starts no period.
    """
    values = [c for c in CATALOG_NAMES if c != "mal_id"]
    first = as_stored(catalog).withColumn("valid_from_run", F.lit(None).cast("bigint"))
    states = first.unionByName(as_stored(batches, "run_id").withColumnRenamed(
        "run_id", "valid_from_run"))
    in_order = Window.partitionBy("mal_id").orderBy(F.col("valid_from_run").asc_nulls_first())
    state = F.struct(*values)
    changed = (F.row_number().over(in_order) == 1) | ~state.eqNullSafe(F.lag(state).over(in_order))
    periods = states.withColumn("_changed", changed).filter("_changed")
    return periods.select(
        "mal_id", F.row_number().over(in_order).alias("period"), "valid_from_run",
        F.lead("valid_from_run").over(in_order).alias("valid_to_run"), *values,
    )


def version_history(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """Per catalogue version: the run that wrote it, its rows, and the keys it inserted or changed.

    Version 0 is the first catalogue; each run with a clean row adds the next. `batches` is read
    twice, so land it before. The windows over versions hold one row per run.
    """
    changes = validity_periods(catalog, batches).filter("valid_from_run IS NOT NULL").groupBy(
        F.col("valid_from_run").alias("run_id")).agg(
        F.array_sort(F.collect_list(F.when(F.col("period") == 1, F.col("mal_id")))).alias("new"),
        F.array_sort(F.collect_list(F.when(F.col("period") > 1, F.col("mal_id")))).alias("old"))
    none = F.array().cast("array<bigint>")
    changes = landed(changes, "changed-keys")
    start = catalog.agg(F.count(F.lit(1)).alias("_added")).select(
        F.lit(None).cast("bigint").alias("run_id"), "_added")
    later = batches.select("run_id").distinct().join(changes, "run_id", "left").select(
        "run_id", F.coalesce(F.size("new"), F.lit(0)).cast("bigint").alias("_added"))
    in_order = Window.orderBy(F.col("run_id").asc_nulls_first())
    numbered = start.unionByName(later).select(
        "run_id", (F.row_number().over(in_order) - 1).alias("version"),
        F.sum("_added").over(in_order).alias("rows"))
    return numbered.join(changes, "run_id", "left").select(
        "version", "run_id", "rows", F.coalesce("new", none).alias("inserted_keys"),
        F.coalesce("old", none).alias("changed_keys"))


def wiped_values(catalog: DataFrame, batches: DataFrame) -> DataFrame:
    """Values that runs wiped: null in a title's last state, but not in every earlier one.

    Gives the latest value as text, the run that held it last (null for the first catalogue) and the
    next run, which left it out. A column's states meet as one small row per run.
    """
    states = as_stored(catalog).withColumn("run_id", F.lit(None).cast("bigint")).unionByName(
        as_stored(batches, "run_id"))
    columns = [c for c in CATALOG_NAMES if c != "mal_id"]
    state = F.struct(F.col("run_id").isNotNull().alias("ran"), F.col("run_id").alias("run"))
    values = states.select("mal_id", state.alias("state"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    held = F.when(F.col("value").isNotNull(), F.struct("state", "value"))
    found = values.groupBy("mal_id", "column_name").agg(
        F.max(held).alias("held"), F.max("state").alias("last"),
        F.collect_set(F.when(F.col("value").isNull(), F.col("state"))).alias("empty"))
    later = F.filter("empty", lambda s: s > F.col("held.state"))
    return found.where(F.col("held.state") < F.col("last")).select(
        "mal_id", "column_name", F.col("held.value").alias("last_value"),
        F.col("held.state.run").alias("held_by_run"), F.array_min(later)["run"].alias("wiped_by_run"))


def genre_trend(catalog: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Per week and genre: credits, members and mean score in the catalogue as the week left it.

    `runs` has each run's first fetch time in `started`. Each state of a title adds to its genres
    from its first run on and takes away from the run that replaced it, so that weeks are running
    sums over these steps and no catalogue is built per week.
    """
    weeks = runs.groupBy(week_start_date(F.col("started")).cast("timestamp_ntz").alias("settimana")).agg(
        F.max("run_id").alias("upto"))
    following = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, 0)
    first_week = landed(runs.select("run_id").join(
        weeks.withColumn("run_id", F.col("upto")), "run_id", "left").select(
        "run_id", F.min("upto").over(following).alias("upto")), "first-weeks")
    periods = validity_periods(catalog, batches).where("genres != ''").select(
        "valid_from_run", "valid_to_run", "members", F.col("score").cast("decimal(20,2)").alias("score"),
        F.explode(F.split("genres", ", ")).alias("genere")).withColumn("genere", F.trim("genere"))
    steps = periods.select("genere", "members", "score", F.inline(F.array(
        F.struct(F.col("valid_from_run").alias("run_id"), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to_run").alias("run_id"), F.lit(-1).alias("sign"))))).where(
        "run_id IS NOT NULL OR sign = 1")
    sums = {"n": F.lit(1), "members": F.col("members"), "n_members": F.col("members").isNotNull().cast("int"),
            "score": F.col("score"), "n_score": F.col("score").isNotNull().cast("int")}
    start = F.lit(-(1 << 63)).cast("bigint")
    changes = steps.join(F.broadcast(first_week), "run_id", "left").groupBy(
        "genere", F.when(F.col("run_id").isNull(), start).otherwise(F.col("upto")).alias("upto")).agg(
        *[F.sum(F.col("sign") * F.coalesce(v, F.lit(0))).alias(k) for k, v in sums.items()])
    grid = changes.select("genere").distinct().select("genere", F.explode(
        weeks.agg(F.collect_list(F.struct("settimana", "upto"))).scalar()).alias("w")).select("genere", "w.*")
    so_far = Window.partitionBy("genere").orderBy("upto").rangeBetween(Window.unboundedPreceding, 0)
    rows = changes.unionByName(grid, allowMissingColumns=True).select(
        "genere", "settimana", *[F.sum(k).over(so_far).alias(k) for k in sums])
    return rows.where("settimana IS NOT NULL AND n > 0").select(
        "settimana", "genere", F.col("n").cast("bigint").alias("numero_anime"),
        F.when(F.col("n_members") > 0, F.col("members")).cast("bigint").alias("members"),
        F.when(F.col("n_score") > 0, F.col("score").cast("double") / F.col("n_score")).alias("mean_score"))


def titles_after(table: KeyedTable) -> DataFrame:
    """(version, titles): how many titles the catalogue held after each entry of its log."""
    per_key = Window.partitionBy(table.key).orderBy("_version")
    held = F.when(F.col("_gone"), 0).otherwise(1)
    steps = table.history().select("_version", (held - F.lag(held, 1, 0).over(per_key)).alias("n"))
    entries = table.spark.createDataFrame([(n,) for n in table.log.numbers()], "_version long")
    counted = entries.join(steps.groupBy("_version").agg(F.sum("n").alias("n")), "_version", "left")
    return counted.select(F.col("_version").alias("version"), F.coalesce(F.sum("n").over(
        Window.orderBy("_version")), F.lit(0)).alias("titles"))


def withdraw_runs(table: KeyedTable, runs: list[int]) -> None:
    """Leave every title as if `runs` had never taken place.

    A title whose row came from one of them goes back to the row of the greatest other run that
    supplied it, else to its first row; without either it leaves the catalogue. Withdrawing a run
    twice changes nothing.
    """
    while True:
        version = max(table.versions())
        before = {r for _, entry in table.log.newest_first() for r in entry.get("withdrawn", [])}
        if before >= set(runs):
            return
        out = table.spark.createDataFrame([(r,) for r in before | set(runs)], "_run long")
        lost = landed(table.read(version, origins=True).join(out, "_run", "left_semi")
                      .select(table.key), "withdrawn-titles")
        change = None
        if not lost.isEmpty():
            best = Window.partitionBy(table.key).orderBy(
                F.col("_run").desc_nulls_last(), F.col("_version").desc())
            left = (table.history().where("NOT _gone").join(lost, table.key, "left_semi")
                    .join(out, "_run", "left_anti").withColumn("_n", F.row_number().over(best))
                    .where("_n = 1").drop("_n", "_version"))
            gone = lost.join(left, table.key, "left_anti").withColumn("_gone", F.lit(True))
            [change] = table.stage(left.unionByName(gone, allowMissingColumns=True)).values()
        try:
            table.commit(change, expected=version, withdrawn=sorted(set(runs) - before))
            return
        except Conflict:
            continue
