"""Jobs that change the stored catalogue: replays, score batches, archive, and their previews.

Jobs that write keep a catalogue of their own under the session's shared folder
(`spark.checkpoint.dir`), seeded with the stored table, and return what they read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.operators import catalog_versions, title_links, upsert
from titlecat.operators import similar_titles as likeness
from titlecat.operators.clean import clean_batch
from titlecat.schema import CATALOG_NAMES
from titlecat.session import fresh_dir, landed
from titlecat.sources.archive import archive_batches, read_archive
from titlecat.sources.keyed_table import KeyedTable
from titlecat.sources.landed_pages import extract_records, records_as_raw
from titlecat.sources.tables import read_table


def catalog_refresh_from_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay every run's clean batch onto the stored catalogue, in one upsert."""
    latest = upsert.latest_clean_rows(read_table(spark, root, "title_records"))
    titles = KeyedTable(spark, fresh_dir(spark, "catalog"))
    titles.create(read_table(spark, root, "title_catalog").select(*CATALOG_NAMES))
    upsert.upsert_into(titles, landed(upsert.as_stored(latest), "latest-rows"))
    return titles.read()


def catalog_refresh_diff(spark: SparkSession, root: str) -> DataFrame:
    """What a replay of all runs would change in the catalogue, per key."""
    return upsert.refresh_diff(
        read_table(spark, root, "title_catalog"), read_table(spark, root, "title_records")
    )


def upsert_score_batches(catalog: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Apply the accepted score batches to the catalogue stored in `folder`/catalog.

    `catalog` seeds the store when it has none. The ids of refused batches are listed in
    `folder`/rejected_batches. When no batch is accepted, the catalogue stays as it is.
    """
    gate = landed(upsert.score_batch_gate(updates), "score-gate")
    gate.filter("NOT accepted").select("batch_id").write.parquet(f"{folder}/rejected_batches")
    titles = KeyedTable(catalog.sparkSession, f"{folder}/catalog")
    titles.create(catalog.select(*CATALOG_NAMES))
    upsert.upsert_into(titles, landed(upsert.latest_scores(updates, gate), "latest-scores"))
    return titles.read()


def catalog_upsert_score_batches(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after all accepted score batches, written as a new version."""
    return upsert_score_batches(read_table(spark, root, "title_catalog"),
                                read_table(spark, root, "score_updates"),
                                fresh_dir(spark, "score-batches"))


def score_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Constraint check of each score batch."""
    return upsert.score_batch_gate(read_table(spark, root, "score_updates"))


def score_batch_diff(spark: SparkSession, root: str) -> DataFrame:
    """What each score batch alone would change in the stored catalogue."""
    return upsert.score_batch_diff(
        read_table(spark, root, "title_catalog"), read_table(spark, root, "score_updates")
    )


def clean_batch_archive_append(spark: SparkSession, root: str, mode: str = "append") -> DataFrame:
    """Append every run's clean batch to a new archive and read it back."""
    path = fresh_dir(spark, "clean-archive")
    batches = clean_batch(read_table(spark, root, "title_records"))
    if not archive_batches(batches, path, mode):
        return batches.limit(0)
    return read_archive(spark, path)


def _recorded_batches(spark: SparkSession, root: str) -> DataFrame:
    """The clean batch of every recorded weekly run."""
    extracted = extract_records(read_table(spark, root, "page_history"))
    return clean_batch(records_as_raw(extracted, numeric_keys=True))


def catalog_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions that the recorded weekly runs leave, with the keys each inserted or changed."""
    return catalog_versions.version_history(
        read_table(spark, root, "title_catalog"),
        landed(_recorded_batches(spark, root), "recorded-batches"))


def catalog_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every past state of each title over the recorded weekly runs."""
    return catalog_versions.validity_periods(
        read_table(spark, root, "title_catalog"), _recorded_batches(spark, root))


def wiped_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Values of the catalogue that the recorded weekly runs wiped."""
    return catalog_versions.wiped_values(
        read_table(spark, root, "title_catalog"), _recorded_batches(spark, root))


def genre_trend_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How each genre's titles, members and scores developed over the recorded weekly runs."""
    runs = read_table(spark, root, "page_history").groupBy("run_id").agg(
        F.min("fetched_at").alias("started"))
    return catalog_versions.genre_trend(read_table(spark, root, "title_catalog"),
                                        _recorded_batches(spark, root), landed(runs, "run-starts"))


def title_credits(spark: SparkSession, root: str) -> DataFrame:
    """Studios, genres, themes and demographics of every title, one name a row."""
    return title_links.title_credits(
        read_table(spark, root, "title_catalog"), read_table(spark, root, "title_records"))


def duplicate_title_groups(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries that carry the same title under different keys."""
    return title_links.duplicate_title_groups(read_table(spark, root, "title_catalog"))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles most like each title by studios, genres, themes and demographics."""
    return likeness.similar_titles(read_table(spark, root, "title_catalog"))
