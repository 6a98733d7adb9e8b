"""Properties that hold for any input: idempotent upserts, partition-independent results."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_root
from titlecat.operators import catalog_reports, clean, profile
from titlecat.operators.upsert import upsert

KEYS = st.integers(min_value=1, max_value=8)
TITLES = st.one_of(st.none(), st.sampled_from(["", " ", "A", "b", "Idols, Female"]))
SCORES = st.one_of(st.none(), st.floats(min_value=0, max_value=10, allow_nan=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(st.tuples(KEYS, TITLES, SCORES), max_size=8, unique_by=lambda r: r[0]),
       batch=st.lists(st.tuples(KEYS, TITLES, SCORES, st.integers(0, 100)), min_size=1, max_size=8))
def test_upsert_is_idempotent_and_last_row_wins(spark, target, batch):
    t = spark.createDataFrame(target, "mal_id bigint, title string, score double")
    b = spark.createDataFrame(batch, "mal_id bigint, title string, score double, seq int")
    once = upsert(t, b, order=["seq"])
    twice = upsert(once, b, order=["seq"])
    assert normalise(once.collect()) == normalise(twice.collect())
    got = {r.mal_id: (r.title, r.score) for r in once.collect()}
    for key in {k for k, *_ in batch}:
        rows = [r for r in batch if r[0] == key]
        best = max(r[3] for r in rows)
        winners = {(r[1], r[2]) for r in rows if r[3] == best}
        assert got[key] in winners
    assert set(got) == {k for k, *_ in target} | {k for k, *_ in batch}


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    records = spark.read.parquet(f"{root}/title_records.parquet")
    catalog = spark.read.parquet(f"{root}/title_catalog.parquet")
    for parts in (1, 7):
        shuffled = records.repartition(parts, F.rand(seed=parts))
        assert normalise(clean.clean_batch(shuffled).collect()) == normalise(
            clean.clean_batch(records).collect())
        assert normalise(clean.cleaning_funnel(shuffled).collect()) == normalise(
            clean.cleaning_funnel(records).collect())
        cat = catalog.repartition(parts, F.rand(seed=parts))
        assert normalise(catalog_reports.genre_cooccurrence(cat).collect()) == normalise(
            catalog_reports.genre_cooccurrence(catalog).collect())
        assert normalise(profile.numeric_summary(cat).collect()) == normalise(
            profile.numeric_summary(catalog).collect())


def test_histogram_counts_sum_to_scored_rows(spark):
    catalog = spark.read.parquet(f"{data_root('sf0.01')}/title_catalog.parquet")
    bins = profile.score_histogram(catalog).collect()
    assert len(bins) == 30
    assert sum(r.n for r in bins) == catalog.filter("score IS NOT NULL").count()


def test_funnel_parts_add_up_on_real_tables(spark):
    records = spark.read.parquet(f"{data_root('sf0.01')}/title_records.parquet")
    for r in clean.cleaning_funnel(records).collect():
        assert r.rows_in == r.null_keys + r.repeated_keys + r.rejected + r.rows_out
        assert min(r.null_keys, r.repeated_keys, r.rejected, r.rows_out) >= 0


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_histogram_bins_count_edges_at_or_below_each_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "score double")
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 30.0
    want = [0] * 30
    for x in values:
        want[sum(1 for k in range(1, 30) if x >= lo + k * w)] += 1
    got = sorted(profile.histogram(df, "score").collect(), key=lambda r: r.bin)
    assert [r.n for r in got] == want
