"""Finding benchmark passages in training texts, also with some words replaced.

Spaced seeds hash only some positions of a short stretch of words, so a replaced word at an
ignored position changes nothing. Hashes of the benchmark and of the texts, both at every position,
are joined. Items too short for that are hashed whole. Each hit fixes how text and item lie against
each other; the words of the item are then compared in that position. Enough of them have to agree
within one stretch of the item: stock phrases that lie apart do not add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlecat.session import landed
from titlecat.sources.tables import read_table

# Positions that count, of eight words each.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7), (0, 1, 2, 5, 6))
SPAN = 8
# Items with fewer words say too little to be a passage.
SHORTEST = 3
# Words put in or left out within a passage, at most, for its parts to count together.
DRIFT = 3
# Benchmark hashes sent to every task at most (24 bytes each); more of them are shuffled.
BROADCAST_SEEDS = 2_000_000


def _words(text_col: str) -> Column:
    """Lower-cased runs of letters and digits."""
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _seeds(words: Column, masks: tuple, span: int) -> Column:
    """(hash, position) of each mask at each position that `span` words follow."""
    last = F.size(words) - span
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    at = lambda i: F.array(*[F.struct(
        F.xxhash64(F.lit(span), F.lit(number), *[F.get(words, i + k) for k in mask]).alias("seed"),
        i.alias("at")) for number, mask in enumerate(masks)])
    return F.flatten(F.transform(places, at))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are null or repeated."""
    return F.struct(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("id"),
                    F.xxhash64(F.col(id_col), F.col(text_col)).alias("text_hash"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", min_words: int = 10) -> DataFrame:
    """(key, id, item_id, n_matched, n_words) of rows that hold `min_words` words of an item.

    Words of an item count where a seed placed it, and two of three have to agree in the stretch
    that holds `min_words` of them. `n_matched` is that of the whole item in its best place. Items
    of `min_words` or fewer may have one word changed, those of SPAN or fewer none, and those under
    SHORTEST words, which any text may hold, are left out. Null texts hold nothing; repeated rows
    are found once.
    """
    items = benchmark.select(F.col("item_id"), _words("text").alias("item_words")).where(
        F.size("item_words") >= SHORTEST)
    length = F.size("item_words")
    short = sorted(r.n for r in items.where(length.between(1, SPAN - 1)).select(
        length.alias("n")).distinct().collect())
    whole = {n: (tuple(range(n)),) for n in short}
    own = F.when(length >= SPAN, _seeds(F.col("item_words"), MASKS, SPAN))
    for n, mask in whole.items():
        own = own.when(length == n, _seeds(F.col("item_words"), mask, n))
    seeds = landed(items.select("item_id", F.inline(own))
                   .select("item_id", "seed", F.col("at").alias("item_at")), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    rows = docs.select(_keyed(docs, id_col, text_col).alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    hits = (rows.select("key", _words("text").alias("words"))
            .select("key", F.inline(F.concat(_seeds(F.col("words"), MASKS, SPAN), *[
                _seeds(F.col("words"), mask, n) for n, mask in whole.items()])))
            .join(seeds, "seed")
            .select("key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    texts = items.select(F.col("item_id").alias("own_id"), "item_words")
    near = Window.partitionBy("key", "item_id").orderBy("shift").rangeBetween(0, DRIFT)
    placed = (hits.withColumn("shifts", F.collect_list("shift").over(near))
              .groupBy("key", "item_id").agg(F.collect_list("shifts").alias("places"))
              .join(texts, F.col("item_id").eqNullSafe(F.col("own_id")))
              .groupBy("key").agg(F.collect_list(F.struct("item_id", "places", "item_words"))
                                  .alias("placed")))
    # Written out, so that a text is split once and not again for every word compared.
    split = landed(rows.join(placed.hint("shuffle_hash"), "key").select(
        "key", "id", _words("text").alias("words"), "placed"), "placed-items")
    n_words, stretch = F.size("item_words"), min_words * 3 // 2
    needed = F.when(n_words > SPAN, F.least(F.lit(min_words), n_words - 1)).otherwise(n_words)
    starts = F.sequence(F.lit(1), F.greatest(n_words - stretch + 1, F.lit(1)))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda n, flag: n + flag)

    def matched(shifts: Column) -> Column:
        """Words of the item that agree in one place, 0 if too few do within a stretch."""
        agree = F.transform("item_words", lambda word, i: F.exists(shifts, lambda shift: F.coalesce(
            F.get(F.col("words"), i + shift) == word, F.lit(False))).cast("int"))
        return F.element_at(F.transform(F.array(agree), lambda flags: F.when(
            F.exists(starts, lambda start: total(F.slice(flags, start, stretch)) >= needed),
            total(flags)).otherwise(0)), 1)

    best = F.aggregate("places", F.lit(0), lambda most, shifts: F.greatest(most, matched(shifts)))
    return (split.select("key", "id", "words", F.inline("placed"))
            .select("key", "id", "item_id", best.alias("n_matched"), n_words.alias("n_words"))
            .groupBy("key", "id", "item_id", "n_words").agg(F.max("n_matched").alias("n_matched"))
            .where("n_matched > 0"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", min_words: int = 10) -> DataFrame:
    """The rows of `docs`, all columns, that hold no benchmark passage."""
    found = landed(benchmark_overlaps(docs, benchmark, id_col, text_col, min_words)
                   .select("key").distinct(), "contaminated")
    columns = [F.col(f"doc.{c}") for c in docs.columns]
    return (docs.select(F.struct("*").alias("doc"), _keyed(docs, id_col, text_col).alias("key"))
            .join(found, "key", "left_anti").select(*columns))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and how much of it was found."""
    return (benchmark_overlaps(read_table(spark, root, "documents"),
                               read_table(spark, root, "benchmark"))
            .select(F.col("id").alias("doc_id"), "item_id", "n_matched", "n_words"))
