"""Secret scans over every version of many files, each distinct content scanned once per rule.

Contents are addressed by their SHA-256. A ledger keeps which pairs of content and rule version
have been scanned and what was found; a scan reads only contents with pairs the ledger lacks,
and findings are joined back to every path and version that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlecat.session import fresh_dir, landed
from titlecat.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` count if their `group` has `at_least` characters.

    Matches are leftmost and do not overlap. Raise `version` whenever a rule changes.
    """

    name: str
    pattern: str
    group: int = 0
    at_least: int = 1
    version: int = 1


# Assignments of credentials, access key ids and long hexadecimal runs. The last two state their
# least length in the pattern, which finds the same runs.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, at_least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
LEDGER = "blob string, rule string, rule_version int, spans array<struct<begin:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Where the rule's matches stand, in code points: lengths of matches and of what is between."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + match["between"]
        end = begin + F.length(match["found"])
        counts = F.length(F.regexp_extract(match["found"], rule.pattern, rule.group)) >= rule.at_least
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    matched = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), matched).otherwise(start["spans"])


def addressed(versions: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `blob`, the content's address; null contents count as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return versions.withColumn("blob", F.sha2(text, 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame, id_col: str, text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the pairs of content and rule version that `ledger` lacks."""
    known = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version"))
                      for r in rules])
    texts = versions.select(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
                            .alias("blob"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))
                            .alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
                            .alias("text"))
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("rule", "rule_version")).alias("seen"))
    pending = (texts.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left")
               .withColumn("due", F.when(F.col("seen").isNull(), known)
                           .otherwise(F.array_except(known, "seen")))
               .where(F.size("due") > 0).select("blob", "id", "due"))
    results = F.array(*[
        F.when(F.array_contains(F.col("due")["rule"], r.name), F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version"),
            _spans(F.col("text"), r).alias("spans"))) for r in rules])
    return (texts.join(pending.hint("shuffle_hash"), ["blob", "id"])
            .select("blob", F.explode(F.array_compact(results)).alias("result"))
            .select("blob", "result.*").dropDuplicates(["blob", "rule", "rule_version"]))


def findings(versions: DataFrame, ledger: DataFrame, text_col: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of `versions` without its text, with `findings`: (begin, order, rule, end) by
    place, where `order` is the rule's place in `rules`."""
    order = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule"))
    current = F.struct("rule", "rule_version").isin(
        *[F.struct(F.lit(r.name), F.lit(r.version)) for r in rules])
    found = (ledger.where(current).where(F.size("spans") > 0)
             .select("blob", order.cast("int").alias("order"), "rule", F.explode("spans").alias("s"))
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 "s.begin", "order", "rule", "s.end"))).alias("findings")))
    # Written first, so that the join can split a content that very many rows share.
    found = landed(found, "findings")
    kept = [c for c in versions.columns if c not in (text_col, "blob", "findings")]
    return (addressed(versions, text_col).select(*kept, "blob").join(found, "blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(
                found.schema["findings"].dataType))))


def scan_into_ledger(versions: DataFrame, ledger_path: str, id_col: str, text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what is new, append it to the ledger folder, and return all rows' `findings`.

    Repeated rows are scanned once; an empty table appends nothing that is found.
    """
    spark = versions.sparkSession
    empty = spark.createDataFrame([], LEDGER)
    files = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    exists = files.getFileSystem(spark._jsc.hadoopConfiguration()).exists(files)
    before = spark.read.schema(LEDGER).parquet(ledger_path) if exists else empty
    scan_unseen(versions, before, id_col, text_col, rules).write.mode("append").parquet(ledger_path)
    return findings(versions, spark.read.schema(LEDGER).parquet(ledger_path), text_col, rules)


def redact(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text",
           mask: str = "[secret]") -> DataFrame:
    """`docs`, all rows and columns, with `mask` in place of each secret that a scan finds.

    New contents are scanned into the ledger first. Secrets that overlap get one mask.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                       F.col(text_col).cast("string").alias("_text"))
    found = scan_into_ledger(rows.withColumn("_kept", F.col("_text")), ledger_path, "_id", "_text")
    text = F.col("_kept")
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["begin"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            (span["begin"] >= state["at"]), F.concat(state["out"], before, F.lit(mask)))
            .otherwise(state["out"]).alias("out"))

    masked = F.aggregate("findings", empty, add, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    masked = F.when(F.size("findings") > 0, masked).otherwise(text)
    return found.select(*[masked.alias(c) if c == text_col else F.col(f"_row.`{c}`")
                          for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per rule, and all spans as rule:begin:end."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan_into_ledger(docs, fresh_dir(spark, "secret-ledger"), "doc_id")
    count = lambda name: F.size(F.filter("findings", lambda s: s["rule"] == name)).cast("bigint")
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(
        ":", s["rule"], s["begin"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access")
                        .alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
