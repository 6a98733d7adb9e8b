"""Secret scans against the re module, and benchmark passages with replaced words."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from titlecat.llm import secret_scan
from titlecat.llm.decontamination import MASKS, SPAN, benchmark_overlaps, drop_contaminated
from titlecat.llm.secret_scan import LEDGER, RULES, Rule, redact, scan_into_ledger, scan_unseen

# Credentials below are made up for the test.
BASE = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   re.I | re.A, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}
PARTS = ["password", "Secret", ": ", "=", "'", "api_key", "AKIA", "ABCD1234EFGH56", "deadbeef", "🙂",
         "0123456789ab", " ", "é", "abcDEF/+=", "\n", "token", "xyz-"]


def expected(text):
    spans = []
    for order, (kind, (pattern, flags, group, least)) in enumerate(BASE.items(), 1):
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "", flags)
                  if len(m[group]) >= least]
    return sorted(spans)


def test_spans_equal_plain_scanning(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choice(PARTS) for _ in range(rng.randint(1, 25)))
                         for _ in range(600))]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[5]), (5, texts[5])],
                                 "doc_id long, text string")
    rows = scan_into_ledger(docs, str(tmp_path / "ledger"), "doc_id").collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[5 if row.doc_id is None else row.doc_id]
        assert [tuple(s) for s in row.findings] == expected(text)


def test_only_unseen_pairs_are_scanned(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([("a", 1, "AKIA" + "Z" * 16), ("b", 1, "plain")],
                                  "path string, version int, text string")
    scan_into_ledger(first, path, "path")
    ledger = spark.read.schema(LEDGER).parquet(path)
    assert scan_unseen(first, ledger, "path").count() == 0
    later = first.union(spark.createDataFrame([("a", 2, "new " + "ab12" * 5)], first.schema))
    assert scan_unseen(later, ledger, "path").select("blob").distinct().count() == 1
    changed = (*RULES[:2], Rule("hex", r"[0-9a-f]{4,}", version=2))
    assert {r.rule for r in scan_unseen(first, ledger, "path", rules=changed).collect()} == {"hex"}
    found = {(r.path, r.version): len(r.findings) for r in scan_into_ledger(later, path, "path").collect()}
    assert found == {("a", 1): 1, ("b", 1): 0, ("a", 2): 1}


def test_redacted_text_has_no_findings(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x password=abcdefghijkl99 🙂 " + "ab12" * 5 + " end", "k"),
                                  (2, None, "k")], "doc_id long, text string, blob string")
    rows = {r.doc_id: r for r in redact(docs, str(tmp_path / "a")).collect()}
    assert rows[1].text == "x [secret] 🙂 [secret] end" and rows[2].text is None
    assert redact(docs, str(tmp_path / "b")).columns == docs.columns
    assert secret_scan.addressed(docs.where(F.lit(False))).count() == 0


def test_passages_are_found_with_replaced_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    items = [[word() for _ in range(rng.randint(16, 50))] for _ in range(30)]
    rows, leaked = [], set()
    for i in range(120):
        text = [word() for _ in range(rng.randint(0, 200))]
        if i % 3 == 0:
            passage = list(items[i % 30])
            for k in range(5, len(passage), 12):
                passage[k] = "changed"
            text[len(text) // 2: len(text) // 2] = passage
            leaked.add(i)
        rows.append((i, " ".join(text), "s"))
    rows += [(500, None, "s"), (501, "", "s"), (None, "short text", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, seed string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (99, None)],
                                      "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {(r.id, r.item_id) for r in found} == {(i, i % 30) for i in leaked}
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - leaked
    assert benchmark_overlaps(docs.where(F.lit(False)), benchmark).count() == 0


def test_passages_are_found_wherever_they_start(spark):
    item = [f"item{k}" for k in range(15)]
    changed = ["changed" if k % 4 == 3 else word for k, word in enumerate(item)]
    items = {0: item, 1: [f"eight{k}" for k in range(8)], 2: ["three", "short", "words"], 3: ["alone"]}
    held = {0: changed, 1: items[1], 2: items[2], 3: items[3]}
    rows = [(10 * i + before, " ".join(["w"] * before + words + ["end"] * after))
            for i, words in held.items() for before, after in ((0, 0), (1, 0), (2, 9), (3, 9))]
    docs = spark.createDataFrame([*rows, (99, "three short other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(4, "")],
                                      "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    # One word alone is no passage.
    assert sorted((r.id, r.item_id) for r in found) == [(i, i // 10) for i, _ in rows if i < 30]


def plainly_held(words, item):
    """Whether a text holds an item, tried at every shift that a seed gives."""
    n = len(item)
    span, masks = (SPAN, MASKS) if n >= SPAN else (n, (range(n),))
    shifts = {at - own for at in range(len(words) - span + 1) for own in range(n - span + 1)
              if any(all(words[at + k] == item[own + k] for k in mask) for mask in masks)}
    for first in shifts:
        agree = [any(first <= s <= first + 3 and 0 <= i + s < len(words) and words[i + s] == word
                     for s in shifts) for i, word in enumerate(item)]
        if any(sum(agree[k:k + 15]) >= (min(10, n - 1) if n > SPAN else n) for k in range(max(n - 14, 1))):
            return True
    return False


def test_passages_equal_plain_comparison(spark):
    rng = random.Random(8)
    draw = lambda words, n: [rng.choice(words) for _ in range(n)]
    few, many = [f"w{k}" for k in range(4)], [f"v{k}" for k in range(40)]
    items = [draw(rng.choice([few, many]), n) for n in (1, 2, 3, 7, 8, 9, 10, 10, 12, 16, 30)]
    texts = []
    for _ in range(120):
        copied = list(rng.choice(items))
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(copied))
            copied[at:at + rng.randint(0, 1)] = draw(many, rng.randint(0, 2)) or copied[:1]
        texts.append(draw(rng.choice([few, many]), rng.randint(0, 9)) + copied + draw(many, rng.randint(0, 9)))
    ten = items[6]
    texts += [ten[:k] + ["changed"] + ten[k + 1:] for k in range(10)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                      "item_id long, text string")
    found = {(r.id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()}
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items)
            if len(item) > 2 and plainly_held(text, item)}
    assert found == want and {(120 + k, 6) for k in range(10)} <= found


def test_long_repetitive_text_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "la " * 100_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "la " * 40)], "item_id long, text string")
    start = time.time()
    assert [r.n_matched for r in benchmark_overlaps(docs, benchmark).collect()] == [40]
    assert time.time() - start < 120


def test_phrases_that_lie_apart_are_no_passage(spark):
    item = [f"item{k}" for k in range(40)]
    other = [f"other{k}" for k in range(60)]
    texts = {1: other + item[:9] + other + item[25:34] + other, 2: item[:9] + item[25:34],
             3: other + item[5:12] + ["more", "words"] + item[12:19] + other, 4: other + item[20:30]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert {r.id: r.n_matched for r in found} == {3: 14, 4: 10}
