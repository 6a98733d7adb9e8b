"""Counting greedy word pieces in linear time, without building them.

The vocabulary's trie gets failure links: when no entry continues the current match, the link
leads to the match of what remains after the pieces that are certain by now, and a number kept
beside the link says how many pieces those are. Each character is read once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from titlecat.llm.memo import Memo
from titlecat.sources.tables import read_table

WORD_START = "▁"


class PieceCounter:
    """Number of longest-match-first pieces of a word; 0 if some part matches no piece."""

    def __init__(self, vocabulary: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in vocabulary:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next.append({})
                    self.next[node][char] = len(self.next) - 1
                node = self.next[node][char]
            ends.add(node)
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for char, node in self.next[parent].items():
                    below.append(node)
                    if node in ends:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    rest, popped = self.link[parent], self.popped[parent]
                    while rest is not None and char not in self.next[rest]:
                        popped += self.popped[rest]
                        rest = self.link[rest]
                    if rest is not None:
                        self.link[node], self.popped[node] = self.next[rest][char], popped
            level = below

    def count(self, word: str) -> int:
        node, pieces = 0, 0
        for char in word:
            while char not in self.next[node]:
                pieces += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 0
            node = self.next[node][char]
        while node:
            pieces += self.popped[node]
            node = self.link[node]
        return 0 if node is None else pieces


def read_pieces(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """Ordinary entries of a sentencepiece model; the folder defaults to TOKENIZER_DIR's."""
    model = SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> Memo:
    """One automaton per Python process; entries come joined by line ends."""
    counter = PieceCounter(vocabulary.split("\n"))
    return Memo(lambda word: counter.count(WORD_START + word))


def count_pieces(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: the id, `n_words`, `n_unknown` and `n_tokens`.

    Words stand between white space and are matched with the word-start mark before them. A word
    with a part that no entry matches is one unknown token. Null and empty texts count 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        "\n".join(piece for piece in vocabulary if piece and "\n" not in piece))

    def run(batches):
        counts = _counter(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                pieces = list(map(counts.__getitem__, (text or "").split()))
                unknown = pieces.count(0)
                rows.append((len(pieces), unknown, sum(pieces) + unknown))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch.column(0), *columns],
                                  names=[id_col, "n_words", "n_unknown", "n_tokens"])

    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = chosen.select(id_col).schema
    for name in ("n_words", "n_unknown", "n_tokens"):
        schema = schema.add(name, "long")
    return chosen.mapInArrow(run, schema)


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece lengths of all documents under the 32k-piece vocabulary."""
    return count_pieces(read_table(spark, root, "documents"), read_pieces())
