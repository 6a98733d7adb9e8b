"""Removal of long word sequences that stand in more than one place of a corpus.

Reference passages are dealt into shards and each shard gets a suffix automaton that counts in
how many places every word sequence stands. The documents' passages are then streamed through
their shard's automaton: its matching statistics, restricted to sequences with two places or
more, tell at each word how long a repeated sequence ends there. Maximal spans of at least the
threshold go.

A passage goes to the one shard that holds all passages with its anchor (`repeats`), so no
automaton is needed where nothing can match, and none has to be sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from titlecat.llm.anchors import covered
from titlecat.llm.repeats import SPANS, Windows, identified, without_repeats
from titlecat.sources.tables import read_table


class SuffixAutomaton:
    """All word sequences of the added passages, each with the number of places it stands in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.places = [0]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly `state`'s longest sequence followed by `word`."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], places: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                state, last = last, new
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
            self.places[last] += places

    def count_places(self) -> None:
        """Add to each sequence the places of the longer ones that end with it; call once."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def repeated_lengths(self, words: list[int]) -> list[int]:
        """At each word, the length of the longest sequence ending there with two places."""
        state, length, out = 0, 0, []
        for word in words:
            target = self.next[state].get(word)
            while state and (target is None or self.places[target] < 2):
                state = self.link[state]
                length = self.length[state]
                target = self.next[state].get(word)
            if target is not None and self.places[target] >= 2:
                state, length = target, length + 1
            else:
                length = 0
            out.append(length)
        return out


def shard_matches(shards: list[list[tuple[bytes, int]]], length: int):
    """For each passage of each shard, which of its windows also start elsewhere in the shard."""
    for shard in shards:
        automaton = SuffixAutomaton()
        texts = [np.frombuffer(data, np.uint64).tolist() for data, _ in shard]
        for words, (_, places) in zip(texts, shard):
            automaton.add(words, places)
        automaton.count_places()
        yield [np.array(automaton.repeated_lengths(words)[length - 1:]) >= length
               if places == 1 else np.ones(len(words) - length + 1, bool)
               for words, (_, places) in zip(texts, shard)]


def word_codes(text: str) -> bytes:
    """One 64-bit hash per word; words are what stands between ASCII white space."""
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).tobytes()


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 35, crowded: int = 5_000) -> DataFrame:
    """Cut every word under a sequence of `length` words that also starts anywhere else.

    Returns one row per input row: the id, `n_words`, `spans` (the maximal removed [begin, end)
    word ranges) and `kept`, the remaining words joined by one space. Sequences are judged on
    the input, may overlap and never cross rows. Null texts have no words; shorter texts stay
    whole; repeated rows, ids or not, repeat each other. `length` is 4 at least.
    """
    def keep(text, first, count):
        words = text.encode().split()
        spans = covered(first, count, length)
        edges = [0, *(x for span in spans for x in span), len(words)]
        kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
        return len(words), [{"begin": a, "end": b} for a, b in spans], b" ".join(kept).decode()

    windows = Windows(data=word_codes, codes=lambda data: np.frombuffer(data, np.uint64), width=8,
                      length=length, gram=max(2, length // 4),
                      resolve=lambda shards: shard_matches(shards, length))
    out = without_repeats(
        identified(docs, id_col, text_col), windows, keep,
        {"n_words": ("long", pa.int64()), "spans": SPANS, "kept": ("string", pa.string())},
        crowded)
    return out.withColumnRenamed("id", id_col)


def document_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 35-word sequences takes from each document."""
    cut = remove_repeated_words(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2("kept", 256).alias("kept_sha256"))
