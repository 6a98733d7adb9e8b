"""Encoding, decoding and piece counts against the public libraries and plain matching."""

from __future__ import annotations

import base64
import hashlib
import random

import tiktoken
from pyspark.sql import functions as F

from titlecat.llm.byte_bpe import (SPLIT, Transducer, decode_ids, decode_stream, encode_texts, read_ranks,
                                   token_digests)
from titlecat.llm.piece_counts import WORD_START, PieceCounter, count_pieces, read_pieces

# Invented texts: odd spacing, symbols, several scripts, a long run and a very long word.
TEXTS = ["", "Hello  world's   end\n\n x", "naïve café — 東京 🙂🙂 ‍", "a" * 5000, " " * 70,
         "1234567 <|endoftext|> don't", "The quick brown fox " * 3000, "\r\n\t mixed space "]


def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT.pattern, mergeable_ranks=ranks,
                             special_tokens={})


def noise(seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["th", "e", "ing", "ation", "s", "é", "qu", "xx", "zq", "er", "in", "ß", "--", "=", "o"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(3000)]


def test_ids_equal_the_library(spark):
    texts = TEXTS + noise(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    encoding = reference()
    both = decode_ids(encode_texts(docs, read_ranks()), read_ranks()).collect()
    assert len(both) == len(texts)
    for row in both:
        assert row.token_ids == encoding.encode_ordinary(row.text)
        assert row.decoded == row.text


def test_few_numbered_states_give_the_same_ids():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    small, encoding = Transducer(ranks, max_states=50), reference()
    for word in [*noise(8)[:500], "ab" * 3000, "=" * 500]:
        assert list(small.encode(word.encode())) == encoding._encode_single_piece(word)


def test_stream_carries_cut_characters():
    assert "".join(decode_stream([0, 1, 2, 0], {0: b"\xf0\x9f", 1: b"\x99", 2: b"\x82a"})) == "🙂a�"


def test_digests_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "k"), (None, "hi there", "k"), (None, "hi there", "k")],
                                 "doc_id long, text string, token_ids string")
    empty = hashlib.sha256(b"").hexdigest()
    rows = token_digests(docs, read_ranks()).orderBy("n_tokens").collect()
    assert rows[0][1:] == (0, empty, empty)
    assert rows[1][1:] == (2, hashlib.sha256(b"5303 612").hexdigest(),
                           hashlib.sha256(b"hi there").hexdigest()) == rows[2][1:]
    assert token_digests(docs.limit(0), read_ranks()).count() == 0
    assert encode_texts(docs, read_ranks()).columns == ["doc_id", "text", "token_ids"]


def greedy(word: str, vocabulary: set[str]) -> int:
    at = pieces = 0
    while at < len(word):
        ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in vocabulary]
        if not ends:
            return 0
        at, pieces = ends[-1], pieces + 1
    return pieces


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(200):
        vocabulary = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(8)}
        counter = PieceCounter(sorted(vocabulary))
        for _ in range(50):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, vocabulary), (vocabulary, word)


def test_document_piece_counts(spark):
    vocabulary = read_pieces()
    texts = [t for t in TEXTS if len(t) < 4000] + noise(6)[:200] + [None, "ༀx known"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_pieces(docs, vocabulary).collect():
        words = (texts[row.doc_id] or "").split()
        pieces = [greedy(WORD_START + w, set(vocabulary)) for w in words[:50]]
        if len(words) <= 50:
            assert (row.n_words, row.n_unknown) == (len(words), pieces.count(0))
            assert row.n_tokens == sum(p or 1 for p in pieces)
    assert count_pieces(docs.where(F.lit(False)), vocabulary).count() == 0
