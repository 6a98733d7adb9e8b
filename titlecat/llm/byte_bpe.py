"""Byte-level BPE encoding by a transducer, and streaming decoding.

Merging pairs by rank gives every prefix of a text one encoding, and that encoding is a shorter
prefix's encoding plus one last token. The transducer reads a byte at a time and keeps, for each
start where a token could still be open, its place in the vocabulary's trie, the token before it
and the tokens not yet emitted. Tokens on which all open starts agree are final and leave at
once, at the latest after the longest token's length. Sets of open starts are numbered when they
first occur, while there is room, so that common text costs one look-up per byte.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from titlecat.llm.mapping import map_column
from titlecat.llm.memo import Memo, only_one
from titlecat.sources.tables import read_table

# The pattern published with the rank files; each match is encoded separately.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DECODED_AT_ONCE = 4096


def merge(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """Parts of a short piece by definition: join the adjacent pair of lowest rank, repeat.

    Only merges of a rank under `below` take place.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while True:
        rank, at = min(((ranks.get(a + b, below), i)
                        for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(below, 0))
        if rank >= below:
            return parts
        parts[at: at + 2] = [parts[at] + parts[at + 1]]


class Transducer:
    """Encodes pieces with the merges that `ranks` implies; states are made when first met."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 50_000) -> None:
        self.ranks, self.max_states = ranks, max_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.trie: list[dict[int, int]] = [{}]
        token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie.append({})
                    self.trie[node][byte] = len(self.trie) - 1
                node = self.trie[node][byte]
            if len(token) == 1 or len(merge(token, ranks, rank)) == 2:
                token_at[node] = rank
        self.token_at = [token_at.get(node) for node in range(len(self.trie))]
        self.halves = Memo(lambda token: merge(token, ranks, ranks[token]))
        self.edges = Memo(self._edge)
        self.adjacent = Memo(self._stay_apart, 100_000)
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[int, tuple[int, tuple]]] = []
        self._number(((0, None, ()),))

    def _edge(self, key: tuple[int, int]) -> list[tuple[bytes, int]]:
        """Parts that stand at a token's edge (side 0: left, -1: right) while it is merged,
        each with the rank of the merge that ends it."""
        token, side = self.bytes_of[key[0]], key[1]
        parts, until = [(token, len(self.ranks))], 0
        while len(token) > 1:
            until = self.ranks[token]
            token = self.halves[token][side]
            parts.append((token, until))
        return parts

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether no merge joins two neighbouring tokens before both are complete.

        Of two merges with one rank, the left one comes first.
        """
        for left, left_until in self.edges[pair[0], -1]:
            for right, right_until in self.edges[pair[1], 0]:
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _extend(self, state: tuple, byte: int) -> tuple:
        """Extend every open start by `byte`; exactly one of them closes a token here."""
        alive, closed, trie, token_at, adjacent = (
            [], None, self.trie, self.token_at, self.adjacent)
        for node, before, pending in state:
            node = trie[node].get(byte)
            if node is None:
                continue
            token = token_at[node]
            if closed is None and token is not None and (
                    before is None or adjacent[before, token]):
                closed = (0, token, (*pending, token))
            if trie[node]:
                alive.append((node, before, pending))
        alive.append(closed)
        return tuple(alive)

    @staticmethod
    def _emit(state: tuple) -> tuple[tuple, tuple]:
        """The state without the tokens on which all its open starts agree, and those tokens."""
        if not (len(state) == 1 or state[0][2]):
            return state, ()
        agreed = os.path.commonprefix([pending for _, _, pending in state])
        return tuple((node, before, pending[len(agreed):])
                     for node, before, pending in state), tuple(agreed)

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        state, out = 0, []
        for at, byte in enumerate(piece):
            move = self.moves[state].get(byte)
            if move is None:
                after, tokens = self._emit(self._extend(self.states[state], byte))
                if after not in self.numbers and len(self.states) >= self.max_states:
                    return (*out, *tokens, *self._finish(after, piece[at + 1:]))
                move = self.moves[state][byte] = (self._number(after), tokens)
            state, tokens = move
            if tokens:
                out += tokens
        return (*out, *self.states[state][-1][2])

    def _finish(self, state: tuple, rest: bytes) -> list[int]:
        """Go on without numbering states, once there is no more room for them."""
        out: list[int] = []
        for byte in rest:
            state = self._extend(state, byte)
            if len(state[-1][2]) > 16:
                state, tokens = self._emit(state)
                out += tokens
        return out + list(state[-1][2])


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the content of a rank file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())}


def _encoder(rank_file: bytes) -> Memo:
    """Packed ids of each piece, from one transducer.

    Packed 32-bit numbers join without an object for each.
    """
    transducer = Transducer(parse_ranks(rank_file))
    return Memo(lambda piece: array("i", transducer.encode(piece.encode())).tobytes(), 200_000)


@lru_cache(maxsize=2)
def _bytes_of(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each id; processes that only decode need no transducer."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def decode_stream(ids: Iterable[int], bytes_of: dict[int, bytes]) -> Iterator[str]:
    """Text of a token stream, a stretch at a time.

    A UTF-8 state machine carries characters that a stretch cuts; bytes that are no UTF-8
    become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while part := list(islice(ids, DECODED_AT_ONCE)):
        yield machine.decode(b"".join(map(bytes_of.__getitem__, part)))
    yield machine.decode(b"", True)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks: bytes, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text, as array<int>; null and empty texts have none.

    Other columns stay; one named `ids_col` is replaced. No special tokens are made.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def convert(text):
        pieces = only_one(_encoder, shared.value)
        return np.frombuffer(b"".join(map(pieces.__getitem__, SPLIT.findall(text or ""))), "i4")

    return map_column(df, text_col, ids_col, T.ArrayType(T.IntegerType()),
                      pa.list_(pa.int32()), convert)


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "token_ids",
               text_col: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def convert(ids):
        return "".join(decode_stream([] if ids is None else ids.tolist(),
                                     _bytes_of(shared.value)))

    return map_column(df, ids_col, text_col, T.StringType(), pa.string(), convert)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded again."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks).drop("text")
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents with the 50k byte-level vocabulary."""
    return token_digests(read_table(spark, root, "documents"), read_ranks())
