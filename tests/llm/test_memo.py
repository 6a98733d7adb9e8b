"""What a Python process keeps between steps."""

from __future__ import annotations

import weakref

from titlecat.llm import byte_bpe, toxicity
from titlecat.llm.memo import only_one


class Table:
    """Refers to itself, as tables with a method among their values do."""

    def __init__(self, name: str) -> None:
        self.name, self.itself = name, self


def test_tables_of_an_earlier_step_leave_memory():
    first = weakref.ref(only_one(Table, "first"))
    assert only_one(Table, "first") is first()
    assert only_one(Table, "second").name == "second"
    assert first() is None


def test_encoding_and_scoring_share_one_place():
    ranks = b"\n".join(b"%s %d" % (token, rank) for rank, token in enumerate([b"YQ==", b"Yg=="]))
    encoder = weakref.ref(only_one(byte_bpe._encoder, ranks))
    assert encoder()["ab"] == b"\0\0\0\0\1\0\0\0"
    only_one(toxicity._known_terms, frozenset({1}))
    assert encoder() is None
