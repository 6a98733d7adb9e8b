"""Values worked out once and looked up often, in bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Callable


class Memo(dict):
    """A dictionary that works out missing values and forgets those not asked for lately.

    It holds up to `limit` recent values, and as many older ones until the next change-over.
    """

    def __init__(self, compute: Callable, limit: int = 200_000) -> None:
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


_held: dict[tuple, object] = {}


def only_one(build: Callable, about):
    """`build(about)`, kept in this Python process until something else is asked for.

    Spark's Python processes outlive a step. What only an earlier step looked up would otherwise
    stay in memory beside the tables of the present one.
    """
    key = build, about
    if key not in _held:
        _held.clear()
        gc.collect()  # tables that refer to themselves would stay for long
        _held[key] = build(about)
    return _held[key]
