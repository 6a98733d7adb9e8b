"""A made-up catalogue API for tests: scripted responses per page, no network."""

from __future__ import annotations

import json


class ScriptedApi:
    """Answers page requests from a script: page -> list of (status, body) per attempt."""

    def __init__(self, script: dict[int, list[tuple]]):
        self.script = script
        self.calls: list[int] = []

    def __call__(self, url, params, timeout):
        page = params["page"]
        answers = self.script.get(page, [(404, "not found")])
        attempt = sum(1 for p in self.calls if p == page)
        self.calls.append(page)
        status, body = answers[min(attempt, len(answers) - 1)]
        return status, body, None if status else "Connection reset"


def envelope(ids, has_next):
    # Invented titles; only the shape matches the real API.
    return json.dumps({"data": [{"mal_id": i, "title": f"Title {i}"} for i in ids],
                       "pagination": {"has_next_page": has_next}})
