"""Downloads that end early are tried again and never pass as complete."""

import io
import os

import pytest

from oleaje.sources import fetch


class Response(io.BytesIO):
    def __init__(self, body: bytes, announced: int):
        super().__init__(body)
        self.headers = {"Content-Length": str(announced)}


@pytest.mark.parametrize("staged", [False, True])
def test_short_bodies_are_not_complete(monkeypatch, scratch, staged):
    bodies = [b"half", b"half", b"half and half"]
    monkeypatch.setattr(fetch, "_open", lambda url, timeout: Response(bodies.pop(0), 13))
    dest = scratch if staged else None
    assert fetch.fetch_one("http://h.example/a", dest, 2, 1)[:2] == (False, None)
    assert os.listdir(scratch) == []
    assert fetch.fetch_one("http://h.example/a", dest, 2, 1)[:2] == (True, 13)
