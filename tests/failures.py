"""Fault injection helpers that crash a job once its data is written, immediately before or after a commit."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from trackterm import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def _crash_at_commit(number: int, published: bool) -> Iterator[None]:
    original_publish = filesystem.publish_text
    commit_counter = itertools.count(1)

    def publish_with_crash(*args) -> None:
        should_crash = next(commit_counter) == number
        if published or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(filesystem, "publish_text", publish_with_crash):
        yield


def crash_before_commit(number: int):
    return _crash_at_commit(number, published=False)


def crash_after_commit(number: int):
    return _crash_at_commit(number, published=True)
