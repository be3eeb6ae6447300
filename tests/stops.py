"""Fault injection helpers that simulate a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised by a patched method to simulate a job crash."""


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch a method to run normally `after` times, then raise `SimulatedCrash` on every call."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_crash):
        yield
