"""Fault injection helpers for crashing a job at a chosen point."""

from contextlib import AbstractContextManager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_on_call(
    target: type, method_name: str, call_number: int, after=False
) -> AbstractContextManager:
    """Patch a method to raise ``SimulatedCrash`` on call ``call_number`` (1-based).

    That call skips the original method, unless ``after`` is true, in which case it runs it first.
    """
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(method_name)
        if len(calls) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    return patch.object(target, method_name, wrapper)
