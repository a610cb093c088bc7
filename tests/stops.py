"""Fault injection helpers that simulate a job crashing at a given step."""

from contextlib import AbstractContextManager
from unittest.mock import patch


class Stop(Exception):
    pass


def fail_on_call(target: object, method_name: str) -> AbstractContextManager:
    """Patch the method to raise `Stop` instead of running."""
    return patch.object(target, method_name, side_effect=Stop)


def fail_after_call(target: object, method_name: str) -> AbstractContextManager:
    """Patch the method to raise `Stop` after it completes."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise Stop

    return patch.object(target, method_name, call_then_fail)
