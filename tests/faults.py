"""Fault injection for testing job recovery after a restart."""

from contextlib import AbstractContextManager
from unittest.mock import patch


class InjectedError(Exception):
    """Raised to simulate a failure in a test."""


def inject_failure(
    target: object, name: str, after_running: bool = False
) -> AbstractContextManager:
    """Patch the named function to raise ``InjectedError``, calling the original first if ``after_running``."""
    original = getattr(target, name)

    def raise_error(*args: object, **kwargs: object) -> None:
        if after_running:
            original(*args, **kwargs)
        raise InjectedError(name)

    return patch.object(target, name, raise_error)
