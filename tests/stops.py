"""Fault injection for simulating an application crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch ``owner.method`` to fail on calls matching ``when`` and assert that the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
