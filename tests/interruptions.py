"""Simulate a job crash by injecting a failure at a chosen point."""

import itertools
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner, name, call=1, after=False):
    """Inject a failure before (or just ``after``) the given call to ``owner.name``, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, fail_once)
        yield
