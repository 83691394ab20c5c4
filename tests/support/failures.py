"""Fault injection for interrupting a job at a specific step."""

import contextlib

import pytest

_FAILURE_MESSAGE = "stopped by the test"


@contextlib.contextmanager
def stopping_at(owner, method, after_calls=0):
    """Patch `method` to fail after `after_calls` calls and assert that the block raises that error."""
    original, calls = getattr(owner, method), []

    def call_or_raise(*args, **kwargs):
        calls.append(args)
        if len(calls) > after_calls:
            raise RuntimeError(_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, call_or_raise)
        yield
