"""Tests for running steps concurrently in a shared Spark session."""

import time
from types import SimpleNamespace

import pytest

from curricle.session import in_parallel, once, settings_changed


def test_once_shares_single_result_across_concurrent_callers(spark):
    calls = []

    @once
    def step():
        calls.append("called")
        time.sleep(0.1)
        return "done"

    assert in_parallel(spark, step, step, step) == ["done"] * 3
    assert calls == ["called"]


def test_once_reraises_failure_without_retrying():
    calls = []

    @once
    def step():
        calls.append("called")
        raise OSError("disk full")

    for _ in range(2):
        with pytest.raises(OSError, match="disk full"):
            step()
    assert calls == ["called"]


def test_config_is_restored_despite_concurrent_override():
    settings = {"cleanup": "false"}

    def get_with_concurrent_override(name):
        value, settings[name] = settings[name], "true"
        return value

    session = SimpleNamespace(
        conf=SimpleNamespace(get=get_with_concurrent_override, set=settings.__setitem__)
    )
    with settings_changed(session, {"cleanup": "true"}):
        assert settings == {"cleanup": "true"}
    assert settings == {"cleanup": "false"}
