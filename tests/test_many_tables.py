"""Tests for purges with too many tables for the driver to plan individually. All data is synthetic."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from chartsweep import Cascade, Child, session

CHILD_TABLE_NAMES = [f"child_{index:02}" for index in range(12)]
CASCADE = Cascade(
    "root",
    "id",
    tuple(Child(name, "id") for name in CHILD_TABLE_NAMES),
    status="status",
)


@pytest.mark.parametrize(("actions", "releases"), [(10, 0), (30, 2)])
def test_long_action_list_releases_resources_periodically(
    spark, monkeypatch, actions, releases
):
    release_spy = Mock(wraps=session.release_finished)
    monkeypatch.setattr(session, "release_finished", release_spy)
    assert session.run_concurrently(spark, [n.__int__ for n in range(actions)]) == list(
        range(actions)
    )
    assert release_spy.call_count == releases
