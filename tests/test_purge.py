"""Tests for the purge job on the small database: published output, reporting and recovery."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from chartsweep import DOCUMENTS, PurgeOptions
from chartsweep.purge.state import pending_table_name, progress_table_name
from tests.databases import SMALL_TABLES
from tests.support import to_multiset

NOW = datetime(2023, 1, 5, 14, 4)
PENDING = pending_table_name(DOCUMENTS)
PROGRESS = progress_table_name(DOCUMENTS)

# Expected first column of each table after purging documents 2 and 3 with the audit flag disabled.
SURVIVORS = {
    "doc_master": [1, 4, 7],
    "doc_icd": [100, 103, 104, 105],
    "doc_cpt": [10, 60],
    "doc_code_map": [10, 99, None, 60],
    "doc_gsp": [3, 3, 5],
    "audit_result": [2, 3, 4],
    "audit_batch": [50, 51, 52],
    "archive_log": [2, 2, 4, None],
}


@pytest.fixture
def said():
    return []


def collect_first_columns(snapshot):
    return {
        name: to_multiset(snapshot[name], snapshot[name].columns[0])
        for name in SMALL_TABLES
    }


def survivors(**overrides):
    return {name: Counter(ids) for name, ids in {**SURVIVORS, **overrides}.items()}


@pytest.mark.parametrize(
    "options", [{"mode": "quick"}, {"mode": None}, {"batch_size": 0}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        PurgeOptions(**options)
