"""Check every exact query against its reference SQL on sample, edge-case and empty databases."""

from __future__ import annotations

import re
from functools import partial
from importlib import import_module

import pytest

from chartsweep.queries.catalog import QUERIES
from chartsweep.session import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

# These have no exact result; test_estimates and test_layout check them against their bounds.
APPROXIMATE_QUERIES = {
    "approx_documents_per_code",
    "approx_fanout_quantiles",
    "compact_tables",
    "estimate_purge_size",
    "screen_deleted_ids",
    "suggest_cc_type",
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - APPROXIMATE_QUERIES))
def test_query_matches_reference_sql(
    spark, data_dir, awkward_database, empty_database, name
):
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())

    def check_query(database):
        result_df = query(spark, database)
        assert_matches_sql(result_df, database, sql)
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result_df)
        )

    databases = (str(data_dir / "sf0.01"), awkward_database, empty_database)
    run_concurrently(spark, [partial(check_query, database) for database in databases])
