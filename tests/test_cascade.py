"""Validation tests for cascade definitions, and property tests against a row-by-row reference model."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartsweep import DOCUMENTS, Cascade, Child, Guarded, Link, Membership, Owner, Pair
from chartsweep.operators.joins import union_all
from chartsweep.plans.cascade import InvalidCascade
from chartsweep.plans.declared import load_cascade
from tests.databases import SMALL_TABLES
from tests.support import to_multiset, create_df

# Every dependent table has the two columns a and b.
MIXED_CASCADE = Cascade(
    root="root",
    key="a",
    rules=(
        Child("one", "b"),
        Guarded("two", "b", guards=[Link("one", "a")]),
        Child("either", "b", path=[Link("one", "a")]),
        Child("either", "b", path=[Link("two", {"b": "a"})], audit=True),
        Pair("both", "b", parents=[Link("one", "a"), Link("two", {"b": "a"})]),
        Owner("owner", "b", path=[Link("one", "a")], policy="orphaned"),
        Membership("history", "a", via=["a", "b"], source="two"),
    ),
)

ids = st.sampled_from([None, 0, 1, 2, 3])
tables_of_pairs = st.fixed_dictionaries(
    {
        name: st.lists(st.tuples(ids, ids), min_size=6, max_size=20)
        for name in MIXED_CASCADE.tables[:-1]
    }
)


def should_delete_row(tables, keys, table_name, a, b):
    """Return whether row (a, b) of the table should be deleted, evaluating that row on its own."""

    def get_root_keys(parent, row_id):
        return {
            key for parent_id, key in tables[parent] if row_id == parent_id is not None
        }

    return {
        "root": a in keys,
        "one": b in keys,
        "two": b in keys and get_root_keys("one", a),
        "either": (get_root_keys("one", a) | get_root_keys("two", b)) & keys,
        "both": get_root_keys("one", a) & get_root_keys("two", b) & keys,
        "owner": get_root_keys("one", a) and get_root_keys("one", a) <= keys,
        "history": get_root_keys("two", a) and (get_root_keys("two", a) | {a}) & keys,
    }[table_name]


def all_rows(tables):
    return to_multiset(
        union_all(df.selectExpr(f"'{name}' AS t", "*") for name, df in tables.items())
    )


@given(
    tables_of_pairs,
    st.sets(st.integers(0, 2), min_size=1),
    st.permutations(MIXED_CASCADE.rules * 2),
)
def test_cascade_matches_reference_model_with_reordered_and_duplicate_rules(
    spark, data, keys, rules
):
    data = {**data, "root": [(key, 0) for key in range(3)]}
    tables = {
        name: create_df(spark, "a bigint, b bigint", rows)
        for name, rows in data.items()
    }
    cascade = replace(MIXED_CASCADE, rules=tuple(rules))
    keys_df = create_df(spark, "a bigint", keys)
    rows = Counter((name, *row) for name in data for row in data[name])
    removed = Counter(
        {
            row: count
            for row, count in rows.items()
            if should_delete_row(data, keys, *row)
        }
    )

    retained = cascade.survivors(tables, keys_df, keys_df)
    assert all_rows(cascade.removed(tables, keys_df, keys_df)) == removed
    assert all_rows(retained) == rows - removed
    assert all_rows(cascade.survivors(retained, keys_df, keys_df)) == rows - removed
    assert all(retained[name].schema == tables[name].schema for name in tables)


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        (Child("doc_notes", "doc_id"), "unknown table doc_notes"),
        (
            Child("doc_code_map", "doc_id"),
            "doc_code_map.doc_id, so the rule misses the root",
        ),
        (
            Child("doc_icd", "diagnosis_code"),
            "is bigint but doc_icd.diagnosis_code is string",
        ),
        (
            Guarded("doc_icd", "doc_id", [Link("doc_cpt", "units")]),
            "unknown column doc_icd.units",
        ),
        (Membership("doc_gsp", "gsp_id", ["doc_id"], ended="until"), "doc_gsp.until"),
    ],
)
def test_rejects_rules_that_do_not_match_table_schemas(spark, rule, complaint):
    tables = {name: create_df(spark, name, []) for name in SMALL_TABLES}
    DOCUMENTS.check(tables)
    with pytest.raises(InvalidCascade, match=complaint):
        replace(DOCUMENTS, rules=(*DOCUMENTS.rules, rule)).check(tables)


@pytest.mark.parametrize(
    "rule",
    [
        '{"kind": "cousin", "table": "t"}',
        '{"kind": "child", "table": "t"}',
        '{"kind": "child", "table": "t", "key": "k", "colour": "red"}',
        '{"kind": "child", "table": "t", "key": "k", "path": [{"table": "p", "on": []}]}',
        '{"kind": "pair", "table": "t", "key": "k", "parents": []}',
        '{"kind": "owner", "table": "t", "key": "k", "path": [], "policy": "all"}',
    ],
)
def test_rejects_malformed_rule_definitions(rule):
    with pytest.raises(InvalidCascade):
        Cascade.from_json(f'{{"root": "r", "key": "k", "rules": [{rule}]}}')


@pytest.mark.parametrize(
    "cascade", [DOCUMENTS, MIXED_CASCADE, load_cascade("strict_documents")]
)
def test_cascade_round_trips_through_json(cascade):
    assert Cascade.from_json(cascade.to_json()).to_json() == cascade.to_json()
