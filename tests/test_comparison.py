"""Tests for schema and row diffs between two database snapshots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartsweep import compare_databases, open_database
from chartsweep.integrity.comparison import SchemaMismatch
from tests.support import to_multiset, create_df, write_file

SCHEMA = "id long, one string, other string"

# Values a naive comparison could treat as equal: nulls, blanks, case variants, long common prefixes.
TEXTS = st.sampled_from(
    [None, "", " ", "a", "A", "null", "x" * 99 + "a", "x" * 99 + "b"]
)
ROWS = st.lists(
    st.tuples(st.none() | st.integers(0, 40), TEXTS, TEXTS), min_size=20, max_size=60
)


def reference_diff(before, after):
    groups = defaultdict(lambda: (Counter(), Counter()))
    for side, rows in enumerate((before, after)):
        for row in rows:
            groups[row[0]][side][row] += 1
    return Counter(
        (
            "t",
            key,
            "changed" if old and new else "removed" if old else "added",
            *map(sum, counts),
        )
        for key, (old, new) in groups.items()
        for counts in [(old.values(), new.values())]
        if old != new
    )


@given(ROWS, ROWS, ROWS)
def test_diff_reports_exactly_the_keys_whose_row_multisets_differ(
    spark, shared, old, new
):
    before = shared + old + [(50, None, "a")]
    after = new + shared[::-1] + [(50, "a", None)]
    snapshots = ({"t": create_df(spark, SCHEMA, rows)} for rows in (before, after))
    result = compare_databases(spark, *snapshots)
    assert (result.mismatches, to_multiset(result.differences)) == (
        [],
        reference_diff(before, after),
    )


def test_reports_table_column_and_type_mismatches(spark):
    before = {"t": create_df(spark, "id int, old int, n int", [(1, 0, 5), (2, 0, 6)])}
    after = {
        "t": create_df(spark, "n string, new int, ID long", [("5", 0, 1), ("7", 0, 2)])
    }
    result = compare_databases(
        spark, before | {"lost": before["t"]}, after | {"won": after["t"]}
    )
    assert set(result.mismatches) == {
        SchemaMismatch("lost", None, "table", None),
        SchemaMismatch("won", None, None, "table"),
        SchemaMismatch("t", "id", "int", "bigint"),
        SchemaMismatch("t", "old", "int", None),
        SchemaMismatch("t", "n", "int", "string"),
        SchemaMismatch("t", "new", None, "int"),
    }
    assert to_multiset(result.differences) == {("t", 2, "changed", 1, 1): 1}
    assert compare_databases(spark, before, {}).differences.isEmpty()
    for invalid_keys in ({"t": "old"}, {"u": "id"}):
        with pytest.raises(ValueError):
            compare_databases(spark, before, after, invalid_keys)


def test_compares_file_columns_missing_from_declared_schema(spark, tmp_path):
    write_file(tmp_path / "old/doc_cpt.parquet", "cpt_code_id long, units int", [1])
    write_file(tmp_path / "new/doc_cpt.parquet", "cpt_code_id long, payer string", [1])
    snapshots = (open_database(spark, f"{tmp_path}/{name}") for name in ("old", "new"))
    assert list(map(str, compare_databases(spark, *snapshots).mismatches)) == [
        "doc_cpt.units: int before, missing after",
        "doc_cpt.payer: missing before, string after",
    ]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        ("array('a', 'b')", "array('a, b')"),
        (
            "map(1, TIMESTAMP '2020-01-01')",
            "map(1, TIMESTAMP '2020-01-01 00:00:00.0001')",
        ),
    ],
)
def test_distinguishes_near_identical_values_with_string_key(spark, old, new):
    def build_snapshot(value):
        query = (
            f"SELECT {old} AS value, 'same' AS code UNION ALL SELECT {value}, 'other'"
        )
        return {"t": spark.sql(query)}

    result = compare_databases(
        spark, build_snapshot(old), build_snapshot(new), {"t": "code"}
    )
    assert to_multiset(result.differences) == {("t", "other", "changed", 1, 1): 1}
