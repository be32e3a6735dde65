"""Tests for each delete operator on handwritten rows. Every case purges documents 2 and 3."""

from __future__ import annotations

from collections import Counter

import pytest

from chartsweep.operators import deletes
from chartsweep.operators.paths import JoinStep, expand_group_keys
from tests.support import NO_BROADCAST, to_multiset, configured, create_df


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffle"])
def keys(spark, request):
    with configured(spark, request.param):
        yield create_df(spark, "doc_id bigint", [2, 3])


def test_delete_by_key_preserves_nulls_orphans_duplicates_and_schema(spark, keys):
    schema = "`odd.name` array<int>, doc_id bigint"
    df = create_df(
        spark, schema, [([doc_id or 0], doc_id) for doc_id in (1, 2, 2, 4, 4, 6, None)]
    )
    remaining_df = deletes.delete_by_key(df, keys, "doc_id")
    assert remaining_df.schema == df.schema
    assert to_multiset(remaining_df) == Counter(
        ((doc_id or 0,), doc_id) for doc_id in (1, 4, 4, 6, None)
    )


def test_delete_via_parent_follows_multi_hop_join_path(spark, keys):
    procedures = create_df(
        spark, "id bigint, doc_id bigint", [(10, 1), (20, 2), (None, 2)]
    )
    links = create_df(
        spark, "link bigint, procedure bigint", [(7, 10), (8, 20), (8, 20), (9, 99)]
    )
    notes = create_df(spark, "link bigint", [7, 8, 8, 9, None])
    join_path = [JoinStep(links, "link"), JoinStep(procedures, {"procedure": "id"})]
    assert to_multiset(deletes.delete_via_parent(notes, join_path, keys)) == Counter(
        [7, 9, None]
    )


def test_delete_via_pair_requires_same_document_and_via_any_matches_either_parent(
    spark, keys
):
    left = JoinStep(
        create_df(spark, "a bigint, doc_id bigint", [(1, 2), (2, 3), (3, 1)]), "a"
    )
    right = JoinStep(
        create_df(spark, "b bigint, doc_id bigint", [(7, 2), (8, 3), (9, 1)]), "b"
    )
    links = create_df(
        spark, "a bigint, b bigint", [(1, 7), (1, 8), (2, 8), (1, None), (3, 9), (3, 7)]
    )
    expected = [(1, 8), (1, None), (3, 9), (3, 7)]
    assert to_multiset(deletes.delete_via_pair(links, left, right, keys)) == Counter(
        expected
    )
    assert to_multiset(
        deletes.delete_via_any(links, [[left], [right]], keys)
    ) == Counter([(3, 9)])


@pytest.mark.parametrize("unique_first", [True, False])
def test_delete_via_pair_preserves_duplicates_when_only_one_parent_is_unique(
    spark, keys, unique_first
):
    unique_df = create_df(spark, "a bigint, doc_id bigint", [(1, 2), (2, 3), (3, 1)])
    non_unique_df = create_df(
        spark, "b bigint, doc_id bigint", [(7, 2), (7, 2), (7, 3), (8, 3), (None, 2)]
    )
    parents = [JoinStep(unique_df, "a", unique=True), JoinStep(non_unique_df, "b")][
        :: 1 if unique_first else -1
    ]
    expected = [(1, 8), (1, 8), (1, None), (None, 7), (3, 7)]
    links = create_df(
        spark, "a bigint, b bigint", [*expected, (1, 7), (1, 7), (2, 7), (2, 8)]
    )
    assert to_multiset(deletes.delete_via_pair(links, *parents, keys)) == Counter(
        expected
    )


def test_delete_guarded_matches_guard_rows_from_any_document(spark, keys):
    guard = JoinStep(
        create_df(spark, "id bigint, doc_id bigint", [(5, 2), (5, 2)]), "id"
    )
    df = create_df(
        spark, "id bigint, doc_id bigint", [(5, 2), (5, 3), (5, 4), (6, 2), (None, 2)]
    )
    remaining_df = deletes.delete_guarded(df, keys, "doc_id", [guard])
    assert to_multiset(remaining_df) == Counter([(5, 4), (6, 2), (None, 2)])


def test_delete_guarded_requires_match_in_every_guard(spark, keys):
    guards = [
        JoinStep(create_df(spark, "doc_id bigint", ids), "doc_id")
        for ids in ([2, 3], [2, 2, None])
    ]
    charges = create_df(spark, "id bigint, doc_id bigint", [(1, 2), (2, 3)])
    assert to_multiset(
        deletes.delete_guarded(charges, keys, "doc_id", guards)
    ) == Counter([(2, 3)])


def test_delete_via_composite_requires_full_key_match(spark, keys):
    schema = "doc_id bigint, audit_id bigint"
    parent_df = create_df(spark, schema, [(2, 1), (3, 9), (1, 1)])
    child_df = create_df(spark, schema, [(2, 1), (2, 9), (1, 1)])
    remaining_df = deletes.delete_via_composite(
        child_df, parent_df, ["doc_id", "audit_id"], keys
    )
    assert to_multiset(remaining_df) == Counter([(2, 9), (1, 1)])


@pytest.mark.parametrize(
    ("policy", "batches_left", "settings_left"),
    [
        ("keep", [100, 101, 200, 300, 400], [1, 2, 3]),
        ("any", [300], []),
        ("orphaned", [200, 300, 400], [2, 3]),
    ],
)
def test_delete_owner_applies_policy(spark, keys, policy, batches_left, settings_left):
    member_rows = [
        (2, 100),
        (3, 101),
        (3, 200),
        (4, 200),
        (2, 400),
        (None, 400),
        (2, None),
    ]
    batch_path = [
        JoinStep(create_df(spark, "doc_id bigint, batch bigint", member_rows), "batch")
    ]
    batch_rows = [(100, 1), (101, 2), (300, 2), (200, 3), (400, 3)]
    batches = create_df(spark, "batch bigint, setting bigint", batch_rows)
    settings = create_df(spark, "setting bigint", [1, 2, 3])
    assert to_multiset(
        deletes.delete_owner(batches, batch_path, keys, policy), "batch"
    ) == Counter(batches_left)
    setting_path = [JoinStep(batches, "setting"), *batch_path]
    assert to_multiset(
        deletes.delete_owner(settings, setting_path, keys, policy)
    ) == Counter(settings_left)


def test_delete_owner_rejects_unknown_policy(keys):
    with pytest.raises(ValueError, match="policy"):
        deletes.delete_owner(keys, [], keys, "all")


def test_membership_delete_matches_member_or_lead_non_transitively(spark, keys):
    rows = [(1, 2, None), (2, 4, 2), (3, 5, 4), (4, 3, 3)]
    members = create_df(spark, "id bigint, member bigint, lead bigint", rows)
    group_keys = expand_group_keys(members, keys, "id", ["member", "lead"])
    history = create_df(spark, "id bigint", [1, 2, 3, 3, 4])
    assert to_multiset(group_keys) == Counter([1, 2, 4])
    assert to_multiset(
        deletes.delete_group_members(history, group_keys, "id")
    ) == Counter([3, 3])
