from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from chartsweep.operators.updates import append_rows, mark_status, stamp_deleted
from tests.support import to_multiset, create_df

CODE_SCHEMA = "code string, starts date, ends date, flag int"


def test_mark_status_overwrites_any_status_without_duplicating_rows(spark):
    root_df = create_df(
        spark, "id bigint, Status smallint", [(1, 1), (2, None), (3, None), (4, 5)]
    )
    marked_df = mark_status(
        root_df, create_df(spark, "id bigint", [2, 2, 4, 9, None]), "id", "status", -28
    )
    assert marked_df.dtypes == root_df.dtypes
    assert to_multiset(marked_df) == Counter([(1, 1), (2, -28), (3, None), (4, -28)])


def test_stamp_deleted_overwrites_timestamps_without_inserting_rows(spark):
    earlier = datetime(2020, 1, 1)
    now = datetime(2021, 3, 14, 2, 30)
    log_df = create_df(
        spark,
        "id bigint, at timestamp_ntz",
        [(2, None), (2, earlier), (4, None), (None,)],
    )
    updated_df = stamp_deleted(
        log_df, create_df(spark, "id bigint", [2, 3]), "id", "at", now
    )
    assert to_multiset(updated_df) == Counter(
        [(2, now), (2, now), (4, None), (None, None)]
    )


def test_append_rows_resolves_columns_by_name_and_casts_types(spark):
    target_df = create_df(spark, CODE_SCHEMA, [("A",)])
    source_df = create_df(
        spark, "flag bigint, STARTS string, code string", [(0, "2022-01-21", "A")]
    )
    result_df = append_rows(target_df, source_df)
    assert result_df.dtypes == target_df.dtypes
    assert to_multiset(result_df) == Counter(
        [("A", None, None, None), ("A", date(2022, 1, 21), None, 0)]
    )
    assert append_rows(target_df, source_df, skip_existing_on=["code"]).count() == 1


@pytest.mark.parametrize(
    ("schema", "value", "complaint"),
    [
        ("colour string", "red", "no columns"),
        ("starts string", "2022-02-30", "starts cannot hold 2022-02-30"),
        ("flag bigint", 2**40, "flag cannot hold"),
        ("flag double", 1.5, "flag cannot hold 1.5"),
    ],
)
def test_append_rows_rejects_unknown_columns_and_invalid_casts(
    spark, schema, value, complaint
):
    with pytest.raises(ValueError, match=complaint):
        append_rows(
            create_df(spark, CODE_SCHEMA, []), create_df(spark, schema, [None, value])
        )
