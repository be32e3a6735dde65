from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from chartsweep.llm import stored_rows
from chartsweep.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from chartsweep.sources.scratch import pin
from tests.llm.corpora import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, noting_shuffles
from tests.support import NO_BROADCAST, to_multiset, configured, get_physical_plan

ROWS = [
    *EDGE_CASE_ROWS,
    (10, VERY_LONG_TEXT[:-1] + "!"),
    (11, VERY_LONG_TEXT.replace(" ", "\n")),
    (12, "a\xa0b"),
    (13, "a b"),
    (14, "ab"),
    (15, "A b"),
    (16, "a\tb"),
    *((100 + i, "a third of all rows" + " " * (i % 3)) for i in range(12)),
]


def remove_whitespace(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def group_by_content(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[remove_whitespace(text)].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return {
        content: (min(sort_keys)[-1], len(sort_keys))
        for content, sort_keys in groups.items()
    }


def count_fully_hashed(spark, report_df):
    input_dfs = (spark.read.parquet(path) for path in report_df.inputFiles())
    hashed_ids = (
        to_multiset(df, "report.doc_id") for df in input_dfs if "digest" in df.columns
    )
    return sum(hashed_ids, Counter())


def test_assigns_keep_id_and_group_size_to_every_row(spark):
    groups = group_by_content(ROWS)
    with configured(spark, NO_BROADCAST):
        actual = to_multiset(
            find_exact_duplicates(documents(spark, ROWS)),
            "doc_id",
            "keep_id",
            "group_size",
        )
    assert actual == Counter(
        (doc_id, *groups[remove_whitespace(text)]) for doc_id, text in ROWS
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.schema.simpleString() == df.schema.simpleString()
    assert not to_multiset(deduped_df) - to_multiset(df)
    actual = Counter(
        (remove_whitespace(row.text), row.doc_id) for row in deduped_df.collect()
    )
    assert actual == Counter(
        (content, keep_id) for content, (keep_id, _) in group_by_content(ROWS).items()
    )
    assert "Python" not in get_physical_plan(deduped_df)


def test_fully_hashes_only_texts_sharing_length_and_prefix(spark):
    rows = [(1, "short"), (2, "a: same length"), (3, "b: same length")]
    rows += [(4, "same start, then one"), (5, "same start, then two")]
    report_df = find_exact_duplicates(documents(spark, rows), prefix_bytes=4)
    assert count_fully_hashed(spark, report_df) == Counter([4, 5])
    assert to_multiset(report_df, "kept") == {True: 5}


@pytest.mark.parametrize("allowance", [stored_rows.BROADCAST_BYTES, 10_000])
def test_text_is_not_shuffled_regardless_of_broadcast_limit(
    spark, monkeypatch, allowance
):
    monkeypatch.setattr(stored_rows, "BROADCAST_BYTES", allowance)
    ids_df = spark.range(0, 3000, numPartitions=5)
    df = pin(ids_df.selectExpr("id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"))
    with noting_shuffles() as shuffled_columns:
        deduped_df = pin(drop_exact_duplicates(df))
        report_df = find_exact_duplicates(df)
    assert to_multiset(deduped_df, "doc_id") == Counter(
        doc_id for doc_id in range(3000) if doc_id % 3 or not doc_id
    )
    assert "digest" in shuffled_columns and not shuffled_columns & {"text", "content"}
    assert count_fully_hashed(spark, report_df) == Counter(range(0, 3000, 3))
