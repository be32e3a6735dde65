from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from chartsweep.llm.filter_audit import QualityFilter, audit_filters
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, prose
from tests.support import NO_BROADCAST, to_multiset, configured, create_df

LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic texts on both sides of each filter's threshold.
TEXTS = [
    prose(1, 199),
    prose(1, 200),
    " ".join(f"w{i % 100}" for i in range(200)),
    " ".join(f"w{i % 100}" for i in range(201)),
    " ".join(f"{'wW'[i // 150]}{i % 100}" for i in range(300)),
    "AB" + "🙂" * 98,
    "AB" + "É" * 97,
    prose(2, 250) + " 5%",
    prose(3, 250).replace(" ", "\xa0"),
    "BUY! | " * 150,
]


def create_corpus(spark, rows):
    df = create_df(spark, "doc_id long, text string, source string", rows)
    conflicting_columns = (
        *CONFLICTING_COLUMNS,
        "part",
        "mask",
        "good",
        "toxic",
        "quality",
    )
    return df.selectExpr("*", *(f"'x' AS `{name}`" for name in conflicting_columns))


def get_failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "D": set(text) & set("#$%&*|"),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in conditions.items() if failed}


def brute_force_report(rows, labels):
    """Compute the expected report by applying every permutation of the filters."""
    filter_results = [
        (source or "", doc_id, get_failed_filters(doc_id, text, rows))
        for doc_id, text, source in rows
    ]
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    report, shapley_totals = [], Counter()
    for source in {source for source, _, _ in filter_results}:
        source_docs = [
            (doc_id, failed)
            for doc_source, doc_id, failed in filter_results
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                failing = [failed for _, failed in source_docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                report.append((source, order, step, *counts, *removed_by_label))
                shapley_totals[source, name] += len(removed)
    return Counter((*row, shapley_totals[row[0], row[1][row[2] - 1]]) for row in report)


def test_audit_matches_brute_force_for_every_filter_order(spark):
    docs = [*EDGE_CASE_ROWS, *enumerate(TEXTS * 2, start=100)]
    rows = [(*row, ["web", None, "", "books"][i % 4]) for i, row in enumerate(docs)]
    labels = [(5, 1, 0), (5, 1, 1), (None, 1, 1), (1, None, 1), (999, 1, 1)]
    labels += [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(100, 116)]
    with configured(spark, NO_BROADCAST):
        actual = to_multiset(
            audit_filters(
                create_corpus(spark, rows), create_df(spark, LABEL_SCHEMA, labels)
            )
        )
    assert actual == brute_force_report(rows, labels) and len(actual) == 3 * 600


def test_overlapping_custom_filters_split_shapley_attribution(spark):
    rows = [
        (1, "a b", "x"),
        (2, "a", "x"),
        (3, "b", "x"),
        (4, "b", "x"),
        (5, None, "x"),
    ]
    filters = [
        QualityFilter("a", "get(words, 0) = 'a'"),
        QualityFilter("b", "text LIKE '%b'"),
    ]
    report_df = audit_filters(
        create_corpus(spark, rows),
        create_df(spark, LABEL_SCHEMA, []),
        filters,
        part="mask",
    )
    assert set(
        to_multiset(report_df, "filter_order", "step", "kept", "removed", "shapley")
    ) == {
        ("ab", 1, 3, 2, 3),
        ("ab", 2, 1, 2, 5),
        ("ba", 1, 2, 3, 5),
        ("ba", 2, 1, 1, 3),
    }


@pytest.mark.parametrize("names", [[], ["A", "A"], ["AB"], [""], list("ABCDEFGH")])
def test_rejects_invalid_filter_names(spark, names):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(
            create_corpus(spark, []),
            create_df(spark, LABEL_SCHEMA, []),
            list(map(QualityFilter, names)),
        )
