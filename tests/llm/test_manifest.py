from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from chartsweep.llm import hash_trees
from chartsweep.llm.__main__ import main
from chartsweep.llm.manifest import Manifest
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.llm.merkle import compute_root_from_proof, leaf_of, build_proofs
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    to_multiset,
    configured,
    create_df,
    write_file,
)

# The emoji sorts after the fullwidth letter in UTF-8, but before it in UTF-16.
SOURCES = (None, "", "B", "a", "é", "Ａ", "🙂")


def create_corpus(spark, rows):
    df = create_df(
        spark,
        "doc_id long, source string, lang string, n_chars long, text string",
        rows,
    )
    conflicting_columns = (
        *CONFLICTING_COLUMNS,
        "leaf",
        "tree",
        "position",
        "width",
        "name",
        "found",
    )
    return df.selectExpr("*", *(f"'x' AS `{name}`" for name in conflicting_columns))


def collect_proofs(proofs_df):
    return Counter(
        (
            row.doc_id,
            row.source,
            row.leaf,
            row.subroot,
            row.root,
            tuple(map(tuple, row.proof)),
        )
        for row in proofs_df.collect()
    )


def assert_proofs_match(manifest, rows, fanout):
    expected = Counter((*row[:2], *rest) for row, *rest in build_proofs(rows, fanout))
    assert collect_proofs(manifest.proofs()) == expected


def test_merkle_trees_of_varied_shapes_match_reference(spark):
    sizes = [1, 2, 15, 16, 17, 255, 256, 257, 4097, *[3] * 8]
    sources = [
        f"source {size} {i}" for i, size in enumerate(sizes) for _ in range(size)
    ]
    rows = [
        (i * 7919 % 10007, source, "en", 1, "x") for i, source in enumerate(sources)
    ]
    with configured(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        assert_proofs_match(Manifest.of(create_corpus(spark, rows)), rows, 16)


def test_edge_case_rows_each_get_a_leaf_and_verify(spark):
    rows = [
        (doc_id, source, None, -1, text)
        for source in SOURCES
        for doc_id, text in EDGE_CASE_ROWS
    ]
    df = create_corpus(spark, rows)
    manifest = Manifest.of(df, fanout=3)
    assert_proofs_match(manifest, rows, 3)
    assert to_multiset(manifest.verify(df), "verified") == {True: len(rows)}


def test_stored_manifest_detects_changed_missing_and_added_documents(spark, tmp_path):
    rows = [
        (doc_id, "ab"[doc_id % 2], "en", 4, f"text {doc_id}") for doc_id in range(40)
    ]
    Manifest.of(create_corpus(spark, rows)).write(f"{tmp_path}/manifest")
    manifest = Manifest.read(spark, f"{tmp_path}/manifest")
    # Deliberate corruption: changed text, null lang, changed source, a missing row and an extra row.
    changed_rows = [
        (0, "a", "en", 4, "Text 0"),
        (1, "b", None, 4, "text 1"),
        (2, "b", *rows[2][2:]),
    ]
    report_df = manifest.verify(
        create_corpus(spark, [*changed_rows, *rows[4:], (99, "a")])
    )
    proofs = {row[0]: proof for row, *_, proof in build_proofs(rows)}
    assert to_multiset(report_df.filter("verified"), "folded_root") == {
        manifest.root: 36
    }
    assert set(
        to_multiset(report_df.filter("NOT verified"), "doc_id", "leaf", "folded_root")
    ) == {
        *(
            (
                n,
                leaf_of(rows[n]),
                compute_root_from_proof(leaf_of(changed_rows[n]), proofs[n]),
            )
            for n in range(3)
        ),
        (3, leaf_of(rows[3]), None),
        (99, None, None),
    }
    with pytest.raises(FileExistsError):
        manifest.write(f"{tmp_path}/manifest")


def test_selected_proofs_each_use_one_sibling_group_per_level(spark, tmp_path):
    rows = [(doc_id, "large", "en", 1, "x") for doc_id in range(16 * 16 * 2 + 1)]
    rows += [
        (-1, None, "en", 1, "lone"),
        (300, "b", None, None, None),
        (None, "b", "en", 0, ""),
    ]
    manifest = Manifest.of(create_corpus(spark, rows))
    paths = (f"{tmp_path}/in", f"{tmp_path}/out")
    manifest.write(paths[0])
    ids = [-1, 300, 300, 512, 2**40]
    main(["prove_documents", *paths, "--ids", *map(str, ids)])
    expected = Counter(
        (*row[:2], *rest) for row, *rest in build_proofs(rows) if row[0] in ids
    )
    assert (
        collect_proofs(spark.read.parquet(paths[1])) == expected and len(expected) == 4
    )
    pruned_trees = manifest.sources.around(
        manifest.sources.levels[0].filter("doc_id = 77")
    )
    assert [level.count() for level in pruned_trees.levels] == [16, 16, 3, 1]


def test_revised_manifest_matches_full_rebuild(spark, tmp_path, capsys):
    unchanged_rows = [
        (doc_id, SOURCES[doc_id % 3], "en", 1, "x") for doc_id in range(20)
    ]
    replaced_rows = [
        (30, "a", "en", 1, "x"),
        (30, "a", "en", 1, "y"),
        (None, "B", "en", 1, "x"),
    ]
    upsert_rows = [
        (30, "🙂", None, None, None),
        (None, "", "en", 0, ""),
        *[(-5, "B", "", 1, "z")] * 2,
    ]
    original_df = create_corpus(
        spark, [*unchanged_rows, *replaced_rows, (40, "emptied", "en", 1, "x")]
    )
    Manifest.of(original_df, fanout=3).write(f"{tmp_path}/earlier")
    create_corpus(spark, upsert_rows).write.parquet(f"{tmp_path}/new/documents.parquet")
    write_file(tmp_path / "withdrawn.parquet", "doc_id int", [40, 40, 30, 999])
    options = (
        f"--manifest={tmp_path}/earlier",
        f"--withdrawn={tmp_path}/withdrawn.parquet",
    )
    with configured(spark, NO_BROADCAST):
        main(["revise_manifest", f"{tmp_path}/new", f"{tmp_path}/later", *options])
    revised_manifest = Manifest.read(spark, f"{tmp_path}/later")
    assert_proofs_match(revised_manifest, unchanged_rows + upsert_rows, 3)
    assert (
        capsys.readouterr().out.strip()
        == revised_manifest.root
        == revised_manifest.revised(create_corpus(spark, [])).root
    )


def expected_diff(before, after):
    added_rows = Counter(after) - Counter(before)
    removed_rows = Counter(before) - Counter(after)
    added, removed = (
        Counter(row[0] for row in rows.elements())
        for rows in (added_rows, removed_rows)
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return Counter(
        (
            doc_id,
            change_types[doc_id in added, doc_id in removed],
            added[doc_id],
            removed[doc_id],
        )
        for doc_id in added + removed
    )


def test_stored_manifest_diff_matches_row_diff(spark, tmp_path):
    def make_rows(source, ids, text="x"):
        return [(doc_id, source, "en", 1, text) for doc_id in ids]

    shared = [
        *make_rows("same", range(20)),
        *make_rows("grown", [30]),
        *make_rows("twice", [200] * 3),
    ]
    shared += make_rows(None, [300, *range(302, 312)])
    before = [*shared, *make_rows(None, [301, None]), *make_rows("gone", [400, 401])]
    after = [
        *shared,
        *make_rows(None, [None], None),
        *make_rows("grown", range(31, 70)),
    ]
    after += [*make_rows("twice", [200] * 3), *make_rows("", [400])]
    before_path, after_path, output_path = (
        f"{tmp_path}/{name}" for name in ("earlier", "later", "changes")
    )
    Manifest.of(create_corpus(spark, before), fanout=3).write(before_path)
    Manifest.of(create_corpus(spark, after), fanout=3).write(after_path)
    with configured(spark, NO_BROADCAST):
        main(["changed_documents", after_path, output_path, "--since", before_path])
    assert to_multiset(spark.read.parquet(output_path)) == expected_diff(before, after)

    manifest = Manifest.read(spark, before_path)
    empty_manifest = Manifest.of(create_corpus(spark, []), fanout=3)
    assert to_multiset(empty_manifest.changes_since(manifest)) == expected_diff(
        before, []
    )
    assert manifest.changes_since(manifest).isEmpty()
    text_only_manifest = replace(manifest, fields=["text"])
    for other in (manifest, text_only_manifest):
        with pytest.raises(ValueError, match="can be compared only"):
            text_only_manifest.changes_since(other)


def test_single_edit_diff_compares_one_sibling_group_per_level(spark, monkeypatch):
    node_counts = []
    original_keep_matching = hash_trees.keep_matching

    def spy_keep_matching(nodes_df, parents_df):
        node_counts.append(original_keep_matching(nodes_df, parents_df).count())
        return original_keep_matching(nodes_df, parents_df)

    df = create_corpus(spark, [(doc_id, "a", "en", 1, "x") for doc_id in range(16**3)])
    edited_df = df.drop("text").selectExpr("*", "if(doc_id = 1234, 'y', 'x') AS text")
    monkeypatch.setattr(hash_trees, "keep_matching", spy_keep_matching)
    changes_df = Manifest.of(edited_df).changes_since(Manifest.of(df))
    assert (
        to_multiset(changes_df) == {(1234, "changed", 1, 1): 1}
        and node_counts == [2 * 16] * 3
    )


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark):
    row = (1, None, None, None, None)
    assert Manifest.of(create_corpus(spark, [row])).root == leaf_of(row)
    empty_manifest = Manifest.of(create_corpus(spark, []))
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert to_multiset(
        empty_manifest.verify(create_corpus(spark, [row])), "doc_id", "verified"
    ) == {(1, False): 1}
