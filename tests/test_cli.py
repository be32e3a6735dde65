"""End-to-end tests for CLI workflows."""

from __future__ import annotations

from collections import Counter

import pytest
from chartsweep.cli import main
from tests.databases import SMALL_TABLES
from tests.support import to_multiset, write_database


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Initialize a store from SMALL_TABLES and return a CLI runner that captures output."""

    def run_command(command, *args, status=0):
        assert main([command, f"{tmp_path}/store", *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    run_command("init", write_database(tmp_path / "database", SMALL_TABLES))
    return run_command


def test_batch_progress_precedes_final_count_and_is_persisted(run):
    assert "No purge has finished" in run("progress", status=1)
    output = run("purge-range", 1, 3, "--batch-size=2", "--now=2023-01-01", "--totals")
    batch_messages = [
        f"CLEANED {n} out of 3 document(s) StartTime= Jan  1 2023 12:00AM"
        for n in (2, 3)
    ]
    count_lines = [line for line in output.splitlines() if "CLEANED" in line]
    assert count_lines == [*batch_messages, "CLEANED 3 out of 3 document(s) "]
    assert "doc_master\t3\t2\t11" in output
    assert [line.split("\t")[-1] for line in run("progress").splitlines()] == [
        "message",
        *batch_messages,
    ]
    assert len(run("progress", "--since=2023-01-02").splitlines()) == 1


def test_purge_on_range_partitioned_store_changes_only_target_keys(run, tmp_path):
    assert "doc_cpt\t0\t2\t30" in run("sort-into-folders", 3)
    run("purge-one", 3, "--quiet")
    assert "no late rows" in run("sweep-late-rows") and "sorted" in run("sort-arrivals")
    output = run(
        "compare",
        tmp_path / "store",
        "--before-version=0",
        "--key",
        "doc_cpt",
        "doc_id",
    )
    assert sorted(output.splitlines()) == [
        "doc_code_map\t30\tremoved\t1\t0",
        "doc_cpt\t3\tremoved\t1\t0",
        "doc_gsp\t4\tremoved\t1\t0",
        "doc_master\t3\tremoved\t1\t0",
        "doc_master_purge_pending: missing before, table after",
        "table_name\trow_key\tchange_kind\trows_before\trows_after",
    ]


def test_query_output_is_not_truncated(spark, tmp_path, capsys):
    database = write_database(tmp_path, {"doc_master": range(250)})
    assert main(["query", database, "document_statuses"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 251


def test_release_reword_and_export(spark, run, tmp_path):
    # Synthetic notices.
    (tmp_path / "first.txt").write_text("A00 Old wording\nB00 Other\n")
    (tmp_path / "second.txt").write_text("A00 New wording\n")
    first_arg, second_arg = (
        f"--notices={tmp_path}/{name}.txt" for name in ("first", "second")
    )
    assert "Added 2 code(s)" in run(
        "release-codes", tmp_path / "out", first_arg, "--date=2022-01-21"
    )
    assert "closed" in run(
        "reword-codes", second_arg, "--date=2024-04-01", "--keep-history"
    )
    run("export-descriptions", tmp_path / "export")
    assert to_multiset(spark.read.text(f"{tmp_path}/export")) == Counter(
        ["A00|NEW WORDING", "B00|OTHER"]
    )


def test_merge_descriptions_does_not_require_store(spark, tmp_path):
    # Synthetic notice and description file.
    (tmp_path / "notice.txt").write_text("A00 New wording\n")
    (tmp_path / "codes.txt").write_text("A00|OLD WORDING\n")
    input_args = [
        f"--notices={tmp_path}/notice.txt",
        f"--descriptions={tmp_path}/codes.txt",
    ]
    assert main(["merge-descriptions", f"{tmp_path}/out", *input_args]) == 0
    assert to_multiset(spark.read.text(f"{tmp_path}/out/merged")) == {
        ("A00|NEW WORDING", "codes.txt"): 1
    }


def test_validation_errors_are_reported_without_traceback(run, tmp_path):
    assert "at least 1" in run("purge-range", 2, 3, "--batch-size=0", status=1)
    assert "exists" in run("init", tmp_path / "database", status=1)
