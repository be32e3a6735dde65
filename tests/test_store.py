"""Tests for table versioning, plain databases, scratch space and text files."""

from __future__ import annotations

from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from chartsweep.operators.keys import materialize_keys
from chartsweep.session import run_concurrently
from chartsweep.sources import files, scratch, text_files
from chartsweep.sources.tables import scan_table, write_tables
from tests.support import to_multiset, configured, local, write_file

ID_SCHEMA = "id bigint"


@pytest.fixture
def folder(tmp_path):
    """Return a directory path that needs escaping in both URIs and glob patterns."""
    return tmp_path / "odd [name] {100%} a+b"


def test_rejects_output_path_inside_spark_written_input_directory(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS odd").write.parquet(
        f"{tmp_path}/t", None, "odd"
    )
    with pytest.raises(ValueError, match="overlaps"):
        write_tables({"t": spark.read.parquet(f"{tmp_path}/t")}, f"{tmp_path}/t/copy")


def test_materialized_keys_are_unaffected_by_source_changes(spark, tmp_path):
    write_file(tmp_path / "t.parquet", ID_SCHEMA, [1, 1, None, 2])
    keys_df = materialize_keys(
        scan_table(spark, str(tmp_path), "t", ["id"]), f"{tmp_path}/keys"
    )
    write_file(tmp_path / "t.parquet", ID_SCHEMA, [])
    assert to_multiset(keys_df) == Counter([1, 2])


def test_scratch_scope_removes_only_its_own_checkpoints(spark):
    outer_df = scratch.pin(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_paths = files.input_files(scratch.pin(outer_df))
    assert not any(local(path).exists() for path in inner_paths)
    assert outer_df.count() == 3


def test_equivalent_plans_share_checkpoint(spark):
    checkpoints = scratch.SharedCheckpoints()
    dfs = [
        spark.range(size).toDF(name) for size, name in ((3, "a"), (3, "b"), (4, "a"))
    ]
    base_df, equivalent_df, different_df = run_concurrently(
        spark, [partial(checkpoints.pin, df) for df in dfs]
    )
    assert (
        files.input_files(base_df)
        == files.input_files(equivalent_df)
        != files.input_files(different_df)
    )
    assert equivalent_df.columns == ["b"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.scratch_path(configured_session, "pin").startswith(
        "hdfs:///shared/chartsweep/pin-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "pin")


def test_line_order_is_preserved_across_input_splits_and_part_files(spark, folder):
    expected_lines = [f'{index * 7919 % 1000} "é"\r|x\r' for index in range(1000)]
    folder.mkdir()
    (folder / "a+b 100%.txt").write_bytes("\n".join(expected_lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = text_files.read_lines(spark, [f"{folder}/a+b 100%.txt"])
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            text_files.write_files(lines_df, f"{folder}/out", order="line_id")
        reloaded_rows = (
            text_files.read_lines(spark, [f"{folder}/out"]).orderBy("line_id").collect()
        )
    assert [row.line_text for row in reloaded_rows] == expected_lines
    assert {row.file_name for row in reloaded_rows} == {"a+b 100%.txt"}
    assert text_files.list_file_names(spark, [f"{folder}/out"]) == ["a+b 100%.txt"]
