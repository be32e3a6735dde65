"""Tests for the pipeline's handling of stage outputs and for the report CLI."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from chartsweep.llm.__main__ import main
from chartsweep.sources import files
from chartsweep.sources.scratch import scratch_path, scratch_scope
from tests.llm.test_chat import EVENT_SCHEMA
from tests.support import to_multiset, local, write_file

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture
def database(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id % 3}") for doc_id in range(6)]
    write_file(tmp_path / "db/documents.parquet", DOCUMENTS, rows)
    return f"{tmp_path}/db"


def stages_dropping_one_id_each(on_stage_start):
    def make_stage(index):
        def apply(spark, docs_df, sf_dir):
            on_stage_start(index)
            return docs_df.filter(f"doc_id != {index}")

        return f"stage_{index}", apply

    return [make_stage(index) for index in range(4)]


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, database, monkeypatch
):
    with scratch_scope(spark):
        scratch_dir = local(files.parent(scratch_path(spark, "probe")))
        output_counts = []

        def record_output_count(_):
            output_counts.append(len(list(scratch_dir.rglob("_SUCCESS"))))

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", stages_dropping_one_id_each(record_output_count)
        )
        assert to_multiset(corpus_pipeline.run(spark, database), "doc_id") == Counter(
            [4, 5]
        )
        record_output_count(None)
    assert output_counts == [0, 1, 1, 1, 1]


def test_rerun_resumes_from_failed_stage(spark, database, tmp_path, monkeypatch):
    started_stages = []
    checkpoint_dir = f"{tmp_path}/stages"

    def fail_once(index):
        started_stages.append(index)
        if started_stages == [0, 1, 2]:
            write_file(
                f"{checkpoint_dir}/stage_2/attempt-0/part-0.parquet",
                "doc_id long",
                [99],
            )
            raise ConnectionError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", stages_dropping_one_id_each(fail_once)
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_resumably(spark, database, checkpoint_dir)
    for _ in range(2):
        assert to_multiset(
            corpus_pipeline.run_resumably(spark, database, checkpoint_dir), "doc_id"
        ) == {4: 1, 5: 1}
    assert started_stages == [0, 1, 2, 2, 3]
    with pytest.raises(ValueError, match="are those of"):
        corpus_pipeline.run_resumably(spark, f"{tmp_path}/another", checkpoint_dir)


def test_report_does_not_overwrite_existing_directory(spark, database, tmp_path):
    command = ["duplicate_texts", database, f"{tmp_path}/report"]
    main(command)
    assert to_multiset(spark.read.parquet(command[-1]), "keep_id") == {0: 2, 1: 2, 2: 2}
    with pytest.raises(FileExistsError):
        main(command)


def test_verification_command_reads_written_manifest(spark, database, tmp_path, capsys):
    main(["write_manifest", database, f"{tmp_path}/manifest"])
    # Deliberately corrupt the copy: modify one text and drop the last row.
    rows = [
        (doc_id, f"text {doc_id % 3}" if doc_id else "other") for doc_id in range(5)
    ]
    write_file(tmp_path / "copy/documents.parquet", DOCUMENTS, rows)
    args = f"{tmp_path}/copy", f"{tmp_path}/failed", f"--manifest={tmp_path}/manifest"
    main(["unverified_documents", *args])
    root = capsys.readouterr().out.strip()
    assert set(to_multiset(spark.read.parquet(args[1]), "doc_id", "root")) == {
        (0, root),
        (5, root),
    }


def test_format_chats_formats_stored_event_log(spark, tmp_path):
    # A synthetic assistant response split into two deltas.
    events = [
        (1, 0, 0, seq, "delta", "assistant", text)
        for seq, text in enumerate(["He", "llo"])
    ]
    write_file(tmp_path / "db/chat_events.parquet", EVENT_SCHEMA, events)
    main(["format_chats", f"{tmp_path}/db", f"{tmp_path}/texts"])
    (row,) = spark.read.parquet(f"{tmp_path}/texts").collect()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hello"]
