"""Tests for reading and purging databases registered in the Spark session catalog."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import pytest

from chartsweep import (
    DOCUMENTS,
    Cascade,
    Child,
    Membership,
    PurgeOptions,
    open_database,
    purge_database,
    resume_database,
)
from chartsweep.cli import main
from chartsweep.plans.declared import load_cascade
from chartsweep.purge import catalog as catalog_purge
from chartsweep.purge.catalog_records import superseded_files
from chartsweep.purge.catalog_turns import DatabaseLockedError, find_abandoned_files
from chartsweep.queries import deletes, purges
from chartsweep.session import run_concurrently
from chartsweep.sources import files
from chartsweep.sources.catalog import CatalogDatabase, quote_literal
from chartsweep.sources.catalog_rewrites import StagedReplacement
from chartsweep.sources.schemas import SCHEMAS
from chartsweep.sources.tables import scan_table
from tests.databases import SMALL_TABLES
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    configured,
    create_df,
    local,
    write_database,
    write_file,
)

NOW = datetime(2023, 1, 5, 14, 4)


@pytest.fixture
def new_database(spark, tmp_path):
    def create():
        name = f"test_{uuid4().hex}"
        location = quote_literal(f"{tmp_path}/it's 100% {name}")
        spark.sql(f"CREATE DATABASE {name} LOCATION {location}")
        return name

    return create


@pytest.fixture
def source(spark, tmp_path):
    return write_database(tmp_path / "source", SMALL_TABLES)


@pytest.fixture
def name(spark, new_database, source):
    """Register the source files as external tables in a new database and return its name."""
    name = new_database()
    for table in SMALL_TABLES:
        schema = scan_table(spark, source, table).schema
        spark.catalog.createTable(
            f"{name}.{table}", f"{source}/{table}.parquet", "parquet", schema
        )
    return name


@pytest.fixture
def keys(spark):
    return create_df(spark, "id int", [2, 3])


def collect_tables(tables):
    return {table: to_multiset(tables[table]) for table in SMALL_TABLES}


def expected(spark, source, cascade, keys):
    original = open_database(spark, source)
    return collect_tables({**original, **cascade.survivors(original, keys)})


def test_catalog_and_directory_sources_return_same_results(spark, name, source):
    spark.range(1).createOrReplaceTempView("doc_cpt")
    location = f"catalog:{name}"
    assert to_multiset(scan_table(spark, location, "doc_cpt", ["doc_id"])) == Counter(
        [1, 2, 3, 6]
    )
    assert sorted(open_database(spark, location)) == sorted(SMALL_TABLES)
    for query in (deletes.delete_via_parent, purges.purge_one):
        assert to_multiset(query(spark, location)) == to_multiset(query(spark, source))
    spark.catalog.dropTempView("doc_cpt")


def test_purge_is_visible_in_views_and_preserves_schemas_and_source_files(
    spark, name, source, new_database
):
    other_db, messages = new_database(), []
    spark.catalog.createTable(
        f"{other_db}.doc_cpt", f"{source}/doc_cpt.parquet", "parquet"
    )
    spark.sql(f"CREATE VIEW {name}.billed AS SELECT doc_id FROM {name}.doc_cpt")
    assert spark.table(f"{name}.billed").count() == 4
    files_before = {path: path.read_bytes() for path in local(source).iterdir()}
    tables_before = to_multiset(spark.sql(f"SHOW TABLES IN {name}"))
    database = CatalogDatabase(spark, name)
    schemas_before = {table: df.schema for table, df in database.items()}

    keys = create_df(spark, "id int", [2, 2, 3, 6, None])
    archive_options = PurgeOptions("archive")
    result = purge_database(
        spark, name, DOCUMENTS, keys, archive_options, NOW, messages.append
    )

    actual_tables = collect_tables(database)
    expected_tables = expected(spark, source, DOCUMENTS, spark.range(2, 4))
    assert {row[0]: row[2] for row in actual_tables.pop("archive_log")} == {
        2: NOW,
        4: None,
        None: None,
    }
    assert actual_tables.items() <= expected_tables.items()
    assert to_multiset(spark.table(f"{name}.billed")) == Counter([1, 6])
    assert spark.table(f"{other_db}.doc_cpt").count() == 4
    assert to_multiset(spark.sql(f"SHOW TABLES IN {name}")) == tables_before
    assert schemas_before == {table: df.schema for table, df in database.items()}
    assert files_before == {path: path.read_bytes() for path in local(source).iterdir()}
    assert (result.cleaned, result.changed["doc_gsp"], len(result.superseded)) == (
        2,
        4,
        6,
    )
    assert (
        "doc_master is done" in messages[-2]
        and messages[-1] == "CLEANED 2 out of 2 document(s) "
    )


def test_rejects_unknown_database_table_or_column_before_writing(spark, name, keys):
    spark.sql(f"CREATE VIEW {name}.billed AS SELECT doc_id FROM {name}.doc_cpt")
    with pytest.raises(ValueError, match="no database"):
        purge_database(spark, "missing", DOCUMENTS, keys)
    for rule in (
        Child("missing", "doc_id"),
        Child("billed", "doc_id"),
        Child("doc_cpt", "other"),
    ):
        with pytest.raises(ValueError, match="unknown"):
            purge_database(spark, name, Cascade("doc_master", "doc_id", (rule,)), keys)
    with pytest.raises(ValueError, match="no status column"):
        purge_database(spark, name, Cascade("doc_master", "doc_id"), keys, mark=True)
    assert not files.list_entry_names(spark, CatalogDatabase(spark, name).location)


def test_failed_write_leaves_original_rows_readable(
    spark, name, source, keys, monkeypatch
):
    def failing_drop(df, key_sets):
        failing_predicate = "assert_true(rand() > 1) IS NULL"
        return df.filter(failing_predicate if "gsp_id" in df.columns else "false")

    monkeypatch.setattr(catalog_purge, "drop_matching_any", failing_drop)
    with pytest.raises(Exception, match="is not true"):
        purge_database(spark, name, DOCUMENTS, keys)
    database = CatalogDatabase(spark, name)
    assert sorted(database) == sorted(SMALL_TABLES)
    assert collect_tables(database) == collect_tables(open_database(spark, source))


def test_rerun_completes_purge_interrupted_after_any_table(spark, name, source, keys):
    def exit_after_table(message):
        if "is done" in message:
            completed_tables.append(message.split()[1])
            raise SystemExit

    cascade = load_cascade("strict_documents")
    completed_tables = []
    while "doc_master" not in completed_tables:
        with pytest.raises(SystemExit):
            purge_database(spark, name, cascade, keys, report=exit_after_table)
    assert len(completed_tables) == len(set(completed_tables)) == 5
    assert collect_tables(CatalogDatabase(spark, name)) == expected(
        spark, source, cascade, keys
    )


def test_resume_deletes_history_rows_after_crash_between_partition_switches(
    spark, new_database, keys, monkeypatch, capsys
):
    name = new_database()
    original_switch = StagedReplacement.switch
    spark.range(5).write.saveAsTable(f"{name}.cases")
    rows = [(10, 2, None), (10, 1, 2020), (10, 4, 2021), (11, 1, None), (11, 2, 2020)]
    members = create_df(spark, "member_id long, id long, ended int", rows)
    members.write.saveAsTable(f"{name}.members", partitionBy="ended")
    cascade = Cascade(
        "cases", "id", (Membership("members", "member_id", ("id",), ended="ended"),)
    )

    def crash_after_default_partition(replacement, check):
        default_moves = {
            clause: target
            for clause, target in replacement.moves.items()
            if "DEFAULT" in clause
        }
        original_switch(replace(replacement, moves=default_moves), check)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(StagedReplacement, "switch", crash_after_default_partition)
        purge_database(spark, name, cascade, keys)
    database = CatalogDatabase(spark, name)
    assert to_multiset(database["members"]) == Counter(rows[1:])
    assert all("DEFAULT" in path for path in superseded_files(spark, name))
    spark.sql(f"INSERT INTO {name}.members VALUES (12, 4, 2020), (13, 3, NULL)")

    (resumed,) = resume_database(spark.newSession(), name)
    assert (resumed.cleaned, resumed.changed) == (2, {"members": 3, "cases": 2})
    assert main(["resume-catalog", name]) == main(["superseded-files", name]) == 0
    resume_message, *superseded = capsys.readouterr().out.splitlines()
    assert resume_message == "No purge is pending" and set(superseded) > set(
        resumed.superseded
    )
    for path in superseded:
        local(path).unlink()
    assert not superseded_files(spark, name)
    assert not database.unused_among(files.list_data_files(spark, [database.location]))
    assert to_multiset(database["members"]) == Counter([*rows[3:], (12, 4, 2020)])
    assert to_multiset(database["cases"]) == Counter([0, 1, 4])


@pytest.fixture
def noted(spark, new_database):
    """Create a database of six cases with one note each, and return its name and cascade."""
    name = new_database()
    spark.range(6).write.saveAsTable(f"{name}.cases")
    notes = spark.range(6).selectExpr("id", "id % 2 AS odd")
    notes.write.saveAsTable(f"{name}.notes", partitionBy="odd")
    return name, Cascade("cases", "id", (Child("notes", "id"),))


def assert_remaining_ids(spark, name, expected_ids):
    for df in CatalogDatabase(spark, name).values():
        assert to_multiset(df, "id") == Counter(expected_ids)


def test_running_purge_holds_lock_and_its_files_are_not_reported_abandoned(
    spark, noted, keys
):
    (name, cascade), lock_errors = noted, []

    def attempt_concurrent_purge(message):
        if "is done" in message:
            with pytest.raises(
                DatabaseLockedError, match=spark.sparkContext.applicationId
            ) as exc_info:
                purge_database(spark, name, cascade, spark.range(1))
            lock_errors.append(exc_info)
            assert not find_abandoned_files(spark, name)

    purge_database(spark, name, cascade, keys, report=attempt_concurrent_purge)
    assert (
        len(lock_errors) == 2
        and purge_database(spark, name, cascade, spark.range(1)).cleaned == 1
    )
    assert_remaining_ids(spark, name, [1, 4, 5])
    assert not find_abandoned_files(spark, name)


def test_failure_after_marking_is_logged_and_resumed_with_original_options(
    spark, name, source, keys, monkeypatch
):
    spark.createDataFrame([], SCHEMAS["failure_log"]).write.saveAsTable(
        f"{name}.failure_log"
    )
    database = CatalogDatabase(spark, name)
    archive_options = PurgeOptions("archive")
    messages = []

    def failing_drop(df, key_sets):
        raise OSError("No space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="No space"):
        patch.setattr(catalog_purge, "drop_matching_any", failing_drop)
        purge_database(
            spark,
            name,
            DOCUMENTS,
            keys,
            archive_options,
            NOW,
            messages.append,
            mark=True,
        )
    assert to_multiset(
        database["doc_master"].filter("status = -25"), "doc_id"
    ) == Counter([2, 3])
    assert database["doc_icd"].count() == len(SMALL_TABLES["doc_icd"])
    log_rows = to_multiset(
        database["failure_log"],
        "script_name",
        "min_doc_id",
        "max_doc_id",
        "info_message",
    )
    assert log_rows == {("Archive", 2, 2, "No space left"): 1}
    assert messages[-1].endswith(
        "MinDocID = 2 - MaxDocID = 2.  Error message - No space left"
    )

    assert (
        purge_database(
            spark, name, DOCUMENTS, create_df(spark, "id int", [3, 4])
        ).cleaned
        == 1
    )
    actual_tables = collect_tables(database)
    expected_tables = expected(spark, source, DOCUMENTS, spark.range(2, 5))
    assert {row[0]: row[2] for row in actual_tables.pop("archive_log")} == {
        2: NOW,
        4: None,
        None: None,
    }
    assert actual_tables.items() <= expected_tables.items() and not resume_database(
        spark, name
    )
    assert all(
        path.startswith(database.location) for path in superseded_files(spark, name)
    )
    external_files = superseded_files(spark, name, outside=True)
    assert len(external_files) == 6 and {
        local(path).parent for path in external_files
    } == {local(source)}


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_rewrites_only_affected_partitions_and_preserves_table_format(
    spark, new_database, tmp_path, settings
):
    name = new_database()
    spark.range(9).write.bucketBy(3, "id").saveAsTable(f"{name}.cases", format="orc")
    rows = [
        (1, "kept", 1),
        (2, None, 1),
        (4, None, 1),
        (3, "a/b+ 'c'=100%", 2),
        (2, "", 3),
    ]
    notes = create_df(spark, "id long, site string, month int", rows)
    notes.write.saveAsTable(f"{name}.notes", partitionBy=["site", "month"])
    write_file(tmp_path / "elsewhere/0.parquet", "id long", [3, 5])
    partition_clause = (
        f"PARTITION (site = 'far', month = '07') LOCATION '{tmp_path}/elsewhere'"
    )
    spark.sql(f"ALTER TABLE {name}.notes ADD {partition_clause}")
    write_file(tmp_path / "keys.parquet", "id long", [2, 3])
    (tmp_path / "rules.json").write_text(
        Cascade("cases", "id", (Child("notes", "id"),)).to_json()
    )
    database = CatalogDatabase(spark, name)
    files_before = set(files.input_files(database["notes"]))
    with configured(spark, settings):
        rules_arg = f"--rules={tmp_path}/rules.json"
        assert main(["purge-catalog", name, f"{tmp_path}/keys.parquet", rules_arg]) == 0
    assert to_multiset(database["notes"]) == Counter(
        [(1, "kept", 1), (4, None, 1), (5, "far", 7)]
    )
    (unchanged_file,) = files_before & set(files.input_files(database["notes"]))
    assert "site=kept" in unchanged_file
    assert {"provider": "orc", "num_buckets": 3}.items() <= database.describe(
        "cases"
    ).items()
    row_counts = [database["cases"].filter(f"id = {key}").count() for key in range(6)]
    assert row_counts == [1, 1, 0, 0, 1, 1]
