"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from chartsweep.sources.schemas import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "customer": "c_custkey bigint, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int",
    "events": "event_id bigint, user_id bigint",
}

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or scalars, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    records = [dict(zip(arrow_schema.names, row)) for row in tuples]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame; ``schema`` is a DDL string or a table name in ``ALL_SCHEMAS``."""
    schema = ALL_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_file(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(ALL_SCHEMAS.get(schema, schema), rows), path)


def write_database(folder, tables):
    """Write one Parquet file per known table, empty for any table missing from ``tables``."""
    for name in ALL_SCHEMAS:
        write_file(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def to_multiset(df, *columns):
    """Collect the rows into a Counter of tuples, or of scalars for a single column."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return _arrow_to_multiset(table)


def _arrow_to_multiset(table):
    columns = [
        [_comparable(value) for value in column.to_pylist()] for column in table.columns
    ]
    return Counter(columns[0] if len(columns) == 1 else zip(*columns))


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.7f}")
    return tuple(value) if isinstance(value, list) else value


def run_sql(db_path, sql):
    """Run ``sql`` in DuckDB against a directory containing one Parquet file per table."""
    with duckdb.connect() as connection:
        for path in Path(db_path).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, db_path, sql):
    actual = df.toArrow()
    expected = run_sql(db_path, sql)
    assert actual.column_names == expected.column_names
    assert _normalize_column_types(actual) == _normalize_column_types(expected)
    actual = _arrow_to_multiset(actual)
    expected = _arrow_to_multiset(expected)
    assert (actual - expected, expected - actual) == (Counter(), Counter()), db_path


def _normalize_column_types(table):
    """Return the column types, ignoring the nullability of list elements."""
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


@contextmanager
def configured(spark, settings):
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def dying_after(store, versions, error):
    """Make ``store.publish`` raise ``error`` right after ``versions`` publishes and on every later call."""
    original_publish, published = store.publish, []

    def publish_or_raise(*args):
        if len(published) < versions:
            published.append(original_publish(*args))
        if len(published) == versions:
            raise error
        return published[-1]

    with patch.object(store, "publish", publish_or_raise):
        yield


def get_physical_plan(df):
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the plan of ``df``."""
    with redirect_stdout(StringIO()) as explain_output:
        df.select("*").explain("formatted")
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_output.getvalue()
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def local(path):
    """Convert a local path or ``file://`` URI to a ``Path``."""
    return Path(path.removeprefix("file://"))
