"""Row-level diff of two database states, used to verify exactly what a job changed.

Rows are weighted -1 in the earlier state and +1 in the later one, so identical rows cancel out in
a single aggregation whose partition count scales with the row count. Rows are partitioned by all
their values, so null and hot keys cause no skew, and long values are shuffled as SHA-256 digests.
When comparing snapshots of a store, files shared by both are skipped. A second scan then reads
only the key columns to count the rows of the keys that differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from chartsweep.operators.joins import (
    keep_matching,
    make_span,
    union_all,
    filter_to_span,
)
from chartsweep.session import run_concurrently
from chartsweep.sources.catalog import quote_identifier
from chartsweep.sources.scratch import SharedCheckpoints, pin_and_measure
from chartsweep.sources.store import Snapshot
from chartsweep.sources.tables import PlainDatabase, Tables

_REPORT = "table_name string, row_key bigint, change_kind string, rows_before long, rows_after long"
_SIDES = ("rows_before", "rows_after")
_DIGEST_BYTES = 32
_ROWS_PER_TASK = 500_000

# By default, to_json truncates timestamps to milliseconds and omits null fields.
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class SchemaMismatch:
    """A table or ``column`` that is missing from one state, or a column whose type differs.

    ``before`` and ``after`` hold the column type, the string ``table``, or ``None`` if missing.
    """

    table: str
    column: str | None
    before: str | None
    after: str | None

    def __str__(self) -> str:
        name = f"{self.table}.{self.column}" if self.column else self.table
        return f"{name}: {self.before or 'missing'} before, {self.after or 'missing'} after"


@dataclass(frozen=True)
class ComparisonResult:
    """Schema ``mismatches``, and data ``differences`` in the tables and columns both states share.

    ``differences`` has one row per ``table_name`` and ``row_key`` whose rows differ, with its
    ``change_kind`` (``added``, ``removed`` or ``changed``), ``rows_before`` and ``rows_after``.
    """

    mismatches: list[SchemaMismatch]
    differences: DataFrame


def compare_databases(
    spark: SparkSession,
    before: Tables,
    after: Tables,
    keys: Mapping[str, str] | None = None,
) -> ComparisonResult:
    """Compare two database states returned by ``open_database``, without modifying either.

    ``keys`` maps each table to its grouping column, which defaults to the first column. Null keys
    form one group. Groups are compared as multisets: duplicates matter, row order does not.
    Comparison is null-safe, and strings are compared byte by byte. A column whose type has changed
    is compared as a string, and ``row_key`` is a string unless all key columns are integral.
    """
    common_tables = [name for name in before if name in after]
    if unknown_tables := sorted((keys or {}).keys() - {*before, *after}):
        raise ValueError(f"Neither state has the tables {unknown_tables}")
    pairs = [
        _TablePair(name, before, after, (keys or {}).get(name))
        for name in common_tables
    ]
    mismatches = [
        SchemaMismatch(name, None, "table", None)
        for name in before
        if name not in after
    ]
    mismatches += (
        SchemaMismatch(name, None, None, "table")
        for name in after
        if name not in before
    )
    mismatches += (mismatch for pair in pairs for mismatch in pair.mismatches())
    key_type = "bigint" if all(pair.has_whole_keys for pair in pairs) else "string"
    table_diffs = run_concurrently(
        spark, [partial(pair.differences, key_type) for pair in pairs]
    )
    return ComparisonResult(
        mismatches, union_all(table_diffs or [spark.createDataFrame([], _REPORT)])
    )


class _TablePair:
    """The before and after versions of one table."""

    def __init__(self, name: str, before: Tables, after: Tables, key: str | None):
        self._name, self._states = name, (before, after)
        self._scans = [
            state.as_stored(name) if isinstance(state, PlainDatabase) else state[name]
            for state in self._states
        ]
        self._old, self._new = (
            {field.name.lower(): field.dataType for field in scan.schema}
            for scan in self._scans
        )
        self._columns = [column for column in self._old if column in self._new]
        self._key = key.lower() if key else next(iter(self._columns), None)
        if self._key not in self._columns:
            raise ValueError(f"The key column of {name} is not in both states")
        key_types = self._old[self._key], self._new[self._key]
        self.has_whole_keys = all(
            isinstance(dtype, IntegralType) for dtype in key_types
        )

    def mismatches(self) -> Iterator[SchemaMismatch]:
        for column in self._old | self._new:
            old_type, new_type = self._spelled_types(column)
            if old_type != new_type:
                yield SchemaMismatch(self._name, column, old_type, new_type)

    def differences(self, key_type: str) -> DataFrame:
        unshared_dfs = self._own_rows()
        key = col(quote_identifier(self._key)).cast(key_type).alias("row_key")
        value_columns = (column for column in self._columns if column != self._key)
        values = [
            self._comparable(column).alias(f"value_{i}")
            for i, column in enumerate(value_columns)
        ]
        signed = union_all(
            df.select(key, *values, lit(sign).alias("sign"))
            for sign, df in zip((-1, 1), unshared_dfs)
        )
        keys = union_all(
            df.select(key, lit(1).alias(side)) for side, df in zip(_SIDES, self._scans)
        )
        counts = (count(side).alias(side) for side in _SIDES)
        key_counts = (
            _filter_by_keys(keys, _find_differing_keys(signed))
            .groupBy("row_key")
            .agg(*counts)
        )
        change_kind_sql = (
            "if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'changed'))"
        )
        table_name = lit(self._name).alias("table_name")
        return key_counts.select(
            table_name, "row_key", expr(change_kind_sql).alias("change_kind"), *_SIDES
        )

    def _own_rows(self) -> list[DataFrame]:
        """Return the rows of each state, skipping data files shared by both."""
        name, (before, after) = self._name, self._states
        if isinstance(before, Snapshot) and isinstance(after, Snapshot):
            old_files = set(before.files(name))
            new_files = set(after.files(name))
            if shared_files := old_files & new_files:
                return [
                    before.read(name, old_files - shared_files),
                    after.read(name, new_files - shared_files),
                ]
        return self._scans

    def _spelled_types(self, column: str) -> list[str | None]:
        dtypes = self._old.get(column), self._new.get(column)
        return [None if dtype is None else dtype.simpleString() for dtype in dtypes]

    def _comparable(self, column: str) -> Column:
        value = col(quote_identifier(column))
        dtype = self._old[column]
        old_type, new_type = self._spelled_types(column)
        if old_type != new_type:
            value = value.cast("string")
        elif isinstance(dtype, ArrayType | MapType | StructType | VariantType):
            value = to_json(value, _EXACT_JSON)
        elif not isinstance(dtype, StringType | BinaryType):
            return value
        raw_bytes = value.cast("binary")
        digest = unhex(sha2(raw_bytes, 256))
        return when(length(raw_bytes) < _DIGEST_BYTES, raw_bytes).otherwise(digest)


def _find_differing_keys(signed: DataFrame) -> DataFrame:
    """Return each ``row_key``, including null, that has a row with a nonzero net ``sign``."""
    data_columns = signed.columns[:-1]
    num_partitions = ceil(signed.count() / _ROWS_PER_TASK)
    if num_partitions > int(
        signed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        signed = signed.repartition(num_partitions, *data_columns)
    net_counts = signed.groupBy(*data_columns).agg(F.sum("sign").alias("balance"))
    return net_counts.filter("balance != 0").select("row_key").distinct()


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``row_key`` is in ``keys``, using null-safe equality."""
    bounds = {"smallest": F.min("row_key"), "largest": F.max("row_key")}
    keys, metrics = pin_and_measure(
        keys, size=count("*"), filled=count("row_key"), **bounds
    )
    in_range = filter_to_span(df, "row_key", make_span(*map(metrics.get, bounds)))
    matching = keep_matching(
        in_range, SharedCheckpoints().for_joins(keys, metrics["size"])
    )
    has_null = metrics["filled"] < metrics["size"]
    return matching.union(df.filter("row_key IS NULL")) if has_null else matching
