"""Cheaply estimate the number of rows that a purge would remove from each table.

An exact count is expensive because it joins every row to the keys. Here only a sample of about ten
thousand rows per table is joined to its root key. One query covers all tables and also computes the
total row counts without reading a column. Scans skip row groups outside the key range.

Sampling is per row, not per document, so a few very large documents do not increase the error. Rows
are sampled by a hash of their primary key, so the estimate does not depend on the storage layout.
Rows without a primary key are first counted per parent, and each parent is sampled with a
probability that grows with its count. Tables whose rules are anything other than a single join path
through unique parents are counted exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, pmod, xxhash64

from chartsweep.operators.joins import (
    Span,
    keep_matching,
    keep_matching_any,
    join_lookup,
    make_span,
    union_all,
    filter_to_span,
)
from chartsweep.operators.paths import normalize_join_columns
from chartsweep.plans.cascade import Cascade
from chartsweep.plans.rules import Child
from chartsweep.sources.tables import Tables

# With this many removed rows in a sample, the standard error is at most 2%.
MIN_SAMPLE_HITS = 2_500


def estimate_removed_rows(
    tables: Tables, cascade: Cascade, keys: DataFrame, primary_keys: Mapping[str, str]
) -> DataFrame:
    """Return each ``table_name`` with its exact ``total_rows`` and the ``estimated_rows`` to purge.

    If a sample has too few matches, the table is resampled at a higher rate, up to the whole table,
    so small purges are counted exactly.
    """
    key_count, *bounds = (
        keys.toDF("key").selectExpr("count(*)", "min(key)", "max(key)").first()
    )
    sampler = _Sampler(tables, cascade, keys, make_span(*bounds), primary_keys)
    totals = {}
    estimates = dict.fromkeys(cascade.tables, key_count)
    pending_tables = cascade.tables
    while pending_tables:
        intervals = {
            name: max(1, estimates[name] // (2 * MIN_SAMPLE_HITS))
            for name in pending_tables
        }
        measured = sampler.measure(intervals)
        for name in intervals:
            totals[name], estimates[name] = measured.get(name, (0, 0))
        undersampled = (
            name
            for name, interval in intervals.items()
            if estimates[name] < MIN_SAMPLE_HITS * interval
        )
        pending_tables = [
            name
            for name in undersampled
            if intervals[name] > 1 and sampler.plain_rule(name)
        ]
    estimates[cascade.root] = key_count
    values_sql = ", ".join(
        f"({name!r}, {total}L, {min(total, estimates[name])}L)"
        for name, total in totals.items()
    )
    columns = "table_name, total_rows, estimated_rows"
    return keys.sparkSession.sql(f"VALUES {values_sql} AS estimates ({columns})")


@dataclass(frozen=True)
class _Sampler:
    tables: Tables
    cascade: Cascade
    keys: DataFrame
    span: Span
    primary_keys: Mapping[str, str]

    def plain_rule(self, name: str) -> Child | None:
        """Return the table's only non-audit rule if it maps each row to at most one root key."""
        match [
            rule for rule in self.cascade.rules if rule.table == name and not rule.audit
        ]:
            case [Child() as rule] if all(link.unique for link in rule.path):
                return rule
        return None

    def measure(self, intervals: Mapping[str, int]) -> dict[str, tuple[int, int]]:
        """Return each non-empty table's row count and its estimate from a 1-in-N sample."""
        count_dfs, samples = [], []
        for name, interval in intervals.items():
            name_expr = f"{name!r} AS name"
            count_dfs.append(
                self.tables[name].selectExpr(name_expr, "1L AS total", "0L AS _weight")
            )
            if rule := self.plain_rule(name):
                samples.append(self._sample(rule, interval).selectExpr(name_expr, "*"))
            elif name != self.cascade.root:
                delete_key_sets = self.cascade.doomed(
                    name, self.tables, self.keys, span=self.span
                )
                removed = keep_matching_any(self.tables[name], delete_key_sets)
                count_dfs.append(removed.selectExpr(name_expr, "1L AS _weight"))
        if samples:
            count_dfs.append(keep_matching(union_all(samples), self.keys.toDF("_root")))
        sums = union_all(count_dfs).groupBy("name").sum("total", "_weight")
        return {name: (total, weight) for name, total, weight in sums.collect()}

    def _sample(self, rule: Child, interval: int) -> DataFrame:
        """Return each sampled row's ``_root`` key and ``_weight``, the row count it represents."""
        *preceding_dfs, last_df = (
            self.tables[step.table] for step in (rule, *rule.path)
        )
        df, *parents = *preceding_dfs, filter_to_span(last_df, rule.key, self.span)
        if rule.table in self.primary_keys:
            hash_columns = [self.primary_keys[rule.table]]
            df = df.withColumn("_rows", lit(1))
        else:
            hash_columns = list(
                normalize_join_columns(rule.path[0].on if rule.path else rule.key)
            )
            df = df.groupBy(*hash_columns).agg(count("*").alias("_rows"))
        sampled = df.filter(pmod(xxhash64(*hash_columns), lit(interval)) < col("_rows"))
        sampled = sampled.withColumn("_weight", greatest("_rows", lit(interval)))
        for link, parent in zip(rule.path, parents):
            join_columns = normalize_join_columns(link.on)
            foreign_keys = sampled.select("_weight", *join_columns).toDF(
                "_weight", *join_columns.values()
            )
            sampled = join_lookup(
                parent, foreign_keys, *join_columns.values(), how="inner"
            )
        return sampled.select("_weight", col(rule.key).alias("_root"))
