"""Merkle manifests: one root digest for a corpus and a short inclusion proof for each document.

Each source has a tree over its documents in id order. A top-level tree combines the source roots
(*subroots*) in byte order of the source names, nulls first. The root and a proof are enough to
verify a single document, and two corpora differ in exactly the sources whose subroots differ.
Digests are lower-case hexadecimal SHA-256, and a parent is the hash of its concatenated children.

Unlike elsewhere in this package, null and empty values are distinct. Each duplicate row gets its
own leaf, rows with the same id are ordered by leaf digest, and null ids sort last. Other columns
are ignored. An empty table has no root and produces empty reports.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from chartsweep.llm.hash_trees import MerkleTrees, compute_root_from_proof, empty_proof
from chartsweep.operators.joins import keep_matching, join_lookup, union_all
from chartsweep.operators.ordering import rank_rows
from chartsweep.session import run_concurrently
from chartsweep.sources import files
from chartsweep.sources.scratch import pin, pin_and_measure, checkpoint_result

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` over a corpus's ``fields``, with the per-source and top-level trees."""

    root: str | None
    fields: Sequence[str]
    sources: MerkleTrees
    top: MerkleTrees

    @classmethod
    def of(
        cls, documents: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
    ) -> Manifest:
        """Build a manifest in a single scan of ``documents``, without shuffling any text."""
        if fanout < 2 or not fields:
            raise ValueError(
                "A manifest needs a field, and at least two children per parent"
            )
        return cls._over(_hash_leaves(documents, fields), fields, fanout)

    @classmethod
    def _over(cls, unranked: DataFrame, fields: Sequence[str], fanout: int) -> Manifest:
        ranked = checkpoint_result(
            unranked.sparkSession, lambda: _rank_leaves(unranked)
        )
        # The rank of a source's first leaf serves as its tree id.
        aggregations = F.min("rank").alias("tree"), count("*").alias("width")
        source_ranges = ranked.groupBy("name").agg(*aggregations)
        source_ranges, metrics = pin_and_measure(
            source_ranges, trees=count("*"), widest=F.max("width")
        )
        leaves = join_lookup(ranked, source_ranges, "name").selectExpr(
            "tree",
            "rank - tree AS position",
            "width",
            "leaf AS digest",
            "doc_id",
            "source",
        )
        sources = MerkleTrees.over(leaves, metrics["widest"] or 0, fanout)
        subroots = rank_rows(sources.roots(), ["tree"]).selectExpr(
            *(
                "0L AS tree",
                "rank AS position",
                f"{metrics['trees']}L AS width",
                "digest",
            ),
            "struct(tree, height) AS below",
        )
        top = MerkleTrees.over(subroots, metrics["trees"], fanout)
        root = top.levels[-1].first()
        return cls(root and root["digest"], fields, sources, top)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest saved to ``folder`` by ``write``."""
        summary = json.loads(files.read_text(spark, f"{folder}/{_SUMMARY_FILE}"))

        def read_trees(name: str) -> MerkleTrees:
            paths = (
                f"{folder}/{name}/{height}" for height in range(summary["levels"][name])
            )
            levels = [spark.read.parquet(files.literal(path)) for path in paths]
            return MerkleTrees(levels, summary["fanout"])

        return cls(
            summary["root"], summary["fields"], read_trees("sources"), read_trees("top")
        )

    def write(self, folder: str) -> None:
        """Write the tree levels to a new folder, followed by ``manifest.json`` with the root."""
        spark = self.top.levels[0].sparkSession
        files.validate_output_path(spark, folder)
        levels_by_name = {"sources": self.sources.levels, "top": self.top.levels}
        writes = [
            partial(level.write.parquet, f"{folder}/{name}/{height}")
            for name, levels in levels_by_name.items()
            for height, level in enumerate(levels)
        ]
        run_concurrently(spark, writes)
        summary = {
            "root": self.root,
            "fields": list(self.fields),
            "fanout": self.top.fanout,
        }
        summary["levels"] = {
            name: len(levels) for name, levels in levels_by_name.items()
        }
        files.write_text(spark, f"{folder}/{_SUMMARY_FILE}", json.dumps(summary))

    def revised(self, upserts: DataFrame, deletes: DataFrame | None = None) -> Manifest:
        """Return the manifest after applying upserts and deletes, reading only upserted texts.

        Documents in ``upserts`` replace all existing rows with the same id, in any source.
        Existing rows whose ``doc_id`` is in ``deletes`` are removed. A null id is matched like any
        other id, and unknown or duplicate deletes are ignored.
        """
        new_leaves = pin(_hash_leaves(upserts, self.fields))
        changes = [new_leaves] if deletes is None else [new_leaves, deletes]
        changed_ids = union_all(
            df.select(_null_safe_join_key()) for df in changes
        ).distinct()
        existing = self.sources.levels[0].select(
            "*", _null_safe_join_key(), col("digest").alias("leaf")
        )
        unchanged = existing.join(changed_ids, "identity", "left_anti").select(
            *new_leaves.columns
        )
        return self._over(
            unchanged.unionByName(new_leaves), self.fields, self.top.fanout
        )

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return each leaf's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        Use ``hash_trees.compute_root_from_proof`` to recompute the root from a leaf. If
        ``doc_ids``, a table with a ``doc_id`` column, is given, only those proofs are computed;
        null and unknown ids produce no row.
        """
        if doc_ids is None:
            return self._proven(self.sources.levels[0])
        distinct_ids = pin(doc_ids.select("doc_id").distinct())
        pruned_trees = self.sources.around(
            pin(keep_matching(self.sources.levels[0], distinct_ids))
        )
        return keep_matching(replace(self, sources=pruned_trees).proofs(), distinct_ids)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify ``documents``, returning ``proofs`` with ``folded_root`` and ``verified`` added.

        ``folded_root`` is recomputed from the row that matches the leaf or, failing that, from the
        row with the smallest digest among those with the same id that match no manifest leaf. It
        is null if the document is missing. An id that is new in ``documents`` gets one row with no
        leaf or proof.
        """
        paired = checkpoint_result(
            documents.sparkSession, lambda: self._pair_with(documents)
        )
        checked = self._proven(paired.filter("digest IS NOT NULL"), "found")
        checked = checked.withColumn(
            "folded_root", compute_root_from_proof(col("found"), col("proof"))
        )
        report = union_all(
            [checked.drop("found"), paired.filter("digest IS NULL").select("doc_id")]
        )
        verified = coalesce(col("folded_root") == lit(self.root), lit(False))
        return report.withColumn("verified", verified)

    def changes_since(self, baseline: Manifest) -> DataFrame:
        """Return ``change``, ``rows_added`` and ``rows_removed`` for each ``doc_id`` that differs.

        Neither corpus is read. An id is ``added`` if it only gained rows, ``removed`` if it only
        lost rows, and ``changed`` otherwise; duplicates are counted. Identical subtrees are
        skipped, so updates and appends are cheap. Inserting or deleting a row in the middle of a
        source shifts its later leaves, which are then compared but not reported.
        """
        if (tuple(self.fields), self.top.fanout) != (
            tuple(baseline.fields),
            baseline.top.fanout,
        ):
            raise ValueError(
                "Manifests can be compared only if their fields and fanouts are equal"
            )
        if not {"doc_id", "source"} <= set(self.fields):
            raise ValueError(
                "Manifests can be compared only if they seal doc_id and source"
            )
        compute_diff = partial(self.sources.unshared_leaves, baseline.sources)
        leaves = checkpoint_result(self.top.levels[0].sparkSession, compute_diff)
        deltas = leaves.groupBy("doc_id", "digest").agg(F.sum("side").alias("gain"))
        counts = (
            "sum(greatest(gain, 0)) AS rows_added",
            "sum(greatest(-gain, 0)) AS rows_removed",
        )
        change = "if(rows_removed = 0, 'added', if(rows_added = 0, 'removed', 'changed')) AS change"
        counts_by_id = (
            deltas.filter("gain != 0").groupBy("doc_id").agg(*map(expr, counts))
        )
        return counts_by_id.selectExpr("doc_id", change, "rows_added", "rows_removed")

    def _pair_with(self, documents: DataFrame) -> DataFrame:
        """Return the leaf level with each node's actual digest as ``found``, plus unmatched ids."""
        actual = (
            _hash_leaves(documents, self.fields)
            .select(_null_safe_join_key(), "leaf")
            .distinct()
        )
        expected = self.sources.levels[0].select(
            "*", _null_safe_join_key(), col("digest").alias("leaf")
        )
        joined = pin(
            expected.join(
                actual.withColumn("found", actual.leaf), ["identity", "leaf"], "full"
            )
        )
        unexpected = (
            joined.filter("digest IS NULL")
            .groupBy("identity")
            .agg(F.min("leaf").alias("found"))
        )
        unmatched = (
            joined.filter("found IS NULL")
            .drop("found")
            .join(unexpected, "identity", "full")
        )
        paired = joined.filter("found = digest").unionByName(unmatched)
        return paired.withColumn("doc_id", col("identity.doc_id")).drop(
            "identity", "leaf"
        )

    def _proven(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        top_root = self.top.roots().withColumns(
            {"subroot": col("digest"), "proof": empty_proof()}
        )
        subroots = self.top.with_paths(self.top.levels[0], top_root)
        subroot_proofs = pin(
            subroots.selectExpr("below.*", "digest AS subroot", "proof")
        )
        leaf = col("digest").alias("leaf")
        root = lit(self.root).cast("string").alias("root")
        leaf_proofs = self.sources.with_paths(leaves, subroot_proofs)
        return leaf_proofs.select(
            "doc_id", "source", leaf, "subroot", root, "proof", *extra_columns
        )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, each serialised as ``<bytes>:<value>``, or as ``-`` if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def _hash_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select("doc_id", "source", leaf_digest(fields).alias("leaf"))


def _null_safe_join_key() -> Column:
    """Wrap ``doc_id`` in a struct so that null ids match each other in joins."""
    return struct("doc_id").alias("identity")


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's global ``rank`` and a non-null ``name`` key for its source."""
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    tiebreakers = {"unnamed": isnull("doc_id"), "repeat": monotonically_increasing_id()}
    stored = pin(leaves.withColumns({"name": source_key.cast("binary"), **tiebreakers}))
    return rank_rows(stored, ["name", "unnamed", "doc_id", "leaf", "repeat"]).drop(
        *tiebreakers
    )
