"""Cascading purges and code-set maintenance for large sets of related Parquet tables, on Spark."""

from chartsweep.integrity.comparison import compare_databases
from chartsweep.plans.cascade import ArchiveLog, Cascade
from chartsweep.plans.documents import DOCUMENTS
from chartsweep.plans.rules import Child, Guarded, Link, Membership, Owner, Pair
from chartsweep.purge.catalog import purge_database, resume_database
from chartsweep.purge.id_folders import sort_into_folders
from chartsweep.purge.job import Purge, PurgeResult
from chartsweep.purge.options import PurgeOptions
from chartsweep.session import build_session
from chartsweep.sources.database import open_database

__all__ = [
    "DOCUMENTS",
    "ArchiveLog",
    "Cascade",
    "Child",
    "Guarded",
    "Link",
    "Membership",
    "Owner",
    "Pair",
    "Purge",
    "PurgeOptions",
    "PurgeResult",
    "build_session",
    "compare_databases",
    "open_database",
    "purge_database",
    "resume_database",
    "sort_into_folders",
]
