"""Table relationships in the medical-coding document database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartsweep.plans.cascade import ArchiveLog, Cascade
from chartsweep.plans.rules import Child, Link, Membership, Owner

PROCEDURE_LINK = Link("doc_cpt", "cpt_code_id", unique=True)
DIAGNOSIS_LINK = Link("doc_icd", "icd_code_id", unique=True)
AUDIT_RESULTS_LINK = Link("audit_result", "audit_id")

# The two group membership columns that reference a document: the member and the group's lead.
GROUP_COLUMNS = ("doc_id", "gsp_group_id")

DOCUMENTS = Cascade(
    root="doc_master",
    key="doc_id",
    status="status",
    archive=ArchiveLog("archive_log", "doc_id", stamp="deleted_date"),
    rules=(
        Child("doc_code_map", "doc_id", path=(PROCEDURE_LINK,)),
        Child("doc_icd", "doc_id"),
        Child("doc_cpt", "doc_id"),
        Membership("doc_gsp", "gsp_id", via=GROUP_COLUMNS, ended="replaced_at"),
        Child("audit_result", "doc_id", audit=True),
        Owner(
            "audit_batch",
            "doc_id",
            path=(AUDIT_RESULTS_LINK,),
            policy="keep",
            audit=True,
        ),
    ),
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table.column`` to the unique column ``parent_key`` of ``parent``."""

    table: str
    column: str
    parent: str
    parent_key: str

    @property
    def name(self) -> str:
        """The qualified name of the child column, ``table.column``."""
        return f"{self.table}.{self.column}"


PRIMARY_KEYS = {
    "doc_master": "doc_id",
    "doc_icd": "icd_code_id",
    "doc_cpt": "cpt_code_id",
    "audit_batch": "audit_id",
}

FOREIGN_KEYS = tuple(
    ForeignKey(table, column, parent, PRIMARY_KEYS[parent])
    for table, column, parent in (
        ("doc_icd", "doc_id", "doc_master"),
        ("doc_icd", "cpt_code_id", "doc_cpt"),
        ("doc_cpt", "doc_id", "doc_master"),
        ("doc_code_map", "cpt_code_id", "doc_cpt"),
        ("doc_code_map", "icd_code_id", "doc_icd"),
        ("doc_gsp", "doc_id", "doc_master"),
        ("doc_gsp", "gsp_group_id", "doc_master"),
        ("audit_result", "doc_id", "doc_master"),
        ("audit_result", "audit_id", "audit_batch"),
    )
)


def filter_current_memberships(doc_gsp: DataFrame) -> DataFrame:
    """Return the current rows of ``doc_gsp``, excluding history rows."""
    return doc_gsp.filter("replaced_at IS NULL")
