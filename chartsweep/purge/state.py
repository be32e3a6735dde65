"""Purge state, persisted in the store so that any process can resume the purge."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from chartsweep.operators.joins import Span
from chartsweep.plans.cascade import Cascade
from chartsweep.purge.options import PurgeOptions
from chartsweep.sources.store import Snapshot

_METADATA_KEY = "purge"


class UnfinishedPurge(RuntimeError):
    """The store has pending keys that must first be purged under their original rules."""


def pending_table_name(cascade: Cascade) -> str:
    """Return the name of the work list table (root key, ``mode`` and ``with_audit``)."""
    return f"{cascade.root}_purge_pending"


def progress_table_name(cascade: Cascade) -> str:
    """Return the name of the progress table, which has one row and message per completed batch."""
    return f"{cascade.root}_purge_progress"


def backup_table_name(table: str) -> str:
    """Return the name of the backup table for rows deleted from ``table``."""
    return f"{table}_removed"


@dataclass(frozen=True)
class PurgeState:
    """State needed, along with the work list, to resume a purge. Stored in the snapshot metadata.

    ``deleted`` counts the keys whose rows are already deleted but that are still on the work list,
    and ``judged_on`` is the snapshot version used to find those rows. ``run`` identifies the
    journal, and ``removed`` counts the rows deleted from each table so far.
    """

    cascade: Cascade
    options: PurgeOptions
    total: int
    pending: int
    any_audit: bool
    any_archive: bool
    span: Span
    run: str
    removed: Mapping[str, int] = field(default_factory=dict)
    deleted: int = 0
    judged_on: int | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> PurgeState | None:
        """Load the state of the unfinished purge in ``snapshot``, or return None if there is none."""
        metadata = snapshot.notes.get(_METADATA_KEY)
        if metadata is None:
            return None
        cascade = Cascade.from_json(metadata["cascade"])
        return cls(
            **{
                **metadata,
                "cascade": cascade,
                "options": PurgeOptions(**metadata["options"]),
            }
        )

    def as_notes(self) -> dict[str, Any]:
        """Serialize the state as snapshot metadata, clearing the entry once no keys are pending."""
        metadata = {**asdict(self), "cascade": self.cascade.to_json()}
        return {_METADATA_KEY: metadata if self.pending else None}


def require_no_pending_purge(snapshot: Snapshot) -> None:
    """Raise ``UnfinishedPurge`` if a purge of this store is running or was interrupted."""
    if state := PurgeState.of(snapshot):
        raise UnfinishedPurge(
            f"A purge still has {state.pending} pending key(s); resume it first"
        )
