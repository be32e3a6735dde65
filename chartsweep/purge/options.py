"""Purge modes and options."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

DEFAULT_BATCH_SIZE = 100


@dataclass(frozen=True)
class PurgeMode:
    """A purge mode with its script number in requests, its failure log name and its status mark."""

    name: str
    script: int
    script_name: str
    mark: int
    fixed_batch_size: int | None = None


NORMAL = PurgeMode("normal", script=1, script_name="Normal", mark=-28)
ARCHIVE = PurgeMode(
    "archive", script=2, script_name="Archive", mark=-25, fixed_batch_size=1
)
MODES = {mode.name: mode for mode in (NORMAL, ARCHIVE)}


@dataclass(frozen=True)
class PurgeOptions:
    """Configuration for a purge. Flags are enabled only when exactly ``True`` or 1.

    ``batch_size`` only affects the progress report and the failure log. It never changes the result
    or the cost, since all batches are processed in one pass per table. ``keep_removed`` backs up
    the deleted rows so that ``restore`` can recover them.
    """

    mode: str = NORMAL.name
    batch_size: int = DEFAULT_BATCH_SIZE
    delete_audit: bool | int | None = False
    messages: bool | int | None = True
    keep_removed: bool = False

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"Unknown mode {self.mode!r}; use one of {sorted(MODES)}")
        if self.batch_size_in(MODES[self.mode]) < 1:
            raise ValueError(
                f"The batch size must be at least 1, not {self.batch_size}"
            )

    def batch_size_in(self, mode: PurgeMode) -> int:
        """Return the effective batch size for ``mode``."""
        return mode.fixed_batch_size or self.batch_size


def map_mode_value(
    predicate: Callable[[PurgeMode], Column], get_value: Callable[[PurgeMode], object]
) -> Column:
    """Return ``get_value`` of the mode whose ``predicate`` matches a row, or null if none does."""
    return coalesce(
        *(when(predicate(mode), get_value(mode)) for mode in MODES.values())
    )


def mode_to_status_mark(mode_name: Column) -> Column:
    """Map a column of mode names to their status marks."""
    return map_mode_value(lambda mode: mode_name == mode.name, lambda mode: mode.mark)


def status_to_mode(status: Column) -> Column:
    """Map a status mark to its mode name, or to null for any other status."""
    return map_mode_value(lambda mode: status == mode.mark, lambda mode: mode.name)


def script_to_mode(script: Column) -> Column:
    """Map a script number to its mode name, or to null for an unknown number."""
    return map_mode_value(lambda mode: script == mode.script, lambda mode: mode.name)
