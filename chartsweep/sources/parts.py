"""Metadata for a stored table: its folders of Parquet files and the files removed from them.

This metadata grows with the number of writes still referenced and the files removed from them,
not with the size of the table.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartsweep.sources import files


@dataclass(frozen=True)
class Part:
    """A single file, or a folder with its file count (``files``) and ``removed`` file names."""

    path: str
    files: int = 1
    removed: tuple[str, ...] = ()


def group_files_into_parts(paths: Iterable[str]) -> tuple[Part, ...]:
    """Group ``paths`` into one part per folder. They must include every file in those folders."""
    return tuple(
        Part(*folder_and_count)
        for folder_and_count in Counter(map(files.parent, paths)).items()
    )


def exclude_from_parts(
    parts: Sequence[Part], removed: Iterable[str | Part]
) -> list[Part]:
    """Return ``parts`` without the ``removed`` files and parts.

    Raises ``LookupError`` if one of those has changed or was already removed.
    """
    parts_by_path = {part.path: part for part in parts}
    removed_by_folder = defaultdict(set)
    for entry in removed:
        if isinstance(entry, Part):
            if parts_by_path.pop(entry.path) != entry:
                raise LookupError(entry.path)
        elif parts_by_path.pop(entry, None) is None:
            folder, _, name = entry.rpartition("/")
            removed_by_folder[folder].add(name)
    for folder, removed_names in removed_by_folder.items():
        part = parts_by_path[folder]
        if not removed_names.isdisjoint(part.removed):
            raise LookupError(folder)
        parts_by_path[folder] = replace(
            part, removed=tuple(sorted(removed_names.union(part.removed)))
        )
    return [part for part in parts_by_path.values() if len(part.removed) < part.files]


def read_parts(
    spark: SparkSession, schema: StructType, parts: Iterable[str | Part]
) -> DataFrame:
    """Read the given files and parts. Only folders with removed files are expanded into files."""
    paths = []
    for part in parts:
        if isinstance(part, str) or not part.removed:
            paths.append(getattr(part, "path", part))
            continue
        removed_paths = {f"{part.path}/{name}" for name in part.removed}
        existing_paths = files.input_files(read_parts(spark, schema, [part.path]))
        paths += (path for path in existing_paths if path not in removed_paths)
    return spark.read.schema(schema).parquet(*map(files.literal, paths))


class StoredTable:
    """One version of a table, loaded lazily from the metadata file at ``description``."""

    def __init__(self, spark: SparkSession, description: str):
        self._spark = spark
        self._description = description

    @staticmethod
    def describe(schema: StructType, parts: Iterable[Part]) -> str:
        """Serialize ``schema`` and ``parts`` to the JSON content of a metadata file."""
        return json.dumps(
            {"schema": schema.jsonValue(), "parts": list(map(astuple, parts))}
        )

    @cached_property
    def schema(self) -> StructType:
        """The table's declared schema."""
        return StructType.fromJson(self._content["schema"])

    @cached_property
    def parts(self) -> tuple[Part, ...]:
        """The parts that contain the table's data."""
        return tuple(
            Part(path, num_files, tuple(removed))
            for path, num_files, removed in self._content["parts"]
        )

    @cached_property
    def rows(self) -> DataFrame:
        """A DataFrame over the whole table."""
        return self.scan(self.parts)

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts``, raising ``OSError`` if their file count does not match the metadata."""
        df = read_parts(self._spark, self.schema, parts)
        expected_count = sum(part.files - len(part.removed) for part in parts)
        if (actual_count := len(files.input_files(df))) != expected_count:
            raise OSError(
                f"{self._description} names {expected_count} file(s), but there are {actual_count}"
            )
        return df

    @cached_property
    def _content(self) -> dict:
        return json.loads(files.read_text(self._spark, self._description))
