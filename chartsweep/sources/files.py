"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Matches the path suffix below a table's root: any partition folders, followed by either a Spark
# part file or any file under a folder named <table>.parquet.
_PART_FILE_PATTERN = re.compile(
    r"(/[^/=]+=[^/]*)*/part-[^/]*$|(?<=\.parquet)(/[^/=]+=[^/]*)*/[^/]+$"
)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def from_uri(uri: str) -> str:
    """Normalize a URI to the form used for path comparisons: ``scheme://host/decoded path``."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified on its file system and normalized with ``from_uri``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return from_uri(fs.makeQualified(hadoop_path).toUri().toString())


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def input_files(df: DataFrame) -> tuple[str, ...]:
    """Return the input files of ``df``, fetched from the JVM in bulk rather than one by one."""
    scala_predef = getattr(df.sparkSession._jvm, "scala.Predef")
    joined_uris = scala_predef.genericWrapArray(df._jdf.inputFiles()).mkString(" ")
    return tuple(sorted(from_uri(uri) for uri in joined_uris.split(" ") if uri))


def list_data_files(spark: SparkSession, locations: Iterable[str]) -> tuple[str, ...]:
    """Recursively list the data files in ``locations``, skipping locations that do not exist."""
    existing_paths = [
        literal(location) for location in locations if exists(spark, location)
    ]
    return input_files(
        spark.read.schema("value string").text(existing_paths, recursiveFileLookup=True)
    )


def parent(path: str) -> str:
    """Return the parent folder of ``path``."""
    return path.rpartition("/")[0]


def input_locations(tables: Iterable[DataFrame]) -> set[str]:
    """Return the source locations of ``tables``: root folders for part files, else file paths."""
    paths = (path for df in tables for path in input_files(df))
    return {_PART_FILE_PATTERN.sub("", path) for path in paths}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder. Intended for small folders."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, location: str) -> Iterator[tuple[str, float]]:
    """Yield the path and Unix modification time of every file at or below ``location``.

    Includes hidden files and makes several JVM calls per file. Paths deleted before they are
    reached are skipped.
    """
    fs, hadoop_path = _get_fs_and_path(spark, location)
    try:
        statuses = fs.listStatus(hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return
    for status in statuses:
        entry_path = from_uri(status.getPath().toUri().toString())
        if status.isDirectory():
            yield from walk(spark, entry_path)
        else:
            yield entry_path, status.getModificationTime() / 1000


def validate_output_path(
    spark: SparkSession, output_path: str, input_paths: Iterable[str] = ()
) -> None:
    """Raise if ``output_path`` already exists or is inside one of ``input_paths``.

    Spark clears the output folder before it reads, so overwriting an input destroys it, and
    writing below an input makes the output part of that input.
    """
    if exists(spark, output_path):
        raise FileExistsError(f"Output location {output_path} exists")
    qualified_output = qualify_path(spark, output_path)
    for input_path in input_paths:
        if f"{qualified_output}/".startswith(f"{qualify_path(spark, input_path)}/"):
            raise ValueError(
                f"Output location {output_path} overlaps the input {input_path}"
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target`` and return whether the rename succeeded."""
    fs, source_path = _get_fs_and_path(spark, source)
    return fs.rename(source_path, _get_fs_and_path(spark, target)[1])


class ManagedFolder:
    """A new, uniquely named folder. Deletes are only ever performed within such folders."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self._spark = spark
        self.path = f"{parent_dir}/{label}-{uuid4().hex}"

    def remove(self) -> bool:
        """Delete the folder recursively; return ``False`` if it does not exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        return fs.delete(hadoop_path, True)

    def remove_inside(self, path: str) -> bool:
        """Delete a file or subfolder of this folder; return ``False`` if it does not exist."""
        if not path.startswith(f"{self.path}/") or ".." in path.split("/"):
            raise ValueError(f"{path} was not written into {self.path}")
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        return fs.delete(hadoop_path, True)
