"""Utilities for Hadoop-compatible file systems, including crash-safe folder replacement.

Replacing a folder ``NAME`` moves the old version to ``_versions/NAME`` under the same parent instead
of deleting it. Spark's readers ignore it there, and a storage retention policy can expire it.
"""

import hashlib
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when an input location does not contain the required table."""


@dataclass(frozen=True)
class ContentSummary:
    """The recursive file count, total size and modification time of a location."""

    files: int
    size_bytes: int
    modified_ms: int


class ScratchFolder:
    """A randomly named temporary folder that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "work") -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = join_path(parent, self.name)
        self._file_system, self._path = _get_file_system_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._path)


def join_path(folder: str, name: str) -> str:
    """Join a folder path and an entry name."""
    return f"{str(folder).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    return _get_file_system_and_path(spark, location)[1].toString()


def open_in_task(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``qualify_path`` result, so tasks can stream the file."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@"))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a folder."""
    file_system, path = _get_file_system_and_path(spark, location)
    return file_system.isDirectory(path)


def entries(spark: SparkSession, folder: str, recursive: bool = False) -> Iterator[str]:
    """Yield a folder's entry names, or all file names if ``recursive``, in arbitrary order, skipping hidden entries."""
    file_system, path = _get_file_system_and_path(spark, folder)
    if not file_system.exists(path):
        return
    listing = file_system.listStatusIterator(path)
    while listing.hasNext():
        entry = listing.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if recursive and entry.isDirectory():
            yield from entries(spark, join_path(folder, name), recursive)
        else:
            yield name


def get_content_summary(spark: SparkSession, location: str) -> ContentSummary:
    """Return the recursive file count, total size and modification time of a location."""
    file_system, path = _get_file_system_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    return ContentSummary(
        summary.getFileCount(),
        summary.getLength(),
        file_system.getFileStatus(path).getModificationTime(),
    )


def compute_input_signature(spark: SparkSession, *inputs: str | None) -> str:
    """Return a fingerprint that changes when files are added to or removed from any input."""
    state = [
        (
            qualify_path(spark, table),
            get_content_summary(spark, resolve_table_location(spark, table)),
        )
        for table in inputs
        if table
    ]
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _get_file_system_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _get_file_system_and_path(spark, location)
    file_system.createNewFile(path)


def create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named subfolder of ``parent``. Only that subfolder is deleted when the application exits."""
    folder = ScratchFolder(spark, parent)
    folder.remove_on_exit()
    return folder.location


def resolve_table_location(spark: SparkSession, location: str) -> str:
    """Return a table's location, falling back to its pending version if a replacement was interrupted."""
    if exists(spark, location):
        return str(location)
    versions_folder = _get_versions_folder(spark, location)
    names = set(entries(spark, versions_folder))
    pending_versions = [
        name
        for name in names
        if name.endswith(".new") and name.replace(".new", ".old") in names
    ]
    if not pending_versions:
        raise MissingInputError(f"Nothing is stored at {location}.")
    return join_path(versions_folder, max(pending_versions))


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces ``location`` if the block succeeds.

    The old data stays readable, including by the write itself, until two renames swap the folders.
    If the job fails between the renames, ``resolve_table_location`` finds the completed new version.
    """
    version_path = join_path(
        _get_versions_folder(spark, location),
        f"{time.time_ns()}-{uuid.uuid4().hex[:8]}",
    )
    yield f"{version_path}.new"
    if exists(spark, location):
        _rename(spark, location, f"{version_path}.old")
    _rename(spark, f"{version_path}.new", location)


def _get_versions_folder(spark: SparkSession, location: str) -> str:
    _, path = _get_file_system_and_path(spark, location)
    return join_path(path.getParent().toString(), f"_versions/{path.getName()}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _get_file_system_and_path(spark, source)
    if not file_system.rename(path, _get_file_system_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _get_file_system_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
