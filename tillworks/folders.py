"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that they match literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{child}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @cached_property
    def address(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the directory is missing."""
        matches = self._file_system.globStatus(
            HadoopPath(self.spark, f"{escape_glob(self.path)}/{pattern}")._location
        )
        if not matches:
            return []
        # Join the paths in the JVM, since fetching thousands of them one by one over Py4J takes seconds.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\r\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\r\n")
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically. If two writers race, one gets `FileExistsError`."""
        if self.address.startswith("file:"):
            _create_via_hard_link(Path(self.address.removeprefix("file:")), content)
            return
        temp_path = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        try:
            with closing(
                self._file_system.create(temp_path._location, False)
            ) as stream:
                stream.write(content)
            temp_path.move_to(self)
        finally:
            self._file_system.delete(temp_path._location, False)

    def claim(self, text: str) -> bool:
        """Try to create a small text file, returning False if it already exists."""
        try:
            self.write_bytes(text.encode())
        except FileExistsError:
            return False
        return True

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise (FileExistsError if target.exists() else OSError)(
                f"could not move {self} to {target}"
            )

    def merge_into(self, target: HadoopPath) -> None:
        """Recursively move this directory's data files into `target`, preserving relative paths."""
        if not target.exists():
            self.move_to(target)
            return
        for name in self.find("[^_.]*"):
            (self / name).merge_into(target / name)

    def session_area(self, prefix: str) -> HadoopPath:
        """Create a temporary subdirectory that is deleted recursively when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._location)
        self._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    @contextmanager
    def draft_area(self) -> Iterator[HadoopPath]:
        """Yield a unique staging subdirectory that readers ignore, and delete it recursively on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._location, True)


class CommitLog:
    """A log of JSON files with consecutive versions starting at 1. Only one writer can commit each version."""

    def __init__(self, folder: HadoopPath):
        self._folder = folder
        self._last_seen = 0

    def newest(self) -> int:
        """Return the latest version, or 0 if the log is empty. Exponential search avoids listing the directory."""
        version, step, doubling = self._last_seen, 1, True
        while step:
            found = (self._folder / str(version + step)).exists()
            version = version + step * found
            doubling = doubling and found
            step = step * 2 if doubling else step // 2
        self._last_seen = version
        return version

    def read(self, version: int) -> Any:
        return json.loads((self._folder / str(version)).read_text())

    def claim(self, version: int, entry: object) -> bool:
        """Try to commit `entry` as `version`, which must be the next one. Return False if it already exists."""
        return (self._folder / str(version)).claim(json.dumps(entry))


def _create_via_hard_link(target: Path, content: bytes) -> None:
    """Create a file atomically on a local or mounted disk.

    A hard link fails if the target exists, whereas a rename would overwrite it.
    """
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(f".{target.name}.{uuid.uuid4().hex}")
    try:
        temp_path.write_bytes(content)
        try:
            target.hardlink_to(temp_path)
        except OSError as exc:
            if target.exists():
                raise FileExistsError(str(target)) from exc
            # Fallback for file systems without hard links. It has a race window in which two writers can both succeed.
            temp_path.rename(target)
    finally:
        temp_path.unlink(missing_ok=True)
