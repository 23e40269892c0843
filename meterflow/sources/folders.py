"""Paths on the cluster's shared file system, accessed through Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A write-once file or folder accessible to all executors. Overwrites and deletes are not supported."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def mounted_at(self) -> str | None:
        """Return the local OS path, or None if the URI does not resolve to the ``file`` scheme."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def version(self) -> str:
        """Return a fingerprint for change detection: file count, total size and modification time."""
        summary = self._file_system.getContentSummary(self._path)
        modified_at = self._file_system.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def create_once(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden staging path and rename it into place, unless this path already exists.

        Readers never see partial output. An interrupted write leaves only the hidden staging path behind.
        """
        if self.exists():
            return
        staging = (
            SharedPath(self.spark, self._path.getParent().toString())
            / f"_staging-{uuid.uuid4().hex}"
        )
        write(staging.uri)
        staging.move_to(self)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text_once(self, text: str) -> None:
        """Create a small UTF-8 file unless it already exists."""

        def write(uri: str) -> None:
            stream = self._file_system.create(SharedPath(self.spark, uri)._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.create_once(write)

    @property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
