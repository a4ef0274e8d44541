"""Directory listing and rename utilities for any file system that Spark can write to."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system. Use ``directory / name`` to build a child path."""

    def __init__(self, file_system, jvm_path, path_class) -> None:
        self._file_system = file_system
        self._location = jvm_path
        self._new_location = path_class

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> HadoopPath:
        """Create a ``HadoopPath`` for ``path``, which does not have to exist."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = path_class(path)
        return cls(
            jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()),
            jvm_path,
            path_class,
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(
            self._file_system,
            self._new_location(self._location, name),
            self._new_location,
        )

    def __str__(self) -> str:
        return self._location.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree, or 0 if it is missing."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._location).getLength()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if access requires the Hadoop client."""
        uri = self._file_system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """List the sorted child names that Spark would read; empty if the directory is missing."""
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition_column(self) -> str | None:
        """Infer the partition column from subdirectories like ``run_id=7``, or return None."""
        partition_dir = next(self.matching("[^_.]*=*"), None)
        return (
            partition_dir._location.getName().partition("=")[0]
            if partition_dir
            else None
        )

    def matching(self, pattern: str) -> Iterator[HadoopPath]:
        """Yield the files and directories under this path that match the glob ``pattern``."""
        for status in self._file_system.globStatus((self / pattern)._location) or []:
            yield HadoopPath(self._file_system, status.getPath(), self._new_location)

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        with self.draft() as staging_path:
            with closing(self._file_system.create(staging_path._location)) as stream:
                stream.write(text.encode())
            staging_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        parent = target._location.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"Could not rename {self} to {target}")

    def history(self) -> HadoopPath:
        """Return a new timestamped archive path under the sibling ``_history`` directory."""
        now = dt.datetime.now(dt.timezone.utc)
        return self / f"../_history/{self._location.getName()}/{now:%Y%m%dT%H%M%S%f}"

    @contextmanager
    def draft(self) -> Iterator[HadoopPath]:
        """Yield a unique sibling staging path and delete anything left there on exit."""
        staging_path = self / f"../_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._file_system.delete(staging_path._location, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return HadoopPath.at(spark, path).exists()
