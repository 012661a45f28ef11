"""Path operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def is_complete(self) -> bool:
        """Return whether this directory contains a success marker."""
        return (self / SUCCESS_MARKER).exists()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified_ms(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def version(self) -> str:
        """Return a fingerprint of the size and modification time, for change detection."""
        return f"{self.size()}-{self.modified_ms()}"

    def matching(self, pattern: str) -> list[list[str]]:
        """Return the sorted glob matches under this directory, each as a list of relative path segments."""
        return sorted(segments for segments, _ in self._entries(pattern))

    def file_sizes(self, pattern: str) -> dict[tuple[str, ...], int]:
        """Return the size in bytes of each matching file, keyed by path segments, using a single glob call."""
        return {
            tuple(segments): status.getLen()
            for segments, status in self._entries(pattern)
        }

    def folders_with(self, marker: str) -> list[str]:
        """Return the names of the subdirectories that contain a file named `marker`."""
        return [dir_name for dir_name, _ in self.matching(f"*/{marker}")]

    def contains(self, other: "Location") -> bool:
        """Return whether `other` is this location or is nested under it."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def read_text(self) -> str:
        """Read a small text file into memory."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        file_system, path = self._resolve()
        with closing(file_system.create(path)) as stream:
            stream.write(content)

    def publish(self, write_fn: Callable[[str], None]) -> Callable[[], None]:
        """Write to a staging directory with `write_fn`, then move it to this path once it is complete.

        If interrupted at any point, `published` still resolves to a complete version. The previous contents are
        archived in a sibling `_replaced/` directory, never deleted. Returns a callback that deletes the new output.
        """
        parent, name = self._split()
        version = f"{name}@{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        staging_dir = parent / "_staging" / version
        write_fn(staging_dir.path)
        if not staging_dir.is_complete():
            (staging_dir / SUCCESS_MARKER).write_text()
        if self.exists():
            self._move_to(parent / "_replaced" / version)
        staging_dir._move_to(self)
        file_system, path = self._resolve()
        return lambda: file_system.delete(path, True)

    def published(self) -> "Location | None":
        """Return the last committed version, if any: this directory, or the one an interrupted `publish` archived."""
        if self.is_complete():
            return self
        parent, name = self._split()
        archived_versions = (parent / "_replaced").matching(
            f"{name}@*/{SUCCESS_MARKER}"
        )
        if (
            archived_versions
            and (parent / "_staging" / archived_versions[-1][0]).exists()
        ):
            return parent / "_replaced" / archived_versions[-1][0]
        return None

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a directory that is deleted on application exit, and return a callback to delete it earlier."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

        def cleanup() -> None:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

        return cleanup

    def _entries(self, pattern: str):
        file_system, glob = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        return [
            (entry.getPath().toString().split("/")[-depth:], entry)
            for entry in file_system.globStatus(glob) or ()
        ]

    def _split(self) -> tuple["Location", str]:
        parent, _, name = self.path.rpartition("/")
        return Location(self.spark, parent), name

    def _move_to(self, target: "Location") -> None:
        (file_system, source), (_, destination) = self._resolve(), target._resolve()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
