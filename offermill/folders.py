"""Directory operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> "Folder":
        """Return this folder with a fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def uri(self) -> str:
        """Return the path as a percent-encoded URI for use with non-Hadoop libraries."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def names(self, pattern: str = "[^_.]*") -> list[str]:
        """List sorted entry names matching a glob. The default skips names hidden from Spark."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        statuses = file_system.listStatus(path, self._hadoop("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def data_files(self) -> list["Folder"]:
        """Recursively list the Spark part files under this folder."""
        file_system, path = self._resolve()
        files = []
        for status in file_system.listStatus(path):
            entry = Folder(self.spark, self.path) / (name := status.getPath().getName())
            if name.startswith("part-"):
                files.append(entry)
            elif status.isDirectory():
                files += entry.data_files()
        return files

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        file_system, path = (self / name)._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path)) as stream:
            stream.write(content)

    def move_to(self, target: "Folder") -> None:
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "OwnFolder | None":
        """Atomically create and return the subfolder ``name``, or return None if it exists.

        ``write_fn`` writes to a hidden staging folder, which is then renamed. Readers never see a
        partial write, and retrying after a crash neither duplicates nor deletes data. Like
        streaming checkpoints, this requires a file system with atomic directory renames.
        """
        target = self / name
        if target.exists():
            return None
        staging_dir = self / f"_staged-{uuid.uuid4().hex}"
        write_fn(staging_dir.path)
        staging_dir.move_to(target)
        return OwnFolder(self.spark, target.path)

    def publish_text(self, name: str, text: str) -> "OwnFolder | None":
        """Atomically write a small text file, with the same semantics as ``publish``."""
        return self.publish(
            name,
            lambda staging_path: self.write_text(staging_path.rpartition("/")[2], text),
        )

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class OwnFolder(Folder):
    """A folder or file created by the current run. Only these paths support deletion."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
