"""Folder handles for any file system that Spark can access."""

from __future__ import annotations

import re
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path.

    Hadoop URI schemes that Arrow does not support are normalized first.
    """
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path).removeprefix("file:"))


class Folder:
    """A folder handle that supports listing and adding entries, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._to_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    @property
    def is_local(self) -> bool:
        return self.path.startswith("file:")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> Folder:
        self._fs.mkdirs(self._location)
        return self

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries. Intended for folders of bounded size."""
        if not self._fs.exists(self._location):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._fs.getContentSummary(self._to_path(self.child(name))).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def take(self, source: str, name: str) -> None:
        """Move a file or folder into this folder, failing if ``name`` already exists."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        if not self._fs.rename(self._to_path(source), self._to_path(self.child(name))):
            raise OSError(f"cannot move {source} to {self.child(name)}")

    def publish_text(self, name: str, text: str) -> OwnedPath:
        return self.publish_bytes(name, text.encode("utf-8"))

    def publish_bytes(self, name: str, content: bytes) -> OwnedPath:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(self._to_path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.take(temp_path, name)
        return OwnedPath(self, name)

    def fresh(self, prefix: str) -> OwnedPath:
        """Return a new, unique path inside this folder."""
        return OwnedPath(self, f"{prefix}-{uuid4().hex}")


class OwnedPath:
    """A file or folder created by this process. The library never deletes any other path.

    Instances come from ``Folder.fresh`` and ``Folder.publish_bytes``.
    """

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self.path = parent.child(name)
        self._fs = parent._fs
        self._location = parent._to_path(self.path)

    def discard(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def discard_on_exit(self) -> None:
        """Delete the path when the application exits. The path must already exist."""
        self._fs.deleteOnExit(self._location)
