"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def any_data_file(self) -> str | None:
        """Return the path of any file at or below this path that Spark would read, or None if there is none."""
        files = self._system.listFiles(self._path, True) if self.exists() else None
        base_depth = self._system.makeQualified(self._path).depth()
        while files is not None and files.hasNext():
            file_path = files.next().getPath()
            path_parts = file_path.toString().split("/")[
                min(base_depth - file_path.depth(), -1) :
            ]
            if not any(part.startswith(("_", ".")) for part in path_parts):
                return file_path.toString()
        return None

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by renaming a temporary file. Fail if the path already exists."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another writer has already created {self._path.toString()}."
            )

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fail if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
