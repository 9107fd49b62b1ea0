"""Hadoop FileSystem wrapper for file operations that the DataFrame API doesn't cover."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any application."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def create_temporary(self) -> None:
        """Create a temporary directory that is deleted when the application exits."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    @contextmanager
    def for_now(self) -> Iterator["Folder"]:
        """Create a temporary directory that is deleted when the `with` block exits."""
        self.create_temporary()
        try:
            yield self
        finally:
            file_system, path = self._resolve()
            file_system.delete(path, True)

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError((self / name).path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
