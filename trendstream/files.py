"""Hadoop FileSystem utilities for HDFS, object stores and local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """Hadoop path wrapper for listing directories and reading or writing small files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create the file `name` in this directory by renaming a temporary file."""
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self / name)

    def rename(self, target: HadoopPath) -> None:
        """Move to `target`, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target}; is another job writing there?"
            )

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths written by the caller."""
        self._files.delete(self._path, True)
