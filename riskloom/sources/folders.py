"""Directory operations on the cluster's shared file system, via the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import SparkContext

# Callbacks that delete the subdirectories created in this run, keyed by (parent path, name).
_CLEANUP_CALLBACKS: dict[tuple[str, str], Callable[[], object]] = {}


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory wrapper for file operations that Spark's readers and writers do not provide."""

    def __init__(self, context: SparkContext, path: str):
        self.path = path
        self._to_path = context._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has_child_like(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob pattern."""
        return bool(self._fs.globStatus(self._to_path(self._path, pattern)))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = unique_name(prefix)
        subdir_path = self._to_path(self._path, name)
        self._fs.mkdirs(subdir_path)
        self._fs.deleteOnExit(subdir_path)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        name = unique_name(prefix)
        subdir_path = self._to_path(self._path, name)
        self._fs.mkdirs(subdir_path)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(subdir_path, True)

    def new_subfolder(self, prefix: str) -> str:
        """Create a unique subdirectory that :meth:`release` can delete, and return its name."""
        name = unique_name(prefix)
        subdir_path = self._to_path(self._path, name)
        self._fs.mkdirs(subdir_path)
        _CLEANUP_CALLBACKS[self.path, name] = partial(
            self._fs.delete, subdir_path, True
        )
        return name

    def release(self, name: str) -> None:
        """Delete a subdirectory only if :meth:`new_subfolder` created it in this run."""
        if cleanup := _CLEANUP_CALLBACKS.pop((self.path, name), None):
            cleanup()

    def move_child(
        self, name: str, destination: Folder, new_name: str | None = None
    ) -> None:
        """Move an entry to a directory on the same file system."""
        destination.create()
        source_path = self._to_path(self._path, name)
        target_path = self._to_path(destination._path, new_name or name)
        if not self._fs.rename(source_path, target_path):
            raise OSError(f"Could not move {self.path}/{name} to {destination.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_path = self._to_path(self._path, unique_name(".draft"))
        target_path = self._to_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
