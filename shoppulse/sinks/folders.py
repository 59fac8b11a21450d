"""Directory operations and numbered batch commits on Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

BATCH_COLUMN = "batch"


class Folder:
    """A directory that may not exist yet. `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _java(self, name: str) -> JavaClass:
        # Chained attribute access on `_jvm` would search the classpath once per package.
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """List entry names, excluding those that Spark's readers treat as hidden."""
        if not self.exists():
            return []
        # Fetch the listing as one string; a JVM call per entry would slow down long-running jobs.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return [name for name in names if not name.startswith(("_", "."))]

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file. An existing file is never overwritten."""
        staging_file = self._draft()
        stream = self._files.create(staging_file._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(staging_file, self / name)

    def read_note(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def batch(self, batch_id: int) -> Folder:
        return self / f"{BATCH_COLUMN}={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(
            int(value) for column, _, value in parts if column == BATCH_COLUMN
        )

    def newest_batch(self) -> Folder:
        committed_ids = self.batch_ids()
        if not committed_ids:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self.batch(committed_ids[-1])

    @contextmanager
    def new_batch(self, batch_id: int | None = None) -> Iterator[Folder]:
        """Yield a hidden staging directory, then commit it with an atomic rename.

        `batch_id` defaults to the next ID. If an earlier attempt already committed it, the existing
        batch is kept and the staged copy is discarded.
        """
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        staging_dir = self._draft()
        staging_dir.create()
        try:
            yield staging_dir
        except BaseException:
            staging_dir.discard()
            raise
        self._publish(staging_dir, self.batch(batch_id))

    def discard(self) -> None:
        """Recursively delete a directory or file created by this run."""
        self._files.delete(self._location, True)

    def _draft(self) -> Folder:
        return self / f"_draft-{uuid.uuid4().hex}"

    def _publish(self, source: Folder, target: Folder) -> None:
        if target.exists():
            source.discard()
        elif not self._files.rename(source._location, target._location):
            raise OSError(f"could not rename {source.path} to {target.path}")
