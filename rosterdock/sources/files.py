"""File operations missing from the DataFrame API, for any file system accessible to the session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from copy import copy

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from rosterdock.session import session_defaults, new_scratch_path


def escape_glob(path: str) -> str:
    """Escape glob characters such as ``*`` and ``[]`` so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per file."""
    cores = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read up to 512 small files per task instead of 32; task startup costs more than opening a file."""
    return session_defaults(spark, {"spark.sql.files.openCostInBytes": "256k"})


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes every file under a directory exactly once, regardless of age."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # By default, a stream ignores files last modified a week before its newest file. It also relists all files in the
    # batch for each name that looks like a glob, such as "a[1].csv"; only recursiveFileLookup deduplicates
    # that listing.
    return spark.readStream.options(
        maxFileAge="36500d", recursiveFileLookup="true", **rate_limit_options
    )


class HadoopFolder:
    """A directory accessed through the same Hadoop file system that Spark uses for it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = path
        self._system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, label: str) -> Iterator[str]:
        """Yield the path of a new shared scratch directory, and delete it recursively on exit."""
        folder = cls(spark, new_scratch_path(spark, label))
        folder.create()
        try:
            yield folder._path
        finally:
            folder._system.delete(folder._to_path(folder._path), True)

    def create(self) -> None:
        self._system.mkdirs(self._to_path(self._path))

    def exists(self, name: str = ".") -> bool:
        """Check whether the named file exists or, if no name is given, whether the directory itself exists."""
        return self._system.exists(self._child(name))

    def plain_uri(self) -> str:
        """Return the directory's unencoded URI, as it appears in the ``file_path`` column."""
        return self._system.makeQualified(self._to_path(self._path)).toString()

    def arrow_uri(self) -> str:
        """Return the directory's URI in the format that ``pyarrow.fs`` expects on executors."""
        return re.sub(
            r"^s3a:", "s3:", self._to_path(self.plain_uri()).toUri().toASCIIString()
        )

    def count(self, pattern: str) -> int:
        """Count the files that match a glob pattern."""
        return len(
            self._system.globStatus(
                self._to_path(f"{escape_glob(self._path)}/{pattern}")
            )
            or ()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._to_path(self._path))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raises ``FileExistsError`` if the destination already exists."""
        file_system = self._unchecked() if ":" in name else self._system
        if self.exists(new_name) or not file_system.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self._path}/{new_name}")

    def find(self, pattern: str) -> Iterator[tuple[HadoopFolder, str]]:
        """Yield the parent directory and name of each file matching a glob, recursing into matching subdirectories."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        to_paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        entries = self._system.listStatus(self._to_path(self._path), glob_filter)
        # JVM calls cost more than the listing itself, so list all directories at the same depth in a single call.
        while num_entries := len(entries):
            subdirs = []
            for entry in entries:
                if entry.isDirectory():
                    subdirs.append(entry)
                else:
                    parent, path = copy(self), entry.getPath()
                    parent._path = path.getParent().toString()
                    yield parent, path.getName()
            if len(subdirs) < num_entries:
                entries = entries[: len(subdirs)]
                for index, subdir in enumerate(subdirs):
                    entries[index] = subdir
            entries = self._system.listStatus(to_paths(entries), glob_filter)

    def read(self, name: str) -> str:
        with closing(self._system.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def starts_with(self, name: str, prefix: bytes) -> bool:
        with closing(self._unchecked().open(self._child(name))) as stream:
            return stream.readNBytes(len(prefix)) == prefix

    def publish(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def _child(self, name: str):
        # If passed separately from its parent, a name containing a colon would be parsed as a URI.
        return self._to_path(f"{self._path}/{name}")

    def _unchecked(self):
        """Return the file system, bypassing local checksum files, which do not support names containing a colon."""
        return (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )
