"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Collection, Sequence
from contextlib import closing
from posixpath import basename

from pyspark.sql import SparkSession

from kerbside.errors import StorageError, WriteConflictError

_COPY_BUFFER_BYTES = 1 << 16


class Files:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in directory listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in ascending order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path(pattern)) or []

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str:
        """Read the first line of a UTF-8 file, stripping any byte-order mark."""
        io = self._jvm.java.io
        stream_reader = io.InputStreamReader(self._fs.open(self._path(path)), "UTF-8")
        with closing(io.BufferedReader(stream_reader)) as reader:
            return (reader.readLine() or "").removeprefix("\ufeff")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        source = self._path(staging_path)
        destination = self._path(target_path)
        self._fs.mkdirs(destination.getParent())
        if not self.exists(target_path):
            if not self._fs.rename(source, destination):
                raise StorageError(f"cannot rename {staging_path} to {target_path}")
            # If another writer creates the target after the check, Hadoop moves the source inside it.
            nested_path = self._path(destination, source.getName())
            if not self._fs.exists(nested_path):
                return
            self._fs.rename(nested_path, source)
        raise WriteConflictError(f"another job has written {target_path}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or directory written by this run."""
        self._fs.delete(self._path(path), True)

    def make_temporary(self, directory: str) -> None:
        """Create a new temporary directory that is deleted when the application exits."""
        if self.exists(directory):
            raise StorageError(f"{directory} exists already")
        path = self._path(directory)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def unzip(
        self, archive: str, names: Collection[str], target_fs: "Files", target_dir: str
    ) -> None:
        """Stream the named zip entries, matched by basename at any depth, into a directory."""
        source = self._jvm.java.io.BufferedInputStream(
            self._fs.open(self._path(archive))
        )
        with closing(self._jvm.java.util.zip.ZipInputStream(source)) as zip_stream:
            while (entry := zip_stream.getNextEntry()) is not None:
                name = basename(entry.getName())
                if name in names:
                    with closing(
                        target_fs._fs.create(self._path(target_dir, name), False)
                    ) as output_stream:
                        self._hadoop.io.IOUtils.copyBytes(
                            zip_stream, output_stream, _COPY_BUFFER_BYTES
                        )
