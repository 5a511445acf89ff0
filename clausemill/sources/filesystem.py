"""Small-file operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Object stores have atomic writes but no atomic rename.
_OBJECT_STORES = ("gs", "s3", "s3a")


class SparkPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority, without percent-encoding."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        if not self.exists():
            raise FileNotFoundError(f"{self.uri()} does not exist")
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent folders as needed."""
        stream = self._writing_files().create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Like `write_text`, but atomic: readers and restarted runs never see a partial write."""
        scheme = self.uri().partition(":")[0]
        temp_file = SparkPath(self._spark, f"{self.uri()}.draft")
        if scheme in _OBJECT_STORES:
            self.write_text(text)
            return
        temp_file.write_text(text)
        if scheme != "file":
            options = self._spark.sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(temp_file._path, self._path, options)
        elif not self._writing_files().rename(temp_file._path, self._path):
            raise OSError(f"{self.uri()} could not be replaced")

    def copy_to(self, target: SparkPath) -> None:
        """Copy this file to the target, creating parent folders as needed."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        source = (self._files, self._path)
        destination = (target._writing_files(), target._path)
        self._hadoop.FileUtil.copy(*source, *destination, False, True, hadoop_conf)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def _writing_files(self) -> JavaObject:
        """Return the file system for writes. New local files get no checksum, as it would fail after a manual edit."""
        if self.uri().startswith("file:"):
            local_fs = self._hadoop.FileSystem.getLocal(
                self._spark._jsc.hadoopConfiguration()
            )
            if not local_fs.exists(local_fs.getChecksumFile(self._path)):
                return local_fs.getRawFileSystem()
        return self._files
