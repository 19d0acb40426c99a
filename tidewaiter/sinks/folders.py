"""Basic file operations on any file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The absolute path or URI, which resolves identically in Spark and in Python workers."""
        return self._files.makeQualified(self._path).toString().removeprefix("file:")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{name}.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")
