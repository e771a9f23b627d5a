"""File operations missing from Spark's readers and writers, for any file system that Spark can access."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str, temp_suffix: str) -> None:
        """Create a new file atomically by writing a temporary file in the same directory and renaming it."""
        temp_path = self._path.suffix(temp_suffix)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the directory now, but only if this application created it as a temporary directory."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)
