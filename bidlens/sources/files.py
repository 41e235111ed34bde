"""File operations missing from Spark's readers and writers, for any Hadoop file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when an input does not exist or was not completely written."""


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of `df` in a `value` column, without copying them to Python."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)


class Location:
    """A file, folder or glob pattern on the file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.address = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.address)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the names in a single folder that match the glob in the last path component."""
        statuses = self._system.globStatus(self._path)
        if not statuses:
            return []
        # One call into the JVM for all paths instead of several calls for each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]

    def require(self, description: str) -> str:
        """Return the path, or raise `MissingInputError` if nothing matches it."""
        if not self._system.globStatus(self._path):
            raise MissingInputError(f"{description} not found: {self.address}")
        return self.address

    def uri(self) -> str:
        """Return the fully qualified URI, usable from any process."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._system.isFile(self._path)

    def fingerprint(self) -> tuple[int, int, int]:
        """Return (file count, total bytes, modification time) to detect added or rewritten files."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def create_marker(self) -> None:
        """Create an empty file; fail if it exists."""
        self._system.create(self._path, False).close()


class ManagedFolder(Location):
    """A temporary folder with a random name under `parent`. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._path, True)

    def keep_until_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
