"""Versioned outputs with atomic commits, so readers never see a partial write.

Every run writes a new numbered folder followed by a commit marker:

    <output>/v00000002-5f3a9c1e/...        data files
    <output>/_finished/v00000002-5f3a9c1e  commit marker

The committed version with the highest number is current. A failed run writes no marker and so
has no effect. Older versions are never deleted here because a reader may still be using one.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.files import Location, MissingInputError

_COMMIT_MARKER_DIR = "_finished"


@dataclass(frozen=True, order=True)
class Version:
    """One write of an output. `attempt` distinguishes retries; `note` is a writer-defined label."""

    number: int
    attempt: str
    note: str
    output: str

    @staticmethod
    def at(path: str) -> "Version":
        """Parse a version from the path of its data folder."""
        output, name = path.rsplit("/", 1)
        number, attempt, *note = name.removeprefix("v").split("-", 2)
        return Version(int(number), attempt, "".join(note), output)

    @property
    def name(self) -> str:
        """The name shared by the version's folder and its commit marker."""
        return "-".join(filter(None, (f"v{self.number:08d}", self.attempt, self.note)))

    @property
    def path(self) -> str:
        """The path of the version's data folder."""
        return f"{self.output}/{self.name}"


class VersionedOutput:
    """A versioned output folder. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = str(folder).rstrip("/")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = Location(
            self._spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/v*"
        ).names()
        return sorted(Version.at(f"{self.folder}/{marker}") for marker in markers)

    def was_started(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return bool(
            Location(self._spark, f"{self.folder}/v{'[0-9]' * 8}-????????*").names()
        )

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise MissingInputError(f"no finished output in {self.folder}")
        return versions[-1]

    @contextmanager
    def publishing(self, note: str = "", number: int | None = None) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without error."""
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        version = Version(number, uuid.uuid4().hex[:8], note, self.folder)
        yield version.path
        Location(
            self._spark, f"{self.folder}/{_COMMIT_MARKER_DIR}/{version.name}"
        ).create_marker()


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the Parquet table in `folder` with `df` and return the stored table."""
    with VersionedOutput(df.sparkSession, folder).publishing() as path:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that `replace_table` last stored in the folder."""
    return spark.read.parquet(VersionedOutput(spark, folder).current().path)
