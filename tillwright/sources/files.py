"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target} already exists: another writer came first")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        folder = OwnFolder(self._spark, f"{self}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder._path)
        return folder

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a staging path in this folder to write and rename. Uncommitted output is deleted."""
        staging_folder = self.new_folder("_draft")
        try:
            yield staging_folder / "draft"
        finally:
            staging_folder.remove()


class OwnFolder(Location):
    """A folder created by this run. This is the only location type that can be deleted."""

    @property
    def name(self) -> str:
        return self._path.getName()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class VersionedFolder:
    """A folder of numbered versions, where the highest number is the current version."""

    def __init__(self, folder: Location, suffix: str = ""):
        self._folder = folder
        self._suffix = suffix

    def current(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        name = self._folder.last_name(f"version-*{self._suffix}")
        return (
            int(name.removeprefix("version-").removesuffix(self._suffix)) if name else 0
        )

    def at(self, version: int) -> Location:
        return self._folder / f"version-{version:010d}{self._suffix}"
