"""File system utilities built on the same Hadoop FileSystem client that Spark uses."""

from pyspark.sql import SparkSession

# Spark writes this file last, so its presence means the write was committed.
_SUCCESS_MARKER = "_SUCCESS"
# Spark stages output files here until it commits them.
_TEMPORARY_DIR = "_temporary"
# Tasks that write files directly create this directory first. Unlike ``_temporary``, it persists after a failed job.
STARTED_MARKER = "_started"


class Folder:
    """A directory on shared storage. ``folder / "name"`` returns a subdirectory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        return self._fs.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that tasks need to open files."""
        return self._fs.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def complete_names(self) -> list[str]:
        """Return the sorted names of subdirectories that have a ``_SUCCESS`` marker."""
        markers = (
            self._fs.globStatus(self._location.suffix(f"/*/{_SUCCESS_MARKER}")) or []
        )
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs matching a glob pattern under this directory. Intended for patterns with few matches."""
        entries = self._fs.globStatus(self._location.suffix(f"/{pattern}")) or []
        return [entry.getPath().toUri().toString() for entry in entries]

    def is_complete(self) -> bool:
        return self._holds(_SUCCESS_MARKER)

    def is_half_written(self) -> bool:
        """Return whether a Spark write is in progress here or was interrupted before committing all its files."""
        return (
            self._holds(_TEMPORARY_DIR) or self._holds(STARTED_MARKER)
        ) and not self.is_complete()

    def mark_complete(self) -> None:
        self._fs.create(self._location.suffix(f"/{_SUCCESS_MARKER}")).close()

    def is_replaceable(self) -> bool:
        """Return whether the directory is missing, is empty, or contains complete or partial Spark output."""
        if self.is_complete() or self.is_half_written():
            return True
        return all(name.startswith(("part-", "id=")) for name in self.names())

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        self._made_here = True

    def start_output(self) -> None:
        """Prepare the directory for direct writes from tasks. It must be missing or empty."""
        if self.names():
            raise FileExistsError(f"{self.path} is not empty")
        self._fs.mkdirs(self._location)

    def discard_at_exit(self) -> None:
        """Schedule the directory for deletion on application exit, only if this instance created it via ``create``."""
        if self._made_here:
            self._fs.deleteOnExit(self._location)

    def _holds(self, name: str) -> bool:
        return self._fs.exists(self._location.suffix(f"/{name}"))
