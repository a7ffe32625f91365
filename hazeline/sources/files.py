"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession

from hazeline.session import generate_unique_name


class FileSystemClient:
    """Client for small-file operations on the file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def count_data_files(self, directory: str) -> int:
        """Count the directory entries Spark would read. Returns 0 if the path is a file."""
        return len(self._glob(f"{directory}/[!_.]*"))

    def last_matching(self, pattern: str) -> str | None:
        """Return the last path that matches a glob pattern, or None if there is no match."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_in_new_folder(self, path: str, text: str) -> None:
        """Atomically create a file and its parent directory. Only one concurrent writer succeeds.

        A file rename can overwrite its target, but a directory rename never overwrites existing
        contents. A writer that reads back different text lost the race and raises FileExistsError.
        """
        parent_dir, _, filename = path.rpartition("/")
        staging_dir = f"{parent_dir.rpartition('/')[0]}/_draft-{generate_unique_name()}"
        stream = self._system.create(self._path(f"{staging_dir}/{filename}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_dir, parent_dir)
        if self.read_text(path) != text:
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises FileExistsError if ``target`` is found to exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self.exists(target) and self._system.rename(
            self._path(source), destination
        ):
            return
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"cannot move {source} to {target}")

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
