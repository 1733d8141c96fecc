"""Basic file operations on any file system available through the cluster's Hadoop configuration."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible at the same path from every cluster node."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def qualified(self) -> "SharedPath":
        """Return this path with its scheme and authority, as required by non-Hadoop clients."""
        file_system, path = self._resolve()
        return SharedPath(self._spark, file_system.makeQualified(path).toString())

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        if len(paths) == 0:
            return []
        # Fetch "{<dir>/a,<dir>/b}" in one Py4J call instead of making three calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        separator = f",{paths[0].getParent().toString()}/"
        return sorted(f",{listing[1:-1]}".split(separator)[1:])

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        file_system, path = self._resolve()
        if file_system.getScheme() == "file":
            _create_local_exclusive(
                Path(file_system.makeQualified(path).toUri().getPath()), text
            )
            return
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            file_system.delete(temp_path, False)
            raise (FileExistsError if self.exists() else OSError)(
                f"could not create {self.path}"
            )

    def file_states(self) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of this file or of each entry in this directory."""
        file_system, path = self._resolve()
        return {
            status.getPath().getName(): (status.getLen(), status.getModificationTime())
            for status in file_system.listStatus(path)
        }

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def temporary_child(self, prefix: str) -> "SharedPath":
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


def _create_local_exclusive(file: Path, text: str) -> None:
    """Create a local file via a hard link, since a rename could overwrite another job's file."""
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_path = file.with_name(f".{uuid.uuid4().hex}.draft")
    temp_path.write_text(text, encoding="utf-8")
    try:
        file.hardlink_to(temp_path)
    finally:
        temp_path.unlink()
