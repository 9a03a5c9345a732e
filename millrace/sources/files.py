"""Small-file access on any file system that Spark can reach (HDFS, object stores, local disks)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location.rstrip('/')}/{name}")

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, suffix: str = "") -> list[str]:
        """Return the sorted entry names ending in `suffix`, or [] if the folder does not exist."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if name.endswith(suffix))

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or folder. Never overwrites an existing target."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target} has already been written")

    def copy(self, target: "SharedPath") -> None:
        """Stream this file to a new path, which may be on another file system."""
        args = self._fs, self._path, target._fs, target._path
        self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *args, False, False, self._fs.getConf()
        )

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    @contextmanager
    def drafted(self) -> Iterator["SharedPath"]:
        """Yield a hidden staging path and rename it to this path on success. Never overwrites."""
        folder, slash, name = self._location.rpartition("/")
        staging_path = SharedPath(
            self._spark, f"{folder}{slash}_{name}.{uuid.uuid4().hex}.draft"
        )
        yield staging_path
        staging_path.rename(self)

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see partial content."""
        with self.drafted() as staging_path:
            stream = self._fs.create(staging_path._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()


class ScratchFolder(SharedPath):
    """A uniquely named temporary subfolder, deleted on application exit unless removed earlier."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent._spark, parent / f"scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
